"""End-to-end tests for the built-in queries and pipeline on typical, edge-case and empty data."""

import inspect
import struct
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import running, values
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    replace_words,
    sort_rows,
    generate_text,
)
from tests.sample_data import write_file
from tillhouse.llm import queries, stages
from tillhouse.llm.toxicity.chain import score_toxicity

QUERIES = dict(inspect.getmembers(queries)) | {"pipeline": corpus_pipeline.run}
DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
LABEL_SCHEMA = {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"}


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def columns(rows: list[dict], *names: str) -> list[tuple]:
    return sort_rows(tuple(row[name] for name in names) for row in rows)


def near_groups_are_exact(rows, texts, labels):
    actual = columns(rows, "doc_id", "n_shingles", "component_id", "kept")
    assert actual == brute_force.find_near_duplicates(texts)


def later_lines_are_gone(rows, texts, labels):
    assert columns(
        rows, "doc_id", "text", "n_removed"
    ) == brute_force.without_repeated_lines(texts)


def repeated_bytes_are_gone(rows, texts, labels):
    assert columns(
        rows, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == [
        (doc_id, size, size - len(remaining), len(spans), digest(remaining))
        for doc_id, size, spans, remaining in brute_force.without_repeated_strings(
            texts, 200
        )
    ]


def signals_are_exact_and_good_documents_stay(rows, texts, labels):
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [
        (doc_id, *brute_force.compute_quality_signals(text)) for doc_id, text in texts
    ]
    assert columns(rows, "doc_id", *signal_columns) == expected
    good_ids = {label["doc_id"] for label in labels if label["quality"]}
    kept_flags = [
        row["kept"]
        for row in rows
        if row["doc_id"] in good_ids and not row["base_failed"]
    ]
    assert sum(kept_flags) >= 0.95 * len(kept_flags)


def exact_groups_are_exact(rows, texts, labels):
    actual = columns(rows, "doc_id", "keep_id", "group_size", "kept")
    assert actual == sort_rows(brute_force.find_exact_duplicates(texts))
    digests = [
        (doc_id, digest(brute_force.normalise_text(text))) for doc_id, text in texts
    ]
    assert columns(rows, "doc_id", "text_sha256") == digests


def labelled_toxic_documents_are_flagged(rows, texts, labels):
    predictions = dict(columns(rows, "doc_id", "toxic"))
    assert len(rows) == len(texts)
    assert sum(
        predictions[row["doc_id"]] != row["toxic"] for row in labels
    ) <= 0.02 * len(labels)


def base_secrets_are_exact(rows, texts, labels):
    expected = []
    for doc_id, text in texts:
        findings = brute_force.find_base_secrets(text)
        serialised = ",".join(f"{kind}:{start}:{end}" for start, end, kind in findings)
        counts = Counter(kind for _, _, kind in findings)
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest(serialised),
            )
        )
    assert (
        columns(rows, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )


def tokens_are_those_of_tiktoken(rows, texts, labels):
    encoded = brute_force.load_tokenizer()[1].encode_ordinary_batch(
        [text for _, text in texts]
    )
    assert columns(rows, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == [
        (doc_id, len(ids), digest(struct.pack(f"<{len(ids)}I", *ids)), digest(text))
        for (doc_id, text), ids in zip(texts, encoded)
    ]


def sources_come_near_their_targets(rows, texts, labels):
    assert columns(rows, "doc_id", "size") == [
        (i, len(brute_force.split_words(t))) for i, t in texts
    ]
    assert all(row["taken"] <= 3 * row["size"] for row in rows)
    targets = dict(columns(rows, "source", "target"))
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row["source"]] += row["taken"]
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert sampled_sizes == pytest.approx(targets, rel=0.05)


def the_mixture_is_clean_and_free_of_copies(rows, texts, labels):
    encoding = brute_force.load_tokenizer()[1]
    text_by_id = dict(texts)
    assert all(
        row["ids"] == encoding.encode_ordinary(text_by_id[row["doc_id"]])
        for row in rows
    )
    doc_counts = Counter(row["doc_id"] for row in rows)
    assert max(doc_counts.values(), default=0) in ((2, 3) if texts else (0,))
    assert not brute_force.find_similar_pairs(
        [brute_force.shingles_of(text_by_id[doc_id]) for doc_id in doc_counts]
    )
    assert sum(
        label["toxic"] for label in labels if label["doc_id"] in doc_counts
    ) <= 0.01 * len(labels)


CHECKS = {
    "pipeline": the_mixture_is_clean_and_free_of_copies,
    "repeated_string_removal": repeated_bytes_are_gone,
    "near_duplicate_groups": near_groups_are_exact,
    "repeated_line_removal": later_lines_are_gone,
    "quality_verdicts": signals_are_exact_and_good_documents_stay,
    "exact_duplicate_groups": exact_groups_are_exact,
    "toxicity_scores": labelled_toxic_documents_are_flagged,
    "secret_findings": base_secrets_are_exact,
    "token_round_trip": tokens_are_those_of_tiktoken,
    "source_mixture": sources_come_near_their_targets,
}


@pytest.fixture(scope="module", params=["usual", "empty"])
def folder(request, tmp_path_factory):
    if request.param == "usual":
        return request.getfixturevalue("test_data") / "sf0.01"
    folder = tmp_path_factory.mktemp("no_documents")
    write_file(folder / "documents.parquet", DOCUMENT_SCHEMA, [])
    write_file(folder / "labels.parquet", LABEL_SCHEMA, [])
    return folder


@pytest.fixture(scope="module")
def results(request, spark, folder):
    with running(request, QUERIES, spark, str(folder)) as futures:
        yield futures


@pytest.mark.slow
def test_toxicity_precision_and_recall_on_holdout(spark, test_data):
    docs = stages.read_table(spark, str(test_data / "sf0.1"), "documents")
    labels = stages.read_table(spark, str(test_data / "sf0.1"), "labels")
    chain = stages.train_spam_toxicity_chain(docs, labels.filter("doc_id % 2 = 0"))
    holdout_df = score_toxicity(docs, chain).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(values(holdout_df, "toxic", "kept"))
    tp = confusion_matrix[1, False]
    fn = confusion_matrix[1, True]
    fp = confusion_matrix[0, False]
    # About 5% of the documents labelled toxic contain no toxic word, which limits recall.
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.98, confusion_matrix


def test_all_pipeline_stages_handle_edge_case_rows(spark, tmp_path):
    # "gronk" is a made-up insult used only for testing.
    rows = [(n, f"{generate_text(n, 20)} {'gronk' * (n < 30)}") for n in range(20, 60)]
    essay = generate_text("essay", 200)
    long_text = generate_text("huge", 200_000)
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (60, long_text),
        (61, "twice"),
        (61, "twice"),
    ]
    rows += [(70, essay), (71, essay.replace("k", "K")), (72, replace_words(essay, 9))]
    schema = DOCUMENT_SCHEMA | dict.fromkeys(CONFLICTING_COLUMNS, "string")
    padded_rows = [(*row, *[None] * (len(schema) - 2)) for row in rows]
    write_file(tmp_path / "documents.parquet", schema, padded_rows)
    labels = [(n, None, int(n < 30)) for n in range(21, 60)]
    write_file(tmp_path / "labels.parquet", LABEL_SCHEMA, labels)
    result = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()
    assert [doc_id for (doc_id,) in sort_rows(result)] == [
        3,
        4,
        5,
        *range(30, 62),
        71,
        None,
    ]
