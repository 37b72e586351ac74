"""Per-document reports, each running one operator on a data directory's ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe.codec import pack_uint32, decode, encode
from tillhouse.llm.exact_dedup import exact_duplicates, text_digest
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.minhash.dedup import near_duplicates
from tillhouse.llm.mixing.mixture import plan_mixture
from tillhouse.llm.quality.rules import evaluate_quality
from tillhouse.llm.spans import total_span_length
from tillhouse.llm.stages import (
    MIXTURE_CONFIG,
    load_ranks,
    read_table,
    train_spam_toxicity_chain,
)
from tillhouse.llm.suffixes.dedup import remove_repeated_strings
from tillhouse.llm.toxicity.chain import score_toxicity
from tillhouse.sources.scratch import create_scratch_folder

_BASE_KINDS = ("assign", "access", "hex")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicates(_read_documents(spark, data_dir))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen runs of three or more lines removed."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", _array_size("spans").alias("n_spans"), "text"
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    return remove_repeated_strings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("spans")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and verdict, using certified per-language cutoffs."""
    evaluated = evaluate_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *signal_cols, "base_failed", "kept", failed_rules)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, which member is kept, and the text digest."""
    docs = _read_documents(spark, data_dir).withColumn("text_sha256", text_digest())
    return exact_duplicates(docs, carry=["text_sha256"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and whether it is kept."""
    docs = _read_documents(spark, data_dir)
    scores = score_toxicity(
        docs, train_spam_toxicity_chain(docs, read_table(spark, data_dir, "labels"))
    )
    return scores.select(
        "doc_id", (~F.col("kept")).alias("toxic"), "kept", "p_toxic", "p_spam"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = load_ranks()
    return encode(_read_documents(spark, data_dir), ranks).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        F.sha2(pack_uint32("ids", ranks), 256).alias("ids_sha256"),
        F.sha2(decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count a weighted mixture samples per document, with its source's target."""
    mixture = plan_mixture(_read_documents(spark, data_dir), MIXTURE_CONFIG)
    doc_sources = mixture.documents.withColumn("listed_under", F.explode("sources"))
    copies = _array_size(F.filter("uses", lambda use: use.eqNullSafe(F.col("source"))))
    return doc_sources.join(
        F.broadcast(mixture.sources), F.expr("listed_under <=> source")
    ).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _array_size(array: str | Column) -> Column:
    return F.size(array).cast("bigint")
