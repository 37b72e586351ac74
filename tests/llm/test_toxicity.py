"""Tests for the toxicity classifier chain on held-out rows. All insults and threats are made up."""

import numpy as np
import pytest

from tests.comparing import explain_plan, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.sample_data import make_df
from tillhouse.llm.toxicity.chain import (
    drop_toxic,
    load_chain,
    save_chain,
    score_toxicity,
)
from tillhouse.llm.toxicity.linear import SparseFeatureMatrix
from tillhouse.llm.toxicity.training import TrainingConfig, out_of_fold, train_chain

LABEL_SCHEMA = {"doc_id": "bigint", "insult": "int", "threat": "int", "toxic": "int"}


def make_text(doc_id: int) -> str:
    toxic_word = {0: f"Gronk{generate_text(doc_id, 1)}!", 1: "zzyxx"}.get(
        doc_id % 8, ""
    )
    return f"{generate_text(doc_id, 30)} {toxic_word} {generate_text(-doc_id, 10)}"


@pytest.fixture(scope="module")
def chain(spark):
    labels = [(n, int(n % 8 == 0), int(n % 8 == 1), int(n % 8 < 2)) for n in range(500)]
    labels += [(None, 1, 1, 1), (2, None, None, None), labels[0]]
    labels += [(500, None, 0, None), (9999, 1, 1, 1)]
    docs = documents(
        spark, [*((n, make_text(n)) for n in range(500)), (500, None), (None, "x")]
    )
    return train_chain(
        docs,
        make_df(spark, LABEL_SCHEMA, labels),
        list(LABEL_SCHEMA)[1:],
        TrainingConfig(400),
    )


def test_classifies_unseen_documents(spark, chain):
    scored_df = score_toxicity(
        documents(spark, [(n, make_text(n)) for n in range(1000, 1200)]), chain
    )
    for doc_id, insult, threat, _, kept in values(scored_df):
        category = doc_id % 8
        assert (insult > 0.5, threat > 0.5, kept) == (
            category == 0,
            category == 1,
            category > 1,
        )


def test_final_model_uses_earlier_predictions(chain):
    assert [len(model.chain_weights) for model in chain.models.values()] == [0, 1, 2]
    assert chain.models["toxic"].chain_weights.min() > 1


def test_out_of_fold_probabilities_do_not_leak_labels():
    # Every row has unique features, so a model can memorise its labels but cannot generalise.
    features = SparseFeatureMatrix(
        np.arange(600) // 10, np.arange(600), np.ones(600), 60
    )
    labels = (np.arange(60) % 4 == 0) * 1.0
    folds = np.arange(60) % 3
    probabilities = out_of_fold(
        features, np.empty((60, 0)), labels, folds, [np.ones(600, bool)] * 3
    )
    assert probabilities[labels == 1].mean() == pytest.approx(
        probabilities[labels == 0].mean()
    )


def test_reloaded_chain_filters_edge_case_rows_in_one_pass(spark, chain, tmp_path):
    save_chain(spark, chain, str(tmp_path / "chain"))
    filler = "plain words " * 200_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (7, "zzyxx"),
        (7, "fine"),
        (7, "fine"),
    ]
    docs = documents(spark, [*rows, (8, filler), (9, f"{filler} ZZYXX")])
    filtered_df = drop_toxic(docs, load_chain(spark, str(tmp_path / "chain")))
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == [
        *range(len(EDGE_CASE_TEXTS)),
        7,
        7,
        8,
        None,
    ]
    assert explain_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in explain_plan(filtered_df)
