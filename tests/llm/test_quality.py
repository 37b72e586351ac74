"""Tests that quality signals match the brute-force reference and cutoffs meet their risk bound."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import values
from tests.llm.brute_force import compute_quality_signals
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_text
from tests.sample_data import make_df
from tillhouse.llm.quality.calibration import RiskBound, certify_cutoffs
from tillhouse.llm.quality.rules import evaluate_quality, measure

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_quality_signals_match_brute_force(spark):
    rng = random.Random(5)
    fragments = ["a", "A", "é😀", "#<b>", " ", " ", " ", "\n", "\t", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(300)),
    ]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 200_000),
        "x y",
        "z x y z",
        "x y z",
    ]
    rows = [*enumerate(texts), (None, "a a a a"), (3, "one"), (3, "one")]
    signals_df = measure(documents(spark, [(*row, None) for row in rows], "lang"))
    assert values(signals_df, "doc_id", *BASE_COLUMNS) == sort_rows(
        (i, *compute_quality_signals(t)) for i, t in rows
    )


@pytest.mark.parametrize(
    ("rejected", "good"), [(0, 1), (0, 59), (3, 200), (40, 40), (45, 1000)]
)
def test_p_value_matches_binomial_cdf(rejected, good):
    expected = sum(
        math.comb(good, k) * 0.05**k * 0.95 ** (good - k) for k in range(rejected + 1)
    )
    assert RiskBound().p_value(rejected, good) == pytest.approx(expected)


def test_certified_cutoffs_meet_risk_bound_in_every_stratum(spark):
    # An exponentially distributed score exceeds a cutoff with probability exp(-cutoff / scale).
    scales = {f"s{n}": 1 + n / 50 for n in range(100)}
    rng = np.random.default_rng(6)
    rows = [(s, x) for s, scale in scales.items() for x in rng.exponential(scale, 400)]
    holdout_df = make_df(
        spark, {"stratum": "string", "x": "double"}, [*rows, *[("scarce", 0.0)] * 100]
    )
    certified = values(
        certify_cutoffs(holdout_df, {"x": F.col("x")}, {"x": 3.0}, RiskBound()),
        "stratum",
        "slack",
    )
    risks = [math.exp(-3.0 * slack / scales[stratum]) for stratum, slack in certified]
    assert len(risks) == 100 and 0.01 < max(risks) <= 0.05


def test_rejects_low_quality_documents_in_strata_with_enough_labels(spark):
    corruptions = [str.upper, lambda text: text.replace(" ", "### ")]
    rows = [(n, generate_text(n, 60), ("xx", None)[n % 2]) for n in range(500)]
    rows += [
        (n, corruptions[n // 2 % 2](generate_text(n, 60)), ("xx", None)[n % 2])
        for n in range(500, 600)
    ]
    rows += [
        (600, rows[500][1], "rare"),
        (None, rows[500][1], "xx"),
        (601, None, "xx"),
        rows[0],
    ]
    labels = [(n, int(n < 500)) for n in range(580)] + [(None, 0), (1, None), (2, 1)]
    evaluated_df = evaluate_quality(
        documents(spark, rows, "lang"),
        make_df(spark, {"doc_id": "bigint", "quality": "int"}, labels),
    )
    kept_ids = values(evaluated_df.filter("kept"), "doc_id")
    assert (
        kept_ids[:2] == [0, 0]
        and len(kept_ids) > 490
        and [n for n in kept_ids if n >= 500] == [600]
    )
    assert (
        "capitals" in values(evaluated_df.filter("doc_id IS NULL"), "failed_rules")[0]
    )
