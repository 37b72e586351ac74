"""Calibrate cutoffs with a statistical bound on the false rejection rate in every stratum.

Labelled documents are split into a tuning set and a holdout set. The tuning set yields one cutoff
per score, and slack factors scale those cutoffs into increasingly lenient candidates. Each
candidate is evaluated per stratum on the independent holdout set with an exact binomial test, and
the strictest one that passes is selected. See Angelopoulos et al., "Learn then test" (2021).

A Bonferroni correction divides the significance level across strata. Within a stratum the
candidates are nested, so fixed-sequence testing from lenient to strict needs no further
correction. The guarantee assumes that the labelled documents are a random sample of their stratum.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLACK_FACTORS = (1.0, 1.1, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0)

# Candidate cutoffs form a geometric grid with this ratio, starting at about 0.001.
_GRID_RATIO = 1.05
_MIN_GRID_STEP = -141
# One in this many labelled documents is assigned to the tuning set.
_TUNING_SPLIT_MODULUS = 3
# Tuning cost of rejecting a good document, relative to accepting a bad one.
_FALSE_REJECTION_COST = 50


@dataclass(frozen=True)
class RiskBound:
    """An upper bound on every stratum's false rejection rate, at the given confidence level."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("the share and the confidence must lie between 0 and 1")

    def p_value(self, n_rejected: int, n_good: int) -> float:
        """Return the probability of at most ``n_rejected`` rejections if the rate is at the bound."""
        rate = self.false_rejection
        k = np.arange(n_rejected)
        log_ratios = np.log((n_good - k) / (k + 1) * rate / (1 - rate))
        log_pmf = n_good * np.log1p(-rate) + np.append(0, np.cumsum(log_ratios))
        return float(np.exp(np.logaddexp.reduce(log_pmf)))


def calibrate(
    labelled: DataFrame, scores: Mapping[str, Column], risk: RiskBound
) -> DataFrame:
    """Calibrate cutoffs on a materialized DataFrame with ``doc_id``, ``stratum`` and ``good``.

    Returns one row per ``stratum`` with sufficient evidence, containing its ``cutoffs`` by score,
    the ``slack`` factor applied, and the ``good`` and ``rejected`` counts from the holdout set.
    """
    is_tuning = F.pmod(F.xxhash64("doc_id"), F.lit(_TUNING_SPLIT_MODULUS)) == 0
    proposed_cutoffs = propose_cutoffs(labelled.where(is_tuning), scores)
    return certify_cutoffs(
        labelled.where(~is_tuning & F.col("good")), scores, proposed_cutoffs, risk
    )


def propose_cutoffs(
    tuning_df: DataFrame, scores: Mapping[str, Column]
) -> dict[str, float]:
    """Return the cutoff per score that best separates bad from good, or infinity if none helps."""

    def to_grid_step(score: Column) -> Column:
        return F.ceil(
            F.log(_GRID_RATIO, F.greatest(score, F.lit(_GRID_RATIO**_MIN_GRID_STEP)))
        )

    grid_steps = F.create_map(
        *[item for name in scores for item in (F.lit(name), to_grid_step(scores[name]))]
    )
    # Safe to collect: scores are ratios of 64-bit counts, so each has at most about 1,000 bins.
    histogram = (
        tuning_df.select("good", F.explode(grid_steps).alias("score", "step"))
        .groupBy("score", "step")
        .agg(
            F.sum(F.when(F.col("good"), -_FALSE_REJECTION_COST).otherwise(1)).alias(
                "gain"
            )
        )
        .collect()
    )
    return {
        name: _find_best_cutoff(
            {row.step: row.gain for row in histogram if row.score == name}
        )
        for name in scores
    }


def certify_cutoffs(
    good_docs: DataFrame,
    scores: Mapping[str, Column],
    proposed_cutoffs: Mapping[str, float],
    risk: RiskBound,
) -> DataFrame:
    """Select the strictest scaled cutoffs per stratum that pass on the good holdout documents."""

    def count_rejections(slack: float) -> Column:
        exceeds_cutoff = reduce(
            operator.or_,
            [scores[name] > slack * proposed_cutoffs[name] for name in scores],
        )
        return F.struct(
            F.lit(slack).alias("slack"), F.count_if(exceeds_cutoff).alias("rejected")
        )

    @F.pandas_udf("double")
    def p_value(n_rejected: pd.Series, n_good: pd.Series) -> pd.Series:
        return pd.Series(map(risk.p_value, n_rejected, n_good), dtype=float)

    stratum_counts = good_docs.groupBy("stratum").agg(
        F.count("*").alias("good"),
        F.array(*map(count_rejections, SLACK_FACTORS)).alias("versions"),
    )
    alpha = (1 - risk.confidence) / max(stratum_counts.count(), 1)
    cutoff_entries = [
        item
        for name in scores
        for item in (F.lit(name), F.col("slack") * proposed_cutoffs[name])
    ]
    return (
        stratum_counts.select("stratum", "good", F.inline("versions"))
        .where(p_value("rejected", "good") <= alpha)
        .groupBy("stratum", "good")
        .agg(F.min("slack").alias("slack"), F.max("rejected").alias("rejected"))
        .withColumn("cutoffs", F.create_map(*cutoff_entries))
    )


def _find_best_cutoff(gains: Mapping[int, int]) -> float:
    """Return the cutoff that maximizes the gain from rejecting higher scores (median on ties)."""
    steps = range(min(gains, default=0), max(gains, default=0) + 1)
    gain_above = sum(gains.values()) - np.cumsum([gains.get(step, 0) for step in steps])
    best_indices = np.flatnonzero(gain_above == gain_above.max())
    return (
        _GRID_RATIO ** steps[best_indices[len(best_indices) // 2]]
        if gain_above.max() > 0
        else float("inf")
    )
