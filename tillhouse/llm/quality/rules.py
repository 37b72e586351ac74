"""Evaluate document quality with fixed base rules, then rules with risk-controlled cutoffs.

Null and empty texts have no words and therefore fail the base rules. Null is treated as its own
stratum. Rows with a null ID or label are evaluated but excluded from calibration. An ID with
multiple labels is good only if all of them are positive, and duplicate rows are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.quality.calibration import RiskBound, calibrate
from tillhouse.llm.quality.signals import SIGNALS, with_signals
from tillhouse.llm.workspace import materialize_for_session
from tillhouse.operators.skew import lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule sets an upper bound on the ratio of two signals: (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capital_words", "n_words"),
    "letterless_words": ("n_letterless_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: RiskBound = RiskBound(),
) -> DataFrame:
    """Compute signals, calibrate cutoffs on ``quality`` labels, and apply them to all documents."""
    signals_df = materialize_for_session(measure(docs, stratum_col))
    return apply_cutoffs(signals_df, learn_cutoffs(signals_df, labels, risk))


def measure(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, the quality signals and ``base_failed`` for every row."""
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    texts = docs.select("doc_id", F.col(stratum_col).alias("stratum"), "text")
    return with_signals(texts).withColumn("base_failed", base_failed)


def learn_cutoffs(
    signals_df: DataFrame, labels: DataFrame, risk: RiskBound = RiskBound()
) -> DataFrame:
    """Learn cutoffs per stratum. The risk bound covers good documents that pass the base rules."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min(F.col("quality").cast("boolean")).alias("good")
    )
    labelled = (
        signals_df.filter("NOT base_failed")
        .join(doc_labels.dropna(), "doc_id")
        .distinct()
    )
    return materialize_for_session(
        calibrate(materialize_for_session(labelled), _build_score_columns(), risk)
    )


def apply_cutoffs(signals_df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the signals, ``base_failed``, ``kept`` and ``failed_rules`` for every row.

    Strata without cutoffs could not be certified, so only the base rules apply to them.
    """
    null_safe_key = {"stratum": F.to_json(F.array("stratum"))}
    stratum_cutoffs = cutoffs.select("stratum", "cutoffs").withColumns(null_safe_key)
    failed_rules = [
        F.when(score > F.col("cutoffs")[name], name)
        for name, score in _build_score_columns().items()
    ]
    return (
        lookup(signals_df.withColumns(null_safe_key), stratum_cutoffs, "stratum")
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select("doc_id", *SIGNALS, "base_failed", "kept", "failed_rules")
    )


def _build_score_columns() -> dict[str, Column]:
    return {name: F.try_divide(*ratio) for name, ratio in RULES.items()}
