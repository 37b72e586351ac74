"""Repeat purchase prediction using logistic regression on each customer's visit history."""

import sys
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.lake import Lake
from tillhouse.models.storage import ModelArtifact
from tillhouse.reports.measures import totals_by
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class RepeatModel(ModelArtifact):
    """Intercept and per-feature weights for the log-odds of a repeat purchase."""

    intercept: float
    features: list[str]
    weights: list[float]

    table = "repeat_purchase"
    schema = {
        "intercept": "double",
        "features": "array<string>",
        "weights": "array<double>",
    }

    @classmethod
    def fit(cls, histories: DataFrame) -> "RepeatModel":
        """Fit on ``build_customer_histories`` output; use only an intercept if a class is missing."""
        label = F.col("bought_again")
        odds = (F.count_if(label) + 1) / (F.count_if(~label) + 1)
        prior_log_odds, has_both_classes = histories.agg(
            F.log(odds), F.min(label) < F.max(label)
        ).first()
        if not has_both_classes:
            return cls(prior_log_odds, [], [])
        features = _build_features()
        training_df = histories.select(
            array_to_vector(F.array(*features.values())).alias("features"),
            label.cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(training_df)
        return cls(
            model.intercept, list(features), model.coefficients.toArray().tolist()
        )

    def probability(self) -> Column:
        features = _build_features()
        terms = (
            features[name] * weight for name, weight in zip(self.features, self.weights)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


@dataclass(frozen=True)
class RepeatQuality(ModelArtifact):
    """Holdout metrics for the model and two baselines: recency ranking and the best constant."""

    customers: int
    area_under_roc: float | None
    recency_area_under_roc: float | None
    squared_error: float | None
    constant_squared_error: float | None

    table = "repeat_purchase_quality"
    schema = {
        "customers": "bigint",
        "area_under_roc": "double",
        "recency_area_under_roc": "double",
        "squared_error": "double",
        "constant_squared_error": "double",
    }

    @classmethod
    def of(cls, predictions: DataFrame) -> "RepeatQuality":
        label = F.col("bought_again").cast("double")
        mse = F.avg((F.col("probability") - label) ** 2)
        n_customers, mse, label_variance = predictions.agg(
            F.count("*"), mse, F.var_pop(label)
        ).first()

        def compute_auc(score: Column) -> float | None:
            eval_df = predictions.select(score.cast("double"), label).toDF(
                "rawPrediction", "label"
            )
            return (
                BinaryClassificationEvaluator().evaluate(eval_df)
                if label_variance
                else None
            )

        scores = (F.col("probability"), -F.col("idle_days"))
        aucs = run_concurrently(
            predictions.sparkSession, *[partial(compute_auc, s) for s in scores]
        )
        return cls(n_customers, *aucs, mse, label_variance)


def build_customer_histories(
    sales: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features for each cutoff and each customer who ordered before it.

    The ``bought_again`` label is true if the customer ordered within the horizon from the cutoff.
    """
    age_days = F.datediff("cutoff", "day")
    before_cutoff = age_days > 0
    return (
        totals_by(sales, "customer_id", F.to_date("order_timestamp").alias("day"))
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("cutoff", "customer_id")
        .agg(
            F.sum(F.when(before_cutoff, F.col("order_count"))).alias("earlier_orders"),
            F.sum(F.when(before_cutoff, F.col("revenue"))).alias("spent"),
            F.count_if(before_cutoff).alias("visits"),
            F.count_if(age_days.between(1, 90)).alias("visits_last_quarter"),
            F.count_if(age_days.between(1, 365)).alias("visits_last_year"),
            F.min(F.when(before_cutoff, age_days)).alias("idle_days"),
            F.max(F.when(before_cutoff, age_days)).alias("tenure_days"),
            F.bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter("visits > 0")
    )


def predict_repeat_purchases(
    lake: Lake, sales: DataFrame, cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Return each prior buyer's purchase probability and actual outcome for the horizon from the cutoff.

    The model is trained on the horizon ending at the cutoff, so later orders cannot leak into it.
    It is saved to the lake along with its metrics on the holdout horizon.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    histories = materialize(
        build_customer_histories(sales, [training_cutoff, cutoff], horizon_days)
    )
    model = RepeatModel.fit(histories.filter(F.col("cutoff") == training_cutoff))
    holdout_df = histories.filter(F.col("cutoff") == cutoff)
    predictions = holdout_df.withColumn("probability", model.probability())
    run_concurrently(
        lake.spark,
        lambda: model.save(lake),
        lambda: RepeatQuality.of(predictions).save(lake),
    )
    return predictions.select(
        "customer_id", "earlier_orders", "bought_again", "probability"
    )


def _build_features() -> dict[str, Column]:
    # Visits per day while active; adding 30 days keeps a single visit from inflating the rate.
    visit_rate = F.col("visits") / (F.col("tenure_days") - F.col("idle_days") + 30)
    count_cols = (
        "idle_days",
        "tenure_days",
        "visits",
        "visits_last_quarter",
        "visits_last_year",
    )
    raw_features = {name: F.col(name) for name in count_cols} | {
        "spent_per_visit": F.least("spent", F.lit(sys.float_info.max))
        / F.col("visits"),
        "visits_missed": visit_rate * F.col("idle_days"),
    }
    return {f"log_{name}": F.log1p(feature) for name, feature in raw_features.items()}
