"""Train a classifier chain on a bounded sample of labelled documents.

Each downstream model must learn how reliable the upstream models are on unseen text, so it is
trained on their out-of-fold probabilities: each fold is scored by a model that excluded that fold
from both feature selection and weight fitting.

Sampling, feature counting and feature selection run in Spark. Only the sampled rows, restricted
to the selected features, are collected for fitting. A null label excludes a document from that
category only, and a null id matches no label. An id with several labels takes the maximum, and
identical texts are deduplicated. If there are no labels, the chain flags nothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import first_row_per_key
from tillhouse.llm.expressions import null_to_empty
from tillhouse.llm.packed import to_list_array, distinct_within_groups, iter_text_chunks
from tillhouse.llm.toxicity.chain import ClassifierChain
from tillhouse.llm.toxicity.features import features
from tillhouse.llm.toxicity.linear import SparseFeatureMatrix, Vocabulary, fit_linear
from tillhouse.llm.workspace import workspace

# Critical value of the log-likelihood ratio at p = 0.01 (chi-squared, one degree of freedom).
_MIN_LOG_LIKELIHOOD_RATIO = 6.63

_LABELLED_SCHEMA = "text_hash bigint, fold bigint, labels array<double>"


@dataclass(frozen=True)
class TrainingConfig:
    """``sample_rows`` caps the labelled ids sampled; ``features`` caps the features per model."""

    sample_rows: int = 12_000
    features: int = 1000
    folds: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.folds < 2:
            raise ValueError("out-of-fold predictions need at least two folds")


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit one model per category (a 0/1 column of ``labels``); the last makes the final decision."""
    with workspace(docs.sparkSession) as ws:
        sampled_labels = ws.store(_sample_labels(docs, labels, categories, config))
        sample = ws.store(_join_labels_to_texts(docs, sampled_labels, config.folds))
        top_features = _select_top_features(sample, len(categories), config).toArrow()
        hashes = np.unique(top_features["feature"].to_numpy())
        vectors = _vectorize_sample(sample, hashes).toArrow().sort_by("text_hash")

    def get_feature_mask(category: int, held_out_fold: int) -> np.ndarray:
        model_filter = (pc.field("category") == category) & (
            pc.field("held_out") == held_out_fold
        )
        return np.isin(hashes, top_features.filter(model_filter)["feature"].to_numpy())

    entries = [
        pc.list_flatten(vectors[name]).to_numpy() for name in ("columns", "strengths")
    ]
    matrix = SparseFeatureMatrix(
        pc.list_parent_indices(vectors["columns"]).to_numpy(),
        *entries,
        vectors.num_rows,
    )
    targets = (
        pc.list_flatten(vectors["labels"]).to_numpy().reshape(-1, len(categories)).T
    )
    fold_ids = vectors["fold"].to_numpy()
    upstream_probs = np.empty((vectors.num_rows, 0))
    models = {}
    for index, (category, target) in enumerate(zip(categories, targets)):
        models[category] = fit_linear(
            matrix, upstream_probs, target, get_feature_mask(index, config.folds)
        )
        if category != categories[-1]:
            feature_masks = [
                get_feature_mask(index, fold) for fold in range(config.folds)
            ]
            oof_probs = out_of_fold(
                matrix, upstream_probs, target, fold_ids, feature_masks
            )
            upstream_probs = np.column_stack([upstream_probs, oof_probs])
    return ClassifierChain(hashes, models)


def out_of_fold(
    matrix: SparseFeatureMatrix,
    upstream_probs: np.ndarray,
    target: np.ndarray,
    fold_ids: np.ndarray,
    feature_masks: Sequence[np.ndarray],
) -> np.ndarray:
    """Predict each row's probability with a model trained without the labels of that row's fold."""
    probabilities = np.empty(matrix.n_rows)
    for fold, feature_mask in enumerate(feature_masks):
        held_out = fold_ids == fold
        model = fit_linear(
            matrix, upstream_probs, np.where(held_out, np.nan, target), feature_mask
        )
        probabilities[held_out] = model.predict(matrix, upstream_probs)[held_out]
    return probabilities


def _sample_labels(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    max_labels = [
        F.max(F.col(name).cast("boolean").cast("double")) for name in categories
    ]
    return (
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.array(*max_labels).alias("labels"))
        .filter(F.exists("labels", F.isnotnull))
        .orderBy(F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id")
        .limit(config.sample_rows)
    )


def _join_labels_to_texts(
    docs: DataFrame, sampled_labels: DataFrame, n_folds: int
) -> DataFrame:
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "text_hash", F.xxhash64("text")
    )
    return first_row_per_key(labelled, "text_hash", F.desc("labels")).select(
        "text_hash", F.pmod("text_hash", F.lit(n_folds)).alias("fold"), "labels", "text"
    )


def _extract_distinct_features(sample: DataFrame) -> DataFrame:
    def featurize(batches):
        for batch in iter_text_chunks(batches):
            distinct_features = to_list_array(
                *distinct_within_groups(*features(batch["text"]))
            )
            yield batch.drop_columns("text").append_column(
                "features", distinct_features
            )

    return sample.mapInArrow(featurize, f"{_LABELLED_SCHEMA}, features array<bigint>")


def _select_top_features(
    sample: DataFrame, n_categories: int, config: TrainingConfig
) -> DataFrame:
    """Select the top features per ``category`` and ``held_out`` fold.

    The extra fold index ``config.folds`` means that no fold is held out.
    """
    model_keys = [
        (c, fold) for c in range(n_categories) for fold in range(config.folds + 1)
    ]
    count_exprs = [
        F.count_if((F.col("labels")[c] == label) & (F.col("fold") != fold)).alias(
            f"{class_name}_{c}_{fold}"
        )
        for c, fold in model_keys
        for label, class_name in enumerate(("negatives", "positives"))
    ]
    class_totals = sample.agg(*count_exprs).first()

    def score_feature(category: int, fold: int) -> Column:
        count_cols = [
            f"{class_name}_{category}_{fold}"
            for class_name in ("positives", "negatives")
        ]
        llr = _log_likelihood_ratio(
            *map(F.col, count_cols), *[class_totals[name] for name in count_cols]
        )
        key_cols = F.lit(category).alias("category"), F.lit(fold).alias("held_out")
        return F.struct(*key_cols, llr.alias("evidence"))

    rank_window = Window.partitionBy("category", "held_out").orderBy(
        F.desc("evidence"), "feature"
    )
    return (
        _extract_distinct_features(sample)
        .select("fold", "labels", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(*count_exprs)
        .select(
            "feature", F.inline(F.array(*[score_feature(*key) for key in model_keys]))
        )
        .filter(F.col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= config.features)
    )


def _log_likelihood_ratio(
    positives: Column, negatives: Column, total_positives: int, total_negatives: int
) -> Column:
    """Return Dunning's log-likelihood ratio, or null unless the feature's rate is higher in positives."""

    def entropy(a: Column, b: Column) -> Column:
        total_term, a_term, b_term = (
            n * F.log(F.greatest(n, F.lit(1))) for n in (a + b, a, b)
        )
        return total_term - a_term - b_term

    total_entropy = entropy(F.lit(total_positives), F.lit(total_negatives))
    absent_entropy = entropy(total_positives - positives, total_negatives - negatives)
    has_positive_association = positives * total_negatives > negatives * total_positives
    return F.when(
        has_positive_association,
        2 * (total_entropy - entropy(positives, negatives) - absent_entropy),
    )


def _vectorize_sample(sample: DataFrame, hashes: np.ndarray) -> DataFrame:
    """Replace each text with a sparse vector: ``columns`` (indices into ``hashes``) and ``strengths``."""

    def vectorize(batches):
        vocabulary = Vocabulary(hashes)
        for batch in iter_text_chunks(batches):
            matrix = vocabulary.find(*features(batch["text"]))
            offsets = np.searchsorted(matrix.rows, np.arange(batch.num_rows + 1))
            yield (
                batch.drop_columns("text")
                .append_column("columns", to_list_array(matrix.columns, offsets))
                .append_column("strengths", to_list_array(matrix.strengths, offsets))
            )

    return sample.mapInArrow(
        vectorize, f"{_LABELLED_SCHEMA}, columns array<bigint>, strengths array<double>"
    )
