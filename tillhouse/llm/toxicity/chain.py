"""Classifier chain: one linear model per category, with earlier probabilities as extra inputs.

Rows are scored independently, regardless of id. A null or empty text has no features, so it gets
the same baseline probabilities as any text with no vocabulary matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.expressions import null_to_empty
from tillhouse.llm.packed import matrix_to_list_array, iter_text_chunks
from tillhouse.llm.toxicity.features import features
from tillhouse.llm.toxicity.linear import LinearModel, SparseFeatureMatrix, Vocabulary
from tillhouse.sources.frames import from_records

THRESHOLD = 0.5

_LINK_SCHEMA = {
    "position": "int",
    "category": "string",
    "features": "array<bigint>",
    "weights": "array<double>",
    "chain_weights": "array<double>",
    "bias": "double",
}


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category ``models``, in chain order, that share one vocabulary of feature hashes."""

    hashes: np.ndarray
    models: dict[str, LinearModel]

    def probabilities(self, text_col: str = "text") -> Column:
        """Return an array column with the probability of each category, in chain order."""

        @F.arrow_udf("array<double>")
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(self.hashes)
            for chunk in iter_text_chunks(
                pa.record_batch({"text": texts}) for texts in batches
            ):
                yield matrix_to_list_array(
                    self.predict(vocabulary.find(*features(chunk["text"])))
                )

        # Prevent the optimizer from duplicating the UDF call in each filter that uses its result.
        return classify.asNondeterministic()(null_to_empty(text_col))

    def predict(self, feature_matrix: SparseFeatureMatrix) -> np.ndarray:
        probs = np.empty((feature_matrix.n_rows, 0))
        for model in self.models.values():
            probs = np.column_stack([probs, model.predict(feature_matrix, probs)])
        return probs


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``p_CATEGORY`` column per category, and ``kept`` for every row.

    A document is kept if its probability for the last category in the chain is below the
    threshold.
    """
    scored = docs.select("doc_id", chain.probabilities().alias("p"))
    prob_cols = [
        F.col("p")[i].alias(f"p_{category}") for i, category in enumerate(chain.models)
    ]
    return scored.select(
        "doc_id", *prob_cols, (F.element_at("p", -1) < threshold).alias("kept")
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows that ``score_toxicity`` keeps, in one pass without a shuffle."""
    return docs.filter(F.element_at(chain.probabilities(), -1) < threshold)


def save_chain(spark: SparkSession, chain: ClassifierChain, path: str) -> None:
    """Write the chain to a new Parquet directory, one row per category."""
    records = [
        {"position": position, "category": category, "features": chain.hashes}
        | vars(model)
        for position, (category, model) in enumerate(chain.models.items())
    ]
    from_records(spark, _LINK_SCHEMA, *records).write.parquet(path)


def load_chain(spark: SparkSession, path: str) -> ClassifierChain:
    rows = sorted(spark.read.parquet(path).collect(), key=lambda row: row.position)
    models = {
        row.category: LinearModel(
            np.array(row.weights), np.array(row.chain_weights), row.bias
        )
        for row in rows
    }
    return ClassifierChain(np.array(rows[0].features, np.int64), models)
