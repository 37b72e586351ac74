"""Pipeline stages from raw documents to token ids, using the operators' production settings.

Each stage takes a session, documents and a data directory. All but the last preserve the input
columns. Edge cases are handled as documented by each operator.
"""

import os
from collections.abc import Callable, Sequence
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe.codec import encode
from tillhouse.llm.bpe.ranks import Ranks
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.minhash.dedup import drop_near_duplicates
from tillhouse.llm.mixing.mixture import MixtureConfig, Weights, mix_sources
from tillhouse.llm.toxicity.chain import ClassifierChain, drop_toxic
from tillhouse.llm.toxicity.training import train_chain
from tillhouse.llm.workspace import materialize_for_session, workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

RANK_FILE = "byte_bpe_50k.tiktoken"
# Executors that have run the earlier stages have less free memory than fresh ones.
ENCODING_BLOCK_BYTES = 8 << 20


def cycling_weights(sources: Sequence[str | None]) -> Weights:
    return dict(zip(sources, cycle((1, 2, 3))))


MIXTURE_CONFIG = MixtureConfig(cycling_weights, share=1.0, max_epochs=3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_ranks(tokenizer_dir: str | None = None) -> Ranks:
    return Ranks.load(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def train_spam_toxicity_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Train a chain on the ``quality`` and ``toxic`` labels, with low quality as a spam proxy."""
    category_labels = labels.select(
        "doc_id", (F.col("quality") == 0).alias("spam"), "toxic"
    )
    return train_chain(docs, category_labels, ["spam", "toxic"])


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic rows using a chain trained on the ``labels`` table. Empty texts are kept."""
    return drop_toxic(
        docs, train_spam_toxicity_chain(docs, read_table(spark, data_dir, "labels"))
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Empty texts are kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Emit one row per sampled copy, so ids may repeat. Documents without words are dropped."""
    return mix_sources(docs, MIXTURE_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` for every row, including duplicates."""
    encoded = encode(docs, load_ranks(), ENCODING_BLOCK_BYTES)
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing to Parquet between stages."""
    docs = read_table(spark, data_dir, "documents")
    with workspace(spark) as work:
        for stage in stages[:-1]:
            docs = work.store(stage(spark, docs, data_dir))
        return materialize_for_session(stages[-1](spark, docs, data_dir))
