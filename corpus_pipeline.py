"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import stages

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("exact_dedup", stages.remove_exact_duplicates),
    ("near_dedup", stages.remove_near_duplicates),
    ("mixing", stages.mix_to_weights),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return the training mixture's token IDs."""
    return stages.run_stages(spark, sf_dir, [stage for _, stage in STAGES])
