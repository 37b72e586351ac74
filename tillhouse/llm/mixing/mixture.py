"""Sample documents so that each source contributes its target share of the total word count.

A document listed under several sources (rows with the same ID and text) belongs to all of them,
and each sampled copy is attributed to one. Spark aggregates word counts by membership pattern, and
a min-cost flow over those totals determines how much each pattern contributes to each source. Each
pattern's documents are then repeated for whole epochs, followed by a partial epoch that samples
them in a seeded order.

Null is treated as a regular source, and duplicate rows count as one document. Documents with no
words, including null and empty texts, are never sampled. The result is deterministic for a given
seed, regardless of row order or partitioning.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import settings
from tillhouse.llm.documents import (
    document_key,
    first_row_per_key,
    to_keyed_rows,
    row_tiebreaker,
)
from tillhouse.llm.expressions import WORD_PATTERN, indices, null_to_empty
from tillhouse.llm.mixing.flow import compute_capped_targets, solve_min_cost_flow
from tillhouse.llm.workspace import Workspace, materialize_for_session, workspace
from tillhouse.sources.frames import from_records

Weights = Mapping[str | None, float]

# Planning collects one row per membership pattern to the driver. Exceeding this limit is an error.
MAX_PATTERNS = 200_000

_SOURCE_SCHEMA = {
    "source": "string",
    "source_size": "bigint",
    "target": "double",
    "routed": "bigint",
}
_POOL_SCHEMA = {
    "sources": "array<string>",
    "pool": "int",
    "pool_size": "bigint",
    "passes": "int",
    "remainder": "bigint",
    "routes": "array<struct<source: string, end: bigint>>",
}


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling limits for a mixture.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources
    in the data (sorted, null last). Sources without a weight get no allocation. The target size is
    ``share`` times the corpus word count, and no document is used more than ``max_epochs`` times.
    """

    weights: Weights | Callable[[Sequence[str | None]], Weights]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "the share cannot be negative, and one epoch must be allowed"
            )


@dataclass(frozen=True)
class Mixture:
    """The per-source allocation and per-document sampling result of a mixture.

    ``sources`` has one row per ``source`` with its ``source_size``, ``target`` and allocated word
    count (``routed``). ``documents`` has one row per ``document`` with its ``size``, ``sources``
    and ``uses``, which lists the source that each sampled copy is attributed to.
    """

    sources: DataFrame
    documents: DataFrame


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> Mixture:
    """Plan a mixture of documents with a ``source`` column. Shuffles word counts, never text."""
    with workspace(docs.sparkSession) as work:
        doc_sources = work.store(_collect_document_sources(docs))
        sources, pools = _plan_allocation(doc_sources, config)
        return Mixture(
            sources,
            materialize_for_session(
                _sample_documents(doc_sources, pools, config.seed, work)
            ),
        )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per sampled copy, using the document's row for the attributed source."""
    documents = plan_mixture(docs, config).documents
    sampled_docs = documents.filter("size(uses) > 0").select("document", "uses")
    keyed_rows = to_keyed_rows(docs).withColumn(
        "listing", F.struct("document", _as_source_column("row.source"))
    )
    copies = sampled_docs.select("document", F.explode("uses").alias("source"))
    sampled_keys = copies.select(F.struct("document", "source").alias("listing"))
    return (
        first_row_per_key(keyed_rows, "listing", row_tiebreaker())
        .join(sampled_keys, "listing")
        .select("row.*")
    )


def _as_source_column(column: str) -> Column:
    return F.col(column).cast("string").alias("source")


def _collect_document_sources(docs: DataFrame) -> DataFrame:
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )
    sources = F.sort_array(F.collect_set(F.struct("source")))["source"]
    return (
        docs.select(
            document_key(), word_count.alias("size"), _as_source_column("source")
        )
        .groupBy("document", "size")
        .agg(sources.alias("sources"))
    )


def _plan_allocation(
    doc_sources: DataFrame, config: MixtureConfig
) -> tuple[DataFrame, DataFrame]:
    pattern_rows = (
        doc_sources.groupBy("sources")
        .sum("size")
        .orderBy("sources")
        .take(MAX_PATTERNS + 1)
    )
    if len(pattern_rows) > MAX_PATTERNS:
        raise ValueError(
            f"over {MAX_PATTERNS} membership patterns; mix coarser sources"
        )
    pool_sizes = {tuple(pattern): size for pattern, size in pattern_rows}
    source_sizes = Counter()
    for pattern, size in pool_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))

    source_names = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = (
        config.weights(source_names) if callable(config.weights) else config.weights
    )
    targets = compute_capped_targets(
        source_sizes,
        weights,
        config.share * sum(pool_sizes.values()),
        config.max_epochs,
    )
    flows = solve_min_cost_flow(
        pool_sizes,
        {name: round(targets[name]) for name in source_names},
        config.max_epochs,
    )
    allocated = Counter()
    for flow in flows.values():
        allocated.update(flow)

    source_records = [
        {
            "source": s,
            "source_size": source_sizes[s],
            "target": float(targets[s]),
            "routed": allocated[s],
        }
        for s in source_names
    ]
    pool_records = [
        {"sources": list(pattern), "pool": pool_id} | _plan_pool(size, flows[pattern])
        for pool_id, (pattern, size) in enumerate(pool_sizes.items())
    ]
    spark = doc_sources.sparkSession
    return from_records(spark, _SOURCE_SCHEMA, *source_records), from_records(
        spark, _POOL_SCHEMA, *pool_records
    )


def _plan_pool(size: int, flow: Mapping[str | None, int]) -> dict[str, object]:
    """Split a pool's concatenated epochs into one word range per source, ending at ``end``."""
    allocations = {source: amount for source, amount in flow.items() if amount}
    full_epochs, remainder = divmod(sum(allocations.values()), max(size, 1))
    routes = [
        {"source": s, "end": end}
        for s, end in zip(allocations, accumulate(allocations.values()))
    ]
    return {
        "pool_size": size,
        "passes": full_epochs,
        "remainder": remainder,
        "routes": routes,
    }


def _sample_documents(
    doc_sources: DataFrame, pools: DataFrame, seed: int, work: Workspace
) -> DataFrame:
    """Compute the ``uses`` column for each document.

    The partial epoch takes documents in order while they fit. Any shortfall is filled with the
    remaining document closest to it in size, so one very large document cannot push a source far
    from its target.
    """
    pooled_docs = doc_sources.join(
        F.broadcast(pools.select("sources", "pool")), "sources"
    )
    doc_offsets = work.store(_with_offsets(pooled_docs.drop("sources"), seed))
    planned_docs = doc_offsets.join(F.broadcast(pools), "pool").withColumn(
        "fits", F.col("offset") + F.col("size") <= F.col("remainder")
    )
    overflow_docs = planned_docs.filter("NOT fits AND size > 0")
    gaps = overflow_docs.groupBy("pool").agg(
        F.max(F.col("remainder") - F.col("offset")).alias("gap")
    )
    gap_distance = F.struct(F.abs(F.col("size") - F.col("gap")), "offset")
    fillers = (
        overflow_docs.join(F.broadcast(gaps), "pool")
        .filter("size < 2 * gap")
        .groupBy("pool")
        .agg(F.min_by("offset", gap_distance).alias("filler"))
    )

    def assign_source(epoch: Column) -> Column:
        midpoint = epoch * F.col("pool_size") + F.col("offset") + F.col("size") / 2
        route_index = F.size(F.filter("routes", lambda route: route["end"] <= midpoint))
        return F.col("routes")[F.least(route_index, F.size("routes") - 1)]["source"]

    in_partial_epoch = F.col("fits") | F.col("offset").eqNullSafe(F.col("filler"))
    n_copies = F.when(
        F.col("size") > 0, F.col("passes") + in_partial_epoch.cast("int")
    ).otherwise(0)
    uses = F.transform(indices(n_copies), assign_source)
    with_fillers = planned_docs.join(F.broadcast(fillers), "pool", "left")
    return with_fillers.select("document", "size", "sources", uses.alias("uses"))


def _with_offsets(pooled_docs: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, the number of words preceding each document in its pool's seeded order.

    Documents are sorted by a seeded hash whose leading bits split even the largest pool into
    evenly sized slices. Cumulative sums are computed within each slice and over the slice totals.
    """
    slice_bits = (
        settings.get_shuffle_partitions(pooled_docs.sparkSession).bit_length() + 2
    )
    hashed_docs = pooled_docs.withColumn(
        "lot", F.xxhash64(F.lit(seed), "document")
    ).withColumn("slice", F.shiftright("lot", 64 - slice_bits))

    def sum_preceding(*partition_cols: str, order: Sequence[str]) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        ) - F.col("size")

    slice_sizes = hashed_docs.groupBy("pool", "slice").agg(F.sum("size").alias("size"))
    slice_starts = slice_sizes.select(
        "pool", "slice", sum_preceding("pool", order=["slice"]).alias("start")
    )
    offset = F.col("start") + sum_preceding("pool", "slice", order=["lot", "document"])
    with_starts = hashed_docs.join(slice_starts, ["pool", "slice"])
    return with_starts.select("document", "size", "pool", offset.alias("offset"))
