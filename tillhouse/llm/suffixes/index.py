"""Incremental suffix array index using the logarithmic method (Bentley and Saxe, 1980).

Each new batch gets its own sparse suffix array, which is merge-scanned against the existing
levels. Levels with the same number of batches are then merged, like carries in a binary counter.
After n batches, both the number of levels and the rewrites per suffix are at most log2(n) + 1.

A level is a bucketed Parquet table with each bucket sorted by suffix. Scans are therefore
sort-merge joins with no shuffle or sort, and merging levels takes one shuffle. Spark reads
bucketing metadata only from its catalog, so levels are registered as external tables while a batch
is being added.
"""

import uuid
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import settings
from tillhouse.llm.suffixes.sampling import CONTEXT_SCHEMA, sample_suffixes
from tillhouse.llm.workspace import Workspace, eager_shuffle_cleanup, workspace
from tillhouse.operators.skew import lookup
from tillhouse.sources.folders import Folder

MIN_BYTES = 200

# Suffixes in a batch with the same head share one entry, so frequent passages do not skew a
# bucket. They are already recorded as matches, so the shared entry has a null context.
_ENTRY_SCHEMA = f"head binary, context struct<{CONTEXT_SCHEMA}>"

_SORTED_BUCKET_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class SuffixIndex:
    """A suffix index persisted in a folder. Reopen it with the same settings to resume indexing.

    ``shards`` is the number of buckets, and so of tasks, per level. Size it for the whole corpus.
    """

    def __init__(
        self, spark: SparkSession, path: str, shards: int, min_bytes: int = MIN_BYTES
    ):
        if min_bytes < 1:
            raise ValueError("a repeat needs at least one byte")
        root = Folder(spark, path)
        layout = f"repeats-of-{min_bytes}-in-{shards}-shards"
        if other_layouts := set(root.names("repeats-of-")) - {layout}:
            raise ValueError(
                f"{path} holds an index with other settings: {other_layouts.pop()}"
            )
        self.spark = spark
        self.folder = root / layout
        self.shards = shards
        self.min_bytes = min_bytes

    def batches(self) -> int:
        return len(self.folder.names("batch-"))

    def levels(self) -> dict[int, int]:
        """Return each level's size in batches, keyed by the batch that wrote it, smallest first."""
        levels, batch = {}, self.batches()
        while batch:
            levels[batch] = batch & -batch
            batch -= levels[batch]
        return levels

    def merged_away(self) -> list[str]:
        """Return the paths of levels superseded by merges, which a retention policy may delete."""
        superseded = set(range(1, self.batches() + 1)) - set(self.levels())
        return [(self._batch(batch) / "level").path for batch in sorted(superseded)]

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record its matches. On failure, the index is left unchanged."""
        batch = self.batches() + 1
        with (
            workspace(self.spark) as work,
            self.folder.workspace() as staging,
            eager_shuffle_cleanup(self.spark),
            settings.overridden(self.spark, _SORTED_BUCKET_SCAN_CONF),
            ExitStack() as exit_stack,
        ):
            levels = {
                size: self._read_level(self._batch(level_batch) / "level", exit_stack)
                for level_batch, size in self.levels().items()
            }
            levels_to_merge = [
                level for size, level in levels.items() if size < batch & -batch
            ]
            suffixes = work.store(sample_suffixes(docs, self.min_bytes))
            array_folder = work.new_folder() if levels_to_merge else staging / "level"
            suffix_array = self._write_level(
                _entries(suffixes), array_folder, exit_stack
            )

            matches = _find_matches(suffixes, suffix_array, list(levels.values()), work)
            matches.write.parquet((staging / "matches").path, compression="zstd")
            if levels_to_merge:
                self._write_level(
                    _union_levels(suffix_array, *levels_to_merge),
                    staging / "level",
                    exit_stack,
                )
            staging.rename_to(self._batch(batch))

    def matches(self) -> DataFrame:
        """Return the context and hashed ``head`` of each suffix sharing its head with another."""
        paths = [
            (self._batch(batch + 1) / "matches").path for batch in range(self.batches())
        ]
        return (
            self.spark.read.schema(f"head bigint, {CONTEXT_SCHEMA}")
            .parquet(*paths)
            .distinct()
        )

    def _batch(self, batch: int) -> Folder:
        return self.folder / f"batch-{batch}"

    def _write_level(
        self, entries: DataFrame, folder: Folder, exit_stack: ExitStack
    ) -> DataFrame:
        table = self._new_table(exit_stack)
        writer = entries.repartition(self.shards, "head").write.bucketBy(
            self.shards, "head"
        )
        writer.sortBy("head").saveAsTable(
            table, "parquet", path=folder.path, compression="zstd"
        )
        return self.spark.table(table)

    def _read_level(self, folder: Folder, exit_stack: ExitStack) -> DataFrame:
        table = self._new_table(exit_stack)
        self.spark.sql(
            f"""CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet
            CLUSTERED BY (head) SORTED BY (head) INTO {self.shards} BUCKETS LOCATION :folder""",
            args={"folder": folder.path},
        )
        return self.spark.table(table)

    def _new_table(self, exit_stack: ExitStack) -> str:
        table = f"suffix_level_{uuid.uuid4().hex}"
        exit_stack.callback(self.spark.sql, f"DROP TABLE IF EXISTS {table}")
        return table


def merge_scan(level: DataFrame, suffix_array: DataFrame) -> DataFrame:
    """Return the level's entries whose head also appears in the new suffix array."""
    return level.join(suffix_array.hint("merge"), "head", "left_semi")


def _union_levels(*levels: DataFrame) -> DataFrame:
    # Without the filter, Spark would skip the shuffle and write a file per bucket and input level.
    return reduce(
        DataFrame.union, [level.filter("head IS NOT NULL") for level in levels]
    )


def _entries(suffixes: DataFrame) -> DataFrame:
    def min_of_each(*columns: str) -> list:
        return [F.min(name).alias(name.rpartition(".")[2]) for name in columns]

    document = F.struct(*min_of_each("document.doc_id", "document.text_hash")).alias(
        "document"
    )
    context = F.struct(document, *min_of_each("start", "end", "context_hash"))
    return suffixes.groupBy("head").agg(
        F.when(F.count("*") == 1, context).alias("context")
    )


def _find_matches(
    suffixes: DataFrame,
    suffix_array: DataFrame,
    levels: list[DataFrame],
    work: Workspace,
) -> DataFrame:
    """Return new suffixes that share a head with any other, plus the older suffixes they match."""
    hashed_head = {"head": F.xxhash64("head")}
    within_batch = suffix_array.filter("context IS NULL")
    scans = [merge_scan(level, suffix_array) for level in levels]
    matched_entries = work.store(
        reduce(DataFrame.union, scans, within_batch).withColumns(hashed_head)
    )
    batch_matches = lookup(
        suffixes.withColumns(hashed_head), matched_entries, "head", how="left_semi"
    )
    return batch_matches.unionByName(
        matched_entries.filter("context IS NOT NULL").select("head", "context.*")
    )
