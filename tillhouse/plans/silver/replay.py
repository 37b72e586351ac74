"""Replay a dataset's history as an initial load followed by an incremental load."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.datasets import Dataset
from tillhouse.entities import Entity
from tillhouse.lake import Lake
from tillhouse.operators.watermarks import filter_by_watermark
from tillhouse.plans.silver.load import LoadResult, SilverLoad
from tillhouse.sources.bronze import read_bronze
from tillhouse.sources.inputs import Location


class LoadReplay:
    """Replays a source's history as two loads, split at the watermark in the control table.

    ``options`` are passed through to ``SilverLoad``.
    """

    def __init__(self, dataset: Dataset, lake: Lake, entity: Entity, **options):
        self.load = SilverLoad.into(lake, entity, **options)
        self.bronze = dataset.bronze(entity)
        self.watermark = dataset.watermark(entity)
        self._location = dataset.bronze_location(entity)

    def up_to_watermark(self) -> LoadResult:
        """Run the initial load, up to and including the control table's watermark."""
        return self.load.run(self.bronze, datetime.min, until=self.watermark)

    def waiting(self) -> DataFrame:
        """Return the bronze rows ingested after the watermark."""
        spark = self.bronze.sparkSession
        entity = self.load.entity
        return filter_by_watermark(
            read_bronze(spark, self._location, entity, self.watermark), self.watermark
        )

    def past_watermark(self) -> LoadResult:
        return self.load.run(self.waiting(), self.watermark)


def catch_up(
    dataset: Dataset, lake: Lake, entities: Iterable[Entity]
) -> dict[Entity, Location]:
    """Load the entities up to their watermarks concurrently and return their bronze locations."""

    def run_initial_load(entity: Entity) -> None:
        LoadReplay(dataset, lake, entity).up_to_watermark()

    bronze_locations = {entity: dataset.bronze_location(entity) for entity in entities}
    run_concurrently(
        dataset.spark,
        *[partial(run_initial_load, entity) for entity in bronze_locations]
    )
    return bronze_locations
