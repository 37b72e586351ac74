"""Initial load of the sales fact's source tables into an empty lake."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.entities import SALES, Entity
from tillhouse.lake import Lake
from tillhouse.plans.gold.dimensions import DIMENSIONS, Dimension
from tillhouse.plans.silver.load import SilverLoad


def load_star_sources(lake: Lake, get_bronze: Callable[[Entity], DataFrame]) -> None:
    """Run the initial loads of silver orders and the three dimensions concurrently."""

    def load_silver(entity: Entity) -> None:
        SilverLoad.into(lake, entity).run(get_bronze(entity))

    def load_dimension(dimension: Dimension) -> None:
        load_silver(dimension.entity)
        dimension.update(lake)

    dimension_tasks = [partial(load_dimension, dimension) for dimension in DIMENSIONS]
    run_concurrently(lake.spark, partial(load_silver, SALES), *dimension_tasks)
