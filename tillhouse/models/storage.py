"""Persist small fitted models and their evaluation metrics as single-row Parquet tables."""

import logging
from dataclasses import asdict
from typing import ClassVar, Self

from tillhouse.entities import Schema
from tillhouse.lake import Lake
from tillhouse.sources.frames import from_records

log = logging.getLogger(__name__)


class ModelArtifact:
    """Base class for dataclasses persisted as a named table in the lake's ``models`` layer."""

    table: ClassVar[str]
    schema: ClassVar[Schema]

    def save(self, lake: Lake) -> None:
        df = from_records(lake.spark, self.schema, asdict(self))
        lake.snapshot("models", self.table).overwrite(df)
        log.info("%s", self)

    @classmethod
    def load(cls, lake: Lake) -> Self:
        return cls(**lake.snapshot("models", cls.table).read().first().asDict())
