"""Audit logging: one event when a run starts, and one when it succeeds or fails."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillhouse.functions.times import utc_now
from tillhouse.lake import Lake
from tillhouse.sources.frames import to_ddl, from_records, create_empty_df
from tillhouse.sources.inputs import AUDIT_SCHEMA, Location, append_rows

STARTED = "Started"
SUCCESS = "Success"
FAILED = "Failed"

_ACTIVITY_BY_STATUS = {STARTED: "begin", SUCCESS: "finish", FAILED: "fail"}

log = logging.getLogger(__name__)


class AuditLog:
    """An audit log stored as unpartitioned Parquet that supports concurrent writers.

    Events are also written to the audit log of the lake's control store, if one is configured.
    """

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self.folder = lake.folder("control", "audit_log")
        self._targets = [Location(self.folder.path), lake.control_store.audit_log]

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return create_empty_df(self._spark, AUDIT_SCHEMA)
        return self._spark.read.schema(to_ddl(AUDIT_SCHEMA)).parquet(self.folder.path)

    @contextmanager
    def run(
        self, pipeline_name: str, source_name: str, run_id: str | None = None
    ) -> Iterator[str]:
        """Log the start and end of the enclosed block. Exceptions are logged and re-raised."""
        run_id = run_id or str(uuid.uuid4())
        self._record(
            run_id, STARTED, pipeline_name=pipeline_name, source_name=source_name
        )
        try:
            yield run_id
        except Exception as error:
            try:
                self._record(
                    run_id, FAILED, error_message=f"{type(error).__name__}: {error}"
                )
            except Exception:
                log.exception("could not log the failure of run %s", run_id)
            raise
        self._record(run_id, SUCCESS)

    def _record(self, run_id: str, status: str, **details: str) -> None:
        event = {
            "run_id": run_id,
            "activity_name": _ACTIVITY_BY_STATUS[status],
            "status": status,
            "logged_at": utc_now(),
        }
        event_df = from_records(self._spark, AUDIT_SCHEMA, event | details)
        for target in filter(None, self._targets):
            append_rows(event_df, target)
