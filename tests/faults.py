"""Fault injection for simulating storage failures on a given table."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter

from tillhouse.sources.folders import Folder


class SimulatedFailure(OSError):
    pass


@contextmanager
def failing(table: str) -> Iterator[None]:
    """Fail renames and Parquet overwrites to paths containing ``table`` before they take effect."""
    original_rename = Folder.rename_to
    original_write = DataFrameWriter.parquet

    def fail_if_matches(path: str) -> None:
        if table in f"{path}/":
            raise SimulatedFailure(f"cannot write {table}")

    def patched_rename(folder: Folder, target: Folder) -> None:
        fail_if_matches(target.path)
        original_rename(folder, target)

    def patched_write(
        writer: DataFrameWriter, path: str, mode: str | None = None, **options
    ):
        if mode == "overwrite":
            fail_if_matches(path)
        original_write(writer, path, mode, **options)

    with (
        mock.patch.object(Folder, "rename_to", patched_rename),
        mock.patch.object(DataFrameWriter, "parquet", patched_write),
    ):
        yield
