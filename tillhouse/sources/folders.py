"""File system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path accessed through the Hadoop FileSystem API with the session's config and credentials."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = path
        self._parent = parent

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}", parent=self)

    def sibling(self, prefix: str) -> "Folder":
        """Return the sibling directory whose name is this one's with ``prefix`` prepended."""
        parent_path, _, name = self.path.rstrip("/").rpartition("/")
        return Folder(self.spark, f"{parent_path}/{prefix}{name}", parent=self)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """List the names of direct children starting with ``prefix``; empty if the path is missing."""
        if not self.exists():
            return []
        glob_filter = self._java("org.apache.hadoop.fs.GlobFilter")(f"{prefix}*")
        statuses = self._file_system.listStatus(self._hadoop_path, glob_filter)
        # Join the paths into one string in the JVM to avoid a Py4J round trip per child.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, as in Spark's ``_metadata.file_path``."""
        qualified_path = self._file_system.makeQualified(self._hadoop_path).toString()
        return Folder(self.spark, qualified_path)._hadoop_path.toUri().toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def rename_to(self, target: "Folder") -> None:
        """Atomically rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")
        # If a concurrent writer created the target first, Hadoop moved this directory inside it.
        nested = target / self._hadoop_path.getName()
        if nested.exists():
            self._file_system.rename(nested._hadoop_path, self._hadoop_path)
            raise FileExistsError(target.path)

    @contextmanager
    def workspace(self) -> Iterator["Folder"]:
        """Yield a staging subdirectory that readers ignore. Its contents are deleted on exit."""
        staging_dir = self / f"_pending-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._hadoop_path, True)

    def new_temporary_child(self) -> "Folder":
        """Create a unique subdirectory. Only that subdirectory is deleted on application exit."""
        temp_dir = self / f"tillhouse-{uuid.uuid4().hex}"
        temp_dir.create()
        self._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._parent:
            return self._parent._file_system
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path.getFileSystem(hadoop_conf)
