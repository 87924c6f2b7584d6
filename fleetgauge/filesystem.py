"""Directory utilities for any Hadoop-compatible file system, resolved from the path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._location).depth()

    def names(self) -> list[str]:
        """List file and subdirectory names in sorted order, without recursing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )

    def read_text(self, name: str) -> str:
        """Read a small file in this directory into a string."""
        stream = self._system.open((self / name)._location)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self) -> None:
        if not self._system.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")

    def rename(self, target: Folder) -> None:
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")
        self.path, self._location = target.path, target._location

    def new_subfolder(self, prefix: str) -> OwnedFolder:
        """Return a unique subdirectory path named ``<prefix>.<uuid>``."""
        return OwnedFolder(self._spark, f"{self.path}/{prefix}.{uuid.uuid4().hex}")

    @contextmanager
    def staging(self, prefix: str) -> Iterator[Folder]:
        """Yield a new staging subdirectory that is deleted on success and kept on failure."""
        staging_dir = self.new_subfolder(prefix)
        yield staging_dir
        staging_dir.remove()


class OwnedFolder(Folder):
    """A directory created by the current run. Only these directories are ever deleted."""

    def remove(self) -> None:
        self._system.delete(self._location, True)

    @contextmanager
    def removed_on_failure(self) -> Iterator[OwnedFolder]:
        try:
            yield self
        except Exception:
            self.remove()
            raise
