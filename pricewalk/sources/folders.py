"""Hadoop FileSystem helpers for small files on local disk, HDFS or an object store."""

from __future__ import annotations

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop file system and path."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> Location:
        """Return the fully qualified location, including its scheme and absolute path."""
        fs, path = self.resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self.resolve()
        return fs.exists(path)

    def holds(self, pattern: str) -> bool:
        """Return whether any direct child of this directory has a name matching a glob pattern."""
        fs, path = self.resolve()
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return len(fs.listStatus(path, glob_filter)) > 0

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        fs, path = self.resolve()
        fs.mkdirs(path)

    def rename(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        _rename(*self.resolve(), target.resolve()[1])

    def swap_into(self, target: Location, archive_dir: Location) -> None:
        """Move each subdirectory into ``target``, archiving any it replaces in ``archive_dir``.

        Each step is a rename, so an interrupted call can be resumed by calling again with a new
        archive directory.
        """
        fs, path = self.resolve()
        target_path = target.resolve()[1]
        archive_path = archive_dir.resolve()[1]
        fs.mkdirs(archive_path)
        for entry in fs.listStatus(path):
            if entry.isDirectory():
                suffix = f"/{entry.getPath().getName()}"
                destination_path = target_path.suffix(suffix)
                if fs.exists(destination_path):
                    _rename(fs, destination_path, archive_path.suffix(suffix))
                _rename(fs, entry.getPath(), destination_path)

    def write_text(self, text: str = "") -> None:
        """Write a small text file, creating any missing parent directories."""
        fs, path = self.resolve()
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file."""
        fs, path = self.resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def _rename(system: JavaObject, source: JavaObject, target: JavaObject) -> None:
    if not system.rename(source, target):
        raise OSError(f"could not rename {source} to {target}")
