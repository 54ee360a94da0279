"""Directory listing and atomic writes on any file system that Spark supports."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Files and directories created by this process. Only these may be deleted.
_MADE_IN_THIS_RUN: set[str] = set()


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on a Hadoop file system. All ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def qualified(self, name: str) -> str:
        """Return the fully qualified path of ``name``, including the file system scheme."""
        return self._files.makeQualified(self._child(name)).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the matching relative paths, sorted. They are fetched in bulk to avoid one JVM call per path."""
        statuses = self._files.globStatus(
            self._path_class(f"{literal_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def content(self, name: str) -> tuple[int, int]:
        """Return the file count and total size in bytes under ``name``."""
        summary = self._files.getContentSummary(self._child(name))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and register it as created by this run."""
        name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        _MADE_IN_THIS_RUN.add(f"{self.path}/{name}")
        return name

    def discard(self, name: str) -> None:
        """Delete a file or directory only if this run created it or its top-level parent within this folder."""
        if (
            f"{self.path}/{name.partition('/')[0]}" in _MADE_IN_THIS_RUN
            and ".." not in name
        ):
            self._files.delete(self._child(name), True)
            _MADE_IN_THIS_RUN.discard(f"{self.path}/{name}")

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The staging file has an underscore prefix, so Spark ignores it."""
        staging_name = self.new_name("_draft")
        stream = self._files.create(self._child(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._reveal(staging_name, name)

    def create_folder(self, name: str, write_func: Callable[[str], None]) -> None:
        """Create a directory atomically. ``write_func`` writes to a staging path hidden from readers and streams."""
        staging_name = self.new_name("_draft")
        write_func(f"{self.path}/{staging_name}")
        self._reveal(staging_name, name)

    def create_parquet(self, name: str, rows: DataFrame) -> None:
        self.create_folder(name, rows.write.parquet)

    def _reveal(self, staging_name: str, name: str) -> None:
        if self.has(name) or not self._files.rename(
            self._child(staging_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
        _MADE_IN_THIS_RUN.remove(f"{self.path}/{staging_name}")
        _MADE_IN_THIS_RUN.add(f"{self.path}/{name}")
