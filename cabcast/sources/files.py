"""File operations missing from the DataFrame API, for any file system Spark supports."""

import hashlib
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark and Hadoop interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or directory, accessed through Spark's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(self._conf)

    def __str__(self) -> str:
        return self._path.toString()

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the sorted matches."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        )

    def match_count(self) -> int:
        return len(self._fs.globStatus(self._path) or [])

    def is_read_by(self, df: DataFrame) -> bool:
        """Return whether any input file of ``df`` is under this directory."""
        input_files = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(df._jdf.inputFiles())
        return f"{self._fs.makeQualified(self._path).toUri().getPath()}/" in unquote(
            input_files
        )

    def copy_from(self, source: "Location") -> None:
        """Copy ``source`` to this path, overwriting any existing file."""
        if self.is_folder():
            raise IsADirectoryError(str(self))
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(source._fs, source._path, self._fs, self._path, False, True, self._conf)

    def fingerprint(self) -> str:
        """Return a short hash of the path, modification time and total size, for change detection."""
        status = self._fs.getFileStatus(self._path)
        content_summary = self._fs.getContentSummary(self._path)
        metadata = (
            status.getPath().toString(),
            status.getModificationTime(),
            content_summary.getLength(),
        )
        return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]


class ScratchFolder(Location):
    """A randomly named temporary directory in ``parent_dir``, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir}/{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
