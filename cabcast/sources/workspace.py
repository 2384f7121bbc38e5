"""Where intermediate results live: the executors' cache, or folders under ``spark.checkpoint.dir``.

Every scratch folder gets a new random name here, and only such folders are ever removed.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cabcast.sources.files import ScratchFolder


def shared_folder(spark: SparkSession) -> str:
    """Return this library's subdirectory of the session's checkpoint directory.

    The checkpoint directory is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{(checkpoint_dir or _single_machine_folder()).rstrip('/')}/cabcast"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path for this run."""
    return output_dir or f"{shared_folder(spark)}/runs/{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is deleted when the application ends."""
    return f"{_new_scratch_folder(spark)}/result"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. The files are kept until the application ends.

    Later reads benefit from column pruning, and losing an executor requires only a re-read instead of
    recomputing the full lineage.
    """
    return _write_and_read_back(frame, scratch_path(frame.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like ``materialize`` that also accepts partition columns. Its tables are deleted on exit."""
    scratch_dir = _new_scratch_folder(spark)
    try:
        yield lambda frame, *partition_columns: _write_and_read_back(
            frame, f"{scratch_dir}/{uuid.uuid4().hex}", *partition_columns
        )
    finally:
        scratch_dir.remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until its outermost ``cached`` block exits. Lost partitions are recomputed."""
    if frame.is_cached:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _write_and_read_back(
    frame: DataFrame, path: str, *partition_columns: str
) -> DataFrame:
    frame.write.partitionBy(*partition_columns).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _new_scratch_folder(spark: SparkSession) -> ScratchFolder:
    return ScratchFolder(
        spark, f"{shared_folder(spark)}/scratch/{spark.sparkContext.applicationId}"
    )


@cache
def _single_machine_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='cabcast-')}"
