"""Group a directory's Parquet files by schema. Tasks read only the file footers."""

from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import SparkSession

from cabcast.operators.parallel import task_count

_MAX_CONCURRENT_FOOTER_READS = 32


def group_files_by_schema(spark: SparkSession, path: str) -> list[list[str]]:
    """Return file paths grouped by schema, or an empty list if all files share one schema."""

    # Nested so that it is pickled by value: executors do not need this package installed.
    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs, parquet

        resolve_filesystem = cache(fs.FileSystem.from_uri)

        def read_schema(file_path: str) -> str | None:
            dir_uri, _, file_name = file_path.replace("s3a:", "s3:", 1).rpartition("/")
            try:
                filesystem, dir_path = resolve_filesystem(quote(dir_uri, safe="/:@"))
                columns = parquet.read_metadata(
                    f"{dir_path}/{file_name}", filesystem=filesystem
                ).schema
            except (OSError, pa.ArrowException):
                return None
            return repr(
                [
                    (column.path, column.physical_type, str(column.logical_type))
                    for column in columns
                ]
            )

        for batch in batches:
            yield batch.append_column(
                "schema",
                pa.array(map(read_schema, batch["path"].to_pylist()), pa.string()),
            )

    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .coalesce(task_count(spark))
    )
    footers_df = files_df.mapInArrow(read_footers, "path string, schema string")
    schemas = {schema for (schema,) in footers_df.select("schema").distinct().collect()}
    if None in schemas:
        file_schemas = _through_hadoop(
            spark, [file_path for (file_path,) in files_df.collect()]
        )
    else:
        file_schemas = footers_df.collect() if len(schemas) > 1 else []
    files_by_schema = defaultdict(list)
    for file_path, schema in sorted(file_schemas):
        files_by_schema[schema].append(file_path)
    return list(files_by_schema.values()) if len(files_by_schema) > 1 else []


def _through_hadoop(spark: SparkSession, files: list[str]) -> list[tuple[str, str]]:
    """Read each file's schema on the driver, as a slower fallback for file systems that Arrow cannot open."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    read_footer = getattr(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter
    skip_row_groups = getattr(
        spark._jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS
    conf = spark._jsc.hadoopConfiguration()

    def read_file_schema(file_path: str) -> tuple[str, str]:
        return (
            file_path,
            read_footer(conf, hadoop_path(file_path), skip_row_groups)
            .getFileMetaData()
            .getSchema()
            .toString(),
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        return list(pool.map(read_file_schema, files))
