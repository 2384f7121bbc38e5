"""Read and write reports as single CSV or JSON files, for manual review and spreadsheets.

A report's size is bounded by its definition (steps, classes, bins, model inputs), so a single task
writes it. Anything that grows with the data belongs in a Parquet table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabcast.sources.files import Location, escape_glob
from cabcast.sources.workspace import scratch_path

# RFC 4180: a header line, quotes escaped by doubling, and whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a report as a single CSV file with a header, overwriting any existing file."""
    _write_file(df, path, "csv", _CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report, failing if its header or any value does not match ``schema``."""
    reader = spark.read.options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(escape_glob(path), schema)


def write_json(df: DataFrame, path: str) -> None:
    """Write one nested row as a JSON file, keeping null fields and overwriting any existing file."""
    _write_file(df, path, "json", {"ignoreNullFields": False})


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a file containing one JSON record, either single-line or pretty-printed."""
    return spark.read.json(escape_glob(path), schema, multiLine=True, mode="FAILFAST")


def _write_file(df: DataFrame, path: str, file_format: str, options: dict) -> None:
    spark = df.sparkSession
    staging_dir = scratch_path(spark)
    df.coalesce(1).write.save(staging_dir, file_format, **options)
    (part_file,) = Location(spark, f"{staging_dir}/part-*").matches()
    Location(spark, path).copy_from(Location(spark, part_file))
