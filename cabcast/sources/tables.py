"""Input table schemas, and readers that validate each file and cast it to the expected schema."""

from collections.abc import Iterator, Mapping
from functools import lru_cache, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcast.functions.numbers import nan_to_null
from cabcast.functions.times import parse_time, to_utc_ntz
from cabcast.sources.files import Location, escape_glob
from cabcast.sources.footers import group_files_by_schema

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The columns read from a trip file, with their types in the raw table.
TRIP_COLUMNS = {
    "vendorid": "int",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "pulocationid": "int",
    "dolocationid": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}
# Widen ids to bigint so that out-of-range values are not lost before validation.
_WORKING_TYPES = {
    name: "bigint" if dtype == "int" else dtype for name, dtype in TRIP_COLUMNS.items()
}

# Trip request fields supplied by the rider or dispatcher.
REQUEST_FIELDS = {
    "pickup_datetime": "string",
    "trip_distance": "double",
    "passenger_count": "double",
    "vendor_id": "int",
    "ratecode_id": "int",
    "pu_location_id": "int",
    "do_location_id": "int",
}


def _ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


SCHEMAS = {
    "trips": _ddl(TRIP_COLUMNS),
    "later_trips": _ddl(
        _WORKING_TYPES
        | {"passenger_count": "bigint", "ratecodeid": "bigint", "file_month": "string"}
    ),
    "trip_uploads": "upload_id bigint, received_at timestamp_ntz, "
    + _ddl(TRIP_COLUMNS | {PICKUP: "string", DROPOFF: "string"}),
    "trip_requests": "message_id bigint, request_id bigint, batch_id bigint, sent_at timestamp_ntz, "
    + _ddl(REQUEST_FIELDS),
    "request_outcomes": "request_id bigint, reported_at timestamp_ntz, "
    "pickup_at timestamp_ntz, dropoff_at timestamp_ntz",
    "model_terms": "model_name string, feature string, category string, pooled boolean, "
    "coefficient double, fill_value double, center double, spread double",
    "zones": "location_id bigint, borough string, zone_name string",
    "weather_readings": "observed_at timestamp_ntz, temperature_c double, precipitation_mm double, wind_kmh double",
    "city_events": "permit_id bigint, location_id bigint, starts_at timestamp_ntz, ends_at timestamp_ntz",
}


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory with the schema of ``table_name``. An empty directory returns no rows."""
    column_types = dict(column.split() for column in SCHEMAS[table_name].split(", "))
    try:
        return _read(spark, path, column_types)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_trips(spark: SparkSession, path: str, *string_columns: str) -> DataFrame:
    """Read trips from a Parquet file or directory with the working types, plus any extra ``string_columns``."""
    return _read(spark, path, _WORKING_TYPES | dict.fromkeys(string_columns, "string"))


def read_monthly_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union the monthly trip files and add a ``file_month`` column. Column types may differ between files."""
    monthly_dfs = (
        read_trips(spark, path).withColumn("file_month", F.lit(month))
        for month, path in paths.items()
    )
    return reduce(DataFrame.union, monthly_dfs)


def conform_trips(
    df: DataFrame, *string_columns: str, **column_types: str
) -> DataFrame:
    """Select the trip columns with their working types, plus any ``string_columns`` and ``column_types``."""
    return conform(
        df,
        _WORKING_TYPES | dict.fromkeys(string_columns, "string") | column_types,
        "the trip records",
    )


def conform(
    df: DataFrame, column_types: Mapping[str, str], source_name: str
) -> DataFrame:
    """Select and cast the columns in ``column_types``, raising an error that names the source if any are missing.

    Column names are case-insensitive. String timestamps are parsed. Timezone-aware ones, including INT96,
    are converted to UTC wall-clock time, which is what a timezone-naive writer stored. NaN is preserved:
    replacing it here would prevent predicate pushdown of the cleaning rules.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    if missing_columns := [name for name in column_types if name not in actual_types]:
        raise ValueError(
            f"{source_name} lack the columns: {', '.join(missing_columns)}"
        )
    string_columns = [
        name
        for name, dtype in column_types.items()
        if (actual_types[name], dtype) == ("string", "timestamp_ntz")
    ]
    ltz_columns = [name for name in column_types if actual_types[name] == "timestamp"]
    if conversions := {name: parse_time(name) for name in string_columns} | {
        name: to_utc_ntz(name) for name in ltz_columns
    }:
        return conform(df.withColumns(conversions), column_types, source_name)
    return df.selectExpr(
        *(
            f"{_cast_expression(name, actual_types[name], dtype)} AS {name}"
            for name, dtype in column_types.items()
        )
    )


def replace_nans_with_null(trips: DataFrame) -> DataFrame:
    """Replace NaN with null in the trip columns of type double."""
    double_columns = [
        name
        for name, dtype in trips.dtypes
        if dtype == "double" and name in TRIP_COLUMNS
    ]
    return trips.withColumns({name: nan_to_null(name) for name in double_columns})


def as_raw_table(trips: DataFrame) -> DataFrame:
    """Cast conformed trips to the raw table's types. NaN values and ids that overflow become null."""
    int_casts = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in TRIP_COLUMNS.items()
        if dtype == "int"
    }
    return replace_nans_with_null(trips).withColumns(int_casts)


def _read(spark: SparkSession, path: str, column_types: Mapping[str, str]) -> DataFrame:
    dfs = (
        conform(df, column_types, f"the records in {file}")
        for df, file in _read_schema_groups(spark, path)
    )
    return reduce(DataFrame.union, dfs)


def _read_schema_groups(
    spark: SparkSession, path: str
) -> Iterator[tuple[DataFrame, str]]:
    """Yield a DataFrame and a representative path for each group of files that share a schema.

    Spark infers a directory's schema from a single file. In the other files it would read a missing
    column as null, and fail on a type mismatch.
    """
    location = Location(spark, path)
    if location.is_file():
        yield spark.read.schema(
            _file_schema(spark, path, location.fingerprint())
        ).parquet(path), path
        return
    df = spark.read.parquet(path)
    if len(df._jdf.inputFiles()) < 2 or not (
        groups := group_files_by_schema(spark, path)
    ):
        yield df, path
        return
    read_options = {"basePath": path} if location.is_folder() else {}
    for group in groups:
        yield spark.read.options(**read_options).parquet(
            *map(escape_glob, group)
        ), group[0]


@lru_cache
def _file_schema(spark: SparkSession, path: str, version: str) -> StructType:
    """Infer a file's schema. Cached per file ``version``, because inference triggers a Spark job."""
    return spark.read.parquet(path).schema


def _cast_expression(name: str, source_type: str, target_type: str) -> str:
    is_integral = source_type in ("tinyint", "smallint", "int", "bigint")
    if source_type == target_type or is_integral and target_type != "int":
        return f"cast({name} AS {target_type})"
    if target_type in ("int", "bigint") and not is_integral:
        double_expr = f"try_cast({name} AS double)"
        return (
            f"if({double_expr} % 1 = 0, try_cast({double_expr} AS {target_type}), NULL)"
        )
    return f"try_cast({name} AS {target_type})"
