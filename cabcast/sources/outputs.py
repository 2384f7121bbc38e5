"""Output tables: plain Parquet directories, written with Spark's built-in save modes, that any reader can open.

Each table has a fixed name in the job's output directory and a single writer at a time. No table is ever
overwritten with data read from itself, so an interrupted job can always be recovered by rerunning it.
"""

from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcast.sources.files import Location, escape_glob

DELIVERY_COLUMN = "delivery"
# The directory name Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned table at ``path`` with ``rows``, and return the saved table."""
    _check_safe_to_overwrite(path, rows)
    _write(rows, path, "overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


class PartitionedTable:
    """An initially empty table at ``path``, partitioned by the non-null ``column``."""

    def __init__(
        self, spark: SparkSession, path: str, column: str, schema: StructType | str
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.column = column
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        return set(self._folders())

    def read(self) -> DataFrame:
        """Read the table's current rows. Filters on the partition column use partition pruning."""
        if not Location(self.spark, self.path).is_folder():
            return self.spark.createDataFrame([], self._schema).limit(0)
        df = self.spark.read.schema(self._schema).parquet(escape_glob(self.path))
        if Location(
            self.spark, f"{self.path}/{self.column}={_HIVE_DEFAULT_PARTITION}"
        ).is_folder():
            df = df.fillna("", self.column)
        return df.select(*self._schema.names)

    def read_partition(self, value: str) -> DataFrame:
        """Read one of ``partitions``, without the partition column. No other partition is scanned."""
        schema = StructType(
            [field for field in self._schema if field.name != self.column]
        )
        return self.spark.read.schema(schema).parquet(
            escape_glob(self._folders()[value])
        )

    def replace(self, rows: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any others listed in ``partitions``.

        Spark commits each partition as a whole, and only after all tasks have succeeded.
        """
        _write(
            rows, self.path, "overwrite", self.column, partitionOverwriteMode="dynamic"
        )
        for value, folder in self._folders().items() if partitions else ():
            if (
                value in partitions
                and rows.filter(F.col(self.column) == value).isEmpty()
            ):
                _check_safe_to_overwrite(folder, rows)
                _write(
                    rows.limit(0),
                    folder,
                    "overwrite",
                    self.column,
                    partitionOverwriteMode="static",
                )

    def replace_one(self, rows: DataFrame, value: str) -> None:
        """Overwrite partition ``value`` with ``rows``. The value is a literal, so tasks skip the pre-write sort."""
        self.replace(rows.withColumn(self.column, F.lit(value)), [value])

    def _folders(self) -> dict[str, str]:
        folders = Location(
            self.spark, f"{escape_glob(self.path)}/{self.column}=*"
        ).matches()
        folder_by_value = {
            folder.rpartition("=")[2]: folder
            for folder in folders
            if _count_matching_paths(self.spark, folder, "*.parquet")
        }
        return {
            "" if value == _HIVE_DEFAULT_PARTITION else unquote(value): folder
            for value, folder in folder_by_value.items()
        }


class DeliveryTable:
    """A merge-on-read table that stores each delivery (a batch of rows) in the partition ``delivery=<number>``.

    ``resolve`` merges rows with the schema of ``template_df``, for example by keeping the latest per key
    or summing per group. It must return the same result if parts of its input were already merged.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self._resolve = resolve
        self._table = PartitionedTable(
            template_df.sparkSession,
            path,
            DELIVERY_COLUMN,
            _with_delivery_number(resolve(template_df), 0).schema,
        )

    def add(self, rows: DataFrame) -> None:
        """Append ``rows`` as a new delivery."""
        _write(
            _with_delivery_number(self._resolve(rows), self._last_number() + 1),
            self._table.path,
            "append",
            DELIVERY_COLUMN,
        )

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Write a streaming micro-batch idempotently: a replayed batch overwrites its earlier attempt."""
        self._table.replace(_with_delivery_number(self._resolve(rows), batch_id))

    def read(self) -> DataFrame:
        """Return the merged rows of all deliveries."""
        return self._resolve(self.delivered())

    def delivered(self) -> DataFrame:
        """Return the rows of all deliveries without merging them."""
        return self._table.read().drop(DELIVERY_COLUMN)

    def compact_to(self, new_path: str) -> None:
        """Compact the table into two deliveries at ``new_path``. The latest stays separate, as it may be replayed."""
        df = self._table.read()
        last_delivery = self._last_number()
        compacted_df = _with_delivery_number(
            self._resolve(
                df.filter(F.col(DELIVERY_COLUMN) < last_delivery).drop(DELIVERY_COLUMN)
            ),
            last_delivery - 1,
        )
        _write(
            compacted_df.unionByName(
                df.filter(F.col(DELIVERY_COLUMN) == last_delivery)
            ),
            new_path,
            "error",
            DELIVERY_COLUMN,
        )

    def _last_number(self) -> int:
        return max(map(int, self._table.partitions()), default=-1)


def _with_delivery_number(rows: DataFrame, delivery_number: int) -> DataFrame:
    return rows.withColumn(DELIVERY_COLUMN, F.lit(delivery_number).cast("bigint"))


def _write(
    rows: DataFrame, path: str, mode: str, *partition_columns: str, **options: str
) -> None:
    rows.write.mode(mode).partitionBy(*partition_columns).options(**options).parquet(
        path
    )


def _check_safe_to_overwrite(folder: str, rows: DataFrame) -> None:
    """Raise if ``folder`` holds anything but earlier Spark output, or is an input of ``rows``.

    Overwrite mode clears the directory before the rows are computed.
    """
    spark = rows.sparkSession
    location = Location(rows.sparkSession, folder)
    if location.is_file() or _count_matching_paths(
        spark, folder, "[^_.]*"
    ) > _count_matching_paths(spark, folder, "part-*.parquet"):
        raise FileExistsError(
            f"{folder} holds more than a table that Spark wrote, so it is not overwritten"
        )
    if location.is_folder() and location.is_read_by(rows):
        raise FileExistsError(
            f"{folder} is an input of this job, so it is not overwritten"
        )


def _count_matching_paths(spark: SparkSession, folder: str, pattern: str) -> int:
    return Location(spark, f"{escape_glob(folder)}/{pattern}").match_count()
