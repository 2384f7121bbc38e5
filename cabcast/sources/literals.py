"""Build small DataFrames and array literals from Python values."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``records``, with null for missing fields.

    Converting through Arrow embeds the rows in the query plan, so reading them does not start a Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build a constant array column, avoiding the JVM call and plan node that ``lit`` needs per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
