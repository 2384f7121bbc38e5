"""Test helpers for creating small DataFrames, querying input tables with DuckDB, and order-insensitive comparison."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

from cabcast.sources.literals import literal_table
from cabcast.sources.tables import SCHEMAS


def table(spark, schema, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    names = StructType.fromDDL(schema).names
    return literal_table(
        spark, (dict(zip(names, row, strict=True)) for row in rows), schema
    )


def values(df, *columns):
    """Collect the given columns (all by default) as tuples, or as scalars if there is only one column."""
    rows = df.select(*columns or df.columns).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB with the input tables registered as views, and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, comparing floats to nine digits."""
    actual, expected = (
        _sort_rows(data if isinstance(data, pa.Table) else data.toArrow())
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {actual_col.combine_chunks().diff(expected_col.combine_chunks())[:500]}"


def get_initial_plan(df):
    """Return the physical plan of ``df`` as a string, without executing it."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string, after adaptive query execution (AQE)."""
    df.collect()
    return get_initial_plan(df).split("== Initial Plan ==")[0]


def _sort_rows(arrow_table):
    """Sort by non-float columns, then by floats downcast to float32 so rounding errors do not affect the order."""
    exact_cols = [
        column
        for column in arrow_table.columns
        if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        pc.cast(column, pa.float32())
        for column in arrow_table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact_cols + float_cols)}
    )
    return arrow_table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
