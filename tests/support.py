"""Shared test helpers."""

from collections.abc import Iterable
from datetime import datetime, timedelta

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline import sql_definitions
from gaugeline.sources.tables import SCHEMAS

DEFINITIONS = sql_definitions.load()


def iso_to_micros(timestamp: str) -> int:
    """Convert a timezone-naive ISO timestamp to microseconds since the epoch."""
    return (datetime.fromisoformat(timestamp) - datetime(1970, 1, 1)) // timedelta(
        microseconds=1
    )


def make_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Dict rows may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Build a DataFrame via Arrow, so that reading it does not start Python workers."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def local(df: DataFrame) -> pd.DataFrame:
    """Collect a Spark DataFrame into a pandas DataFrame."""
    return df.toArrow().to_pandas()


def run_sql(statement: str, data_dir: str) -> pd.DataFrame:
    """Run a SQL statement in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement)).to_pandas()


def run_sql_definition(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named SQL definition against the raw tables in ``data_dir``."""
    return run_sql(sql_definitions.build_statement(name, DEFINITIONS), data_dir)


def assert_same_rows(
    actual: DataFrame | pd.DataFrame, expected: DataFrame | pd.DataFrame
) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring row order and floating-point noise."""
    actual, expected = (
        local(df) if isinstance(df, DataFrame) else df for df in (actual, expected)
    )
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    sort_cols = sorted(actual.columns, key=lambda col: actual[col].dtype.kind == "f")
    actual, expected = (
        df.sort_values(sort_cols).reset_index(drop=True) for df in (actual, expected)
    )
    for col in sort_cols:
        tolerance = (
            {"rtol": 1e-9, "atol": 1e-7}
            if actual[col].dtype.kind == "f"
            else {"check_exact": True}
        )
        pd.testing.assert_series_equal(
            actual[col], expected[col].astype(actual[col].dtype), obj=col, **tolerance
        )
