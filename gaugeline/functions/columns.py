"""Helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def named_exprs(**exprs: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def finite_or_null(expr: str) -> Column:
    """Replace NaN and infinities with null, the library's only representation of a missing value."""
    return F.expr(f"if(abs({expr}) < double('inf'), {expr}, NULL)")


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumn``, the optimizer inlines the full expression into every downstream filter or join on
    the new column. The output of a single-row generator is never inlined.
    """
    return df.select("*", stack(lit(1), *columns.values()).alias(*columns))
