"""Exact ranks, next-row values and medians for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from gaugeline.functions.columns import ColumnOrName
from gaugeline.session import materialize


def get_max_count(df: DataFrame, count: str) -> int:
    """Return the maximum of the ``count`` column, or 0 if it has no values."""
    max_row = df.select(count).orderBy(desc(count)).first()
    return (max_row and max_row[0]) or 0


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per group. Spark also applies the limit before the shuffle, so hot keys are safe."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {count}").drop("place")


def rank_from_slices(indexed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert per-slice row indices into a one-based ``rank`` within each group, and add ``group_size``.

    ``slice`` orders the slices of a group, and ``place`` is a consecutive row index within each slice.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        indexed.groupBy(*keys, "slice")
        .agg(F.count("*").alias("slice_size"), F.max("place").alias("last_place"))
        .select(
            *keys,
            "slice",
            (F.sum("slice_size").over(running_window) - col("last_place")).alias(
                "offset"
            ),
            F.sum("slice_size").over(full_group_window).alias("group_size"),
        )
    )
    ranked = indexed.join(offsets, [*keys, "slice"]).withColumn(
        "rank", col("place") + col("offset")
    )
    return ranked.drop("slice", "place", "offset")


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's ``rank`` within its group, equivalent to ``row_number``, and the ``group_size``.

    Uses a range-partitioned sort, so a skewed group can span as many tasks as it needs. Keys must
    not be null.
    """
    indexed = (
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    return rank_from_slices(materialize(indexed, "sorted"), keys)


def with_next_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``next_<column>`` from the next row in the group, dropping each group's last row."""
    ranked = with_rank(df, keys, order_by)
    next_rows = ranked.selectExpr(
        *keys, "rank - 1 AS rank", *(f"{name} AS next_{name}" for name in columns)
    )
    return ranked.join(next_rows, [*keys, "rank"]).drop("rank", "group_size")


def ranked_median_sql(column: str) -> str:
    """Return a SQL aggregate for the median of ``column``. Rows must be ranked by that column using ``with_rank``."""
    return f"avg({column}) FILTER (WHERE abs(2 * rank - group_size - 1) <= 1)"


def compute_medians(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values."""
    ranked = with_rank(
        df.select(*keys, column).filter(col(column).isNotNull()), keys, [column]
    )
    return ranked.groupBy(*keys).agg(
        expr(ranked_median_sql(column)).alias(output_column)
    )
