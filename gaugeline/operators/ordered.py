"""Ordered window operations on series of any length.

A window over a whole series would process decades of data in one task. These operators instead window
over blocks of a series (a day, a span) and combine one summary row per block, so the largest window
partition is a single block or one series' block summaries. The block column must increase with ``t``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from gaugeline.functions.clock import floor_to, periods_between
from gaugeline.functions.columns import named_exprs


def partitioned_by_block(rows: DataFrame, keys: Sequence[str], block: str) -> DataFrame:
    """Repartition by keys and block so that the windows and block summaries share one shuffle."""
    # Filter null keys up front. The join would push this filter into only one branch, preventing exchange reuse.
    return rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)).repartition(
        *keys, block
    )


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    block: str,
    columns: Sequence[str],
    among: str = "true",
    order: Sequence[Column | str] = ("t",),
) -> DataFrame:
    """Add ``prev_<column>`` and ``next_<column>`` from the nearest preceding and following rows, across any gap.

    Only rows matching the SQL predicate ``among`` count as neighbours; their ``t`` must be unique
    within a series and their ``columns`` non-null. Unused neighbour columns are pruned and add no cost.
    """
    neighbour_specs = {
        f"{prefix}_{name}": (name, offset_fn, agg_fn)
        for name in columns
        for prefix, offset_fn, agg_fn in (
            ("prev", "lag", "max_by"),
            ("next", "lead", "min_by"),
        )
    }
    block_endpoints = rows.groupBy(*keys, block).agg(
        *(
            expr(f"{agg_fn}({name}, if({among}, t, NULL)) AS {alias}")
            for alias, (name, _, agg_fn) in neighbour_specs.items()
        )
    )
    series_window = Window.partitionBy(*keys).orderBy(block)
    cross_block_neighbours = block_endpoints.select(
        *keys,
        block,
        *(
            expr(f"{offset_fn}({alias}) IGNORE NULLS")
            .over(series_window)
            .alias(f"beyond_{alias}")
            for alias, (_, offset_fn, _) in neighbour_specs.items()
        ),
    )
    block_window = Window.partitionBy(*keys, block).orderBy(*order)
    in_block_neighbours = {
        alias: expr(f"{offset_fn}(if({among}, {name}, NULL)) IGNORE NULLS").over(
            block_window
        )
        for alias, (name, offset_fn, _) in neighbour_specs.items()
    }
    return (
        rows.withColumns(in_block_neighbours)
        .join(cross_block_neighbours, [*keys, block], "left")
        .selectExpr(
            *rows.columns,
            *(
                f"coalesce({alias}, beyond_{alias}) AS {alias}"
                for alias in neighbour_specs
            ),
        )
    )


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    block: str,
    terms: dict[str, Column],
    order: str = "t",
) -> DataFrame:
    """Add each term's running sum, including the current row, as ``<name>`` and its series total as ``<name>_total``."""
    series_window = Window.partitionBy(*keys).orderBy(block)
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    full_series_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        rows.groupBy(*keys, block)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .select(
            *keys,
            block,
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"{name}_before"
                )
                for name in terms
            ),
            *(
                F.sum(name).over(full_series_window).alias(f"{name}_total")
                for name in terms
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, block)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.withColumns(
            {name: F.sum(term).over(running_window) for name, term in terms.items()}
        )
        .join(offsets, [*keys, block])
        .selectExpr(
            *rows.columns,
            *(f"{name}_before + {name} AS {name}" for name in terms),
            *(f"{name}_total" for name in terms),
        )
    )


def assign_overlapping_blocks(
    rows: DataFrame, block_width: int, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Assign each row to a ``block`` and replicate it into other blocks whose look-back or look-ahead covers it.

    A bounded window can then run per block. Filter on ``at_home`` afterwards to drop the replicas.
    """
    replicated = rows.withColumn(
        "block",
        explode(periods_between(f"t - {look_ahead}", f"t + {look_back}", block_width)),
    )
    return replicated.withColumn("at_home", col("block") == floor_to("t", block_width))


def peak_aggregates(value: str = "value", t: str = "t") -> list[Column]:
    """Return aggregates for a group's maximum value (``peak_value``) and the earliest time it occurs (``peak_t``)."""
    peak_sql = f"max(named_struct('value', {value}, 'earliness', -{t}))"
    return named_exprs(peak_value=f"{peak_sql}.value", peak_t=f"-{peak_sql}.earliness")
