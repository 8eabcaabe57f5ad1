"""Linear interpolation as a two-sided as-of join, for series of any length.

*Knots* (keys, ``block``, ``t``, ``value``) are a series' known points, and *probes* are query points with their own ``t``.
``block`` is an integer time bucket that increases with time and is computed the same way for both. Blocks are sorted
independently, so a series can use as many tasks as it has blocks. Either input may be packed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from gaugeline.functions.columns import named_exprs
from gaugeline.operators.packing import (
    compress_times,
    is_packed,
    decompress_times,
    unpack_points,
)
from gaugeline.session import partitioned

# Estimated task memory per knot, including an allowance for nearby probes.
_KNOT_BYTES = 128
# This form of the formula is exact when both neighbours have the same value.
_LINEAR_INTERPOLATION_SQL = "if(prev_t = t, prev_value, prev_value + (next_value - prev_value) * ((t - prev_t) / (next_t - prev_t)))"
_BINARY_SEARCH_STEPS = 6

# Maximum knots per pack for the binary search. Each probe row carries a copy of its pack.
MAX_PACK_KNOTS = 1 << _BINARY_SEARCH_STEPS


def borders(knots: DataFrame, blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the nearest knot before and after each of ``blocks``, packed if ``knots`` is packed."""
    if is_packed(knots):
        endpoints_sql = "stack(2, t[0], value[0], element_at(t, -1), element_at(value, -1)) AS (t, value)"
        boundary_knots = borders(
            knots.selectExpr(*keys, "block", endpoints_sql), blocks, keys
        )
        return boundary_knots.withColumns({"t": array("t"), "value": array("value")})
    window_sql = f"IGNORE NULLS OVER (PARTITION BY {', '.join(keys)} ORDER BY block)"
    neighbour_exprs = named_exprs(
        prev_t=f"lag(last_t) {window_sql}",
        prev_value=f"lag(last_value) {window_sql}",
        next_t=f"lead(first_t) {window_sql}",
        next_value=f"lead(first_value) {window_sql}",
    )
    return (
        knots.select(*keys, "block", "t", "value")
        .unionByName(blocks.select(*keys, "block"), allowMissingColumns=True)
        .groupBy(*keys, "block")
        .agg(
            *named_exprs(
                first_t="min(t)",
                first_value="min_by(value, t)",
                last_t="max(t)",
                last_value="max_by(value, t)",
            )
        )
        .select(*keys, "block", *neighbour_exprs)
        .selectExpr(
            *keys,
            "block",
            "stack(2, prev_t, prev_value, next_t, next_value) AS (t, value)",
        )
        .filter("t IS NOT NULL")
    )


def with_boundary_knots(
    knots: DataFrame,
    blocks: DataFrame,
    keys: Sequence[str],
    divided: DataFrame | None = None,
) -> DataFrame:
    """Copy the nearest preceding and following knots into each of ``blocks``, skipping over any empty blocks.

    If only some series span multiple blocks, pass their knots as ``divided`` to avoid scanning the rest twice.
    """
    boundary_knots = borders(knots if divided is None else divided, blocks, keys)
    return knots.select(boundary_knots.columns).unionByName(boundary_knots)


def interpolate_in_blocks(
    knots: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    name: str = "value",
    knot_count: int = 0,
) -> DataFrame:
    """Like ``interpolate``, for series that already include their boundary knots or fit in a single block.

    ``knot_count`` is an estimate used to limit partition size.
    """
    knots, probes = (
        unpack_points(df) if is_packed(df) else df for df in (knots, probes)
    )
    window_sql = (
        f"OVER (PARTITION BY {', '.join(keys)}, block ORDER BY t, value NULLS LAST)"
    )
    neighbour_exprs = (
        f"{offset_fn}({column}) IGNORE NULLS {window_sql} AS {prefix}_{suffix}"
        for prefix, offset_fn in (("prev", "lag"), ("next", "lead"))
        for suffix, column in (("t", "knot_t"), ("value", "value"))
    )
    return (
        knots.selectExpr(*keys, "block", "t", "t AS knot_t", "value")
        .unionByName(probes, allowMissingColumns=True)
        .transform(partitioned, *keys, "block", size=knot_count * _KNOT_BYTES)
        .selectExpr("*", *neighbour_exprs)
        .filter("value IS NULL AND (prev_t = t OR prev_t < next_t)")
        .selectExpr(*probes.columns, f"{_LINEAR_INTERPOLATION_SQL} AS {name}", "prev_t")
    )


def interpolate_in_packs(
    packs: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    name: str = "value",
    knot_count: int = 0,
) -> DataFrame:
    """Like ``interpolate_in_blocks``, for packs of up to ``MAX_PACK_KNOTS`` consecutive knots, without unpacking.

    Each pack is shuffled as one row and sorted by its first knot. Each probe binary-searches the preceding pack.
    """
    window_sql = f"IGNORE NULLS OVER (PARTITION BY {', '.join(keys)}, block ORDER BY t, value NULLS LAST)"
    neighbour_exprs = named_exprs(
        times=f"lag(pack_t) {window_sql}",
        heights=f"lag(pack_value) {window_sql}",
        beyond_t=f"lead(knot_t) {window_sql}",
        beyond_value=f"lead(value) {window_sql}",
    )
    first_knot = named_exprs(t="t[0]", knot_t="t[0]", value="value[0]")
    probes_with_packs = (
        packs.select(
            *keys,
            "block",
            *first_knot,
            compress_times("t").alias("pack_t"),
            col("value").alias("pack_value"),
        )
        .unionByName(probes, allowMissingColumns=True)
        .transform(partitioned, *keys, "block", size=knot_count * _KNOT_BYTES)
        .withColumn("pack_t", decompress_times("pack_t", "pack_value"))
        .select("*", *neighbour_exprs, lit(0).alias("place"))
        .filter(
            "value IS NULL AND times IS NOT NULL AND (t <= element_at(times, -1) OR beyond_t IS NOT NULL)"
        )
    )
    for step in (
        MAX_PACK_KNOTS >> shift for shift in range(1, _BINARY_SEARCH_STEPS + 1)
    ):
        probes_with_packs = probes_with_packs.withColumn(
            "place", expr(f"place + if(get(times, place + {step}) <= t, {step}, 0)")
        )
    bracketing_knots = named_exprs(
        prev_t="get(times, place)",
        prev_value="get(heights, place)",
        next_t="coalesce(get(times, place + 1), beyond_t)",
        next_value="coalesce(get(heights, place + 1), beyond_value)",
    )
    return probes_with_packs.select(*probes.columns, *bracketing_knots).selectExpr(
        *probes.columns, f"{_LINEAR_INTERPOLATION_SQL} AS {name}", "prev_t"
    )


def interpolate(
    knots: DataFrame, probes: DataFrame, keys: Sequence[str], name: str = "value"
) -> DataFrame:
    """Add each probe's interpolated value as ``name``, and the time of the knot at or before it as ``prev_t``.

    Interpolates across gaps. Probes outside their series' time range are dropped rather than extrapolated.
    """
    return interpolate_in_blocks(
        with_boundary_knots(knots, probes, keys), probes, keys, name
    )
