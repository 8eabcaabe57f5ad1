"""Count Pareto dominance on three criteria without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from gaugeline.functions.columns import named_exprs
from gaugeline.operators.ordered import with_running_sums
from gaugeline.operators.ranking import with_rank
from gaugeline.session import materialize

_RANKS_PER_BLOCK = 100_000


def with_dominance_counts(
    df: DataFrame, group_key: str, criteria: tuple[str, str, str]
) -> DataFrame:
    """Add ``dominated_by``: how many rows in the group are no higher on any criterion and lower on at least one.

    Among distinct points, one dominates another if and only if it ranks lower in all three sort orders, each
    led by a different criterion. The most significant differing bit determines which of two ranks is lower.
    Points are therefore grouped by that bit position and the higher-order bits for two of the ranks, and
    counted with a running sum over the third (Bentley, 1980). The complexity is O(n log^2 n).
    """
    x, y, z = criteria
    points = df.groupBy(group_key, *criteria).agg(count("*").alias("copies"))
    points_by_axis = points.selectExpr(
        "*", f"posexplode(array({x}, {y}, {z})) AS (axis, leading)"
    )
    ranked = materialize(
        with_rank(points_by_axis, [group_key, "axis"], ["leading", *criteria])
        .groupBy(group_key, *criteria, "copies", "group_size")
        .agg(
            *(
                expr(f"max(if(axis = {axis}, rank - 1, NULL)) AS rank_{axis}")
                for axis in range(3)
            )
        ),
        "ranked-points",
    )
    explode_bits_sql = "explode(sequence(0, length(bin(group_size - 1)) - 1))"
    bucketed_points = (
        ranked.selectExpr("*", f"{explode_bits_sql} AS bit_0")
        .selectExpr("*", f"{explode_bits_sql} AS bit_1")
        .filter("bit_get(rank_0, bit_0) = bit_get(rank_1, bit_1)")
        .select(
            "*",
            *named_exprs(
                is_behind="bit_get(rank_0, bit_0) = 1",
                above_0="shiftright(rank_0, bit_0 + 1)",
                above_1="shiftright(rank_1, bit_1 + 1)",
                block=f"rank_2 DIV {_RANKS_PER_BLOCK}",
            ),
        )
    )
    sum_exprs = {"ahead": expr("if(is_behind, 0, copies)")}
    counts = (
        with_running_sums(
            bucketed_points,
            [group_key, "bit_0", "bit_1", "above_0", "above_1"],
            "block",
            sum_exprs,
            order="rank_2",
        )
        .groupBy(group_key, *criteria)
        .agg(expr("sum(if(is_behind, ahead, 0)) AS dominated_by"))
    )
    return df.join(counts, [group_key, *criteria], "left").fillna({"dominated_by": 0})
