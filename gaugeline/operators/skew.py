"""Join helpers for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, first, lit, pmod, sequence

from gaugeline.functions.clock import DAY, SPAN, floor_to, periods_between
from gaugeline.functions.columns import named_exprs
from gaugeline.operators.membership import KeyFilter
from gaugeline.session import get_shuffle_partitions

_MIN_SALT_BUCKETS = 8
_IS_IN_PERIOD = "t BETWEEN start_t AND end_t"


def _explode_spans(periods: DataFrame) -> DataFrame:
    return periods.withColumn(
        "span", explode(periods_between("start_t", "end_t", SPAN))
    )


def _join_by_span(
    df: DataFrame, per_span: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the given keys and ``span``, reusing an existing ``span`` column to preserve any partitioning on it."""
    with_span = (
        df if "span" in df.columns else df.withColumn("span", floor_to("t", SPAN))
    )
    return with_span.join(per_span, [*on, "span"], how)


def join_in_period(df: DataFrame, periods: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join ``df`` to ``periods`` on the given keys where ``t`` is between ``start_t`` and ``end_t``.

    This is a binned range join: each period is exploded into the spans it overlaps, and the span becomes a join key.
    A long time series is distributed across many tasks, and each row is compared only with nearby periods.
    """
    return _join_by_span(df, _explode_spans(periods), on).filter(_IS_IN_PERIOD)


def marked_near(
    df: DataFrame, periods: DataFrame, on: Sequence[str], few: bool
) -> DataFrame:
    """Flag rows that ``join_in_period`` could match as ``is_near``, allowing false positives.

    Every input row is returned exactly once. Set ``few`` when ``periods`` is small to join it directly. Otherwise a
    membership filter on the periods' days is used, since the join would shuffle the whole archive.
    """
    if few:
        span_bounds = (
            _explode_spans(periods)
            .groupBy(*on, "span")
            .agg(*named_exprs(start_t="min(start_t)", end_t="max(end_t)"))
        )
        return _join_by_span(df, span_bounds, on, "left").selectExpr(
            *df.columns, f"{_IS_IN_PERIOD} AS is_near"
        )
    days = periods.select(
        *on, explode(periods_between("start_t", "end_t", DAY)).alias("day")
    ).distinct()
    return df.withColumn(
        "is_near", KeyFilter.of(days, days.count()).may_hold(*on, f"t - pmod(t, {DAY})")
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back to data skewed on that key.

    Adaptive query execution (AQE) splits a hot key only when both join inputs are plain shuffles, but the join would
    reuse the aggregation's partitioning. Returning the key as an aggregate forces a new shuffle of the small result.
    """
    return (
        df.groupBy(col(key).alias("group"))
        .agg(first(key).alias(key), *aggregates)
        .drop("group")
    )


def salted_join(
    skewed: DataFrame, few: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join with each key of ``skewed`` distributed across salt buckets by the hash of ``spread_by``.

    Adaptive query execution detects skew by input size, so it misses keys with modest input but high
    fan-out, such as the runs and stations of one large water system. The small side, ``few``, is
    replicated per bucket, so the bucket count grows with the square root of the shuffle partition count.
    """
    num_buckets = max(
        _MIN_SALT_BUCKETS, math.isqrt(get_shuffle_partitions(skewed.sparkSession))
    )
    salted = skewed.withColumn("lane", pmod(F.hash(spread_by), lit(num_buckets)))
    replicated = few.withColumn("lane", explode(sequence(lit(0), lit(num_buckets - 1))))
    return salted.join(replicated, [*on, "lane"]).drop("lane")
