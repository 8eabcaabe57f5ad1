"""Parse and deduplicate raw downloads into readings.

A *download* is one raw row. Downloads are deduplicated by station, variable and time, keeping the most recently
retrieved. If that download has a value it is a *reading*; a null value acts as a tombstone for the reading.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from gaugeline.functions.clock import EPOCH, HOUR, SECOND, SPAN, floor_to
from gaugeline.functions.columns import with_columns_once
from gaugeline.functions.parsing import parse_gauge_time, number
from gaugeline.session import partitioned
from gaugeline.sources.tables import Inputs
from gaugeline.variables import DISCHARGE, RECORD_KEYS, VARIABLES, WATERLEVEL

# Each variable's raw table and value column.
DOWNLOAD_TABLES = {
    WATERLEVEL: ("obs_levels", "water_level_m"),
    DISCHARGE: ("obs_discharges", "discharge_m3s"),
}

HAS_MALFORMED_TIME = "t IS NULL AND datetime != ''"
# An unreadable gauge file is stored in the raw table as one placeholder row whose time is this prefix plus the reason.
UNREADABLE_FILE_PREFIX = "unreadable file: "
# Maximum interval between readings that are still considered continuous.
MAX_CONTINUOUS_STEP = 3 * HOUR
# Estimated memory per parsed download during a sort.
DOWNLOAD_BYTES = 128


def read_raw_downloads(
    inputs: Inputs, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Union the raw tables or streams for the given variables, with ``variable`` and ``value_text`` columns."""
    variable_dfs = (
        inputs[table]
        .withColumnRenamed(value_column, "value_text")
        .withColumn("variable", lit(variable))
        for variable, (table, value_column) in DOWNLOAD_TABLES.items()
        if variable in variables
    )
    return reduce(DataFrame.unionByName, variable_dfs)


def parse_downloads(inputs: Inputs, variables: Sequence[str] = VARIABLES) -> DataFrame:
    """Read raw downloads and add parsed ``t`` and ``value`` columns, which are null where parsing fails."""
    t = (parse_gauge_time("datetime") - expr(EPOCH)).cast("bigint") * SECOND
    return with_columns_once(read_raw_downloads(inputs, variables), t=t).withColumn(
        "value", number("value_text")
    )


def retrieved_before(cutoff: datetime) -> Column:
    """Return a predicate for rows downloaded before the wall-clock time ``cutoff``."""
    return col("retrieved_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")


def get_latest_downloads(
    downloads: DataFrame, *extra_keys: str, by_span: bool = False
) -> DataFrame:
    """Return the latest download per station, variable, time and ``extra_keys``, breaking ties by highest value, nulls last.

    Deduplication is order-independent and idempotent, so the result can be merged with new downloads.
    With ``by_span``, input already partitioned by span and record is aggregated without a shuffle and returned in time order.
    """
    keys = ["span", *RECORD_KEYS, "t"] if by_span else ["t", *RECORD_KEYS]
    span = "span" if by_span else floor_to("t", SPAN).alias("span")
    return (
        downloads.groupBy(*keys, *extra_keys)
        .agg(F.max(struct("retrieved_at", "value")).alias("latest"))
        .select(
            *RECORD_KEYS, span, "t", "latest.value", "latest.retrieved_at", *extra_keys
        )
    )


def winners(downloads: DataFrame, by_span: bool = False) -> DataFrame:
    """Drop downloads with a null time and deduplicate the rest with ``get_latest_downloads``."""
    return get_latest_downloads(downloads.filter("t IS NOT NULL"), by_span=by_span)


def readings(downloads: DataFrame) -> DataFrame:
    """Deduplicate downloads, then keep those with a non-null value."""
    return winners(downloads).filter("value IS NOT NULL")


def get_readings_by_span(stored_downloads: DataFrame) -> DataFrame:
    """Compute ``readings`` from stored downloads in one shuffle, partitioned by the join keys for simulated periods."""
    with_span = stored_downloads.withColumn("span", floor_to("t", SPAN))
    shuffled = partitioned(
        with_span, "span", *RECORD_KEYS, size=stored_downloads.count() * DOWNLOAD_BYTES
    )
    return winners(shuffled, by_span=True).filter("value IS NOT NULL")


def pivot_readings(current_readings: DataFrame) -> DataFrame:
    """Pivot readings to one row per station and time with ``level_m`` and ``discharge_m3s``; either may be null."""
    return current_readings.groupBy("t", "station_id", "span").agg(
        F.max(when(col("variable") == WATERLEVEL, col("value"))).alias("level_m"),
        F.max(when(col("variable") == DISCHARGE, col("value"))).alias("discharge_m3s"),
        F.max("retrieved_at").alias("completed_at"),
    )
