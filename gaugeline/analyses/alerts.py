"""Compare observed and simulated floods against the official alert levels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag

from gaugeline.functions.clock import HOUR, SPAN, from_micros
from gaugeline.functions.columns import named_exprs
from gaugeline.operators.observations import MAX_CONTINUOUS_STEP, readings
from gaugeline.operators.ordered import (
    assign_overlapping_blocks,
    partitioned_by_block,
    peak_aggregates,
    with_neighbours,
)
from gaugeline.operators.skew import join_in_period
from gaugeline.operators.stations import (
    ALERT_LEVELS,
    unpivot_alert_heights,
    compute_alert_levels,
    alert_stage,
)
from gaugeline.plans.validation import Validation
from gaugeline.session import materialize
from gaugeline.variables import SERIES_KEYS, SERIES_NO_KEYS, WATERLEVEL


def _join_station_attributes(
    pairs: DataFrame, validation: Validation, attributes: DataFrame
) -> DataFrame:
    """Join station attributes to the pairs without shuffling a long series into a single task."""
    periods = validation.series.select(
        *SERIES_NO_KEYS, *SERIES_KEYS, "start_t", "end_t"
    ).join(attributes, "station_id")
    return join_in_period(
        pairs.drop(*SERIES_KEYS), materialize(periods, "station-facts"), SERIES_NO_KEYS
    )


def errors_by_flood_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's water-level error by observed alert stage and hydrograph limb (rising, falling or steady)."""
    validation = Validation.of(spark, data_dir, WATERLEVEL)
    pairs = with_neighbours(
        materialize(validation.pairs.drop(*SERIES_KEYS), "pairs"),
        SERIES_NO_KEYS,
        "block",
        ["obs"],
    )
    limb_sql = """CASE WHEN prev_obs IS NULL THEN 'unknown' WHEN obs > prev_obs THEN 'rising'
                   WHEN obs < prev_obs THEN 'falling' ELSE 'steady' END AS limb"""
    return (
        _join_station_attributes(
            pairs,
            validation,
            validation.stations.select("station_id", "gauge_zero_m", *ALERT_LEVELS),
        )
        .groupBy(
            "run_id",
            alert_stage("obs", col("gauge_zero_m")).alias("stage"),
            expr(limb_sql),
        )
        .agg(
            *named_exprs(
                n_points="count(*)",
                stations="count(DISTINCT station_id)",
                bias_m="avg(sim - obs)",
                rmse_m="sqrt(avg(pow(sim - obs, 2)))",
                max_abs_error_m="max(abs(sim - obs))",
            )
        )
    )


def _reaches_level_sql(value_col: str) -> str:
    """Return SQL for ``value_col >= level_m``, tolerating floating-point error from adding the gauge zero to both."""
    return f"{value_col} - level_m > -5e-7"


def alert_level_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare simulated and observed exceedances of each alert level, including the time of first exceedance."""
    validation = Validation.of(spark, data_dir, WATERLEVEL)
    levels = compute_alert_levels(validation.stations).select(
        "station_id", "level_no", "level_m"
    )
    contingency_aggs = {
        "hits": "count_if(observed AND simulated)",
        "misses": "count_if(observed AND NOT simulated)",
        "false_alarms": "count_if(simulated AND NOT observed)",
        "correct_negatives": "count_if(NOT observed AND NOT simulated)",
    }
    return (
        _join_station_attributes(validation.pairs, validation, levels)
        .select(
            "*",
            *named_exprs(
                observed=_reaches_level_sql("obs"), simulated=_reaches_level_sql("sim")
            ),
        )
        .groupBy("run_id", "station_id", "level_no")
        .agg(
            *named_exprs(
                **contingency_aggs,
                obs_t="min(if(observed, t, NULL))",
                sim_t="min(if(simulated, t, NULL))",
            )
        )
        .select(
            "run_id",
            "station_id",
            "level_no",
            *contingency_aggs,
            expr("try_divide(hits, hits + misses + false_alarms) AS csi"),
            from_micros("obs_t").alias("obs_first_ts"),
            from_micros("sim_t").alias("sim_first_ts"),
            expr(f"(sim_t - obs_t) / {HOUR} AS delay_hours"),
        )
    )


def find_alert_episodes(levels: DataFrame, stations: DataFrame) -> DataFrame:
    """Find continuous episodes of water-level readings at or above each of a station's alert levels.

    Episodes are first split into fragments at time block boundaries. The start time is then forward-filled
    into fragments that continue an earlier episode, so episode length is unbounded.
    """
    alert_keys = ["station_id", "level_no"]
    block_window = Window.partitionBy("station_id", "block").orderBy("t")
    exceedances = (
        assign_overlapping_blocks(
            levels.select("station_id", "t", "value"),
            SPAN,
            look_back=MAX_CONTINUOUS_STEP,
        )
        .withColumns(
            {f"prev_{name}": lag(name).over(block_window) for name in ("t", "value")}
        )
        .filter("at_home")
        .join(unpivot_alert_heights(stations), "station_id")
        .filter("value >= height_m")
        .transform(partitioned_by_block, alert_keys, "block")
    )
    episode_start = expr(
        f"if(prev_value >= height_m AND t - prev_t <= {MAX_CONTINUOUS_STEP}, NULL, t)"
    )
    running_window = (
        Window.partitionBy(*alert_keys, "block")
        .orderBy("t")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fragments = materialize(
        exceedances.withColumn("start_t", F.max(episode_start).over(running_window))
        .groupBy(*alert_keys, "block", "start_t")
        .agg(
            *peak_aggregates(),
            *named_exprs(t="min(t)", end_t="max(t)", readings="count(*)"),
        ),
        "episode-fragments",
    )
    return (
        with_neighbours(
            fragments, alert_keys, "block", ["start_t"], among="start_t IS NOT NULL"
        )
        .groupBy(*alert_keys, coalesce("start_t", "prev_start_t").alias("start_t"))
        .agg(
            *peak_aggregates("peak_value", "peak_t"),
            *named_exprs(end_t="max(end_t)", readings="sum(readings)"),
        )
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed flood episodes during which a station was at or above each of its alert levels."""
    validation = Validation.of(spark, data_dir, WATERLEVEL)
    return find_alert_episodes(
        readings(validation.downloads), validation.stations
    ).select(
        "station_id",
        "level_no",
        from_micros("start_t").alias("start_ts"),
        from_micros("end_t").alias("end_ts"),
        "readings",
        col("peak_value").alias("peak_m"),
        from_micros("peak_t").alias("peak_ts"),
    )
