"""Measure the lead or lag of simulated floods and how much of the error is due to timing."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    expr,
    lead,
    least,
    lit,
    pmod,
)

from gaugeline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    to_micros,
    from_micros,
)
from gaugeline.functions.columns import named_exprs
from gaugeline.operators.alignment import TIME_AXIS_COLUMNS, Alignment
from gaugeline.operators.ordered import peak_aggregates
from gaugeline.operators.ranking import with_next_values
from gaugeline.operators.skew import join_in_period
from gaugeline.plans.validation import Validation
from gaugeline.variables import SERIES_KEYS, SERIES_NO_KEYS, WATERLEVEL

SHIFT_STEP_MINUTES = 20
MAX_SHIFT_MINUTES = 180
MAX_WARP = 3 * HOUR
MIN_POINTS = 6


def find_best_time_shifts(alignment: Alignment) -> DataFrame:
    """Find the simulation time shift that minimizes the standard deviation of the error for each series.

    Observations a whole number of steps apart need simulated values at mostly the same times. Within a day,
    they therefore share one regular time grid, identified by ``comb``, which is interpolated only once. An
    observation's shifted values are then read from the neighbouring grid rows.
    """
    step = SHIFT_STEP_MINUTES * MINUTE
    max_shift = MAX_SHIFT_MINUTES * MINUTE
    shifts = range(-MAX_SHIFT_MINUTES, MAX_SHIFT_MINUTES + 1, SHIFT_STEP_MINUTES)
    grid_points = (
        alignment.observed.groupBy(
            *TIME_AXIS_COLUMNS, floor_to("t", DAY), pmod("t", lit(step))
        )
        .agg(
            *named_exprs(
                comb="min(t)",
                last_t="max(t)",
                seen="map_from_entries(collect_list(struct(t, obs)))",
            )
        )
        .selectExpr(
            *TIME_AXIS_COLUMNS,
            "comb",
            "seen",
            f"explode(sequence(comb - {max_shift}, last_t + {max_shift}, {step}L)) AS t",
        )
        .selectExpr(*TIME_AXIS_COLUMNS, "comb", "t", "try_element_at(seen, t) AS obs")
    )
    grid_window = Window.partitionBy("comb", *SERIES_NO_KEYS).orderBy("t")
    shifted = array(
        *(
            lead("sim", shift // SHIFT_STEP_MINUTES).over(grid_window)
            for shift in shifts
        )
    )
    stddev_exprs = {
        shift: f"stddev_pop(shifted[{index}] - obs)"
        for index, shift in enumerate(shifts)
    }
    candidates_sql = ", ".join(
        f"struct(round({stddev_sql}, 9) AS rounded, {abs(shift)} AS size, {shift} AS shift, {stddev_sql} AS spread)"
        for shift, stddev_sql in stddev_exprs.items()
    )
    best_shifts = (
        alignment.simulated_at(grid_points)
        .withColumn("shifted", shifted)
        .filter(
            f"obs IS NOT NULL AND shifted[0] IS NOT NULL AND shifted[{len(shifts) - 1}] IS NOT NULL"
        )
        .groupBy(*SERIES_NO_KEYS)
        .agg(
            *named_exprs(
                n_points="count(*)",
                best=f"least({candidates_sql})",
                unshifted_spread_m=stddev_exprs[0],
            )
        )
        .filter(col("n_points") >= MIN_POINTS)
    )
    return alignment.named(best_shifts).selectExpr(
        *SERIES_KEYS,
        "n_points",
        "best.shift AS best_shift_minutes",
        "best.spread AS best_spread_m",
        "unshifted_spread_m",
    )


def best_time_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag of the simulated water level at each station in minutes (positive means late)."""
    return find_best_time_shifts(
        Validation.of(spark, data_dir, WATERLEVEL).alignment
    ).drop("variable")


def _compute_dtw_costs(
    t: np.ndarray, obs: np.ndarray, sim: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute dynamic time warping costs (Sakoe and Chiba, 1978) for a batch of days, one NaN-padded column each.

    The cost matrix is filled by anti-diagonals, whose cells are independent of each other. Each diagonal is
    indexed by observation index plus one, reserving row 0 for the boundary condition before the first point.
    """
    length, days = t.shape
    band = next(
        gap
        for gap in range(1, length + 1)
        if not (t[gap:] - t[: length - gap] <= MAX_WARP).any()
    )
    prev2, prev = np.full((2, length + 1, days), np.inf)
    prev2[0] = 0.0
    costs = np.empty(days)
    for diagonal in range(2 * length - 1):
        first = max(0, diagonal - length + 1, (diagonal - band) // 2)
        i = np.arange(first, diagonal - first + 1)
        j = diagonal - i
        min_prev_cost = np.minimum(np.minimum(prev[i], prev[i + 1]), prev2[i])
        current = np.full_like(prev, np.inf)
        current[i + 1] = np.where(
            np.abs(t[i] - t[j]) <= MAX_WARP,
            min_prev_cost + np.abs(obs[i] - sim[j]),
            np.inf,
        )
        is_last_diagonal = 2 * (sizes - 1) == diagonal
        costs[is_last_diagonal] = current[diagonal // 2 + 1, is_last_diagonal]
        prev2, prev = prev, current
    return costs


def _compute_daily_dtw_costs(days: pa.Array) -> pa.Array:
    points = days.flatten()
    sizes = days.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    fields = [
        np.append(points.field(name).to_numpy(), np.nan) for name in ("t", "obs", "sim")
    ]
    size_buckets = np.ceil(np.log2(sizes))
    costs = np.empty(len(sizes))
    for bucket in np.unique(size_buckets):
        in_bucket = size_buckets == bucket
        offsets = np.arange(sizes[in_bucket].max())[:, None]
        index = np.where(offsets < sizes[in_bucket], starts[in_bucket] + offsets, -1)
        costs[in_bucket] = _compute_dtw_costs(
            *(field[index] for field in fields), sizes[in_bucket]
        )
    return pa.array(costs)


def compute_dtw_errors(pairs: DataFrame) -> DataFrame:
    """Compute the MAE per series and day, with and without time warping. A day has at most 1,440 pairs."""
    sorted_points_sql = "sort_array(collect_list(struct(t, obs, sim)))"
    warped_mae = arrow_udf(_compute_daily_dtw_costs, "double")("points") / col(
        "n_points"
    )
    return (
        pairs.groupBy(*SERIES_NO_KEYS, "day")
        .agg(
            *named_exprs(
                n_points="count(*)",
                mae_m="avg(abs(sim - obs))",
                points=sorted_points_sql,
            )
        )
        .filter(col("n_points") >= MIN_POINTS)
        .select(
            *SERIES_NO_KEYS,
            "day",
            "n_points",
            "mae_m",
            least(warped_mae, "mae_m").alias("warped_mae_m"),
        )
    )


def warped_hydrograph_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily water-level error after dynamic time warping of up to three hours."""
    alignment = Validation.of(spark, data_dir, WATERLEVEL).alignment
    return alignment.named(compute_dtw_errors(alignment.pairs)).select(
        "run_id",
        "station_id",
        from_micros("day").alias("day_start"),
        "n_points",
        "mae_m",
        "warped_mae_m",
    )


def peak_sampling_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each simulated peak is underestimated by sampling only at observation times."""
    alignment = Validation.of(spark, data_dir).alignment.stored()
    full_peaks = (
        alignment.packs.select(*SERIES_NO_KEYS, "t", "value")
        .selectExpr("*", "int(array_position(value, array_max(value))) - 1 AS top")
        .select(
            *SERIES_NO_KEYS,
            *named_exprs(
                top_value="value[top]",
                top_t="t[top]",
                first_t="t[0]",
                last_t="array_max(t)",
            ),
        )
        .groupBy(*SERIES_NO_KEYS)
        .agg(
            *peak_aggregates("top_value", "top_t"),
            *named_exprs(start_t="min(first_t)", end_t="max(last_t)"),
        )
        .withColumnsRenamed({"peak_value": "full_peak", "peak_t": "full_peak_t"})
    )
    peaks = (
        join_in_period(alignment.pairs, full_peaks, SERIES_NO_KEYS)
        .groupBy(*SERIES_NO_KEYS, "full_peak", "full_peak_t")
        .agg(
            *peak_aggregates("sim"),
            *named_exprs(
                minutes_to_nearest_pair=f"min(abs(t - full_peak_t)) / {MINUTE}"
            ),
        )
    )
    return alignment.named(peaks).select(
        *SERIES_KEYS,
        col("peak_value").alias("paired_peak"),
        from_micros("peak_t").alias("paired_peak_time"),
        "full_peak",
        from_micros("full_peak_t").alias("full_peak_time"),
        expr("greatest(full_peak - peak_value, 0D) AS loss"),
        "minutes_to_nearest_pair",
    )


def flood_wave_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed and simulated travel time of the flood peak from each gauge to the next downstream."""
    gauges = (
        Validation.of(spark, data_dir, WATERLEVEL)
        .scores.filter("n_points > 0 AND kp IS NOT NULL")
        .withColumns(
            {"obs_t": to_micros("obs_peak_time"), "sim_t": to_micros("sim_peak_time")}
        )
    )
    river_keys = ["run_id", "river_name"]
    lead_cols = ["station_id", "kp", "obs_t", "sim_t"]
    return with_next_values(
        gauges.select(*river_keys, *lead_cols),
        river_keys,
        [desc("kp"), "station_id"],
        lead_cols,
    ).selectExpr(
        "run_id",
        "station_id AS upstream_station_id",
        "next_station_id AS downstream_station_id",
        "river_name",
        "kp - next_kp AS distance_km",
        f"(next_obs_t - obs_t) / {HOUR} AS obs_travel_hours",
        f"(next_sim_t - sim_t) / {HOUR} AS sim_travel_hours",
        "sim_travel_hours - obs_travel_hours AS travel_error_hours",
    )
