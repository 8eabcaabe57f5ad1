"""Break down a station's error by component, by day, over a trailing window and by cumulative volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from gaugeline.functions.clock import HOUR, from_micros
from gaugeline.functions.columns import named_exprs
from gaugeline.operators.metrics import compute_series_metrics, trapezoid_area_sql
from gaugeline.operators.ordered import with_neighbours, with_running_sums
from gaugeline.plans.validation import Validation
from gaugeline.session import materialize
from gaugeline.variables import DISCHARGE, SERIES_KEYS, SERIES_NO_KEYS, WATERLEVEL

TRAILING_WINDOW = 6 * HOUR

_ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Accuracy for percentile_approx: the maximum relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def efficiency_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' Kling-Gupta components and its MSE decomposed into offset, amplitude and timing terms."""
    alignment = Validation.of(spark, data_dir).alignment
    return alignment.named(alignment.metrics).select(
        *SERIES_KEYS,
        "n_points",
        "r",
        "alpha",
        "beta",
        *named_exprs(
            mse="squared_error_sum / n_points",
            offset_part="pow(bias_m, 2)",
            amplitude_part="pow(sim_sd - obs_sd, 2)",
            timing_part="if(r IS NULL, 0D, 2 * (sim_sd * obs_sd - co_scatter / n_points))",
        ),
    )


def daily_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per series and calendar day to show when a long simulation diverges from the observations."""
    alignment = Validation.of(spark, data_dir).alignment
    return alignment.named(
        compute_series_metrics(alignment.pairs, [*SERIES_NO_KEYS, "day"])
    ).select(
        *SERIES_KEYS,
        from_micros("day").alias("day_start"),
        "n_points",
        *named_exprs(rmse="rmse_m", bias="bias_m", nse="nse", peak_diff="peak_diff_m"),
    )


def add_trailing_errors(
    pairs: DataFrame, window_length: int = TRAILING_WINDOW
) -> DataFrame:
    """Add each pair's error and the count, bias and RMSE over the trailing window ``(t - window_length, t]``.

    Spark re-aggregates a sliding frame for every row, which is slow on dense series. Instead, time is split into
    panes of the window length, so each window is a prefix of one pane plus a suffix of the previous pane. Both
    are running sums, which avoids the precision loss of subtracting cumulative totals.
    """
    terms = {"points": "1", "total": "error_m", "squares": "error_m * error_m"}
    pane_spec = "PARTITION BY pane, series_no ORDER BY offset"
    suffix_sums = {
        name: f"sum(if(is_own, 0, {term})) OVER ({pane_spec} DESC, is_own DESC)"
        for name, term in terms.items()
    }
    prefix_sums = {
        name: f"sum({term}) OVER ({pane_spec})" for name, term in terms.items()
    }
    return (
        pairs.selectExpr(
            "*", "sim - obs AS error_m", f"pmod(t, {window_length}L) AS offset"
        )
        .selectExpr(
            "*",
            f"stack(2, t - offset, true, t - offset + {window_length}L, false) AS (pane, is_own)",
        )
        .select("*", *named_exprs(**suffix_sums))
        .filter("is_own")
        .withColumns({name: expr(f"{name} + {prefix_sums[name]}") for name in terms})
        .select(
            *pairs.columns,
            "error_m",
            *named_exprs(
                window_points="points",
                window_bias_m="total / points",
                window_rmse_m="sqrt(squares / points)",
            ),
        )
    )


def rolling_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the water-level error over a trailing six-hour window at every observation."""
    return add_trailing_errors(Validation.of(spark, data_dir, WATERLEVEL).pairs).select(
        "run_id",
        "station_id",
        from_micros("t").alias("ts"),
        "error_m",
        "window_points",
        "window_bias_m",
        "window_rmse_m",
    )


def add_cumulative_volumes(pairs: DataFrame) -> DataFrame:
    """Add the cumulative observed and simulated volumes since the first pair of each series."""
    steps = with_neighbours(
        materialize(pairs, "pairs"), SERIES_NO_KEYS, "block", ["t", "obs", "sim"]
    )
    step_volumes = {
        f"{value_col}_volume_m3": expr(
            f"coalesce({trapezoid_area_sql('prev_t', f'prev_{value_col}', 't', value_col)}, 0D)"
        )
        for value_col in ("obs", "sim")
    }
    return with_running_sums(steps, SERIES_NO_KEYS, "block", step_volumes).select(
        *pairs.columns, *step_volumes
    )


def cumulative_volume_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and simulated mass curves, which show when volume error accumulates during a flood."""
    return add_cumulative_volumes(
        Validation.of(spark, data_dir, DISCHARGE).pairs
    ).select(
        "run_id",
        "station_id",
        from_micros("t").alias("ts"),
        "obs_volume_m3",
        "sim_volume_m3",
        expr(
            "100 * try_divide(sim_volume_m3 - obs_volume_m3, obs_volume_m3) AS volume_diff_percent"
        ),
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum absolute error and its quantiles per run and variable, using mergeable quantile sketches."""
    abs_error = F.abs(col("sim") - col("obs"))
    quantiles = percentile_approx(
        abs_error, list(_ERROR_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        Validation.of(spark, data_dir)
        .pairs.groupBy("run_id", "variable")
        .agg(
            count("*").alias("n_points"),
            F.max(abs_error).alias("max_abs_error"),
            *(quantiles[i].alias(name) for i, name in enumerate(_ERROR_QUANTILES)),
        )
    )
