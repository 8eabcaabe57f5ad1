"""Error metrics for paired observed and simulated series.

Pairs are first aggregated into *moments* per series and time block. Moments merge exactly (Chan, Golub and LeVeque,
1983), so no single task processes a whole long series, and streaming jobs recompute only the blocks that changed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag

from gaugeline.functions.clock import HOUR, SECOND, from_micros
from gaugeline.functions.columns import named_exprs, finite_or_null

_SIDES = ("obs", "sim")

METRIC_COLUMNS = (
    "n_points",
    "rmse_m",
    "mae_m",
    "bias_m",
    "nse",
    "kge",
    "pbias_percent",
    "obs_peak_m",
    "obs_peak_time",
    "sim_peak_m",
    "sim_peak_time",
    "peak_diff_m",
    "peak_time_diff_hours",
    "obs_volume_m3",
    "sim_volume_m3",
    "volume_diff_percent",
)


def trapezoid_area_sql(
    start_t: str, start_value: str, end_t: str, end_value: str
) -> str:
    """Return a SQL expression for the area under a linear segment, with time converted to seconds."""
    return f"({start_value} + {end_value}) / 2 * (({end_t} - {start_t}) / {SECOND})"


def _build_obs_sim_columns(**templates: str) -> list[Column]:
    """Build ``obs_<name>`` and ``sim_<name>`` columns, replacing ``{0}`` in each SQL template with ``obs`` or ``sim``."""
    return named_exprs(
        **{
            f"{side}_{name}": template.format(side)
            for name, template in templates.items()
            for side in _SIDES
        }
    )


def compute_block_moments(
    pairs: DataFrame, keys: Sequence[str], block: str = "block"
) -> DataFrame:
    """Aggregate pairs into sums, centred sums of squares, extrema, endpoints and volumes per series and block."""
    block_window = Window.partitionBy(*keys, block).orderBy("t")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_pairs = pairs.select(
        "*",
        *(
            lag(name).over(block_window).alias(f"prev_{name}")
            for name in ("t", *_SIDES)
        ),
        *(F.max(side).over(full_block_window).alias(f"{side}_top") for side in _SIDES),
    )
    return lagged_pairs.groupBy(*keys, block).agg(
        *named_exprs(
            n_points="count(*)",
            first_t="min(t)",
            last_t="max(t)",
            error_sum="sum(sim - obs)",
            absolute_error_sum="sum(abs(sim - obs))",
            squared_error_sum="sum((sim - obs) * (sim - obs))",
            co_scatter="covar_pop(obs, sim) * count(*)",
        ),
        *_build_obs_sim_columns(
            sum="sum({0})",
            scatter="var_pop({0}) * count(*)",
            low="min({0})",
            peak="max({0})",
            peak_t="min(if({0} = {0}_top, t, NULL))",
            first="min_by({0}, t)",
            last="max_by({0}, t)",
            volume=f"coalesce(sum({trapezoid_area_sql('prev_t', 'prev_{0}', 't', '{0}')}), 0D)",
        ),
    )


def merge_block_moments(
    block_moments: DataFrame, keys: Sequence[str], block: str = "block"
) -> DataFrame:
    """Merge block moments into one row per series, including the volume between consecutive blocks."""
    series_window = Window.partitionBy(*keys).orderBy(block)
    full_series_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_points = F.sum("n_points").over(full_series_window)
    lagged_moments = block_moments.select(
        "*",
        *(
            lag(name).over(series_window).alias(f"prev_{name}")
            for name in ("last_t", "obs_last", "sim_last")
        ),
        *(
            F.max(f"{side}_peak").over(full_series_window).alias(f"{side}_top")
            for side in _SIDES
        ),
        *(
            (F.sum(f"{side}_sum").over(full_series_window) / total_points).alias(
                f"{side}_mean"
            )
            for side in _SIDES
        ),
    ).select("*", *_build_obs_sim_columns(shift="{0}_sum / n_points - {0}_mean"))
    gap_volume_sql = trapezoid_area_sql(
        "prev_last_t", "prev_{0}_last", "first_t", "{0}_first"
    )
    return lagged_moments.groupBy(*keys).agg(
        *named_exprs(
            n_points="sum(n_points)",
            first_t="min(first_t)",
            last_t="max(last_t)",
            error_sum="sum(error_sum)",
            absolute_error_sum="sum(absolute_error_sum)",
            squared_error_sum="sum(squared_error_sum)",
            co_scatter="sum(co_scatter + n_points * obs_shift * sim_shift)",
        ),
        *_build_obs_sim_columns(
            sum="sum({0}_sum)",
            scatter="sum({0}_scatter + n_points * {0}_shift * {0}_shift)",
            low="min({0}_low)",
            peak="max({0}_peak)",
            peak_t="min(if({0}_peak = {0}_top, {0}_peak_t, NULL))",
            volume=f"sum({{0}}_volume + coalesce({gap_volume_sql}, 0D))",
        ),
    )


def with_metrics(moments: DataFrame) -> DataFrame:
    """Add ``METRIC_COLUMNS`` and the Kling-Gupta components ``r``, ``alpha`` and ``beta`` to moments.

    Errors are simulated minus observed, except that ``pbias_percent`` is positive when the simulation
    underestimates. A series is treated as constant when its minimum equals its maximum, regardless of rounding
    error in its centred sum of squares. Undefined metrics are null.
    """
    components = moments.select(
        "*",
        *_build_obs_sim_columns(
            sd="if({0}_low = {0}_peak, 0D, sqrt({0}_scatter / n_points))",
            peak_m="{0}_peak",
            volume_m3="if(n_points > 1, {0}_volume, NULL)",
        ),
        *(from_micros(f"{side}_peak_t").alias(f"{side}_peak_time") for side in _SIDES),
    ).select(
        "*",
        *named_exprs(
            r="try_divide(co_scatter / n_points, obs_sd * sim_sd)",
            alpha="try_divide(sim_sd, obs_sd)",
            beta="try_divide(sim_sum, obs_sum)",
        ),
    )
    metric_exprs = {
        "rmse_m": "sqrt(squared_error_sum / n_points)",
        "mae_m": "absolute_error_sum / n_points",
        "bias_m": "error_sum / n_points",
        "nse": "if(obs_low < obs_peak, 1 - try_divide(squared_error_sum, obs_scatter), NULL)",
        "kge": "1 - sqrt(pow(r - 1, 2) + pow(alpha - 1, 2) + pow(beta - 1, 2))",
        "pbias_percent": "100 * try_divide(0 - error_sum, obs_sum)",
        "peak_diff_m": "sim_peak - obs_peak",
        "peak_time_diff_hours": f"(sim_peak_t - obs_peak_t) / {HOUR}",
        "volume_diff_percent": "100 * try_divide(sim_volume_m3 - obs_volume_m3, obs_volume_m3)",
    }
    return components.withColumns(
        {name: finite_or_null(expr) for name, expr in metric_exprs.items()}
    )


def compute_series_metrics(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of moments and metrics for each series in ``pairs``."""
    return with_metrics(merge_block_moments(compute_block_moments(pairs, keys), keys))
