"""Stage-discharge curves of the form ``ln(q) = ln_a + b * ln(h - h0)``.

For a fixed ``h0`` the fit is a linear regression with a closed-form solution. ``h0`` is therefore found by
a coarse-to-fine grid search over all stations at once, with one aggregation per pass.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence

from gaugeline.analyses.records import flag_suspect_readings
from gaugeline.functions.columns import named_exprs
from gaugeline.operators.observations import parse_downloads, readings, pivot_readings
from gaugeline.session import materialize, spread
from gaugeline.sources.tables import Inputs

MIN_POINTS = 30
MIN_STAGES = 10
# Bounds on the depth of the zero-flow level below the lowest stage.
SHALLOWEST_M, DEEPEST_M = 0.01, 10.0

_SEARCH_PASSES = 4
_STEPS_EACH_SIDE = 16
_SALT_BUCKETS = 4


def _refine_grid_search(
    stages: DataFrame, fits: DataFrame, log_step: float
) -> DataFrame:
    """Evaluate log-spaced depths around each station's current best and keep the fit with the lowest residual."""
    station_columns = ["station_id", "n_points", "h_min", "h_max", "y_mean"]
    depth_sql = f"least(greatest(depth * exp(trial * {log_step}D), {SHALLOWEST_M}D), {DEEPEST_M}D)"
    return (
        spread(
            stages.join(fits.select(*station_columns, "depth"), "station_id"),
            "station_id",
            "lane",
        )
        .withColumn(
            "trial", explode(sequence(lit(-_STEPS_EACH_SIDE), lit(_STEPS_EACH_SIDE)))
        )
        .withColumn("depth", expr(depth_sql))
        # Offset x by the lowest stage and centre y on its mean to avoid catastrophic cancellation in the sums.
        .selectExpr("*", "log1p((h - h_min) / depth) AS x", "y - y_mean AS dy")
        .groupBy(*station_columns, "trial", "depth")
        .agg(
            *named_exprs(
                x_mean="sum(n * x) / sum(n)",
                xx="sum(n * x * x) - pow(sum(n * x), 2) / sum(n)",
                xy="sum(n * x * dy)",
                yy="sum(y_scatter + n * dy * dy)",
            )
        )
        .selectExpr("*", "coalesce(try_divide(xy, xx), 0D) AS b")
        .groupBy(*station_columns)
        .agg(expr("min(struct(yy - b * xy AS residual, depth, b, x_mean)) AS best"))
        .select(*station_columns, "best.*")
    )


def fit_rating_curves(points: DataFrame) -> DataFrame:
    """Fit a rating curve per station to its points (``station_id``, stage ``h``, positive discharge ``q``)."""
    stages = materialize(
        points.groupBy("station_id", "h").agg(
            *named_exprs(
                n="count(*)", y="avg(ln(q))", y_scatter="var_pop(ln(q)) * count(*)"
            )
        ),
        "stages",
    ).withColumn("lane", pmod(F.hash("h"), lit(_SALT_BUCKETS)))
    fits = (
        stages.groupBy("station_id")
        .agg(
            *named_exprs(
                n_points="sum(n)",
                stages="count(*)",
                h_min="min(h)",
                h_max="max(h)",
                y_mean="sum(n * y) / sum(n)",
            )
        )
        .filter(f"n_points >= {MIN_POINTS} AND stages >= {MIN_STAGES}")
        .withColumn("depth", lit(math.sqrt(SHALLOWEST_M * DEEPEST_M)))
    )
    log_step = math.log(DEEPEST_M / SHALLOWEST_M) / 2
    for _ in range(_SEARCH_PASSES):
        log_step /= _STEPS_EACH_SIDE
        fits = _refine_grid_search(stages, fits, log_step)
    return fits.selectExpr(
        "station_id",
        "n_points",
        "h_min",
        "h_max",
        "y_mean - b * (x_mean + ln(depth)) AS ln_a",
        "b",
        "h_min - depth AS h0",
        "sqrt(greatest(residual, 0D) / n_points) AS log_rmse",
    )


def rating_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's stage-discharge curve to simultaneous readings, excluding suspect stages."""
    pivoted = pivot_readings(readings(parse_downloads(Inputs(spark, data_dir))))
    levels = pivoted.filter("level_m IS NOT NULL").selectExpr(
        "station_id", "t", "level_m AS value", "discharge_m3s AS q"
    )
    return fit_rating_curves(
        flag_suspect_readings(levels)
        .filter("kind IS NULL AND q > 0")
        .withColumnRenamed("value", "h")
    )
