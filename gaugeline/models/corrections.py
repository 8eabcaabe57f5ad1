"""Simulation corrections, trained on the first 75% of each series and evaluated on the rest."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gaugeline.functions.clock import HOUR, SPAN, from_micros
from gaugeline.functions.columns import named_exprs
from gaugeline.operators.ordered import assign_overlapping_blocks, with_running_sums
from gaugeline.operators.skew import join_in_period
from gaugeline.plans.validation import Validation
from gaugeline.session import materialize
from gaugeline.variables import SERIES_KEYS, SERIES_NO_KEYS, WATERLEVEL

MIN_TRAINING_PAIRS = 12
LEAD_TIME = HOUR

_LOOKBACK_HOURS = 3
# An hourly change in the error above this threshold indicates a gauge fault rather than a trend.
_TYPICAL_DRIFT_M = 0.5
_MAX_CHANGE_M = 20.0
_RIDGE_PENALTY = 1e-4


def _with_train_test_split(df: DataFrame) -> DataFrame:
    """Add ``is_training``, which is true for the earliest 75% of each series."""
    numbered = with_running_sums(df, SERIES_NO_KEYS, "block", {"row_no": lit(1)})
    return numbered.select(
        *df.columns, F.expr("row_no <= 3 * row_no_total DIV 4 AS is_training")
    )


def fit_linear_corrections(pairs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of observed on simulated values per series and report its test RMSE."""
    pairs = materialize(pairs, "pairs")
    train_filter = "FILTER (WHERE is_training)"
    fits = (
        _with_train_test_split(pairs)
        .groupBy(*SERIES_NO_KEYS)
        .agg(
            *named_exprs(
                train_points="count_if(is_training)",
                varies=f"min(sim) {train_filter} < max(sim) {train_filter}",
                slope=f"regr_slope(obs, sim) {train_filter}",
                intercept=f"regr_intercept(obs, sim) {train_filter}",
                start_t="min(t) FILTER (WHERE NOT is_training)",
                end_t="max(t)",
            )
        )
        .filter(f"train_points >= {MIN_TRAINING_PAIRS} AND varies")
    )
    return (
        join_in_period(pairs, fits, SERIES_NO_KEYS)
        .groupBy(*SERIES_KEYS)
        .agg(
            *named_exprs(
                train_points="max(train_points)",
                test_points="count(*)",
                slope="max(slope)",
                intercept="max(intercept)",
                raw_rmse="sqrt(avg(pow(sim - obs, 2)))",
                corrected_rmse="sqrt(avg(pow(intercept + slope * sim - obs, 2)))",
            )
        )
    )


def linear_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear bias correction per station and evaluate it on later observations."""
    return fit_linear_corrections(Validation.of(spark, data_dir).pairs)


def _clip_sql(expr: str, size: float) -> str:
    return f"least(greatest(coalesce({expr}, 0D), -{size}D), {size}D)"


def _build_forecast_features() -> dict[str, str]:
    """Build SQL for the features known at issue time. ``obs_k`` and ``sim_k`` lag the target by k hours."""
    drift, prev_drift = (
        f"(obs_{k} - sim_{k}) - (obs_{k + 1} - sim_{k + 1})" for k in (1, 2)
    )
    prev_drift_is_typical = f"abs({prev_drift}) <= {_TYPICAL_DRIFT_M}D"
    return {
        "drift": _clip_sql(
            f"if(abs({drift}) <= {_TYPICAL_DRIFT_M}D, {drift}, NULL)", _TYPICAL_DRIFT_M
        ),
        "earlier_drift": _clip_sql(
            f"if({prev_drift_is_typical}, {prev_drift}, NULL)", _TYPICAL_DRIFT_M
        ),
        "fresh_jump": _clip_sql(
            f"if(abs({drift}) > {_TYPICAL_DRIFT_M}D AND {prev_drift_is_typical}, {drift}, NULL)",
            _MAX_CHANGE_M,
        ),
        "coming_rise": _clip_sql("sim - sim_1", _MAX_CHANGE_M),
        "recent_rise": _clip_sql("coalesce(sim_1 - sim_2, sim - sim_1)", _MAX_CHANGE_M),
    }


def forecast_errors(pairs: DataFrame) -> DataFrame:
    """Forecast the held-out observations one hour ahead, with a ``baseline`` that carries the last error forward.

    A single ridge regression over all series predicts the change in error from its recent drift and the
    simulated rise. To avoid leakage, no feature uses observations after the issue time.
    """
    time_window = Window.partitionBy(*SERIES_NO_KEYS, "block").orderBy("t")
    lag_columns = {
        f"{column}_{hours}": F.max(column).over(
            time_window.rangeBetween(-hours * LEAD_TIME, -hours * LEAD_TIME)
        )
        for hours in range(1, _LOOKBACK_HOURS + 1)
        for column in ("obs", "sim")
    }
    features = _build_forecast_features()
    samples = materialize(
        assign_overlapping_blocks(pairs, SPAN, look_back=_LOOKBACK_HOURS * LEAD_TIME)
        .withColumns(lag_columns)
        .filter("at_home AND obs_1 IS NOT NULL")
        .select(
            *pairs.columns, *named_exprs(baseline="sim + (obs_1 - sim_1)", **features)
        ),
        "forecast-cases",
    )
    samples = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        materialize(_with_train_test_split(samples), "forecast-cases")
    )
    train_df = samples.filter("is_training")
    test_df = samples.filter("NOT is_training")
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", lit(0.0))
    else:
        regression = LinearRegression(
            solver="normal", fitIntercept=False, regParam=_RIDGE_PENALTY
        )
        labelled_df = train_df.withColumn(
            "label", F.expr(_clip_sql("obs - baseline", _MAX_CHANGE_M))
        )
        predictions = regression.fit(labelled_df).transform(test_df)
    return predictions.selectExpr(
        *pairs.columns, "baseline", "baseline + prediction AS forecast"
    )


def level_error_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the simulated water level one hour ahead using the model's recent errors."""
    return forecast_errors(Validation.of(spark, data_dir, WATERLEVEL).pairs).select(
        "run_id",
        "station_id",
        from_micros("t").alias("ts"),
        "obs",
        "sim",
        "baseline",
        "forecast",
    )
