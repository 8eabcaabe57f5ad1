"""Compare any two sets of time series, independently of runs, stations or solver files."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from gaugeline.functions.clock import to_micros
from gaugeline.functions.columns import finite_or_null
from gaugeline.functions.grades import grade_columns
from gaugeline.operators.interpolation import interpolate
from gaugeline.operators.metrics import METRIC_COLUMNS, compute_series_metrics


def compare_series(
    simulated: DataFrame,
    observed: DataFrame,
    keys: Sequence[str],
    block_length: timedelta = timedelta(days=32),
) -> DataFrame:
    """Compute metrics and a grade for each series in either input. ``n_points`` is 0 if no values are paired.

    Both inputs must have the ``keys``, a ``timestamp_ntz`` ``ts`` that is unique within a series, and a ``value``.
    ``block_length`` sets the time span of a series that one task sorts and does not affect the result.
    """

    def prepare_series(df: DataFrame) -> DataFrame:
        valid_points = df.select(
            *keys, to_micros("ts").alias("t"), finite_or_null("value").alias("value")
        ).dropna()
        return valid_points.selectExpr(
            "*", f"t DIV {block_length // timedelta(microseconds=1)} AS block"
        )

    pairs = interpolate(
        prepare_series(simulated),
        prepare_series(observed).withColumnRenamed("value", "obs"),
        keys,
        name="sim",
    )
    all_keys = simulated.select(*keys).union(observed.select(*keys)).distinct()
    metrics = all_keys.join(
        compute_series_metrics(pairs.drop("prev_t"), keys), list(keys), "left"
    )
    return metrics.fillna({"n_points": 0}).select(
        *keys, *METRIC_COLUMNS, *grade_columns()
    )
