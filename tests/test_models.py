"""Edge-case tests for model fitting and hydrograph thinning."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from gaugeline.analyses.thinning import thin_columns
from gaugeline.functions.clock import HOUR, from_micros
from gaugeline.models.blending import best_mix, fit_blend_weights
from gaugeline.models.bootstrap import compute_nse_intervals
from gaugeline.models.corrections import forecast_errors
from gaugeline.models.error_patterns import cluster_patterns
from gaugeline.models.rating_curves import fit_rating_curves
from gaugeline.operators.solver_files import parse_header_columns, sliced_lines
from gaugeline.sources.tables import SCHEMAS
from tests.properties import (
    assert_optimal_blend,
    assert_clusters_converged,
    assert_tightly_thinned,
)
from tests.support import assert_same_rows, make_df, local


def make_hourly_pairs(spark, obs, sim):
    rows = (
        (1, "s", "waterlevel", 0, hour // 10, hour * HOUR, *values)
        for hour, values in enumerate(zip(obs, sim))
    )
    key_schema = "run_id bigint, station_id string, variable string, series_no bigint"
    return make_df(
        spark, rows, f"{key_schema}, block bigint, t bigint, obs double, sim double"
    )


@pytest.mark.parametrize("points, members", [(200, 8), (3, 12), (1, 2), (40, 40)])
def test_best_mix_handles_correlated_duplicate_and_unevenly_scaled_members(
    points, members
):
    rng = np.random.default_rng(points)
    for _ in range(50):
        shared_errors = rng.normal(size=(points, 1)) * rng.choice([0, 1, 100])
        errors = (shared_errors + rng.normal(size=(points, members))) * rng.choice(
            [0.01, 1, 1, 10], members
        )
        errors[:, -1] = errors[:, rng.integers(members)]
        weights = best_mix((errors.T @ errors).ravel())
        blend_errors = errors @ weights
        assert weights.min() >= 0 and math.isclose(weights.sum(), 1)
        assert (
            np.linalg.norm(blend_errors) <= 1e-9
            or blend_errors @ blend_errors <= 1.001 * (blend_errors @ errors).min()
        )


def test_blend_is_optimal_when_study_exceeds_working_set(spark):
    errors = pd.DataFrame(np.random.default_rng(1).normal(0.6, 1, size=(10, 14)))
    rows = (
        (run_id, "s", t, 0.0, error) for (t, run_id), error in errors.stack().items()
    )
    pairs_df = make_df(
        spark,
        rows,
        "run_id bigint, station_id string, t bigint, obs double, sim double",
    )
    studies_df = make_df(
        spark, ((run_id, "large") for run_id in errors), "run_id bigint, study string"
    )
    assert_optimal_blend(
        local(fit_blend_weights(pairs_df, studies_df, members_per_step=3)), errors
    )


def test_thinning_removes_redundant_segment_boundaries_in_flat_series(spark):
    rows = [
        (60 * step, 5.0, round(step / 400, 3), 1.0 if step == 37 else 0.0)
        for step in range(100)
    ]
    lines = ["catalog", "TIME,1,2,3", *(",".join(map(str, row)) for row in rows)]
    lines_df = make_df(
        spark,
        (("/f", i, line) for i, line in enumerate(lines, start=1)),
        SCHEMAS["solver_lines"],
    )
    columns_df = parse_header_columns(lines_df).withColumnRenamed("i_id", "column_no")
    thinned_df = thin_columns(
        sliced_lines(lines_df), columns_df, steps_per_stretch=25
    ).select("column_no", from_micros("t").alias("ts"), "value")
    values = [
        (i_id, pd.Timestamp(row[0], unit="s"), row[i_id])
        for row in rows
        for i_id in (1, 2, 3)
    ]
    assert_tightly_thinned(
        local(thinned_df),
        pd.DataFrame(values, columns=thinned_df.columns),
        ["column_no"],
    )


def test_rating_curve_recovers_exact_power_law(spark):
    rows = [
        (station_id, step / 10, 12 * (step / 10 + 0.7) ** 1.8)
        for station_id, n_points in (("a", 40), ("few", 29))
        for step in range(n_points)
    ]
    [fit] = fit_rating_curves(
        make_df(spark, rows, "station_id string, h double, q double")
    ).collect()
    assert (math.exp(fit.ln_a), fit.b, fit.h0) == pytest.approx(
        (12, 1.8, -0.7), rel=1e-3
    )
    assert fit.log_rmse < 1e-4


def test_bootstrap_does_not_depend_on_partitioning(spark):
    rng = random.Random(1)
    pairs_df = make_hourly_pairs(
        spark, *([rng.random() for _ in range(60)] for _ in range(2))
    )
    assert_same_rows(
        compute_nse_intervals(pairs_df.repartition(5)),
        compute_nse_intervals(pairs_df.orderBy(desc("t"))),
    )


def test_forecast_does_not_leak_future_observations(spark):
    sim = [math.sin(hour / 5) for hour in range(41)]
    obs = [math.sin(hour / 5 + 0.4) for hour in range(41)]
    original_df, perturbed_df = (
        forecast_errors(make_hourly_pairs(spark, values, sim)).drop("obs")
        for values in (obs, [*obs[:-1], 99.0])
    )
    assert_same_rows(original_df, perturbed_df)


@pytest.mark.parametrize("size", [2, 9], ids=["no training case", "nothing to learn"])
def test_forecast_falls_back_to_baseline(spark, size):
    forecasts = forecast_errors(
        make_hourly_pairs(spark, [1.0] * size, [3.0] * size)
    ).collect()
    assert forecasts and all(row.forecast == row.baseline == 1.0 for row in forecasts)


@pytest.mark.parametrize("positions", [1, 3, 5, 6])
def test_no_cluster_is_empty_when_most_points_are_identical(spark, positions):
    rows = [(0.1, 0.1, 0.1)] * 500 + [
        (0.1, 0.1 + i * 1e-6, 0.1) for i in range(1, positions)
    ]
    assert_clusters_converged(
        local(
            cluster_patterns(
                make_df(spark, rows, "r double, alpha double, beta double")
            )
        )
    )
