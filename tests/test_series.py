"""Test series alignment and metrics against hand-computed results."""

import math
from datetime import datetime, timedelta

import pytest

from gaugeline.operators.metrics import METRIC_COLUMNS
from gaugeline.plans.series import compare_series
from tests.support import make_df

START = datetime(2021, 7, 11)
PERFECT_SCORES = {
    "rmse_m": 0,
    "mae_m": 0,
    "bias_m": 0,
    "nse": 1,
    "kge": 1,
    "pbias_percent": 0,
    "volume_diff_percent": 0,
}

# Each case is (hourly observed values, hourly simulated values, subset of expected metrics).
CASES = {
    "perfect": (
        [4, 6, 9, 7],
        [4, 6, 9, 7],
        {"n_points": 4, "index_score": "Very good", **PERFECT_SCORES},
    ),
    "late peak": (
        [2, 6, 3, 1],
        [2, 3, 4, 8],
        {"peak_diff_m": 2, "peak_time_diff_hours": 2},
    ),
    "equal peaks": (
        [5, 1, 5, 1],
        [1, 5, 1, 5],
        {"obs_peak_time": START, "peak_time_diff_hours": 1},
    ),
    "a tenth too low": (
        [20, 50, 30],
        [18, 45, 27],
        {"pbias_percent": 10, "volume_diff_percent": -10, "bias_m": -10 / 3},
    ),
    "volumes": (
        [1, 3, 1],
        [2, 6, 2],
        {"obs_volume_m3": 14400, "sim_volume_m3": 28800, "kge": 1 - math.sqrt(2)},
    ),
    "constant gauge": (
        [0.1] * 7,
        [1, 2, 3, 4, 5, 6, 7],
        {"nse": None, "kge": None, "index_score": "No data"},
    ),
    "constant simulation": ([1, 2, 3], [2, 2, 2], {"nse": 0, "kge": None}),
    "no net flow": (
        [-1, 1],
        [0, 3],
        {"pbias_percent": None, "kge": None, "volume_diff_percent": None},
    ),
    "one pair": (
        [1],
        [3],
        {"rmse_m": 2, "nse": None, "kge": None, "obs_volume_m3": None},
    ),
    "gap in the simulation": (
        [0, 1, 2, 3, 4, 5],
        [0, None, math.nan, None, None, 5],
        {"n_points": 6, **PERFECT_SCORES},
    ),
    "gap in the record": (
        [2, None, None, None, 4],
        [2, 9, 9, 9, 4],
        {"n_points": 2, "sim_volume_m3": 43200, "sim_peak_m": 4},
    ),
    "no extrapolation": (
        [9, 1, 2, 9, 9],
        [None, 1, 2, None],
        {"n_points": 2, **PERFECT_SCORES},
    ),
    "no observations": ([], [1, 2], dict.fromkeys(METRIC_COLUMNS) | {"n_points": 0}),
    "no simulation": ([1, 2], [], {"n_points": 0, "index_score": "No data"}),
}


@pytest.fixture(
    scope="module",
    params=[timedelta(days=32), timedelta(hours=2)],
    ids=["one block", "many blocks"],
)
def compared(spark, request) -> dict:
    observed_df, simulated_df = (
        make_df(
            spark,
            [
                (name, START + timedelta(hours=hour), value)
                for name, case in CASES.items()
                for hour, value in enumerate(case[series_index])
            ],
            "name string, ts timestamp_ntz, value double",
        )
        for series_index in (0, 1)
    )
    return {
        row.name: row
        for row in compare_series(
            simulated_df, observed_df, ["name"], request.param
        ).collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_metrics(compared, name):
    for metric, expected in CASES[name][2].items():
        assert compared[name][metric] == (
            pytest.approx(expected) if isinstance(expected, int | float) else expected
        ), metric
