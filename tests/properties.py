"""Brute-force property checks for jobs whose results cannot be expressed as a SQL definition.

Each check takes a job's result and the directory containing its raw input tables.
"""

import math
import xml.etree.ElementTree
from pathlib import Path

import numpy as np
import pandas as pd

from gaugeline import sql_definitions
from tests.support import DEFINITIONS, assert_same_rows, run_sql_definition, run_sql

RUN_STATION_KEYS = ["run_id", "station_id"]


def _load_level_pairs(data_dir: str) -> pd.DataFrame:
    return (
        run_sql_definition("aligned_series", data_dir)
        .query("variable == 'waterlevel'")
        .sort_values("ts")
    )


def _rms(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def _assert_quantile(
    estimate: float, values: np.ndarray, quantile: float, slack: float
) -> None:
    ranks = np.flatnonzero(np.isclose(np.sort(values), estimate, rtol=0, atol=1e-9)) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= slack * len(values) + 1


def approx_duration_curves(result: pd.DataFrame, data_dir: str) -> None:
    values_by_series = run_sql_definition("ingest_observations", data_dir).groupby(
        ["station_id", "variable"]
    )["value"]
    assert len(result) == values_by_series.ngroups
    for station_id, variable, count, *estimates in result.itertuples(index=False):
        values = values_by_series.get_group((station_id, variable)).to_numpy()
        assert count == len(values) and estimates == sorted(estimates)
        for estimate, quantile in zip(
            estimates, (0.05, 0.25, 0.5, 0.75, 0.95), strict=True
        ):
            _assert_quantile(estimate, values, quantile, 0.01)


def approx_error_quantiles(result: pd.DataFrame, data_dir: str) -> None:
    errors_by_run = (
        run_sql_definition("aligned_series", data_dir)
        .eval("size = abs(sim - obs)")
        .groupby(["run_id", "variable"])["size"]
    )
    assert len(result) == errors_by_run.ngroups
    for run_id, variable, count, max_error, *estimates in result.itertuples(
        index=False
    ):
        abs_errors = errors_by_run.get_group((run_id, variable)).to_numpy()
        assert count == len(abs_errors) and math.isclose(max_error, abs_errors.max())
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            _assert_quantile(estimate, abs_errors, quantile, 0.002)


def approx_archive_coverage(result: pd.DataFrame, data_dir: str) -> None:
    downloads = run_sql_definition("parsed_downloads", data_dir).dropna(
        subset=["ts", "value"]
    )
    hour = downloads.ts.dt.strftime("%Y-%m-%d %H")
    downloads["item"] = downloads.station_id + " " + hour
    periods = pd.concat(
        [
            downloads.assign(period=period)
            for period in (hour.str[:7], hour.str[:4], "all")
        ]
    )
    exact = periods.groupby(["variable", "period"]).agg(
        raw_rows=("item", "size"),
        stations=("station_id", "nunique"),
        station_hours=("item", "nunique"),
    )
    estimated = result.set_index(["variable", "period"]).sort_index()
    assert estimated.raw_rows.equals(exact.raw_rows)
    assert ((estimated - exact).abs() <= np.maximum(0.05 * exact, 3)).all(axis=None)


def warped_hydrograph_distance(result: pd.DataFrame, data_dir: str) -> None:
    pairs, expected = _load_level_pairs(data_dir), []
    for key, day in pairs.groupby([*RUN_STATION_KEYS, pairs.ts.dt.floor("D")]):
        hours, obs, sim = (
            ((day.ts - key[-1]).dt.total_seconds() / 3600).tolist(),
            day.obs.tolist(),
            day.sim.tolist(),
        )
        cost, n = {(-1, -1): 0.0}, len(day)
        for i, j in (
            (i, j)
            for i in range(n)
            for j in range(n)
            if abs(hours[i] - hours[j]) <= 3 + 1e-9
        ):
            prev_cost = min(
                cost.get(cell, math.inf)
                for cell in ((i - 1, j), (i, j - 1), (i - 1, j - 1))
            )
            cost[i, j] = prev_cost + abs(obs[i] - sim[j])
        if n >= 6:
            expected.append(
                (*key, n, (day.sim - day.obs).abs().mean(), cost[n - 1, n - 1] / n)
            )
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def assert_tightly_thinned(
    thinned: pd.DataFrame, original: pd.DataFrame, keys: list[str]
) -> None:
    """Assert that thinned series interpolate to within 2 cm, keep endpoints and peaks, and have few redundant points."""
    flagged = original.merge(
        thinned.assign(kept=1), how="left", on=[*keys, "ts", "value"]
    ).sort_values("ts")
    assert flagged.kept.count() == len(thinned)
    n_redundant = 0
    for _, series in flagged.groupby(keys):
        t = (series.ts - series.ts.min()).dt.total_seconds().to_numpy()
        values = series.value.to_numpy()
        retained_indices = np.flatnonzero(series.kept.notna())
        assert {0, values.argmax(), len(t) - 1} <= set(retained_indices)
        assert (
            np.abs(
                np.interp(t, t[retained_indices], values[retained_indices]) - values
            ).max()
            <= 0.02 + 1e-9
        )
        for left, middle, right in zip(
            retained_indices, retained_indices[1:], retained_indices[2:]
        ):
            interpolated = np.interp(
                t[left:right], t[[left, right]], values[[left, right]]
            )
            n_redundant += (
                middle != values.argmax()
                and np.abs(interpolated - values[left:right]).max() <= 0.02 + 1e-9
            )
    assert n_redundant <= len(thinned) / 10


def hydrograph_thinning(result: pd.DataFrame, data_dir: str) -> None:
    levels = run_sql_definition("ingest_solver_output", data_dir).query(
        "variable == 'waterlevel'"
    )
    assert_tightly_thinned(result, levels, ["run_id", "i_id"])


def nse_bootstrap_interval(result: pd.DataFrame, data_dir: str) -> None:
    intervals = result.set_index(RUN_STATION_KEYS)
    rng = np.random.default_rng(0)
    expected = []
    n_mismatches = 0
    for key, series in _load_level_pairs(data_dir).groupby(RUN_STATION_KEYS):
        block_ids, obs = (
            pd.factorize(series.ts.dt.floor("3h"))[0],
            (series.obs - series.obs.mean()).to_numpy(),
        )
        n_blocks, sq_errors = (
            block_ids.max() + 1,
            np.square(series.sim - series.obs).to_numpy(),
        )
        if n_blocks < 8 or series.obs.nunique() == 1:
            continue
        expected.append((*key, n_blocks, 1 - sq_errors.sum() / np.square(obs).sum()))
        weights = rng.multinomial(n_blocks, np.full(n_blocks, 1 / n_blocks), size=4000)
        n, obs_sum, obs_sum_sq, ss_res = (
            weights @ np.bincount(block_ids, term)
            for term in (None, obs, obs**2, sq_errors)
        )
        ss_tot = obs_sum_sq - obs_sum**2 / n
        nse_samples = 1 - ss_res[ss_tot > 1e-10] / ss_tot[ss_tot > 1e-10]
        bounds = np.quantile(nse_samples, [0.01, 0.12, 0.88, 0.99])
        bounds += (1e-9 + 1e-9 * np.abs(bounds)) * np.array([-1, 1, -1, 1])
        low, high = intervals.loc[key, ["nse_low", "nse_high"]]
        n_mismatches += not (
            bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
        )
    assert_same_rows(
        result.iloc[:, :4], pd.DataFrame(expected, columns=result.columns[:4])
    )
    assert n_mismatches <= math.ceil(len(result) / 100)


def assert_optimal_blend(members: pd.DataFrame, errors: pd.DataFrame) -> None:
    """Assert that the blend weights meet the first-order optimality condition, which is sufficient by convexity."""
    members = members.set_index("run_id").loc[errors.columns]
    blend_errors = errors.to_numpy() @ members.weight.to_numpy()
    assert members.weight.min() >= 0 and math.isclose(members.weight.sum(), 1)
    assert (
        members.n_points == len(errors)
    ).all() and members.blend_rmse_m.nunique() == 1
    assert np.allclose(members.member_rmse_m, errors.apply(_rms)) and np.allclose(
        members.blend_rmse_m, _rms(blend_errors)
    )
    assert _rms(blend_errors) <= 1e-9 or _rms(blend_errors) ** 2 <= 1.001 * (
        blend_errors @ errors.to_numpy()
    ).min() / len(errors)


def ensemble_blend_weights(result: pd.DataFrame, data_dir: str) -> None:
    pairs = _load_level_pairs(data_dir).merge(
        run_sql("SELECT run_id, study FROM model_runs", data_dir)
    )
    expected_count = 0
    for study, members in pairs.eval("error = sim - obs").groupby("study"):
        errors = members.pivot(
            index=["station_id", "ts"], columns="run_id", values="error"
        ).dropna()
        if len(errors) and len(errors.columns) > 1:
            assert_optimal_blend(result[result.study == study], errors)
            expected_count += len(errors.columns)
    assert len(result) == expected_count


def rating_curve_fit(result: pd.DataFrame, data_dir: str) -> None:
    points = run_sql_definition("stream_stage_discharge_pairs", data_dir).merge(
        run_sql_definition("suspect_readings", data_dir), how="left"
    )
    stations = points[points.kind.isna() & (points.discharge_m3s > 0)].groupby(
        "station_id"
    )
    assert set(result.station_id) == {
        key
        for key, rows in stations
        if len(rows) >= 30 and rows.level_m.nunique() >= 10
    }
    for fit in result.itertuples():
        h, q = (
            stations.get_group(fit.station_id)[["level_m", "discharge_m3s"]]
            .to_numpy()
            .T
        )
        assert (fit.n_points, fit.h_min, fit.h_max) == (len(h), h.min(), h.max())
        assert h.min() - 10 <= fit.h0 <= h.min() - 0.01
        assert math.isclose(
            fit.log_rmse,
            _rms(fit.ln_a + fit.b * np.log(h - fit.h0) - np.log(q)),
            abs_tol=1e-7,
        )
        candidates = (
            np.log(h - h.min() + depth) for depth in np.geomspace(0.01, 10, 300)
        )
        min_rmse = min(
            _rms(np.polyval(np.polyfit(x, np.log(q), 1), x) - np.log(q))
            for x in candidates
        )
        assert fit.log_rmse <= min_rmse + 1e-6


def level_error_forecast(result: pd.DataFrame, data_dir: str) -> None:
    pairs = _load_level_pairs(data_dir)
    lagged = pairs.assign(
        ts=pairs.ts + pd.Timedelta(hours=1), error=pairs.obs - pairs.sim
    )
    cases = (
        pairs.merge(lagged[[*RUN_STATION_KEYS, "ts", "error"]])
        .sort_values("ts")
        .eval("baseline = sim + error")
    )
    series = cases.groupby(RUN_STATION_KEYS)
    held_out = cases[series.cumcount() >= 3 * series.ts.transform("size") // 4]
    assert_same_rows(result.drop(columns="forecast"), held_out[result.columns[:-1]])
    assert np.isfinite(result.forecast).all()
    assert _rms(result.forecast - result.obs) < _rms(result.baseline - result.obs)


def assert_clusters_converged(result: pd.DataFrame) -> None:
    """Assert five clusters (given enough distinct points), largest first, with each row assigned to its nearest centroid."""
    feature_cols = ["r", "alpha", "beta"]
    clusters = result.groupby("cluster_no")[feature_cols]
    assert list(clusters.groups) == list(
        range(1, min(5, len(result[feature_cols].drop_duplicates())) + 1)
    )
    assert clusters.size().is_monotonic_decreasing
    assert np.allclose(
        clusters.transform("mean"), result[[f"centre_{col}" for col in feature_cols]]
    )
    distances = np.linalg.norm(
        result[feature_cols].to_numpy()[:, None] - clusters.mean().to_numpy(), axis=2
    )
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_no - 1]
    )
    assert (result.distance <= distances.min(axis=1) + 0.01).all()


def error_pattern_clusters(result: pd.DataFrame, data_dir: str) -> None:
    points = (
        run_sql_definition("efficiency_components", data_dir)
        .query("variable == 'discharge' and n_points >= 10")
        .dropna()
    )
    clipped = points.assign(alpha=points.alpha.clip(0, 3), beta=points.beta.clip(0, 3))
    assert_same_rows(result.iloc[:, :5], clipped[result.columns[:5]])
    assert_clusters_converged(result)


def revision_risk_model(result: pd.DataFrame, data_dir: str) -> None:
    cases = run_sql_definition("review_cases", data_dir).query(
        "variable == 'waterlevel'"
    )
    expected = cases.assign(
        role=np.select(
            [cases.outcome == "pending", cases.ts.dt.day % 4 == 0],
            ["pending", "test"],
            "train",
        ),
        revised=cases.outcome.map(
            {"pending": None, "confirmed": False, "changed": True, "withdrawn": True}
        ),
    )
    assert_same_rows(result.drop(columns="risk"), expected[result.columns[:-1]])
    assert result.risk.between(0, 1).all()
    held_out = result[result.role == "test"]
    is_revised = held_out.revised.astype(bool)
    if min(is_revised.sum(), (~is_revised).sum()) >= 200:
        roc_auc = (
            held_out.risk.rank()[is_revised].mean() - (is_revised.sum() + 1) / 2
        ) / (~is_revised).sum()
        assert roc_auc >= 0.65


def resume_validation(result: pd.DataFrame, data_dir: str) -> None:
    scores = run_sql_definition("station_scores", data_dir).groupby("run_id")
    expected = run_sql_definition("validate_runs", data_dir).set_index("run_id")[
        ["status"]
    ]
    expected["score_rows"] = scores.size()
    expected["unmatched_rows"] = (
        run_sql_definition("unmatched_stations", data_dir).groupby("run_id").size()
    )
    expected["n_points"] = scores.n_points.sum()
    assert_same_rows(
        result.drop(columns="attempt"),
        expected.fillna(0).assign(times_finished=1).reset_index(),
    )
    assert set(result.attempt) == {1, 2}


def revalidate_after_downloads(result: pd.DataFrame, data_dir: str) -> None:
    old_downloads_sql = (
        f"FROM ({DEFINITIONS['parsed_downloads']}) WHERE retrieved_at < '2021-01-01'\n"
    )
    old_scores = run_sql(
        sql_definitions.build_statement(
            "station_scores", DEFINITIONS | {"parsed_downloads": old_downloads_sql}
        ),
        data_dir,
    )
    old_scores, new_scores = (
        scores.set_index([*RUN_STATION_KEYS, "variable"]).rename(
            columns={"index_score": "score"}
        )[["n_points", "nse", "score"]]
        for scores in (old_scores, run_sql_definition("station_scores", data_dir))
    )
    expected = (
        old_scores.add_prefix("old_")
        .join(new_scores.add_prefix("new_"), how="outer")
        .reset_index()
    )
    new_downloads = run_sql_definition("parsed_downloads", data_dir).query(
        "retrieved_at >= '2021-01-01'"
    )
    is_updated = (expected.station_id + expected.variable).isin(
        new_downloads.station_id + new_downloads.variable
    )
    expected["action"] = np.select(
        [expected.new_score.isna(), is_updated], ["deleted", "refreshed"], "kept"
    )
    assert_same_rows(
        result.fillna({"new_score": ""}),
        expected[result.columns].fillna({"new_score": ""}),
    )


def read_svg_texts(path: Path) -> list[str]:
    """Return the contents of an SVG file's text elements. The file must be well-formed XML."""
    return [
        node.text for node in xml.etree.ElementTree.parse(path).iterfind(".//{*}text")
    ]
