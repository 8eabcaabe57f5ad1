"""Aggregate station scores into per-run summaries and outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from gaugeline.functions.columns import named_exprs
from gaugeline.functions.grades import grade_columns
from gaugeline.variables import DISCHARGE, VARIABLES, WATERLEVEL, only

# Station metrics to average per run, mapped to the variables they are reported for.
_SUMMARY_MEANS = {
    "match_distance_m": VARIABLES,
    "rmse_m": (WATERLEVEL,),
    "bias_m": (WATERLEVEL,),
    "nse": VARIABLES,
    "kge": (DISCHARGE,),
    "pbias_percent": (DISCHARGE,),
    "peak_diff_m": VARIABLES,
    "peak_time_diff_hours": VARIABLES,
    "volume_diff_percent": (DISCHARGE,),
}


def summarize_scores(scores: DataFrame) -> DataFrame:
    """Compute unweighted metric means per run and variable over stations with data, and grade the mean NSE."""
    has_data = col("n_points") > 0
    variable = col("variable")
    means = (
        avg(when(has_data & variable.isin(*variables), col(name))).alias(name)
        for name, variables in _SUMMARY_MEANS.items()
    )
    counts = named_exprs(
        stations_with_data="count_if(n_points > 0)", n_points="sum(n_points)"
    )
    return (
        scores.groupBy("run_id", "variable")
        .agg(*counts, *means)
        .select("*", *grade_columns())
    )


def count_matches(matches: DataFrame) -> DataFrame:
    """Count the total (``stations``) and ``matched`` stations per run."""
    return matches.groupBy("run_id").agg(
        *named_exprs(stations="count(*)", matched="count_if(matched)")
    )


def build_run_outcomes(
    sources: DataFrame, matches: DataFrame, check_results: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return one row per run with its final status, station match counts and key metrics."""
    level_filter, discharge_filter = (
        f"FILTER (WHERE variable = '{variable}')" for variable in VARIABLES
    )
    key_metrics = summary.groupBy("run_id").agg(
        *named_exprs(
            level_stations=f"max(stations_with_data) {level_filter}",
            level_rmse_m=f"max(rmse_m) {level_filter}",
            level_nse=f"max(nse) {level_filter}",
            level_score=f"max(index_score) {level_filter}",
            discharge_stations=f"max(stations_with_data) {discharge_filter}",
            discharge_nse=f"max(nse) {discharge_filter}",
            discharge_kge=f"max(kge) {discharge_filter}",
        )
    )
    return (
        only(sources, DISCHARGE)
        .join(check_results, "run_id", "left")
        .join(count_matches(matches), "run_id", "left")
        .join(key_metrics, "run_id", "left")
        # A run with no check result failed before any station was matched.
        .fillna(
            {
                "level_failed": True,
                "stations": 0,
                "matched": 0,
                "level_stations": 0,
                "discharge_stations": 0,
            }
        )
        .selectExpr(
            "*",
            "level_failed OR discharge_failed OR needs_discharge AND state = 'file_missing' AS failed",
        )
        .selectExpr(
            "run_id",
            "if(failed, 'failed', 'ok') AS status",
            "if(failed, 1, 0) AS exit_code",
            "stations",
            "matched",
            "stations - matched AS unmatched",
            "level_stations",
            "level_rmse_m",
            "level_nse",
            "level_score",
            """CASE WHEN level_failed THEN 'not_reached'
                    WHEN state != 'ready' THEN state
                    WHEN discharge_failed THEN 'failed'
                    ELSE 'done' END AS discharge_state""",
            "discharge_stations",
            "discharge_nse",
            "discharge_kge",
        )
    )
