"""Compare the runs of a study, which are model variants simulating the same flood."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, try_divide

from gaugeline.functions.columns import named_exprs
from gaugeline.operators.dominance import with_dominance_counts
from gaugeline.operators.ranking import ranked_median_sql, with_rank
from gaugeline.operators.skew import salted_join
from gaugeline.plans.validation import Validation
from gaugeline.session import materialize
from gaugeline.variables import RECORD_KEYS

MIN_NOTABLE_GAIN = 0.01

# Round scores before comparing them so that floating-point summation order cannot affect the ranking.
_COMPARISON_DECIMALS = 9


def _load_study_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    validation = Validation.of(spark, data_dir)
    scores = validation.scores.filter("nse IS NOT NULL").join(
        validation.studies, "run_id"
    )
    return materialize(
        scores.select("study", "run_id", *RECORD_KEYS, "nse", "rmse_m", "index_score"),
        "study-scores",
    )


def study_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's runs by mean NSE over the stations scored in all of them."""
    scores = _load_study_scores(spark, data_dir)
    group_keys = ["study", "variable"]
    run_counts = scores.groupBy(*group_keys).agg(
        *named_exprs(entrants="count(DISTINCT run_id)")
    )
    stations = (
        scores.groupBy(*group_keys, "station_id").count().join(run_counts, group_keys)
    )
    means = (
        scores.join(
            stations.selectExpr(
                *group_keys, "station_id", "count = entrants AS common"
            ),
            [*group_keys, "station_id"],
        )
        .groupBy(*group_keys, "run_id")
        .agg(
            *named_exprs(
                common_stations="count_if(common)",
                mean_nse="avg(nse) FILTER (WHERE common)",
                mean_rmse="avg(rmse_m) FILTER (WHERE common)",
            )
        )
    )
    ranked = with_rank(
        means,
        group_keys,
        [F.round("mean_nse", _COMPARISON_DECIMALS).desc_nulls_last(), "run_id"],
    )
    return ranked.select(*means.columns, col("rank").cast("int").alias("place"))


def best_run_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run, the second-best run and the lowest NSE for each study and station."""
    group_keys = ["study", *RECORD_KEYS]
    ranked = with_rank(
        _load_study_scores(spark, data_dir),
        group_keys,
        [F.round("nse", _COMPARISON_DECIMALS).desc(), "run_id"],
    )
    return ranked.groupBy(*group_keys).agg(
        *named_exprs(
            runs="count(*)",
            best_run_id="min_by(run_id, rank)",
            best_nse="min_by(nse, rank)",
            best_score="min_by(index_score, rank)",
            second_run_id="max(run_id) FILTER (WHERE rank = 2)",
            second_nse="max(nse) FILTER (WHERE rank = 2)",
            worst_nse="max_by(nse, rank)",
        )
    )


def run_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of runs in a study, count the stations where the later run improves or worsens NSE.

    The output size is quadratic in the number of runs per study. For very large studies, use
    ``study_leaderboard``.
    """
    scores = _load_study_scores(spark, data_dir)
    pair_keys = ["run_a", "run_b", "variable"]
    scores_a, scores_b = (
        scores.selectExpr(
            "study",
            *RECORD_KEYS,
            f"run_id AS run_{side}",
            f"nse AS nse_{side}",
            f"index_score AS grade_{side}",
        )
        for side in "ab"
    )
    gains = (
        salted_join(scores_a, scores_b, ["study", *RECORD_KEYS], spread_by="run_a")
        .filter("run_a < run_b")
        .selectExpr(
            *pair_keys,
            "study",
            "nse_b - nse_a AS gain",
            "grade_a != grade_b AS regraded",
        )
    )
    # A pair has at most one row per station, so a single shuffle by pair serves both the ranking and the aggregation.
    pair_window = Window.partitionBy(*pair_keys).orderBy("gain")
    unbounded_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        gains.withColumns(
            {
                "rank": row_number().over(pair_window),
                "group_size": count("*").over(unbounded_window),
            }
        )
        .groupBy(*pair_keys, "study")
        .agg(
            *named_exprs(
                stations="count(*)",
                improved=f"count_if(gain > {MIN_NOTABLE_GAIN}D)",
                worsened=f"count_if(gain < -{MIN_NOTABLE_GAIN}D)",
                unchanged=f"count_if(abs(gain) <= {MIN_NOTABLE_GAIN}D)",
                mean_gain="avg(gain)",
                median_gain=ranked_median_sql("gain"),
                grade_changes="count_if(regraded)",
            )
        )
    )


def boundary_option_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each option at each boundary on overall NSE in boundary-condition sweeps.

    A sweep run's event name contains ``combo_`` followed by one option digit per boundary.
    """
    validation = Validation.of(spark, data_dir)
    options = validation.runs.filter("study IS NOT NULL").selectExpr(
        "run_id",
        "study",
        "posexplode(regexp_extract_all(regexp_extract(event_name, 'combo_([0-9]+)'), '[0-9]', 0)) AS (place, digit)",
    )
    boundary_keys = ["study", "variable", "boundary_no"]
    boundary_window = Window.partitionBy(
        *boundary_keys
    )  # At most ten rows per partition, one per option digit.
    other_total, other_runs = (
        F.sum(name).over(boundary_window) - col(name) for name in ("total", "runs")
    )
    mean_nse = col("total") / col("runs")
    return (
        validation.summary.filter("nse IS NOT NULL")
        .join(
            options.selectExpr(
                "*", "place + 1 AS boundary_no", "int(digit) AS option_digit"
            ),
            "run_id",
        )
        .groupBy(*boundary_keys, "option_digit")
        .agg(*named_exprs(runs="count(*)", total="sum(nse)"))
        .select(
            *boundary_keys,
            "option_digit",
            "runs",
            mean_nse.alias("mean_nse"),
            (mean_nse - try_divide(other_total, other_runs)).alias("effect"),
        )
    )


def pareto_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the runs on each study's Pareto front for water level, discharge and volume."""
    validation = Validation.of(spark, data_dir)
    # Each metric is reported for only one variable in the summary, so max() selects that value.
    criteria = {
        "level_rmse_m": "max(rmse_m)",
        "discharge_kge": "max(kge)",
        "abs_volume_diff_percent": "abs(max(volume_diff_percent))",
    }
    losses = {
        "level_loss": "level_rmse_m",
        "discharge_loss": "-discharge_kge",
        "volume_loss": "abs_volume_diff_percent",
    }
    run_metrics = materialize(
        validation.summary.groupBy("run_id")
        .agg(*named_exprs(**criteria))
        .dropna()
        .join(validation.studies, "run_id")
        .withColumns(
            {
                name: F.round(expr(loss), _COMPARISON_DECIMALS)
                for name, loss in losses.items()
            }
        ),
        "rated-runs",
    )
    dominance_counts = with_dominance_counts(run_metrics, "study", tuple(losses))
    return dominance_counts.selectExpr(
        "run_id", "study", *criteria, "dominated_by", "dominated_by = 0 AS on_front"
    )
