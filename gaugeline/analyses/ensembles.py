"""Evaluate the variants of a study as an ensemble forecast of the observations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, row_number

from gaugeline.functions.clock import from_micros
from gaugeline.functions.columns import named_exprs
from gaugeline.operators.ranking import ranked_median_sql
from gaugeline.plans.validation import Validation
from gaugeline.session import partitioned
from gaugeline.variables import RECORD_KEYS

# A member within this tolerance equals the observation to six decimal places.
_MATCH_TOLERANCE = 5e-7
# Estimated memory per simulated time step when ranking ensemble members.
_STEP_BYTES = 64


def compute_ensemble_stats(
    pairs: DataFrame, studies: DataFrame, step_count: int = 0
) -> DataFrame:
    """Compute ensemble statistics for every observation covered by at least two runs of a study.

    Rows are grouped by timestamp and gauge, so even a very large study is distributed across the cluster. The
    mean absolute difference between members is computed from ranks (Gini's formula) instead of pairwise.
    ``step_count``, the number of simulated time steps, is used to bound the partition size.
    """
    group_keys = ["t", "study", *RECORD_KEYS]
    rank_window = Window.partitionBy(*group_keys).orderBy("sim")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        pairs.join(studies, "run_id")
        .transform(partitioned, *group_keys, size=step_count * _STEP_BYTES)
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "group_size": count("*").over(group_window),
            }
        )
        .filter("group_size > 1")
        .groupBy(*group_keys)
        .agg(
            *named_exprs(
                members="count(*)",
                obs="max(obs)",
                sim_min="min(sim)",
                sim_mean="avg(sim)",
                sim_median=ranked_median_sql("sim"),
                sim_max="max(sim)",
                members_below=f"count_if(sim - obs <= -{_MATCH_TOLERANCE}D)",
                inside=f"min(sim - obs) < {_MATCH_TOLERANCE}D AND max(sim - obs) > -{_MATCH_TOLERANCE}D",
                variance="var_pop(sim)",
                crps="avg(abs(sim - obs)) - avg((2 * rank - group_size - 1) * (sim - obs) / group_size)",
            )
        )
    )


def ensemble_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's ensemble envelope (min, mean, median and max) at every observation."""
    validation = Validation.of(spark, data_dir)
    envelope_cols = [
        "members",
        "obs",
        "sim_min",
        "sim_mean",
        "sim_median",
        "sim_max",
        "members_below",
        "inside",
    ]
    stats = compute_ensemble_stats(
        validation.pairs, validation.studies, validation.alignment.step_count
    )
    return stats.select(
        "study", *RECORD_KEYS, from_micros("t").alias("ts"), *envelope_cols
    )


def ensemble_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spread-skill metrics per study and station, showing how well ensemble spread reflects actual error."""
    validation = Validation.of(spark, data_dir)
    return (
        compute_ensemble_stats(
            validation.pairs, validation.studies, validation.alignment.step_count
        )
        .groupBy("study", *RECORD_KEYS)
        .agg(
            *named_exprs(
                n_times="count(*)",
                coverage="count_if(inside) / count(*)",
                mean_rmse="sqrt(avg(pow(sim_mean - obs, 2)))",
                spread="sqrt(avg(variance))",
                crps="avg(crps)",
            )
        )
    )
