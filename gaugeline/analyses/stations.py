"""Station scores aggregated across runs, to separate poor model performance from gauge errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from gaugeline.functions.columns import named_exprs
from gaugeline.functions.grades import COLORS
from gaugeline.operators.ranking import compute_medians, ranked_median_sql, with_rank
from gaugeline.plans.validation import Validation
from gaugeline.variables import WATERLEVEL

MIN_POINTS = 10
MIN_STATIONS = 3
MIN_RUNS = 2
SUSPECT_OFFSET_M = 0.8


def score_band_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up grade counts and median NSE across all runs by river, by water system and overall."""
    group_keys = ["variable", "scope", "water_system", "river_name"]
    scoped_scores = Validation.of(spark, data_dir).scores.selectExpr(
        "run_id",
        "station_id",
        "variable",
        "nse",
        "index_score",
        """stack(3, 'river', water_system, river_name, 'water_system', water_system, '', 'all', '', '')
           AS (scope, water_system, river_name)""",
    )
    counts = scoped_scores.groupBy(*group_keys).agg(
        *named_exprs(
            runs="count(DISTINCT run_id)", stations="count(DISTINCT station_id)"
        ),
        *(
            count_if(col("index_score") == grade).alias(grade.lower().replace(" ", "_"))
            for grade in COLORS
        ),
    )
    return counts.join(
        compute_medians(scoped_scores, group_keys, "nse", "median_nse"),
        group_keys,
        "left",
    )


def suspect_gauge_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's offset from the median run bias. A persistent offset suggests a wrong gauge zero."""
    biases = Validation.of(spark, data_dir, WATERLEVEL).scores.filter(
        col("n_points") >= MIN_POINTS
    )
    ranked = with_rank(
        biases.select("run_id", "station_id", "gauge_zero_m", "bias_m"),
        ["run_id"],
        ["bias_m"],
    )
    eligible = ranked.filter(col("group_size") >= MIN_STATIONS)
    run_medians = eligible.groupBy("run_id").agg(
        *named_exprs(typical_bias_m=ranked_median_sql("bias_m"))
    )
    excess_biases = ranked.join(run_medians, "run_id").selectExpr(
        "station_id", "gauge_zero_m", "bias_m - typical_bias_m AS excess"
    )
    return (
        with_rank(excess_biases, ["station_id"], ["excess"])
        .groupBy("station_id", "gauge_zero_m")
        .agg(
            *named_exprs(
                runs="count(*)",
                offset_m=ranked_median_sql("excess"),
                min_excess_m="min(excess)",
                max_excess_m="max(excess)",
            )
        )
        .selectExpr(
            "*",
            "gauge_zero_m + offset_m AS suggested_zero_m",
            f"runs >= {MIN_RUNS} AND round(abs(offset_m), 6) > {SUSPECT_OFFSET_M}D AS suspect",
        )
        .drop("gauge_zero_m")
    )
