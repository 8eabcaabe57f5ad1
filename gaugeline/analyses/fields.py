"""Analyses of the full simulated field, gauged or not. Results are computed per solver file, then joined to its runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, pmod

from gaugeline.functions.clock import DAY, from_micros
from gaugeline.functions.columns import named_exprs
from gaugeline.operators import solver_files
from gaugeline.operators.interpolation import interpolate
from gaugeline.operators.metrics import compute_block_moments, merge_block_moments
from gaugeline.operators.ordered import (
    partitioned_by_block,
    peak_aggregates,
    with_neighbours,
)
from gaugeline.operators.ranking import with_next_values
from gaugeline.operators.skew import salted_join
from gaugeline.plans.validation import Validation
from gaugeline.session import materialize
from gaugeline.variables import (
    COLUMN_NO_KEYS,
    DISCHARGE,
    SOLVER_COLUMN_KEYS,
    WATERLEVEL,
    only,
)

OSCILLATION_STEP_M = 0.05
MIN_REVERSALS = 3

_VARIANTS_PER_SALT = 16


def longitudinal_peak_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simulated peak water level and discharge, with their times, for each run and cross-section."""
    validation = Validation.of(spark, data_dir)
    extremes = validation.solver_values.groupBy(*COLUMN_NO_KEYS).agg(
        *peak_aggregates(), min_by("value", "t").alias("first_value")
    )
    peaks = materialize(
        validation.per_section(extremes).withColumn("peak_time", from_micros("peak_t")),
        "peaks",
    )
    level_peaks = only(peaks, WATERLEVEL).selectExpr(
        "run_id",
        "i_id",
        "peak_value AS peak_level_m",
        "peak_time AS peak_level_time",
        "peak_value - first_value AS rise_m",
    )
    discharge_peaks = only(peaks, DISCHARGE).selectExpr(
        "run_id",
        "i_id",
        "peak_value AS peak_discharge_m3s",
        "peak_time AS peak_discharge_time",
    )
    section_peaks = level_peaks.join(discharge_peaks, ["run_id", "i_id"], "left")
    return (
        section_peaks.join(validation.run_catalogs, "run_id")
        .join(validation.sections, ["catalog_path", "i_id"])
        .select(
            "run_id",
            "section_id",
            "river_name",
            "kp",
            *section_peaks.drop("run_id").columns,
        )
    )


def reach_volume_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflow and outflow volumes per run for each reach between adjacent cross-sections."""
    validation = Validation.of(spark, data_dir, DISCHARGE)
    river_keys = ["catalog_path", "river_name"]
    valid_sections = validation.sections.select(
        *river_keys, "kp", "section_id", "i_id"
    ).dropna()
    reaches = with_next_values(
        valid_sections, river_keys, [desc("kp"), "section_id"], ["section_id", "i_id"]
    )
    runs = (
        only(validation.files, DISCHARGE)
        .select("run_id", "file_path")
        .join(validation.run_catalogs, "run_id")
    )
    solver_columns = validation.solver_columns
    downstream = solver_columns.withColumnsRenamed(
        {name: f"next_{name}" for name in ("i_id", "position", "column_no")}
    )
    run_reaches = materialize(
        salted_join(reaches, runs, ["catalog_path"], spread_by="section_id")
        .join(solver_columns, SOLVER_COLUMN_KEYS)
        .join(downstream, ["file_path", "next_i_id"]),
        "reaches",
    )
    # Both ends of a reach are on the same solver file line, so their series need no join. Integrate them as an obs/sim pair.
    reach_keys = ["column_no", "next_column_no"]
    sliced_lines = validation.sliced_lines
    cell_pairs = run_reaches.select(
        *reach_keys, "file_path", "position", "next_position"
    )
    cell_lookup = solver_files.explode_slices(cell_pairs.distinct(), sliced_lines)
    flows = solver_files.select_cells(
        solver_files.time_steps(sliced_lines),
        cell_lookup,
        obs="position",
        sim="next_position",
    )
    volumes = merge_block_moments(
        compute_block_moments(flows, reach_keys, "slice"), reach_keys, "slice"
    ).filter("n_points > 1")
    return run_reaches.join(volumes, reach_keys).selectExpr(
        "run_id",
        "section_id AS upstream_section_id",
        "next_section_id AS downstream_section_id",
        "river_name",
        "n_points AS time_steps",
        "obs_volume AS inflow_m3",
        "sim_volume AS outflow_m3",
        "100 * try_divide(sim_volume - obs_volume, obs_volume) AS gain_percent",
    )


def reversals(values: DataFrame) -> DataFrame:
    """Find points where a solver series sharply reverses direction. ``swing`` is the smaller of the two adjacent steps."""
    blocks = partitioned_by_block(values, COLUMN_NO_KEYS, "slice")
    steps = with_neighbours(blocks, COLUMN_NO_KEYS, "slice", ["value"]).selectExpr(
        *COLUMN_NO_KEYS,
        "t",
        "value - prev_value AS step_in",
        "next_value - value AS step_out",
    )
    # Rounding is slow, so apply it only to the few reversals whose unrounded swing exceeds the threshold.
    min_step_sql = "least(abs(step_in), abs(step_out))"
    swing_sql = f"if(step_in * step_out < 0 AND {min_step_sql} > {OSCILLATION_STEP_M}D, round({min_step_sql}, 6), NULL) AS swing"
    return steps.selectExpr(*COLUMN_NO_KEYS, "t", swing_sql).filter(
        col("swing") > OSCILLATION_STEP_M
    )


def solver_oscillations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find simulated water-level series that oscillate between time steps, indicating numerical instability."""
    validation = Validation.of(spark, data_dir, WATERLEVEL)
    reversal_stats = (
        reversals(validation.solver_values)
        .groupBy(*COLUMN_NO_KEYS)
        .agg(
            count("*").alias("reversals"),
            from_micros("min(t)").alias("first_ts"),
            from_micros("max(t)").alias("last_ts"),
            F.max("swing").alias("max_swing_m"),
        )
    )
    return validation.per_section(
        reversal_stats.filter(col("reversals") >= MIN_REVERSALS)
    ).drop("variable")


def _pair_runs_with_baseline(validation: Validation, values: DataFrame) -> DataFrame:
    """Pair each run with its baseline: the run with the lowest id in its study and catalog that has simulated values."""
    group_keys = ["study", "catalog_path"]
    nonempty_columns = validation.solver_columns.join(
        values.select(*COLUMN_NO_KEYS).distinct(), COLUMN_NO_KEYS, "left_semi"
    )
    members = materialize(
        validation.per_run(nonempty_columns.select("file_path").distinct())
        .join(validation.studies, "run_id")
        .join(validation.run_catalogs, "run_id"),
        "study-members",
    )
    baselines = members.groupBy(*group_keys).agg(
        *named_exprs(
            baseline_run_id="min(run_id)",
            baseline_file="min_by(file_path, run_id)",
            lanes=f"ceil(count(*) / {_VARIANTS_PER_SALT})",
        )
    )
    return members.join(baselines, group_keys).filter("run_id != baseline_run_id")


def run_field_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each variant's water level with its study's baseline at every cross-section.

    To avoid skew in large studies, variants are salted by ``lane`` and the baseline is replicated for each salt value.
    """
    validation = Validation.of(spark, data_dir, WATERLEVEL)
    solver_columns = validation.solver_columns
    salted_keys = ["baseline_column", "lane"]
    values = materialize(validation.solver_values.drop("slice"), "values").selectExpr(
        "*", f"t DIV {DAY} AS block"
    )
    baseline_columns = solver_columns.selectExpr(
        "file_path AS baseline_file", "i_id", "column_no AS baseline_column"
    )
    column_pairs = materialize(
        _pair_runs_with_baseline(validation, values)
        .join(solver_columns, "file_path")
        .join(baseline_columns, ["baseline_file", "i_id"])
        .withColumn("lane", pmod(F.hash("file_path"), "lanes"))
        .select("run_id", "i_id", "baseline_run_id", *COLUMN_NO_KEYS, *salted_keys),
        "compared-columns",
    )
    salts = column_pairs.select(*salted_keys).distinct()
    knots = values.withColumnRenamed("column_no", "baseline_column").join(
        salts, "baseline_column"
    )
    probes = values.withColumnRenamed("value", "level").join(
        column_pairs.select(*COLUMN_NO_KEYS, *salted_keys).distinct(), COLUMN_NO_KEYS
    )
    diff_aggs = {
        "n_points": "count(*)",
        "mean_diff_m": "avg(level - baseline)",
        "min_diff_m": "min(level - baseline)",
        "max_diff_m": "max(level - baseline)",
        "rms_diff_m": "sqrt(avg((level - baseline) * (level - baseline)))",
    }
    diffs = (
        interpolate(knots, probes, salted_keys, name="baseline")
        .groupBy(*COLUMN_NO_KEYS, *salted_keys)
        .agg(*named_exprs(**diff_aggs))
    )
    return column_pairs.join(diffs, [*COLUMN_NO_KEYS, *salted_keys]).select(
        "run_id", "i_id", "baseline_run_id", *diff_aggs
    )
