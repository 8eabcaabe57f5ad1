"""Jobs that compare simulations with gauge observations, end to end or one stage at a time.

Each job reads the raw tables in ``data_dir`` and returns its result. Jobs that take an ``output_dir`` also
write the result and their report files there.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gaugeline.functions.clock import from_micros
from gaugeline.operators.scoring import count_matches
from gaugeline.plans.publishing import COMPARISON_COLUMNS, publish, get_table_dir
from gaugeline.plans.reports import RUN_DETAILS, validate_and_report
from gaugeline.plans.subsets import filter_inputs_by_runs
from gaugeline.plans.validation import ValidationWithHydrographs, Validation
from gaugeline.sinks.file_index import FileIndex
from gaugeline.sinks.readings import BucketedReadings
from gaugeline.sources.tables import Inputs
from gaugeline.variables import DISCHARGE, SERIES_KEYS, WATERLEVEL


def validate(inputs: Inputs, output_dir: str | None = None) -> DataFrame:
    """Validate all runs in ``inputs``, write all results and return each run's outcome."""
    return validate_and_report(ValidationWithHydrographs(inputs), output_dir).drop(
        *RUN_DETAILS
    )


def build_validation_from_tables(
    tables: Inputs,
    output_dir: str | None,
    run_ids: Sequence[int] = (),
    readings_dir: str | None = None,
) -> ValidationWithHydrographs:
    """Build a validation from stored tables, using the file index in ``output_dir`` and a readings snapshot if given."""
    file_index = (
        FileIndex(tables.spark, get_table_dir(output_dir, "file_index"))
        if output_dir
        else None
    )
    snapshot = (
        BucketedReadings.open(tables.spark, readings_dir) if readings_dir else None
    )
    return ValidationWithHydrographs(
        filter_inputs_by_runs(tables, run_ids), file_index=file_index, snapshot=snapshot
    )


def validate_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ids: Sequence[int] = (),
    readings_dir: str | None = None,
) -> DataFrame:
    """Validate water level and discharge for the given runs (all by default) and return each run's outcome.

    A failed check does not stop other runs. Revalidating a run overwrites only its own outputs and reuses the periods
    cached in ``output_dir`` for unchanged solver files. ``readings_dir`` points to a snapshot to use instead of the downloads.
    """
    validation = build_validation_from_tables(
        Inputs(spark, data_dir), output_dir, run_ids, readings_dir
    )
    return validate_and_report(validation, output_dir).drop(*RUN_DETAILS)


def _comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None, variable: str
) -> DataFrame:
    validation = Validation.of(spark, data_dir, variable)
    store = publish(
        validation, output_dir, f"{variable}_comparison", "scores", "findings"
    )
    return store.read("scores").select("run_id", *COMPARISON_COLUMNS)


def waterlevel_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute water-level error metrics for each matched station in the runs that pass their checks."""
    return _comparison(spark, data_dir, output_dir, WATERLEVEL)


def discharge_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute discharge error metrics at the stations matched for water level, for runs with a discharge file."""
    return _comparison(spark, data_dir, output_dir, DISCHARGE)


def station_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade every compared station by its Nash-Sutcliffe efficiency, for both variables."""
    scores = publish(
        Validation.of(spark, data_dir), output_dir, "station_scores", "scores"
    ).read("scores")
    return scores.select(
        *SERIES_KEYS,
        "n_points",
        "rmse_m",
        "bias_m",
        "nse",
        "kge",
        "index_score",
        "index_color",
    )


def unmatched_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each run's stations that could not be matched to a cross-section, with the reason."""
    validation = Validation.of(spark, data_dir, WATERLEVEL)
    return publish(validation, output_dir, "unmatched_stations", "unmatched").read(
        "unmatched"
    )


def run_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the errors that fail a run or its discharge comparison, along with non-fatal warnings."""
    return publish(
        Validation.of(spark, data_dir), output_dir, "run_checks", "findings"
    ).read("findings")


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean scores and overall grade per run and variable."""
    return Validation.of(spark, data_dir).summary


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per compared run and variable with its simulation details, match counts and goodness of fit."""
    validation = Validation.of(spark, data_dir)
    return (
        validation.summary.join(
            validation.runs.select("run_id", "event_name"), "run_id"
        )
        .join(validation.sources, ["run_id", "variable"])
        .join(validation.file_profiles, "file_path", "left")
        .fillna({"time_steps": 0})
        .join(count_matches(validation.matches), "run_id")
        .select(
            "run_id",
            "variable",
            "event_name",
            from_micros("start_t").alias("sim_start"),
            from_micros("end_t").alias("sim_end"),
            "time_steps",
            "sections",
            "stations",
            "matched",
            expr("stations - matched AS unmatched"),
            "stations_with_data",
            "rmse_m",
            "nse",
            "kge",
            "index_score",
        )
    )


def clipped_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched station's readings within the simulated period, with levels converted to the solver's datum."""
    return Validation.of(spark, data_dir).alignment.observed.select(
        *SERIES_KEYS, from_micros("t").alias("ts"), "obs"
    )


def aligned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each observation with the simulated value interpolated to its timestamp, without extrapolating."""
    return Validation.of(spark, data_dir).pairs.select(
        *SERIES_KEYS, from_micros("t").alias("ts"), "obs", "sim"
    )
