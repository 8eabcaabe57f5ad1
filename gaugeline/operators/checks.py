"""Input checks. Findings are returned as rows rather than raised, so one invalid run never fails the others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gaugeline.functions.columns import named_exprs
from gaugeline.functions.parsing import number
from gaugeline.operators.observations import HAS_MALFORMED_TIME, UNREADABLE_FILE_PREFIX
from gaugeline.variables import DISCHARGE, RECORD_KEYS, WATERLEVEL, only

IS_DEFECTIVE = "(section_not_in_series OR repeated_time OR bad_record)"
# The error in a parsed download: an unreadable file, a malformed timestamp, or null if there is none.
DOWNLOAD_ERROR_SQL = f"if({HAS_MALFORMED_TIME}, if(startswith(datetime, '{UNREADABLE_FILE_PREFIX}'), datetime, 'bad_datetime'), NULL)"


def screen_downloads(downloads: DataFrame) -> DataFrame:
    """Select the rows and columns needed for validation in a single pass over the downloads.

    Keeps only rows that are flagged ``is_near`` or have an error, reported in ``damage``. Requires no shuffle.
    """
    filtered = downloads.filter(f"is_near OR {HAS_MALFORMED_TIME}")
    # Derive the value again after the filter so that only the retained rows are parsed.
    return filtered.select(
        *RECORD_KEYS,
        "t",
        "retrieved_at",
        number("value_text").alias("value"),
        *named_exprs(damage=DOWNLOAD_ERROR_SQL),
    )


def find_corrupt_records(screened: DataFrame) -> DataFrame:
    """Return each station and variable with a corrupt record, along with the ``failed_check`` and its ``culprit``."""
    is_file_error = f"startswith(damage, '{UNREADABLE_FILE_PREFIX}')"
    corrupt_records = (
        screened.filter("damage IS NOT NULL")
        .groupBy(*RECORD_KEYS)
        .agg(F.max("damage").alias("damage"))
    )
    return corrupt_records.selectExpr(
        *RECORD_KEYS,
        f"if({is_file_error}, 'unreadable_gauge_file', damage) AS failed_check",
        f"if({is_file_error}, substr(damage, {len(UNREADABLE_FILE_PREFIX) + 1}), station_id) AS culprit",
    )


def with_series_errors(series: DataFrame, corrupt_records: DataFrame) -> DataFrame:
    """Add one boolean column for each error that makes a series invalid for comparison."""
    flags = named_exprs(
        section_not_in_series="position IS NULL",
        repeated_time="coalesce(data_lines > time_steps, false)",
        bad_record="failed_check IS NOT NULL AND datum IS NOT NULL",
    )
    return series.join(corrupt_records, RECORD_KEYS, "left").select("*", *flags)


def summarize_run_errors(series: DataFrame) -> DataFrame:
    """Flag water-level and discharge series errors for each run with a matched station."""
    return series.groupBy("run_id").agg(
        *named_exprs(
            level_failed=f"bool_or(variable = '{WATERLEVEL}' AND {IS_DEFECTIVE})",
            discharge_failed=f"bool_or(variable = '{DISCHARGE}' AND {IS_DEFECTIVE})",
        )
    )


def find_blocked_variables(series: DataFrame) -> DataFrame:
    """Return runs and variables blocked by an error, without deduplicating. Water-level errors also block discharge."""
    return series.filter(IS_DEFECTIVE).selectExpr(
        "run_id", f"stack(2, variable, '{DISCHARGE}') AS variable"
    )


def _diagnose_setup_errors(
    runs: DataFrame, stations: DataFrame, ambiguous_rivers: DataFrame
) -> DataFrame:
    """Report why each of the given runs has no matched stations."""
    first_failure_sql = """CASE WHEN state != 'ready' THEN state
                            WHEN register_fault IS NOT NULL THEN 'unreadable_register'
                            WHEN has_stations IS NULL THEN 'no_stations'
                            WHEN river_name IS NOT NULL THEN 'ambiguous_river'
                            ELSE 'no_matches' END AS check_name"""
    subject_sql = "coalesce(if(state = 'ready', register_fault, source_fault), river_name, '') AS subject"
    return (
        runs.join(
            stations.selectExpr("water_system", "true AS has_stations").distinct(),
            "water_system",
            "left",
        )
        .join(
            ambiguous_rivers.selectExpr("*", "true AS has_stations"),
            ["catalog_path", "has_stations"],
            "left",
        )
        .selectExpr(
            "run_id", "variable", first_failure_sql, subject_sql, "'error' AS severity"
        )
    )


def findings(
    sources: DataFrame,
    stations: DataFrame,
    ambiguous_rivers: DataFrame,
    series: DataFrame,
    run_errors: DataFrame,
) -> DataFrame:
    """List every run's errors and warnings: ``variable``, ``check_name``, ``subject`` and ``severity``.

    ``ambiguous_rivers`` lists rivers with multiple codes; ``series`` has the error columns and ``n_points``.
    ``run_errors`` comes from ``summarize_run_errors``. Discharge is checked only if the water level passes.
    """
    series_findings = (
        series.join(run_errors, "run_id", "left")
        .filter(f"variable = '{WATERLEVEL}' OR NOT level_failed")
        .selectExpr(
            "*",
            f"NOT if(variable = '{WATERLEVEL}', level_failed, discharge_failed) AS passed",
        )
        .selectExpr(
            "run_id",
            "variable",
            """stack(4,
                section_not_in_series,   'section_not_in_series', station_id, 'error',
                repeated_time,           'repeated_time',         '',         'error',
                bad_record,              failed_check,            culprit,    'error',
                passed AND n_points = 0, 'no_overlap',            station_id, 'warn'
            ) AS (found, check_name, subject, severity)""",
        )
        .filter("found")
        .drop("found")
        .distinct()
    )
    missing_discharge = (
        sources.filter(f"variable = '{DISCHARGE}' AND state = 'file_missing'")
        .join(run_errors.filter("NOT level_failed"), "run_id", "left_semi")
        .withColumn("severity", expr("if(needs_discharge, 'error', 'warn')"))
        .selectExpr(
            "run_id", "variable", "state AS check_name", "'' AS subject", "severity"
        )
    )
    unmatched_runs = only(sources, WATERLEVEL).join(run_errors, "run_id", "left_anti")
    return (
        _diagnose_setup_errors(unmatched_runs, stations, ambiguous_rivers)
        .unionByName(series_findings)
        .unionByName(missing_discharge)
    )
