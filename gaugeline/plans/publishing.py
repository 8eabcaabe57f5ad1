"""Store validation results and write their report files.

An output directory contains ``tables/<job>/``, a store of Parquet tables for downstream jobs, and
``runs/<output_dir>/run_<run_id>/``, each run's human-readable report files.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from gaugeline.functions.clock import from_micros
from gaugeline.operators import reports
from gaugeline.operators.matching import UNMATCHED_COLUMNS
from gaugeline.operators.metrics import METRIC_COLUMNS
from gaugeline.plans.validation import Validation
from gaugeline.session import run_concurrently, resolve_output_dir
from gaugeline.sinks.csv_reports import CsvReport, run_folders, write_csv_reports
from gaugeline.sinks.geopackage import write_layer_packages
from gaugeline.sinks.store import RunStore
from gaugeline.variables import DISCHARGE, WATERLEVEL

COMPARISON_COLUMNS = (
    "station_id",
    "station_name",
    "river_name",
    "river_code",
    "kp",
    "i_id",
    "match_distance_m",
    *METRIC_COLUMNS,
)
SCORE_COLUMNS = (*COMPARISON_COLUMNS, "index_score", "index_color")
VALIDATION_JOB = "validation"
FILE_PREFIXES = {WATERLEVEL: "", DISCHARGE: "discharge_"}


def _build_hydrograph_points(validation: Validation) -> DataFrame:
    points = RunStore.sharded_points(
        validation.hydrograph_lines, validation.hydrograph_sizes
    )
    return points.withColumn("t", from_micros("t")).withColumnRenamed("t", "ts")


RESULT_TABLES: dict[str, Callable[[Validation], DataFrame]] = {
    "outcomes": lambda validation: validation.outcomes,
    "findings": lambda validation: validation.findings,
    "scores": lambda validation: validation.scores.select(
        "run_id", "variable", *SCORE_COLUMNS
    ),
    "unmatched": lambda validation: validation.unmatched,
    "summary": lambda validation: validation.summary,
    "score_sheets": lambda validation: reports.score_sheets(
        validation.scores, validation.summary
    ),
    "hydrograph_lines": _build_hydrograph_points,
    "hydrograph_captions": lambda validation: reports.hydrograph_captions(
        validation.scores
    ),
    "layers": lambda validation: reports.build_point_layers(validation.scores),
}


def get_table_dir(output_dir: str, job: str) -> str:
    """Return the directory for a job's tables."""
    return f"{output_dir}/tables/{job}"


def get_report_root(output_dir: str) -> str:
    """Return the root directory that per-run output directories are relative to."""
    return f"{output_dir}/runs"


def _build_csv_reports(variables: Sequence[str]) -> list[CsvReport]:
    finding_columns = ("variable", "severity", "check_name", "subject")
    finding_order = f"concat_ws(' ', {', '.join(finding_columns)})"
    csv_reports = [CsvReport("unmatched_stations.csv", "unmatched", UNMATCHED_COLUMNS)]
    for variable in variables:
        prefix = FILE_PREFIXES[variable]
        variable_filter = f"variable = '{variable}'"
        headings = reports.SHEET_HEADINGS[variable]
        # A water-level error also blocks discharge validation, so it is reported for both variables.
        finding_filter = (
            f"{variable_filter} OR variable = '{WATERLEVEL}' AND severity = 'error'"
        )
        csv_reports += [
            CsvReport(
                f"{prefix}checks.csv",
                "findings",
                finding_columns,
                finding_filter,
                order=finding_order,
            ),
            CsvReport(
                f"{prefix}comparison_metrics.csv",
                "scores",
                COMPARISON_COLUMNS,
                variable_filter,
            ),
            CsvReport(
                f"{prefix}station_scores.csv", "scores", SCORE_COLUMNS, variable_filter
            ),
            CsvReport(
                f"{prefix}score_table.csv",
                "score_sheets",
                tuple(headings),
                variable_filter,
                order="printf('%010d', row_no)",
                headings=headings,
                title=reports.SHEET_TITLES[variable],
            ),
        ]
    return csv_reports


def publish(
    validation: Validation,
    output_dir: str | None,
    job: str,
    *tables: str,
    folders: DataFrame | None = None,
) -> RunStore:
    """Write the named ``RESULT_TABLES`` and their report files, overwriting results for the validated runs only.

    Reports are generated from the written tables before the commit, so every committed run has complete tables
    and reports. ``folders`` (``run_id``, ``folder``) overrides the default report directories; runs missing from
    it get no reports.
    """
    spark = validation.spark
    output_dir = resolve_output_dir(spark, output_dir)
    store = RunStore(spark, get_table_dir(output_dir, job))
    report_root = get_report_root(output_dir)
    csv_reports = [
        report
        for report in _build_csv_reports(validation.variables)
        if report.table in tables
    ]
    with store.replacing(validation.runs.select("run_id", "output_dir")) as transaction:
        staged_tables = transaction.write_all(
            tables, lambda table: RESULT_TABLES[table](validation)
        )
        folders = run_folders(transaction.units) if folders is None else folders
        writers = (
            [
                partial(
                    write_csv_reports, folders, staged_tables, csv_reports, report_root
                )
            ]
            if csv_reports
            else []
        )
        if "layers" in staged_tables:
            writers.append(
                partial(
                    write_layer_packages, folders, staged_tables["layers"], report_root
                )
            )
        run_concurrently(spark, *writers)
    return store
