"""Resolve each run's solver files and section catalog from the run manifest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from gaugeline.functions.columns import finite_or_null, with_columns_once
from gaugeline.functions.paths import resolve_path
from gaugeline.operators.catalogs import profile_catalogs
from gaugeline.operators.solver_files import (
    extract_catalog_paths,
    extract_file_headers,
    resolve_catalog_path,
)
from gaugeline.variables import DISCHARGE, WATERLEVEL, only

DEFAULT_MAX_DISTANCE_M = 200.0
_ERROR_COLUMNS = ("register_fault", "source_fault")


def list_run_files(runs: DataFrame) -> DataFrame:
    """Return one row per run and variable with the solver ``file_path``, which is null if no file is configured.

    A missing discharge file is an error for runs that the manifest flags as ``needs_discharge``. For file-based
    inputs, the manifest may also record read errors for a run's station register (``register_fault``) and for its
    water-level file or catalog (``source_fault``).
    """
    with_paths = with_columns_once(
        runs,
        level_path=resolve_path("result_dir", "waterlevel_csv"),
        flow_path=resolve_path("result_dir", "discharge_csv"),
    )
    return with_paths.select(
        "run_id",
        "water_system",
        expr(
            "needs_discharge IS true" if "needs_discharge" in runs.columns else "false"
        ).alias("needs_discharge"),
        *(
            name if name in runs.columns else expr(f"string(NULL) AS {name}")
            for name in _ERROR_COLUMNS
        ),
        coalesce(finite_or_null("max_distance_m"), lit(DEFAULT_MAX_DISTANCE_M)).alias(
            "max_distance_m"
        ),
        expr(
            f"stack(2, '{WATERLEVEL}', level_path, '{DISCHARGE}', flow_path) AS (variable, file_path)"
        ),
    )


def run_catalogs(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each run's ``catalog_path``, taken from the water-level file and used for both variables."""
    return (
        only(files, WATERLEVEL)
        .join(extract_catalog_paths(lines), "file_path")
        .select("run_id", "catalog_path")
    )


def run_sources(files: DataFrame, lines: DataFrame, sections: DataFrame) -> DataFrame:
    """Enrich ``list_run_files`` output with the file ``header``, the run's catalog path and profile, and a ``state``.

    The state identifies the first missing input, or is 'ready' if none is missing.
    """
    with_headers = files.join(extract_file_headers(lines), "file_path", "left")
    level_catalog_path = when(
        col("variable") == WATERLEVEL, resolve_catalog_path("file_path", "first_line")
    )
    state_sql = f"""CASE WHEN variable = '{DISCHARGE}' AND file_path IS NULL THEN 'not_configured'
                     WHEN first_line IS NULL THEN 'file_missing'
                     WHEN variable = '{WATERLEVEL}' AND systems IS NULL THEN 'catalog_missing'
                     ELSE 'ready' END"""
    return (
        with_headers.withColumn(
            "catalog_path", F.max(level_catalog_path).over(Window.partitionBy("run_id"))
        )
        .join(profile_catalogs(sections), "catalog_path", "left")
        .withColumn("state", expr(state_sql))
        .drop("first_line")
    )
