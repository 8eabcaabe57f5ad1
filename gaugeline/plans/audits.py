"""Data quality audits for inputs that validation would fail on or skip: invalid gauge files and unusable sections."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from gaugeline.functions.columns import named_exprs
from gaugeline.functions.parsing import number
from gaugeline.operators.observations import DOWNLOAD_TABLES
from gaugeline.operators.skew import salted_join
from gaugeline.plans.publishing import get_table_dir
from gaugeline.plans.validation import Validation
from gaugeline.session import run_concurrently, resolve_output_dir
from gaugeline.sinks.store import RunStore, Store
from gaugeline.sources import csv_files
from gaugeline.sources.csv_files import REGISTER
from gaugeline.sources.tables import Inputs
from gaugeline.variables import (
    DISCHARGE,
    SOLVER_COLUMN_KEYS,
    VARIABLES,
    WATERLEVEL,
    only,
)

# Maps each file kind to its target table and the column expected to be numeric.
_TARGET_TABLES = {REGISTER: ("stations", "detail_gauge_zero_m"), **DOWNLOAD_TABLES}
# Section checks as (variable to report under, finding name, failure condition).
_SECTION_CHECKS = (
    (WATERLEVEL, "unknown_crs", "is_listed IS NULL"),
    (WATERLEVEL, "no_position", "x IS NULL OR y IS NULL"),
    (WATERLEVEL, "no_river_name", "river_name IS NULL"),
    (WATERLEVEL, "no_i_id", "i_id IS NULL"),
    (WATERLEVEL, "shared_i_id", "sharers IS NOT NULL"),
    *(
        (
            name,
            "no_series",
            f"i_id IS NOT NULL AND {name}_file IS NOT NULL AND in_{name} IS NULL",
        )
        for name in VARIABLES
    ),
)


def _find_failed_runs(files: DataFrame, validation: Validation) -> DataFrame:
    """Return one row per invalid file and run that reads it."""
    system_registers = files.filter(col("kind") == REGISTER).selectExpr(
        "subject AS water_system", "subject"
    )
    registers = validation.runs.join(system_registers, "water_system", "left").select(
        "run_id", lit(REGISTER), "subject"
    )
    ready_sources = validation.sources.filter("state = 'ready'").select(
        "run_id", "variable"
    )
    gauges = validation.matches.filter("matched").join(ready_sources, "run_id")
    gauges = gauges.filter(f"variable = '{DISCHARGE}' OR gauge_zero_m IS NOT NULL")
    dependencies = (
        gauges.select("run_id", "variable", "station_id")
        .union(registers)
        .toDF("run_id", "read_kind", "read_subject")
    )
    failed = dependencies.join(
        files.filter("state != 'ok'"),
        expr("read_kind = kind AND read_subject <=> subject"),
    )
    return failed.selectExpr(
        "run_id", "file_path", "kind", "subject", "state", f"{csv_files.FAULT} AS error"
    )


def audit_gauge_folder(
    inputs: Inputs, gauge_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Strictly parse all registers and gauge files in a directory, and report each file's status and impact on runs.

    A valid file has state 'ok' and counts of its ``records`` and numeric values (``numbers``). An invalid file has
    its error type as its ``state``, and ``failed_runs`` counts the runs in ``inputs`` that depend on it.

    The ``gauge_audit`` store receives records from valid files in ``stations``, ``obs_levels`` and ``obs_discharges``,
    invalid files with their errors in ``quarantine``, and the file and error for each failed run in ``run_errors``.
    """
    spark = inputs.spark
    validation = Validation(inputs)
    scan, _ = run_concurrently(
        spark,
        lambda: csv_files.scan_gauge_files(
            csv_files.gauge_files_in(spark, gauge_dir), gauge_dir
        ),
        lambda: validation.matches,
    )
    store = Store(
        spark,
        get_table_dir(resolve_output_dir(spark, output_dir), "gauge_audit"),
        ["file_path"],
    )
    store.overwrite(
        scan.files,
        stations=csv_files.register_rows(scan),
        **{
            table: csv_files.download_rows(scan, variable)
            for variable, (table, _) in DOWNLOAD_TABLES.items()
        },
        quarantine=scan.files.filter("state != 'ok'"),
        run_errors=_find_failed_runs(scan.files, validation),
    )
    parsed_tables = (
        store.read(table).withColumn("value", number(name))
        for table, name in _TARGET_TABLES.values()
    )
    records = reduce(
        DataFrame.union, (df.select("file_path", "value") for df in parsed_tables)
    )
    record_counts = records.groupBy("file_path").agg(
        *named_exprs(records="count(*)", numbers="count(value)")
    )
    failure_counts = (
        store.read("run_errors")
        .groupBy("file_path")
        .agg(count("*").alias("failed_runs"))
    )
    count_columns = named_exprs(
        **{name: f"if(state = 'ok', {name}, NULL)" for name in ("records", "numbers")}
    )
    files = (
        store.units()
        .join(record_counts, "file_path", "left")
        .join(failure_counts, "file_path", "left")
        .fillna(0)
    )
    return files.select("kind", "subject", "state", *count_columns, "failed_runs")


def collect_catalog_findings(validation: Validation) -> DataFrame:
    """Return the failed checks (or 'ok') per run and section, plus any solver columns with no matching section."""
    sources, columns = run_concurrently(
        validation.spark, lambda: validation.sources, lambda: validation.solver_columns
    )
    sections = validation.sections
    ready_sources = sources.filter("state = 'ready'")
    files = ready_sources.join(
        only(ready_sources, WATERLEVEL).select("run_id"), "run_id", "left_semi"
    )
    runs = files.groupBy("run_id", "catalog_path").agg(
        *named_exprs(
            **{
                f"{name}_file": f"max(if(variable = '{name}', file_path, NULL))"
                for name in VARIABLES
            }
        )
    )

    duplicate_ids = (
        sections.groupBy("catalog_path", "i_id")
        .agg(count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    known_crs = validation.inputs["crs_params"].selectExpr("crs", "true AS is_listed")
    enriched_sections = sections.join(
        duplicate_ids, ["catalog_path", "i_id"], "left"
    ).join(known_crs, "crs", "left")
    run_sections = salted_join(
        enriched_sections, runs, ["catalog_path"], spread_by="section_id"
    )
    for name in VARIABLES:
        header = columns.selectExpr(
            f"file_path AS {name}_file", "i_id", f"true AS in_{name}"
        )
        run_sections = run_sections.join(header, [f"{name}_file", "i_id"], "left")
    is_valid = (
        "NOT (" + " OR ".join(condition for *_, condition in _SECTION_CHECKS) + ")"
    )
    checks = (*_SECTION_CHECKS, (WATERLEVEL, "ok", is_valid))
    stack_args = ", ".join(
        f"'{variable}', '{name}', {condition}" for variable, name, condition in checks
    )
    stack_sql = f"stack({len(checks)}, {stack_args}) AS (variable, finding, applies)"
    section_findings = run_sections.selectExpr(
        "run_id", stack_sql, "section_id AS subject", "i_id", "crs"
    )

    labels = columns.select(SOLVER_COLUMN_KEYS).join(
        files.select("file_path", "catalog_path").distinct(), "file_path"
    )
    unmatched = labels.join(sections, ["catalog_path", "i_id"], "left_anti").join(
        files, ["file_path", "catalog_path"]
    )
    column_findings = unmatched.selectExpr(
        "run_id", "variable", "'no_section' AS finding", "i_id AS subject", "i_id"
    )
    return (
        section_findings.filter("applies")
        .drop("applies")
        .unionByName(column_findings, allowMissingColumns=True)
    )


def audit_run_catalogs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each run's catalog with its solver files and report the sections that matching skips.

    Flags sections with an unknown CRS, a duplicate label, or a missing position, river name, label or solver column,
    as well as solver columns with no section. Each run's findings can be read from the store independently.
    """
    validation = Validation.of(spark, data_dir)
    store = RunStore(
        spark, get_table_dir(resolve_output_dir(spark, output_dir), "catalog_audit")
    )
    store.replace(
        validation.runs.select("run_id"),
        findings=RunStore.sharded(collect_catalog_findings(validation)),
    )
    return store.read("findings")
