"""Score river simulations against gauge records."""

import argparse
import inspect
import os
from collections.abc import Iterator, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import discover_jobs
from gaugeline.plans.audits import audit_gauge_folder
from gaugeline.plans.comparison import build_validation_from_tables
from gaugeline.plans.configs import (
    DEFAULT_BASE_DIR,
    validate_config_files,
    validate_stored_configs,
)
from gaugeline.plans.incremental import (
    BATCH_JOB,
    summarize_progress,
    validate_pending,
    validate_stale_runs,
)
from gaugeline.plans.ingest import (
    extend_snapshot,
    snapshot_readings,
    sync_solver_output,
)
from gaugeline.plans.publishing import get_table_dir
from gaugeline.plans.reports import validate_and_report
from gaugeline.plans.subsets import clustered
from gaugeline.session import build_session
from gaugeline.sinks.store import RunStore
from gaugeline.sources.tables import Inputs

_PREVIEW_ROWS = 50
# Line templates for a run's summary. A line is skipped if any of its fields is null or missing.
_RUN_SUMMARY_TEMPLATES = (
    "{path}: {reason}",
    "{event_name}: {status}",
    "  simulated    {sim_start} to {sim_end} in {time_steps} steps",
    "  stations     {matched} matched, {unmatched} unmatched",
    "  water level  {level_stations} with data, RMSE {level_rmse_m:.3f} m, NSE {level_nse:.3f} ({level_score})",
    "  discharge    {discharge_stations} with data, NSE {discharge_nse:.3f}, KGE {discharge_kge:.3f}",
    "  stored       {score_rows} scores, {unmatched_rows} unmatched stations",
    "  reports      {report_folder}",
)


def _format_run_summary(run: dict) -> Iterator[str]:
    non_null_fields = {name: value for name, value in run.items() if value is not None}
    for template in _RUN_SUMMARY_TEMPLATES:
        with suppress(KeyError):
            yield template.format_map(non_null_fields)


def _print_run_report(run_log: DataFrame) -> int:
    """Print each run's summary, failures last, and return the exit code. Rows are fetched one partition at a time."""
    run_count = failed_count = 0
    for run in run_log.orderBy(
        run_log["status"].desc(), "event_name"
    ).toLocalIterator():
        print(*_format_run_summary(run.asDict()), sep="\n")
        run_count = run_count + 1
        failed_count = failed_count + (run.status != "ok")
    print(f"{run_count} runs validated, {failed_count} failed")
    return 1 if failed_count else 0


def _format_action_counts(df: DataFrame) -> str:
    """Format the row count per ``action`` as a comma-separated string."""
    return ", ".join(
        f"{count} {action}"
        for action, count in sorted(df.groupBy("action").count().collect())
    )


def _validate_tables(spark: SparkSession, arguments: argparse.Namespace) -> int:
    inputs = Inputs(spark, arguments.tables)
    validation = build_validation_from_tables(
        inputs, arguments.output, arguments.run_id, arguments.readings
    )
    return _print_run_report(
        validate_and_report(validation, arguments.output, draw=arguments.images)
    )


def _validate_configs(spark: SparkSession, arguments: argparse.Namespace) -> int:
    return _print_run_report(
        validate_stored_configs(
            Inputs(spark, arguments.tables), arguments.output, arguments.base_dir
        )
    )


def _validate_files(spark: SparkSession, arguments: argparse.Namespace) -> int:
    return _print_run_report(
        validate_config_files(
            spark, arguments.config, arguments.base_dir, arguments.output
        )
    )


def _resume(spark: SparkSession, arguments: argparse.Namespace) -> int:
    inputs = Inputs(spark, arguments.tables)
    store = RunStore(spark, get_table_dir(arguments.output, BATCH_JOB))
    validate_pending(inputs, store, arguments.batches)
    return _print_run_report(
        summarize_progress(store).join(
            inputs["model_runs"].select("run_id", "event_name"), "run_id"
        )
    )


def _cluster(spark: SparkSession, arguments: argparse.Namespace) -> int:
    clustered(Inputs(spark, arguments.tables), arguments.output)
    return 0


def _snapshot(spark: SparkSession, arguments: argparse.Namespace) -> int:
    snapshot_readings(
        Inputs(spark, arguments.tables), arguments.output, arguments.buckets
    )
    return 0


def _extend_snapshot(spark: SparkSession, arguments: argparse.Namespace) -> int:
    print(
        _format_action_counts(
            extend_snapshot(Inputs(spark, arguments.tables), arguments.readings)
        )
        or "no reading changed"
    )
    return 0


def _audit_gauges(spark: SparkSession, arguments: argparse.Namespace) -> int:
    files = audit_gauge_folder(
        Inputs(spark, arguments.tables), arguments.gauges, arguments.output
    )
    state_counts = sorted(files.groupBy("kind", "state").count().collect())
    for kind, state, count in state_counts:
        print(f"{kind}: {count} {state}")
    return 1 if any(row.state != "ok" for row in state_counts) else 0


def _sync_solver(spark: SparkSession, arguments: argparse.Namespace) -> int:
    inputs = Inputs(spark, arguments.tables)
    print(_format_action_counts(sync_solver_output(inputs, arguments.output)))
    return (
        _print_run_report(validate_stale_runs(inputs, arguments.output))
        if arguments.validate
        else 0
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    result = discover_jobs()[arguments.name](spark, arguments.tables)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(_PREVIEW_ROWS, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    tables, output = (argparse.ArgumentParser(add_help=False) for _ in range(2))
    tables.add_argument(
        "--tables", required=True, help="folder of the raw Parquet tables"
    )
    output.add_argument(
        "--output", required=True, help="folder for result tables and report files"
    )

    parser = argparse.ArgumentParser(prog="gaugeline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    command = commands.add_parser(
        "validate", parents=[tables, output], help="validate runs from tables"
    )
    command.add_argument(
        "--run-id", type=int, nargs="+", default=[], help="validate only these runs"
    )
    command.add_argument(
        "--images", action="store_true", help="also draw hydrographs and score sheets"
    )
    command.add_argument(
        "--readings", help="folder of a snapshot to use instead of the downloads"
    )
    command.set_defaults(action=_validate_tables)

    command = commands.add_parser(
        "validate-configs",
        parents=[tables, output],
        help="validate the stored YAML files",
    )
    command.add_argument(
        "--base-dir",
        default=DEFAULT_BASE_DIR,
        help="folder that paths in the YAML files start from",
    )
    command.set_defaults(action=_validate_configs)

    command = commands.add_parser(
        "validate-files", parents=[output], help="validate runs from CSV files"
    )
    command.add_argument(
        "--config", required=True, nargs="+", help="one YAML file per run"
    )
    command.add_argument(
        "--base-dir",
        default=os.getcwd(),
        help="folder that paths in the YAML files start from",
    )
    command.set_defaults(action=_validate_files)

    command = commands.add_parser(
        "resume",
        parents=[tables, output],
        help="score the runs that are not finished yet",
    )
    command.add_argument(
        "--batches", type=int, default=1, help="commit the work in this many parts"
    )
    command.set_defaults(action=_resume)

    command = commands.add_parser(
        "cluster", parents=[tables], help="copy tables so that single runs read little"
    )
    command.add_argument(
        "--output", required=True, help="new folder for the clustered tables"
    )
    command.set_defaults(action=_cluster)

    command = commands.add_parser(
        "snapshot",
        parents=[tables],
        help="store the readings ready for many validations",
    )
    command.add_argument("--output", required=True, help="new folder for the snapshot")
    command.add_argument(
        "--buckets",
        type=int,
        help="number of buckets; by default that of the shuffle partitions",
    )
    command.set_defaults(action=_snapshot)

    command = commands.add_parser(
        "extend-snapshot", parents=[tables], help="take later downloads into a snapshot"
    )
    command.add_argument("--readings", required=True, help="folder of the snapshot")
    command.set_defaults(action=_extend_snapshot)

    command = commands.add_parser(
        "audit-gauges",
        parents=[tables, output],
        help="check a downloader's folder strictly",
    )
    command.add_argument(
        "--gauges", required=True, help="folder of the registers and gauge files"
    )
    command.set_defaults(action=_audit_gauges)

    command = commands.add_parser(
        "sync-solver", parents=[tables, output], help="update the stored solver output"
    )
    command.add_argument(
        "--validate",
        action="store_true",
        help="then validate the runs whose files have changed",
    )
    command.set_defaults(action=_sync_solver)

    jobs = discover_jobs()
    command = commands.add_parser(
        "job",
        parents=[tables],
        help="run one job by name",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}"
            for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument("name", choices=jobs, metavar="name")
    command.add_argument(
        "--result",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    command.set_defaults(action=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if any run or gauge file failed its checks."""
    arguments = _build_parser().parse_args(argv)
    return arguments.action(build_session(), arguments)
