"""Incremental validation: resume a batch job, or revalidate the runs affected by new downloads or solver reruns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from gaugeline.functions.columns import named_exprs
from gaugeline.functions.paths import normalize_path
from gaugeline.operators.observations import (
    DOWNLOAD_TABLES,
    read_raw_downloads,
    retrieved_before,
)
from gaugeline.operators.ranking import get_max_count, with_rank
from gaugeline.plans.ingest import FIRST_LOAD_END, SOLVER_STORE
from gaugeline.plans.publishing import RESULT_TABLES, get_table_dir
from gaugeline.plans.reports import validate_and_report
from gaugeline.plans.subsets import clustered, narrowed
from gaugeline.plans.validation import ValidationWithHydrographs, Validation
from gaugeline.session import materialize, resolve_output_dir, scratch_scope
from gaugeline.sinks.solver_store import SolverStore
from gaugeline.sinks.store import RunStore
from gaugeline.sources.tables import Inputs
from gaugeline.variables import RECORD_KEYS, SERIES_KEYS

BATCH_JOB = "batch"


def _split_into_batches(runs: DataFrame, count: int) -> list[DataFrame]:
    """Split runs into ``count`` batches of roughly equal size, in the clustering order of their solver files."""
    ranked = with_rank(
        runs.withColumn("whole", lit(0)),
        ["whole"],
        [normalize_path("result_dir"), "run_id"],
    )
    batch_index = expr(f"(rank - 1) * {count} DIV group_size")
    return [ranked.filter(batch_index == i).select(runs.columns) for i in range(count)]


def validate_pending(
    inputs: Inputs, store: RunStore, batches: int = 1, stop_after: int | None = None
) -> None:
    """Validate the runs not yet in ``store``, split into ``batches`` batches with a commit after each.

    A run is finished once its batch is committed, even if it failed. If an attempt crashes or stops after
    ``stop_after`` batches, the next attempt resumes using only the state in the store.
    """
    pending_runs, attempt = inputs["model_runs"], 1
    if not store.is_empty:
        pending_runs = materialize(
            pending_runs.join(store.units(), "run_id", "left_anti"), "pending-runs"
        )
        if pending_runs.isEmpty():
            return
        attempt += get_max_count(store.units(), "attempt")
    run_batches = _split_into_batches(pending_runs, batches)[:stop_after]
    source_inputs = (
        clustered(narrowed(inputs, pending_runs)) if len(run_batches) > 1 else inputs
    )
    for runs in run_batches:
        with scratch_scope():
            validation = Validation(narrowed(source_inputs, runs))
            store.replace(
                validation.outcomes.select(
                    "run_id", "status", lit(attempt).alias("attempt")
                ),
                scores=RESULT_TABLES["scores"](validation),
                unmatched=validation.unmatched,
            )


def summarize_progress(store: RunStore) -> DataFrame:
    """Return each finished run's status, stored row counts, number of completions and latest attempt."""
    history_by_run = store.history().groupBy("run_id")
    scores_by_run = store.read("scores").groupBy("run_id")
    unmatched_by_run = store.read("unmatched").groupBy("run_id")
    return (
        history_by_run.agg(
            *named_exprs(
                status="max_by(status, version)",
                times_finished="count(*)",
                attempt="max(attempt)",
            )
        )
        .join(
            scores_by_run.agg(
                *named_exprs(score_rows="count(*)", n_points="sum(n_points)")
            ),
            "run_id",
            "left",
        )
        .join(
            unmatched_by_run.agg(*named_exprs(unmatched_rows="count(*)")),
            "run_id",
            "left",
        )
        .fillna(0)
        .select(
            "run_id",
            "status",
            "score_rows",
            "unmatched_rows",
            "n_points",
            "times_finished",
            "attempt",
        )
    )


def resume_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all runs in two attempts, stopping the first halfway, and report the stored progress."""
    inputs = Inputs(spark, data_dir)
    store_dir = get_table_dir(resolve_output_dir(spark, output_dir), BATCH_JOB)
    validate_pending(inputs, RunStore(spark, store_dir), batches=2, stop_after=1)
    validate_pending(inputs, RunStore(spark, store_dir))
    return summarize_progress(RunStore(spark, store_dir))


def validate_stale_runs(inputs: Inputs, output_dir: str) -> DataFrame:
    """Validate the runs that have not been validated since a sync changed their files, and return their log.

    ``inputs`` holds the most recently synced delivery. A run is checkpointed only after its results are committed.
    """
    solver_store = SolverStore(inputs.spark, get_table_dir(output_dir, SOLVER_STORE))
    checkpoint_store = RunStore(inputs.spark, get_table_dir(output_dir, "caught_up"))
    stale_runs = (
        solver_store.stale_runs()
        .groupBy("run_id")
        .agg(F.max("sync_no").alias("sync_no"))
    )
    if not checkpoint_store.is_empty:
        stale_runs = stale_runs.join(
            checkpoint_store.units(), stale_runs.columns, "left_anti"
        )
    runs = materialize(
        inputs["model_runs"].join(stale_runs, "run_id", "left_semi"), "stale-runs"
    )
    log = validate_and_report(
        ValidationWithHydrographs(narrowed(inputs, runs), file_index=solver_store),
        output_dir,
    )
    checkpoint_store.replace(stale_runs)
    return log


def store_scores(inputs: Inputs, store: RunStore) -> None:
    """Score the runs in ``inputs`` and write their scores and matched stations to ``store``."""
    with scratch_scope():
        validation = Validation(inputs)
        store.replace(
            validation.runs.select("run_id"),
            scores=RESULT_TABLES["scores"](validation),
            matched=validation.matches.filter("matched").select("run_id", "station_id"),
        )


def refresh_scores(
    inputs: Inputs, store: RunStore, updated_stations: DataFrame
) -> None:
    """Rescore only the runs that matched one of ``updated_stations``. ``inputs`` must contain all downloads."""
    affected_run_ids = (
        store.read("matched")
        .join(updated_stations, "station_id", "left_semi")
        .select("run_id")
        .distinct()
    )
    runs = materialize(
        inputs["model_runs"].join(affected_run_ids, "run_id", "left_semi"),
        "touched-runs",
    )
    store_scores(narrowed(inputs, runs), store)


def updated_records(inputs: Inputs, new_since: datetime) -> DataFrame:
    """Return each station and variable downloaded at or after ``new_since``, regardless of reading time or value."""
    new_downloads = read_raw_downloads(inputs).filter(~retrieved_before(new_since))
    return new_downloads.selectExpr(*RECORD_KEYS, "true AS updated").distinct()


def _read_score_state(store: RunStore, side: str) -> DataFrame:
    return store.read("scores").selectExpr(
        *SERIES_KEYS,
        f"n_points AS {side}_n_points",
        f"nse AS {side}_nse",
        f"index_score AS {side}_score",
    )


def revalidate_after_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_since: datetime = FIRST_LOAD_END,
) -> DataFrame:
    """Refresh the stored scores with downloads retrieved at or after ``new_since``, and return old and new scores.

    An empty store is first initialized from the earlier downloads.
    """
    inputs = Inputs(spark, data_dir)
    store = RunStore(
        spark, get_table_dir(resolve_output_dir(spark, output_dir), "current_scores")
    )
    if store.is_empty:
        earlier_downloads = {
            table: inputs[table].filter(retrieved_before(new_since))
            for table, _ in DOWNLOAD_TABLES.values()
        }
        store_scores(inputs.replace(**earlier_downloads), store)
    old_scores = _read_score_state(store, "old")
    updated_keys = materialize(updated_records(inputs, new_since), "updated-records")
    refresh_scores(inputs, store, updated_keys)
    action_expr = "CASE WHEN new_score IS NULL THEN 'deleted' WHEN updated THEN 'refreshed' ELSE 'kept' END AS action"
    comparison_columns = [
        f"{side}_{name}"
        for side in ("old", "new")
        for name in ("n_points", "nse", "score")
    ]
    joined_scores = old_scores.join(
        _read_score_state(store, "new"), SERIES_KEYS, "full"
    )
    return joined_scores.join(updated_keys, RECORD_KEYS, "left").selectExpr(
        *SERIES_KEYS, action_expr, *comparison_columns
    )
