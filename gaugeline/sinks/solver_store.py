"""Solver output stored as a long-format table of values and a file index, synced with each delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from gaugeline.functions.columns import named_exprs
from gaugeline.operators import solver_files
from gaugeline.operators.membership import KeyFilter
from gaugeline.operators.ranking import get_max_count
from gaugeline.session import materialize
from gaugeline.sinks.store import PendingVersion, Store

_SYNC_ACTION_EXPR = """CASE WHEN stored_digest IS NULL THEN 'added'
                  WHEN digest IS NULL THEN 'removed'
                  WHEN digest = stored_digest THEN 'unchanged'
                  ELSE 'changed' END AS action"""
_FILE_STATS_COLUMNS = [
    "data_lines",
    "skipped_lines",
    "time_steps",
    "days",
    "value_count",
    "value_sum",
]


def compute_content_digests(lines: DataFrame) -> DataFrame:
    """Compute each file's ``digest`` by summing hashes of its numbered lines, to avoid shuffling or sorting text."""
    hash_sums = (
        f"sum(CAST(xxhash64({hash_columns}) AS decimal(28)))"
        for hash_columns in ("line_no, line", "line, line_no")
    )
    return lines.groupBy("file_path").agg(
        expr(f"concat_ws(' ', count(*), {', '.join(hash_sums)}) AS digest")
    )


class SolverStore:
    """The ``values`` of all solver files, an ``index`` with one row per file, and the runs invalidated by each sync.

    A sync commits all three tables atomically, so an interrupted sync leaves the store unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root, ["file_path"])

    def values(self) -> DataFrame:
        """Return every parseable cell value, by ``file_path``, ``i_id`` and ``t``."""
        return self.store.read("values")

    def index(self) -> DataFrame:
        """Return each file's profile with its ``value_count`` and ``value_sum``."""
        return self.store.read("index")

    def profiles(self, lines: DataFrame) -> DataFrame:
        """Return the file profiles for ``lines``, like ``FileIndex``. The lines must be from the latest delivery."""
        return self.index().join(
            lines.select("file_path").distinct(), "file_path", "left_semi"
        )

    @property
    def last_sync(self) -> int:
        """The sequence number of the last sync that made changes, or 0 if there is none."""
        return (
            0 if self.store.is_empty else get_max_count(self.store.units(), "sync_no")
        )

    def stale_runs(self, after_sync: int = 0) -> DataFrame:
        """Return the runs to revalidate, with the ``file_path`` that invalidated them, its ``action`` and ``sync_no``.

        Syncs that make changes are numbered from 1, and each file is listed under the last sync that changed it.
        """
        return self.store.read("stale_runs").filter(col("sync_no") > after_sync)

    def sync(self, lines: DataFrame, run_files: DataFrame) -> DataFrame:
        """Sync the store with a full delivery of ``lines`` and return the ``action`` taken for each file.

        All files are hashed, but only those with a new digest are parsed. Files missing from the delivery are removed.
        """
        incoming = compute_content_digests(lines)
        is_initial_load = self.store.is_empty
        existing = (
            incoming.filter("false")
            if is_initial_load
            else self.store.units().filter("digest IS NOT NULL")
        )
        digest_pairs = incoming.join(
            existing.selectExpr("file_path", "digest AS stored_digest"),
            "file_path",
            "full",
        )
        actions = materialize(
            digest_pairs.selectExpr("file_path", "digest", _SYNC_ACTION_EXPR), "actions"
        )
        changed_files = actions.filter("action != 'unchanged'")
        if (changed_count := changed_files.count()) or is_initial_load:
            if not is_initial_load:
                candidate_lines = lines.filter(
                    KeyFilter.of(
                        changed_files.select("file_path"), changed_count
                    ).may_hold("file_path")
                )
                lines = materialize(
                    candidate_lines.join(changed_files, "file_path", "left_semi"),
                    "changed-lines",
                )
            with self.store.replacing(
                changed_files.withColumn("sync_no", lit(self.last_sync + 1))
            ) as version:
                self._load(version, lines, run_files)
        return actions.drop("digest")

    @staticmethod
    def _load(version: PendingVersion, lines: DataFrame, run_files: DataFrame) -> None:
        sliced = solver_files.sliced_lines(lines)
        steps = solver_files.join_steps_with_layout(
            sliced, solver_files.parse_header_columns(lines)
        )
        # Sort before unpivoting: afterwards every cell repeats the path, so there is far more data to sort.
        cells = solver_files.unpivot(steps.sortWithinPartitions("file_path"))
        values = version.write(
            "values", cells.select("file_path", "i_id", "t", "value"), is_sorted=True
        )
        totals = values.groupBy("file_path").agg(
            *named_exprs(value_count="count(*)", value_sum="sum(value)")
        )
        upserted_files = version.units.filter("digest IS NOT NULL").select("file_path")
        profiles = solver_files.file_profiles(sliced.lines)
        index = upserted_files.join(profiles, "file_path", "left").join(
            totals, "file_path", "left"
        )
        run_dependencies = run_files.select("run_id", "file_path").distinct()
        stale_runs = run_dependencies.join(version.units.drop("digest"), "file_path")
        tables = {
            "index": index.fillna(0, _FILE_STATS_COLUMNS),
            "stale_runs": stale_runs,
        }
        version.write_all(tables, tables.get)
