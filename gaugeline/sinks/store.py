"""Versioned Parquet tables whose rows are replaced by unit, such as a run, a catalog or a station-month.

Files are immutable. A transaction writes the new rows of its units to new ``version=`` directories,
followed by one small commit file. Readers resolve each unit to the latest committed version that lists it. A
transaction is therefore atomic across tables, can delete all rows of a unit, and is invisible if interrupted.
Commits are numbered sequentially, so the later of two concurrent writers fails. The store's owner is responsible
for cleaning up directories that are no longer referenced by a commit.
"""

import json
import time
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, lit, pmod
from pyspark.sql.types import LongType, StructType

from gaugeline import filesystem
from gaugeline.operators.packing import unpack_points
from gaugeline.session import built_once, run_concurrently, materialize, partitioned

_UNITS_TABLE = "units"
# Tables that have this column are partitioned by it on disk.
SHARD = "shard"
_RUNS_PER_SHARD = 64
_POINTS_PER_FILE = 500_000
# In-memory size of one point, including its series keys.
_POINT_BYTES = 128


def build_period_filter(df: DataFrame, period_col: str) -> Column:
    """Build a Parquet pushdown predicate for the time periods in ``df``. The IN list is bounded by the date range."""
    periods = [f"{period}L" for (period,) in df.select(period_col).distinct().collect()]
    return expr(f"{period_col} IN ({', '.join(periods) or 'NULL'})")


class _Commit(NamedTuple):
    """Commit metadata: the active versions (oldest first) with their transaction counts, and each table's schema."""

    versions: dict[str, int]
    schemas: dict[str, dict]
    number: int = 0


class ConcurrentChangeError(RuntimeError):
    """Raised when another writer commits during a transaction. The failed transaction has no effect."""


class PendingVersion:
    """An uncommitted version of a store."""

    def __init__(self, store: "Store", version: int, units: DataFrame | None):
        self._store = store
        self._version = version
        self._units = units
        self.schemas: dict[str, dict] = {}

    @built_once
    def units(self) -> DataFrame:
        """The changed units, written on first access and read back from storage."""
        return self.write(_UNITS_TABLE, self._units)

    def stored(self, table: str, like: DataFrame) -> DataFrame:
        """Return the changed units' committed rows in ``table``, or an empty copy of ``like`` if the store is empty.

        The store's leading key must be a time period.
        """
        if self._store.is_empty:
            return like.filter("false")
        pruned_df = self._store.read(
            table, build_period_filter(self.units, self._store.keys[0])
        )
        return pruned_df.join(self.units, self._store.keys, "left_semi")

    def write(self, table: str, df: DataFrame, is_sorted: bool = False) -> DataFrame:
        """Write all rows of the changed units to ``table`` and return them, read back from storage.

        Unsharded tables are sorted within partitions by the store's keys, unless the caller sets ``is_sorted``.
        """
        version_dir = f"{self._store.root}/{table}/version={self._version}"
        if SHARD in df.columns:
            df.write.partitionBy(SHARD).parquet(version_dir)
        else:
            (
                df if is_sorted else df.sortWithinPartitions(*self._store.keys)
            ).write.parquet(version_dir)
        self.schemas[table] = df.schema.jsonValue()
        written_df = (
            self._store.spark.read.schema(df.schema).parquet(version_dir).drop(SHARD)
        )
        if self._units is None:
            self._units = written_df.select(*self._store.keys).distinct()
        return written_df

    def write_all(
        self, tables: Collection[str], build_table: Callable[[str], DataFrame]
    ) -> dict[str, DataFrame]:
        """Build and ``write`` several independent tables concurrently."""

        def build_and_write(table: str) -> DataFrame:
            return self.write(table, build_table(table))

        writers = (partial(build_and_write, table) for table in tables)
        _, *written_dfs = run_concurrently(
            self._store.spark, lambda: self.units, *writers
        )
        return dict(zip(tables, written_dfs))


class Store:
    """A set of tables under ``root``, updated atomically by replacing the units identified by ``keys``.

    Rows are sorted by the keys or sharded, so a predicate on the leading key skips most of the stored data.
    """

    fold_after = 16

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root
        self.keys = list(keys)

    @property
    def is_empty(self) -> bool:
        """True until the first commit."""
        return not self._last_commit().versions

    def read(self, table: str, where: Column | None = None) -> DataFrame:
        """Read the current snapshot of a table, optionally filtered by a predicate on the store's keys."""
        return self._current(self._last_commit(), table, where).drop(SHARD)

    def units(self) -> DataFrame:
        """Return the keys of the stored units, with any metadata columns."""
        return self.read(_UNITS_TABLE)

    def history(self) -> DataFrame:
        """Return one row for each write of a unit since the last compaction."""
        return self._all_versions(self._last_commit(), _UNITS_TABLE)

    @contextmanager
    def replacing(self, units: DataFrame | None) -> Iterator[PendingVersion]:
        """Open a transaction that replaces ``units`` or, if None, the units of the first table written.

        The transaction commits only if the block exits without an exception.
        """
        last_commit = self._last_commit()
        with self._committing(last_commit, units, earlier=last_commit.versions) as txn:
            yield txn
        # Tiered compaction: merge small versions, then merge the results in turn. This keeps the version count low
        # while rewriting each row only a logarithmic number of times.
        while self._is_due_for_folding():
            self.compact(self.fold_after)

    def replace(self, units: DataFrame, **tables: DataFrame) -> None:
        """Replace the given units with their rows in ``tables``."""
        with self.replacing(units) as txn:
            txn.write_all(tables, tables.get)

    def overwrite(self, units: DataFrame, **tables: DataFrame) -> None:
        """Overwrite the entire store, dropping any units not in ``units``."""
        with self._committing(self._last_commit(), units, earlier={}) as txn:
            txn.write_all(tables, tables.get)

    def compact(self, num_versions: int | None = None) -> None:
        """Merge all versions, or the latest ``num_versions``, into one. Their directories are no longer read."""
        last_commit = self._last_commit()
        versions = list(last_commit.versions.items())
        start = -num_versions if num_versions else 0
        to_compact = _Commit(dict(versions[start:]), last_commit.schemas)
        txn_count = sum(to_compact.versions.values())
        with self._committing(
            last_commit,
            self._current(to_compact, _UNITS_TABLE),
            dict(versions[:start]),
            txn_count,
        ) as txn:
            txn.write_all(
                to_compact.schemas.keys() - {_UNITS_TABLE},
                partial(self._current, to_compact),
            )

    @contextmanager
    def _committing(
        self,
        last_commit: _Commit,
        units: DataFrame | None,
        earlier: dict[str, int],
        txn_count: int = 1,
    ) -> Iterator[PendingVersion]:
        # Timestamp-based versions avoid collisions with directories left by interrupted transactions.
        version = max(
            time.time_ns() // 1000, int(max(last_commit.versions, default=0)) + 1
        )
        txn = PendingVersion(self, version, units)
        yield txn
        schemas = {_UNITS_TABLE: txn.units.schema.jsonValue()} | txn.schemas
        if last_commit.schemas and last_commit.schemas.keys() != schemas.keys():
            raise ValueError(
                f"A change to {self.root} must write exactly the tables {sorted(last_commit.schemas)}."
            )
        commit = _Commit(
            earlier | {str(version): txn_count}, schemas, last_commit.number + 1
        )
        try:
            filesystem.create_text_file(
                self.spark,
                self._commit_file(commit.number),
                json.dumps(commit._asdict()),
            )
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"The store at {self.root} was changed meanwhile."
            ) from error

    def _commit_file(self, commit_number: int) -> str:
        return f"{self.root}/commits/{commit_number}.json"

    def _is_due_for_folding(self) -> bool:
        txn_counts = list(self._last_commit().versions.values())[-self.fold_after :]
        return len(txn_counts) == self.fold_after and len(set(txn_counts)) == 1

    def _last_commit(self) -> _Commit:
        """Find the latest commit by exponential search, to avoid listing a long commit log."""

        def is_unused(commit_number: int) -> bool:
            return not filesystem.exists(self.spark, self._commit_file(commit_number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return _Commit({}, {})
        last_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
        return _Commit(
            **json.loads(
                filesystem.read_text(self.spark, self._commit_file(last_number))
            )
        )

    def _all_versions(
        self, commit: _Commit, table: str, where: Column | None = None
    ) -> DataFrame:
        if table not in commit.schemas:
            raise KeyError(f"The store at {self.root} has no table {table}.")
        schema = StructType.fromJson(commit.schemas[table]).add("version", LongType())
        version_dirs = (
            f"{self.root}/{table}/version={version}" for version in commit.versions
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.root}/{table}")
            .parquet(*version_dirs)
        )
        return df if where is None else df.filter(where)

    def _current(
        self, commit: _Commit, table: str, where: Column | None = None
    ) -> DataFrame:
        df = self._all_versions(commit, table, where)
        columns = [name for name in df.columns if name != "version"]
        if len(commit.versions) > 1:
            unit_versions = self._all_versions(commit, _UNITS_TABLE, where)
            latest_versions = unit_versions.groupBy(*self.keys).agg(
                F.max("version").alias("version")
            )
            df = df.join(latest_versions, [*self.keys, "version"], "left_semi")
        return df.select(*columns)


class RunStore(Store):
    """A store keyed by ``run_id``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ["run_id"])

    @staticmethod
    def sharded(df: DataFrame) -> DataFrame:
        """Partition a large table into shards of consecutive runs.

        Partitioning by run would create millions of small files. Rebalancing splits the shard of a very
        long run into normal-sized files, and sorting keeps each run's rows contiguous within a file.
        """
        rebalanced_df = df.withColumn(SHARD, _get_shard(col("run_id"))).hint(
            "rebalance", SHARD
        )
        return rebalanced_df.sortWithinPartitions(SHARD, "run_id")

    @staticmethod
    def sharded_points(packed_df: DataFrame, point_counts: DataFrame) -> DataFrame:
        """Like ``sharded``, but for packed points, which are read once and unpacked only after the shuffle.

        Rebalancing would use the packed size, so large shards are salted based on ``point_counts`` (``run_id``,
        ``points``) instead. The counts may be estimates, since they only affect partitioning.
        """
        sharded_df, sharded_counts = (
            df.withColumn(SHARD, _get_shard(col("run_id")))
            for df in (packed_df, point_counts)
        )
        shard_sizes = materialize(
            sharded_counts.groupBy(SHARD).agg(F.sum("points").alias("points")),
            "shard-sizes",
        )
        total_bytes = (shard_sizes.agg(F.sum("points")).first()[0] or 0) * _POINT_BYTES
        # The broadcast is small: at most one row per full output file.
        oversized_shards = broadcast(
            shard_sizes.filter(col("points") > _POINTS_PER_FILE)
        )
        salt = pmod(F.hash(*packed_df.columns), ceil(col("points") / _POINTS_PER_FILE))
        salted_df = sharded_df.join(oversized_shards, SHARD, "left").select(
            *sharded_df.columns, salt.alias("lane")
        )
        return unpack_points(
            partitioned(salted_df, SHARD, "lane", size=total_bytes).drop("lane")
        ).sortWithinPartitions(SHARD, "run_id")

    def read_run(self, table: str, run_id: int) -> DataFrame:
        """Read the current rows of one run. Sharded tables are pruned to that run's partition."""
        df = self._current(self._last_commit(), table, col("run_id") == run_id)
        if SHARD in df.columns:
            df = df.filter(col(SHARD) == _get_shard(lit(run_id)))
        return df.drop(SHARD)


def _get_shard(run_id: Column) -> Column:
    return run_id - pmod(run_id, lit(_RUNS_PER_SHARD))
