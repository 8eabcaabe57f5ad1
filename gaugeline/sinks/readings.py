"""The persistent table of current readings, maintained by upserting downloads."""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from gaugeline import filesystem
from gaugeline.functions.clock import SPAN, floor_to
from gaugeline.functions.columns import named_exprs
from gaugeline.operators.checks import DOWNLOAD_ERROR_SQL, find_corrupt_records
from gaugeline.operators.observations import HAS_MALFORMED_TIME, get_latest_downloads
from gaugeline.session import materialize, get_shuffle_partitions
from gaugeline.sinks.store import Store
from gaugeline.variables import RECORD_KEYS

_UNIT_KEYS = ["span", "station_id"]
_RECORD_SPAN_KEYS = [*RECORD_KEYS, "span"]
# Rows with a malformed timestamp are stored under a sentinel span that no valid timestamp maps to.
_QUARANTINE_SPAN = -1
_IS_READING = f"span != {_QUARANTINE_SPAN} AND value IS NOT NULL"
_QUALITY_METRICS = {
    "downloads": "count(*)",
    "malformed": f"count_if({HAS_MALFORMED_TIME})",
}


class TooManyMalformedError(ValueError):
    """Raised when a batch of downloads exceeds the allowed share of malformed timestamps. Nothing is committed."""


def _observe_malformed_share(
    downloads: DataFrame, max_malformed_share: float | None
) -> tuple[DataFrame, Callable[[], None]]:
    """Return the downloads with observed metrics, and a post-action check that raises if too many were malformed.

    Metrics are only observed if a threshold is set: in Spark 4.1, a session that has used ``observe`` can no longer
    serialize fitted Spark ML models with a training summary to tasks.
    """
    if max_malformed_share is None:
        return downloads, lambda: None
    observation = Observation()

    def check_malformed_share() -> None:
        counts = dict.fromkeys(_QUALITY_METRICS, 0) | observation.get
        if counts["malformed"] > max_malformed_share * counts["downloads"]:
            raise TooManyMalformedError(
                "{malformed} of {downloads} times are malformed.".format_map(counts)
            )

    return (
        downloads.observe(observation, *named_exprs(**_QUALITY_METRICS)),
        check_malformed_share,
    )


@dataclass(frozen=True)
class MergeResult:
    """The units (``span``, ``station_id``) affected by a merge, and their readings before and after it."""

    units: DataFrame
    before: DataFrame
    after: DataFrame

    def changes(self) -> DataFrame:
        """Return the inserted, updated and deleted readings, with ``old_value`` and ``new_value``."""
        join_keys = [*RECORD_KEYS, "t"]
        action_expr = "CASE WHEN old_value IS NULL THEN 'insert' WHEN new_value IS NULL THEN 'delete' ELSE 'update' END"
        return (
            self.before.selectExpr(*join_keys, "value AS old_value")
            .join(
                self.after.selectExpr(*join_keys, "value AS new_value"),
                join_keys,
                "full",
            )
            .filter("old_value IS DISTINCT FROM new_value")
            .selectExpr(
                *join_keys, f"{action_expr} AS action", "old_value", "new_value"
            )
        )


def _deduplicate_and_assign_spans(df: DataFrame) -> DataFrame:
    """Keep the latest download of each reading and one copy of each ``rejected`` row, and assign their spans."""
    return get_latest_downloads(df, "rejected").fillna({"span": _QUARANTINE_SPAN})


def _filter_valid_readings(df: DataFrame) -> DataFrame:
    return df.filter(_IS_READING).drop("rejected")


class ReadingStore:
    """Readings stored by station and span, so that a merge rewrites only the affected spans.

    Withdrawals are stored as tombstones, so an older download cannot restore a deleted reading. Merges are therefore
    idempotent and order-independent. Each ``derived`` table is computed from the readings of the rewritten spans
    and committed atomically with them; it must retain ``span`` and ``station_id``. With ``with_units``, its function
    also receives the stored list of those spans, which avoids scanning the readings to find them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        with_units: bool = False,
        **derived: Callable[..., DataFrame],
    ):
        self.store = Store(spark, root, _UNIT_KEYS)
        self._with_units = with_units
        self._derived = derived

    def merge(
        self,
        downloads: DataFrame,
        max_malformed_share: float | None = None,
        earlier: DataFrame | None = None,
    ) -> MergeResult:
        """Upsert parsed downloads in a single pass that also counts rows and quarantines malformed timestamps.

        Nothing is committed if the malformed share exceeds ``max_malformed_share``, e.g. after a provider format change.
        ``earlier`` holds deduplicated rows stored elsewhere; those in the affected spans are merged in as well.
        """
        is_initial_load = self.store.is_empty and earlier is None
        monitored, check_malformed_share = _observe_malformed_share(
            downloads, max_malformed_share
        )
        rejected = when(
            isnull("t"), struct(*downloads.drop(*RECORD_KEYS, "t", "value").columns)
        )
        incoming = _deduplicate_and_assign_spans(
            monitored.filter("datetime != ''").withColumn("rejected", rejected)
        )
        # An initial load is written directly. Later batches are materialized first to find the affected units.
        incoming = incoming if is_initial_load else materialize(incoming, "arrived")
        with self.store.replacing(
            None if is_initial_load else incoming.select(*_UNIT_KEYS).distinct()
        ) as version:
            existing = version.stored("winners", like=incoming)
            if earlier is not None:
                overlapping = earlier.join(
                    incoming.select(*_RECORD_SPAN_KEYS).distinct(),
                    _RECORD_SPAN_KEYS,
                    "left_semi",
                )
                existing = _deduplicate_and_assign_spans(
                    existing.unionByName(
                        materialize(overlapping, "rivals"), allowMissingColumns=True
                    )
                )
            merged = (
                incoming
                if is_initial_load
                else _deduplicate_and_assign_spans(
                    incoming.unionByName(existing, allowMissingColumns=True)
                )
            )
            current = _filter_valid_readings(version.write("winners", merged))
            check_malformed_share()
            derived_args = (current, version.units) if self._with_units else (current,)
            version.write_all(
                self._derived,
                lambda table_name: self._derived[table_name](*derived_args),
            )
        return MergeResult(
            version.units.filter(f"span != {_QUARANTINE_SPAN}"),
            _filter_valid_readings(existing),
            current,
        )

    def winners(self) -> DataFrame:
        """Return the current readings plus the tombstones of withdrawn ones, which have a null ``value``."""
        return (
            self.store.read("winners")
            .filter(f"span != {_QUARANTINE_SPAN}")
            .drop("rejected")
        )

    def readings(self) -> DataFrame:
        """Return the current readings."""
        return _filter_valid_readings(self.store.read("winners"))

    def quarantined(self) -> DataFrame:
        """Return the distinct quarantined raw rows."""
        return self.store.read("winners", col("span") == _QUARANTINE_SPAN).select(
            *RECORD_KEYS, "rejected.*"
        )


def _get_quarantined_record_states(store: ReadingStore) -> DataFrame:
    return find_corrupt_records(
        store.quarantined()
        .withColumn("t", lit(None))
        .withColumn("damage", expr(DOWNLOAD_ERROR_SQL))
    )


@dataclass(frozen=True)
class BucketedReadings:
    """A snapshot of the ``readings`` that validations can join without shuffling it, plus the corrupt ``records``.

    It is bucketed and sorted by station, variable and span, the join keys between readings and simulated periods.
    Only the periods are shuffled, and a long record is still distributed across many buckets.

    The buckets are immutable. Any span affected by later downloads is copied in full to a separate incremental
    store, and only those spans are shuffled to their buckets when the snapshot is read.
    """

    readings: DataFrame
    records: DataFrame

    @staticmethod
    def _table_of(spark: SparkSession, snapshot_dir: str) -> tuple[str, str]:
        location = f"{filesystem.get_root_uri(spark, snapshot_dir)}{filesystem.absolute_path(spark, snapshot_dir)[1:]}/readings"
        return (
            f"gaugeline_readings_{hashlib.sha256(location.encode()).hexdigest()[:32]}",
            location,
        )

    @classmethod
    def _parts(
        cls, spark: SparkSession, snapshot_dir: str
    ) -> tuple[DataFrame, int, ReadingStore]:
        """Return the bucketed base rows, the bucket count, and the incremental store of spans updated since."""
        metadata = json.loads(
            filesystem.read_text(spark, f"{snapshot_dir}/layout.json")
        )
        (table_name, location), bucket_keys = cls._table_of(
            spark, snapshot_dir
        ), ", ".join(_RECORD_SPAN_KEYS)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({metadata['schema']}) USING parquet "
            f"CLUSTERED BY ({bucket_keys}) SORTED BY ({bucket_keys}, t) INTO {metadata['buckets']} BUCKETS LOCATION :location",
            args={"location": location},
        )
        bucketed = (
            spark.table(table_name).filter(f"span != {_QUARANTINE_SPAN}").drop("damage")
        )
        return (
            bucketed,
            metadata["buckets"],
            ReadingStore(spark, f"{snapshot_dir}/later"),
        )

    @classmethod
    def write(
        cls, downloads: DataFrame, snapshot_dir: str, buckets: int | None = None
    ) -> "BucketedReadings":
        """Deduplicate parsed downloads into a new snapshot, by default with one bucket per shuffle partition.

        Rows are shuffled once and deduplicated per bucket. For malformed timestamps, only the error (``damage``) is kept.
        """
        spark = downloads.sparkSession
        buckets, (table_name, location) = buckets or get_shuffle_partitions(
            spark
        ), cls._table_of(spark, snapshot_dir)
        if filesystem.exists(spark, location):
            raise FileExistsError(f"{snapshot_dir} already holds a snapshot.")
        span = coalesce(floor_to("t", SPAN), lit(_QUARANTINE_SPAN))
        with_spans = downloads.filter("datetime != ''").withColumns(
            {"span": span, "damage": expr(DOWNLOAD_ERROR_SQL)}
        )
        latest = get_latest_downloads(
            with_spans.repartition(buckets, *_RECORD_SPAN_KEYS), "damage", by_span=True
        )
        writer = latest.write.bucketBy(buckets, *_RECORD_SPAN_KEYS)
        writer.sortBy(*_RECORD_SPAN_KEYS, "t").saveAsTable(
            table_name, format="parquet", path=location
        )
        find_corrupt_records(spark.table(table_name)).write.parquet(
            f"{snapshot_dir}/records"
        )
        metadata = {"schema": latest.schema.toDDL(), "buckets": buckets}
        filesystem.create_text_file(
            spark, f"{snapshot_dir}/layout.json", json.dumps(metadata)
        )
        return cls.open(spark, snapshot_dir)

    @classmethod
    def extend(cls, snapshot_dir: str, downloads: DataFrame) -> MergeResult:
        """Upsert more parsed downloads into a snapshot. Calls are idempotent and order-independent.

        This scans the buckets once and writes only the affected spans. Readers that already have the snapshot open
        keep seeing the previous version, and an interrupted update leaves it unchanged.
        """
        bucketed, _, incremental_store = cls._parts(
            downloads.sparkSession, snapshot_dir
        )
        return incremental_store.merge(downloads, earlier=bucketed)

    @classmethod
    def open(cls, spark: SparkSession, snapshot_dir: str) -> "BucketedReadings":
        """Open a snapshot and register it in the session catalog. No persistent metastore is required."""
        (bucketed, buckets, incremental_store), corrupt_records = cls._parts(
            spark, snapshot_dir
        ), spark.read.parquet(f"{snapshot_dir}/records")
        if incremental_store.store.is_empty:
            return cls(_filter_valid_readings(bucketed), corrupt_records)
        updated = incremental_store.winners()
        unchanged = bucketed.join(
            updated.select(*_RECORD_SPAN_KEYS).distinct(),
            _RECORD_SPAN_KEYS,
            "left_anti",
        )
        # A union preserves partitioning shared by both sides, except in Spark 4.1 when a catalog table comes first.
        latest = updated.repartition(buckets, *_RECORD_SPAN_KEYS).unionByName(unchanged)
        most_severe_error = F.max(struct("failed_check", "culprit")).alias("fault")
        errors = (
            corrupt_records.unionByName(
                _get_quarantined_record_states(incremental_store)
            )
            .groupBy(*RECORD_KEYS)
            .agg(most_severe_error)
        )
        return cls(
            _filter_valid_readings(latest), errors.select(*RECORD_KEYS, "fault.*")
        )
