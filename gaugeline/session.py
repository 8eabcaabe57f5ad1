"""Session set-up, shared scratch space and side-by-side execution of independent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cached_property, wraps
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from gaugeline import filesystem

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Split a hot join key even where that costs another shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A validation compiles more stages than the default cache holds, and streams repeat them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Without its number in the class name, a stage's code is compiled once for all the plans that have it.
    "spark.sql.codegen.useIdInClassName": "false",
    # Adaptive execution describes the plan anew after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. Results are the same in any other session."""
    builder = SparkSession.builder.appName("gaugeline").config(
        map=_DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_rows_per_block(spark: SparkSession) -> int:
    """About how many time steps of one series a task is given; a longer series is divided."""
    return int(spark.conf.get("spark.gaugeline.rowsPerBlock", "250000"))


def get_bytes_per_slice(spark: SparkSession) -> int:
    """About how much text of one solver file's day a task is given; a denser day is divided."""
    return int(spark.conf.get("spark.gaugeline.bytesPerSlice", "16000000"))


def get_broadcast_series_limit(spark: SparkSession) -> int:
    """Up to how many series the list of their columns is sent to every task; beyond that only a filter of it is."""
    return int(spark.conf.get("spark.gaugeline.broadcastSeries", "500000"))


def filter_bytes(spark: SparkSession) -> int:
    """The greatest size of a filter of keys that is sent to every task."""
    return int(spark.conf.get("spark.gaugeline.filterBytes", str(32 << 20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """The number of shuffle partitions, which is set for the size of the data, but at least one for each core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _estimate_partitions(spark: SparkSession, size: int) -> int:
    return (
        size // int(spark.conf.get("spark.gaugeline.bytesPerTask", str(64 << 20))) + 1
    )


def get_partitions_for_size(spark: SparkSession, size: int) -> int:
    """The ``shuffle_tasks``, or more if work that takes ``size`` bytes in memory would give each too large a share."""
    return max(get_shuffle_partitions(spark), _estimate_partitions(spark, size))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeline-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the scope or the application."""
    folder = f"{_get_checkpoint_dir(spark)}/gaugeline/{label}-{uuid.uuid4().hex}"
    discard = filesystem.create_temp_dir(spark, folder)
    if scope := _scratch_scope.get():
        scope.callback(discard)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Discard the scratch folders that a block makes when it ends, so that a long job does not pile them up."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """The folder a job writes to: the one given, or scratch space for a caller who only wants the result."""
    return output_dir.rstrip("/") if output_dir else create_scratch_dir(spark, "output")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into shared storage and return the stored table.

    The table outlives any executor and ends the lineage. Its true size is known, so Spark's own size
    check decides whether a later join broadcasts it or shuffles.
    """
    spark = rows.sparkSession
    folder = create_scratch_dir(spark, label)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def spread(rows: DataFrame, *keys: Column | str, size: int = 0) -> DataFrame:
    """Deal few rows that stand for much work over many tasks; adaptive execution would give them to one.

    With the ``size`` in bytes that the work takes in memory, there are enough tasks to bound the share of each.
    """
    return rows.repartition(get_partitions_for_size(rows.sparkSession, size), *keys)


def partitioned(rows: DataFrame, *keys: str, size: int = 0) -> DataFrame:
    """Shuffle rows by their keys, into more partitions than the session has if their ``size`` calls for that."""
    spark = rows.sparkSession
    return (
        spread(rows, *keys, size=size)
        if _estimate_partitions(spark, size) > get_shuffle_partitions(spark)
        else rows.repartition(*keys)
    )


def built_once(build: Callable[[Any], Any]) -> cached_property:
    """A cached property that is built once even if jobs running side by side ask for it together."""
    name = build.__name__

    @wraps(build)
    def get(owner: Any) -> Any:
        known = vars(owner)
        with known.setdefault(f"_{name}_lock", Lock()):
            return (
                known[name] if name in known else known.setdefault(name, build(owner))
            )

    return cached_property(get)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions side by side and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [job.result() for job in running]
