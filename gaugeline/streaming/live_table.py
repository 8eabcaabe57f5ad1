"""Shared stream readers and the base class for streaming jobs.

Downloads can arrive years late and revise earlier ones, so no watermark could bound the state of a streaming
aggregation without dropping rows. The jobs persist their state in stores instead. Each micro-batch rewrites
only the keys it affects, and these writes are idempotent, which together with the stream's checkpoint gives
exactly-once semantics.
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline.session import resolve_output_dir, create_scratch_dir, scratch_scope
from gaugeline.sources.tables import SCHEMAS, Inputs, get_table_path

REPLAY_BATCHES = 3

# Columns that define the arrival order of each table's rows.
_ARRIVAL_ORDER = {
    "model_runs": ("run_id",),
    "solver_lines": ("line_no", "file_path"),
    "obs_levels": ("retrieved_at", "station_id", "datetime"),
    "obs_discharges": ("retrieved_at", "station_id", "datetime"),
}


def read_landing_stream(
    spark: SparkSession, table: str, landing_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a raw table as a stream from the Parquet files in ``landing_dir``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def replay(
    spark: SparkSession, table: str, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of roughly ``batches`` micro-batches, e.g. to backfill a live table.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into a scratch directory.
    """
    df = Inputs(spark, data_dir)[table]
    source_dir = get_table_path(data_dir, table)
    if len(df.inputFiles()) < batches:
        source_dir = create_scratch_dir(spark, "landing")
        num_files = batches * spark.sparkContext.defaultParallelism
        df.repartitionByRange(num_files, *_ARRIVAL_ORDER[table]).write.mode(
            "append"
        ).parquet(source_dir)
        df = spark.read.schema(df.schema).parquet(source_dir)
    return read_landing_stream(
        spark, table, source_dir, math.ceil(len(df.inputFiles()) / batches)
    )


class LiveTable(ABC):
    """A table stored under ``root`` and updated incrementally by a stream. Defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_dir(spark, root)

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch into the stored result. Batches may be redelivered or arrive out of order."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result for all micro-batches processed so far."""

    def follow(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint under ``root`` if there is one."""
        writer = stream_df.writeStream.foreachBatch(self._on_batch).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data, then stop and return the result."""
        self.follow(stream_df, availableNow=True).awaitTermination()
        return self.current()

    def _on_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            self.absorb(batch_df)
