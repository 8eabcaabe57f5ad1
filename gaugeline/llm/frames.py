"""Spark helpers shared by the corpus operators."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8

from gaugeline.session import create_scratch_dir

_WRITE_SPARK_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is copied several times off-heap on its way to Python. This limit is about two processing slices.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}
# Small row groups keep text and sketch tables splittable and keep read batches small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and malformed UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold from 0 to ``num_folds`` - 1, based only on its id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append ``df`` to a Parquet table, temporarily applying Spark settings that reduce disk and memory usage."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for key, value in _WRITE_SPARK_CONF.items():
            stack.callback(conf.set, key, conf.get(key))
            conf.set(key, value)
        df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).mode(
            "append"
        ).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory, where it survives executor loss, and read it back."""
    path = create_scratch_dir(df.sparkSession, label)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
