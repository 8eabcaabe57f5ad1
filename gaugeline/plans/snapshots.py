"""Validate against an incrementally updated snapshot of the readings instead of the raw downloads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from gaugeline.operators.observations import DOWNLOAD_TABLES, retrieved_before
from gaugeline.plans import comparison
from gaugeline.plans.ingest import FIRST_LOAD_END, extend_snapshot, snapshot_readings
from gaugeline.session import create_scratch_dir
from gaugeline.sources.tables import Inputs


def filter_downloads(inputs: Inputs, condition: Column) -> Inputs:
    """Return the inputs with the download tables filtered by ``condition``."""
    return inputs.replace(
        **{
            table: inputs[table].filter(condition)
            for table, _ in DOWNLOAD_TABLES.values()
        }
    )


def validate_from_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_since: datetime = FIRST_LOAD_END,
) -> DataFrame:
    """Snapshot downloads retrieved before ``new_since``, merge in the rest, and validate every run against the result.

    The validation neither parses downloads nor shuffles the snapshot's buckets. Its output matches ``validate_runs``.
    """
    inputs = Inputs(spark, data_dir)
    snapshot_dir = create_scratch_dir(spark, "snapshot")
    snapshot_readings(
        filter_downloads(inputs, retrieved_before(new_since)), snapshot_dir
    )
    extend_snapshot(
        filter_downloads(inputs, ~retrieved_before(new_since)), snapshot_dir
    )
    return comparison.validate_runs(
        spark, data_dir, output_dir, readings_dir=snapshot_dir
    )
