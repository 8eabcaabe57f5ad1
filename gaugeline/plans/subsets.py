"""Prune the input tables so that cost scales with the data the selected runs read, not with the archive size.

A clustered table is range-partitioned into directories (*parts*) and has an index mapping each key to its partitions.
The runs' keys are joined to the index, and Spark's dynamic partition pruning then reads only the matching partitions,
regardless of the number or distribution of keys. Within those partitions, and in unclustered tables, a key predicate
filters out other rows at scan time. These optimizations do not affect results.
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id

from gaugeline.operators.membership import KeyFilter
from gaugeline.operators.runs import list_run_files
from gaugeline.operators.solver_files import extract_catalog_paths
from gaugeline.session import run_concurrently, materialize, create_scratch_dir
from gaugeline.sources.tables import PART, Inputs, get_part_index_path, get_table_path

# Sort order of each validation input table. The first column is the lookup key used to select a run's rows.
CLUSTERING_KEYS = {
    "model_runs": ("run_id",),
    "stations": ("water_system", "station_id"),
    "crs_params": ("crs",),
    "solver_lines": ("file_path", "line_no"),
    "cross_sections": ("catalog_path", "section_id"),
    "obs_levels": ("station_id", "datetime"),
    "obs_discharges": ("station_id", "datetime"),
}
_MULTI_PART_TABLES = ("solver_lines", "cross_sections", "obs_levels", "obs_discharges")
_MAX_IN_LIST_KEYS = 2000
# Approximate cost of sorting and rewriting the tables, measured in full scans.
_CLUSTERING_COST_IN_SCANS = 6


def _build_key_filter(keys: DataFrame) -> Column:
    """Build a predicate that matches every non-null key.

    Small key sets use an IN list, which lets Parquet skip row groups. Larger ones use an approximate ``KeyFilter``.
    """
    [key_column], keys = keys.columns, keys.dropna().distinct()
    key_values = [value for (value,) in keys.take(_MAX_IN_LIST_KEYS + 1)]
    return (
        col(key_column).isin(key_values)
        if len(key_values) <= _MAX_IN_LIST_KEYS
        else KeyFilter.of(keys, keys.count()).may_hold(key_column)
    )


def _read_matching_parts(inputs: Inputs, table: str, keys: DataFrame) -> DataFrame:
    if not (parts := inputs.parts(table)):
        return inputs[table]
    partition_ids = materialize(
        parts.directory.join(keys, keys.columns, "left_semi").select(PART).distinct(),
        "parts",
    )
    # At most one ID per partition is broadcast. Dynamic partition pruning requires a filter on this side of the join.
    broadcast_ids = broadcast(partition_ids.toDF("wanted").filter("wanted >= 0"))
    return parts.rows.join(broadcast_ids, col(PART) == col("wanted"), "left_semi").drop(
        PART
    )


def with_keys(inputs: Inputs, keys: DataFrame, *tables: str) -> dict[str, DataFrame]:
    """Filter the named tables by the single-column ``keys``. The results may include a few false positives."""
    read_tasks = (
        partial(_read_matching_parts, inputs, table, keys) for table in tables
    )
    key_filter, *pruned_dfs = run_concurrently(
        inputs.spark, partial(_build_key_filter, keys), *read_tasks
    )
    return {table: df.filter(key_filter) for table, df in zip(tables, pruned_dfs)}


def narrowed(inputs: Inputs, runs: DataFrame) -> Inputs:
    """Return the inputs with ``runs`` as the manifest and the large tables pruned to roughly what those runs read."""

    def prune_solver_tables() -> dict[str, DataFrame]:
        tables = with_keys(
            inputs, list_run_files(runs).select("file_path"), "solver_lines"
        )
        # Materialize the keys: they are read several times, and each read would otherwise rescan the solver lines.
        catalog_paths = materialize(
            extract_catalog_paths(tables["solver_lines"])
            .select("catalog_path")
            .distinct(),
            "catalogs",
        )
        return tables | with_keys(inputs, catalog_paths, "cross_sections")

    station_ids = (
        inputs["stations"].join(runs, "water_system", "left_semi").select("station_id")
    )
    prune_station_tables = partial(
        with_keys, inputs, station_ids, "stations", "obs_levels", "obs_discharges"
    )
    solver_tables, station_tables = run_concurrently(
        inputs.spark, prune_solver_tables, prune_station_tables
    )
    return inputs.replace(model_runs=runs, **solver_tables, **station_tables)


def filter_inputs_by_runs(inputs: Inputs, run_ids: Sequence[int]) -> Inputs:
    """Return the inputs pruned to the given runs, or unchanged if ``run_ids`` is empty."""
    return (
        narrowed(inputs, inputs["model_runs"].filter(col("run_id").isin(*run_ids)))
        if run_ids
        else inputs
    )


def cluster_table(
    inputs: Inputs, table: str, folder: str, parts: int | None = None
) -> None:
    """Write a copy of a table sorted by its clustering keys, with small row groups.

    If ``parts`` is not given, Spark chooses the partition count from the data size.
    """
    spark = inputs.spark
    sort_columns = CLUSTERING_KEYS[table]
    write_options = {
        "parquet.block.size": spark.conf.get(
            "spark.gaugeline.rowGroupBytes", str(4 << 20)
        )
    }
    df = inputs[table].repartitionByRange(*([parts] if parts else []), *sort_columns)
    if table not in _MULTI_PART_TABLES:
        df.sortWithinPartitions(*sort_columns).write.options(**write_options).parquet(
            get_table_path(folder, table)
        )
        return
    df = df.withColumn(PART, spark_partition_id()).sortWithinPartitions(
        PART, *sort_columns
    )
    df.write.options(**write_options).partitionBy(PART).parquet(
        get_table_path(folder, table)
    )
    written_df = spark.read.schema(df.schema).parquet(get_table_path(folder, table))
    written_df.select(sort_columns[0], PART).distinct().write.parquet(
        get_part_index_path(folder, table)
    )


def clustered(inputs: Inputs, folder: str | None = None) -> Inputs:
    """Cluster all validation input tables into a new directory, which defaults to a scratch directory."""
    folder = folder or create_scratch_dir(inputs.spark, "clustered")
    run_concurrently(
        inputs.spark,
        *(partial(cluster_table, inputs, table, folder) for table in CLUSTERING_KEYS),
    )
    return Inputs(inputs.spark, folder)


class StaticInputCache:
    """Static input tables reused across an unknown number of run batches.

    A few large batches read every partition of a clustered table and gain nothing from clustering. The tables are
    therefore scanned in place until the total cost roughly equals that of clustering, then clustered for later batches.
    """

    def __init__(self, inputs: Inputs):
        self._inputs = inputs
        # Create the directory here so that it outlives the scratch scope of the batch that populates it.
        self._folder = create_scratch_dir(inputs.spark, "clustered")
        self._batches = 0

    def narrowed(self, runs: DataFrame) -> Inputs:
        """Return the inputs pruned to the next batch of runs."""
        if self._batches == _CLUSTERING_COST_IN_SCANS:
            self._inputs = clustered(self._inputs, f"{self._folder}/{uuid.uuid4().hex}")
        self._batches += 1
        return narrowed(self._inputs, runs)
