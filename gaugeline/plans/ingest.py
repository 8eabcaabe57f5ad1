"""Ingest the raw station register, downloads and solver files into clean tables, and report on excluded rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    expr,
)

from gaugeline.functions.clock import from_micros
from gaugeline.functions.columns import named_exprs
from gaugeline.operators import solver_files
from gaugeline.operators.observations import (
    DOWNLOAD_BYTES,
    HAS_MALFORMED_TIME,
    parse_downloads,
    read_raw_downloads,
    retrieved_before,
)
from gaugeline.operators.runs import list_run_files
from gaugeline.operators.stations import parse_stations
from gaugeline.plans.publishing import get_table_dir
from gaugeline.plans.validation import Validation
from gaugeline.session import get_partitions_for_size, materialize, resolve_output_dir
from gaugeline.sinks.readings import BucketedReadings, ReadingStore
from gaugeline.sinks.solver_store import SolverStore
from gaugeline.sinks.store import SHARD, RunStore, Store
from gaugeline.sources.tables import Inputs
from gaugeline.variables import RECORD_KEYS, WATERLEVEL

# Default cutoff for incremental jobs: downloads retrieved at or after this time are treated as new.
FIRST_LOAD_END = datetime(2021, 1, 1)
SOLVER_STORE = "solver_store"


def ingest_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the station register into a typed table, overwriting any existing one. Invalid numbers become null."""
    # Read without the usual schema, which would silently fill a missing required column with nulls.
    stations = parse_stations(spark.read.parquet(f"{data_dir}/stations.parquet"))
    store = Store(
        spark,
        get_table_dir(resolve_output_dir(spark, output_dir), "stations"),
        ["station_id"],
    )
    store.overwrite(stations.select("station_id"), stations=stations)
    return store.read("stations")


def ingest_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_malformed_share: float | None = None,
) -> DataFrame:
    """Merge all downloads into one table of current readings, and quarantine rows with a malformed timestamp.

    Runs in a single pass. Raises and leaves the table unchanged if malformed rows exceed ``max_malformed_share``.
    """
    store = ReadingStore(
        spark, get_table_dir(resolve_output_dir(spark, output_dir), "readings")
    )
    store.merge(parse_downloads(Inputs(spark, data_dir)), max_malformed_share)
    return store.readings().select(
        *RECORD_KEYS, from_micros("t").alias("ts"), "value", "retrieved_at"
    )


def snapshot_readings(
    inputs: Inputs, snapshot_dir: str, num_buckets: int | None = None
) -> BucketedReadings:
    """Deduplicate all downloads into a bucketed snapshot in a new directory, so validations can avoid a shuffle."""
    num_buckets = num_buckets or get_partitions_for_size(
        inputs.spark, read_raw_downloads(inputs).count() * DOWNLOAD_BYTES
    )
    return BucketedReadings.write(parse_downloads(inputs), snapshot_dir, num_buckets)


def extend_snapshot(new_inputs: Inputs, snapshot_dir: str) -> DataFrame:
    """Merge new downloads into the snapshot in ``snapshot_dir`` and return the changed readings."""
    return BucketedReadings.extend(snapshot_dir, parse_downloads(new_inputs)).changes()


def upsert_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_since: datetime = FIRST_LOAD_END,
) -> DataFrame:
    """Load downloads retrieved before ``new_since``, upsert the rest, and return the readings the upsert changed."""
    downloads = parse_downloads(Inputs(spark, data_dir))
    store = ReadingStore(
        spark, get_table_dir(resolve_output_dir(spark, output_dir), "readings")
    )
    store.merge(downloads.filter(retrieved_before(new_since)))
    changes = store.merge(downloads.filter(~retrieved_before(new_since))).changes()
    return changes.select(
        *RECORD_KEYS, from_micros("t").alias("ts"), "action", "old_value", "new_value"
    )


def ingest_solver_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot every run's wide solver files into one typed long-format table, and quarantine unparseable lines."""
    validation = Validation.of(spark, data_dir)
    header_columns = validation.per_run(
        solver_files.parse_header_columns(validation.lines)
    )
    time_steps = solver_files.join_steps_with_layout(
        validation.sliced_lines, header_columns
    ).withColumn("ts", from_micros("t"))
    values = solver_files.unpivot(RunStore.sharded(time_steps))
    store = RunStore(
        spark, get_table_dir(resolve_output_dir(spark, output_dir), "solver_output")
    )
    store.replace(
        validation.runs.select("run_id"),
        values=values.select("run_id", "variable", "i_id", "ts", "value", SHARD),
        quarantine=validation.per_run(validation.sliced_lines.skipped),
    )
    return store.read("values")


def sync_solver_output(inputs: Inputs, output_dir: str) -> DataFrame:
    """Sync the solver store in ``output_dir`` with ``inputs``, parsing only new and changed files.

    Returns one row per file in the store or the inputs, with the action taken, its stored statistics, and the number
    of ``stale_runs`` that need revalidation as a result. The store tracks these runs.
    """
    store = SolverStore(inputs.spark, get_table_dir(output_dir, SOLVER_STORE))
    run_files = list_run_files(inputs["model_runs"])
    actions = store.sync(inputs["solver_lines"], run_files)
    stale_run_counts = (
        store.stale_runs().groupBy("file_path").agg(count("*").alias("readers"))
    )
    file_stats = actions.join(store.index(), "file_path", "left").join(
        stale_run_counts, "file_path", "left"
    )
    return file_stats.select(
        *("file_path", "action", "time_steps"),
        *(
            from_micros("start_t").alias("sim_start"),
            from_micros("end_t").alias("sim_end"),
            "value_count",
            "value_sum",
        ),
        expr("if(action = 'unchanged', 0, coalesce(readers, 0)) AS stale_runs"),
    )


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """Return one row per solver file with its section and line counts, time range and number of unparseable cells."""
    sliced_lines = solver_files.sliced_lines(lines)
    values = solver_files.extract_cell_values(
        sliced_lines, solver_files.parse_header_columns(lines)
    )
    series_count = array_size(
        array_distinct(array_compact(solver_files.parse_header_labels("header")))
    ).cast("bigint")
    count_columns = ["series_count", "data_lines", "skipped_lines", "time_steps"]
    return (
        solver_files.extract_file_headers(lines)
        .select("file_path", series_count.alias("series_count"))
        .join(solver_files.file_profiles(sliced_lines.lines), "file_path", "left")
        .join(
            values.groupBy("file_path").agg(count("*").alias("readable_cells")),
            "file_path",
            "left",
        )
        .fillna(0, [*count_columns, "readable_cells"])
        .select(
            "file_path",
            *count_columns,
            from_micros("start_t").alias("sim_start"),
            from_micros("end_t").alias("sim_end"),
            expr("time_steps * series_count - readable_cells AS missing_cells"),
        )
    )


def solver_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the time range, time steps, sections and malformed data of every solver file, including unused ones."""
    return build_file_inventory(Inputs(spark, data_dir)["solver_lines"])


def _count_duplicates(df: DataFrame, value_column: str) -> DataFrame:
    """Count the rows and distinct values for each duplicated (``source``, ``subject``, ``t``) key."""
    return (
        df.filter("t IS NOT NULL")
        .groupBy("source", "subject", "t", value_column)
        .count()
        .groupBy("source", "subject", "t")
        .agg(*named_exprs(copies="sum(count)", variants="count(*)"))
        .filter("copies > 1")
        .select("source", "subject", from_micros("t").alias("ts"), "copies", "variants")
    )


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate timestamps in each raw series. More than one variant indicates conflicting values."""
    inputs = Inputs(spark, data_dir)
    observed = parse_downloads(inputs).selectExpr(
        f"if(variable = '{WATERLEVEL}', 'obs_levels', 'obs_discharges') AS source",
        "station_id AS subject",
        "t",
        "value",
    )
    # Lines are wide and duplicates are rare, so shuffle the line text only for timestamps known to be duplicated.
    timestamped_lines = solver_files.parse_line_times(inputs["solver_lines"])
    duplicate_keys = materialize(
        timestamped_lines.groupBy("file_path", "t").count().filter("count > 1"),
        "repeated-times",
    )
    simulated = timestamped_lines.join(
        duplicate_keys, ["file_path", "t"], "left_semi"
    ).selectExpr("'solver_lines' AS source", "file_path AS subject", "t", "line")
    return _count_duplicates(observed, "value").unionByName(
        _count_duplicates(simulated, "line")
    )


def observation_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw observation rows by outcome: loaded, superseded, missing value, or missing or malformed timestamp."""
    inputs = Inputs(spark, data_dir)
    per_timestamp_aggs = named_exprs(
        copies="count(*)",
        malformed=f"count_if({HAS_MALFORMED_TIME})",
        is_reading="t IS NOT NULL AND max(retrieved_at) <=> max(retrieved_at) FILTER (WHERE value IS NOT NULL)",
    )
    count_exprs = {
        "raw_rows": "sum(copies)",
        "no_time": "sum(if(t IS NULL, copies - malformed, 0))",
        "bad_time": "sum(malformed)",
        "superseded": "sum(if(t IS NULL, 0, copies - 1))",
        "no_value": "count(t) - count_if(is_reading)",
        "readings": "count_if(is_reading)",
    }
    return (
        parse_downloads(inputs)
        .groupBy(*RECORD_KEYS, "t")
        .agg(*per_timestamp_aggs)
        .groupBy(*RECORD_KEYS)
        .agg(
            *named_exprs(
                **count_exprs,
                first_t="min(if(is_reading, t, NULL))",
                last_t="max(if(is_reading, t, NULL))",
            )
        )
        .join(
            inputs["stations"].selectExpr("station_id", "true AS listed"),
            "station_id",
            "left",
        )
        .select(
            *RECORD_KEYS,
            col("listed").isNotNull().alias("registered"),
            *count_exprs,
            from_micros("first_t").alias("first_ts"),
            from_micros("last_t").alias("last_ts"),
        )
    )
