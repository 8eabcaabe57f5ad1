"""Data quality and coverage analyses of the gauge records, independent of any simulation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    expr,
    floor,
    lag,
    lead,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from gaugeline.functions.clock import DAY, HOUR, MINUTE, SPAN, floor_to, from_micros
from gaugeline.functions.columns import named_exprs
from gaugeline.operators.observations import (
    MAX_CONTINUOUS_STEP,
    parse_downloads,
    read_raw_downloads,
    readings,
    winners,
)
from gaugeline.operators.ordered import (
    assign_overlapping_blocks,
    partitioned_by_block,
    with_neighbours,
)
from gaugeline.session import materialize, partitioned
from gaugeline.sources.tables import Inputs
from gaugeline.variables import RECORD_KEYS, WATERLEVEL

SPIKE_THRESHOLD_M = 1.0
MIN_STUCK_READINGS = 12

# Quantile (fraction of readings below the value) for each point on the duration curve.
_DURATION_QUANTILES = {
    "exceeded_95": 0.05,
    "exceeded_75": 0.25,
    "exceeded_50": 0.5,
    "exceeded_25": 0.75,
    "exceeded_05": 0.95,
}
_QUANTILE_ACCURACY = 1000
# A theta sketch with 2^14 entries is exact up to that many distinct items, with a standard error of 0.8% above that.
_SKETCH_BITS = 14
# Estimated memory per download row during sorting.
_DOWNLOAD_BYTES = 128


def _drop_evenly_spaced_times(times: DataFrame) -> DataFrame:
    """Drop readings that are equidistant from the previous and next readings in their span, which is the common case.

    No other rows are dropped, so each remaining reading's ``step`` gives the spacing of those dropped just before it.
    """
    span_window = Window.partitionBy("span", *RECORD_KEYS).orderBy("t")
    reading_t = when(col("is_reading"), col("t"))
    steps = {
        "step": reading_t - lag(reading_t).over(span_window),
        "next_step": lead(reading_t).over(span_window) - reading_t,
    }
    return (
        times.withColumns(steps)
        .filter("(step = next_step) IS NOT true")
        .drop("next_step")
    )


def find_record_gaps(downloads: DataFrame, count: int = 0) -> DataFrame:
    """Find intervals between readings that are more than twice the record's most frequent interval.

    ``count`` is the estimated row count of ``downloads``, used to bound the amount of data each task sorts.
    """
    bucketed = downloads.select(
        *RECORD_KEYS, floor_to("t", SPAN).alias("span"), "t", "value", "retrieved_at"
    )
    latest = winners(
        partitioned(bucketed, "span", *RECORD_KEYS, size=count * _DOWNLOAD_BYTES),
        by_span=True,
    )
    times = latest.selectExpr(
        *RECORD_KEYS, "span", "t", "value IS NOT NULL AS is_reading"
    )
    times = materialize(_drop_evenly_spaced_times(times), "uneven-times")
    lagged = with_neighbours(
        partitioned_by_block(times, RECORD_KEYS, "span"),
        RECORD_KEYS,
        "span",
        ["t"],
        among="is_reading",
    )
    lagged = lagged.selectExpr(
        *RECORD_KEYS, "prev_t", "t", "is_reading", "coalesce(step, t - prev_t) AS step"
    )
    lagged = materialize(lagged.filter("prev_t IS NOT NULL"), "intervals")
    intervals = lagged.filter("is_reading").withColumn(
        "gap_minutes", expr(f"step DIV {MINUTE}")
    )
    modal_steps = (
        intervals.groupBy(*RECORD_KEYS, "gap_minutes")
        .agg(*named_exprs(count="sum((t - prev_t) DIV step)"))
        .groupBy(*RECORD_KEYS)
        .agg(
            *named_exprs(
                usual_step_minutes="min_by(gap_minutes, struct(-count, gap_minutes))"
            )
        )
    )
    null_counts = (
        lagged.filter("NOT is_reading")
        .groupBy(*RECORD_KEYS, "prev_t")
        .agg(*named_exprs(blank_times="count(*)"))
    )
    gap_starts_sql = "explode(sequence(prev_t, t - step, step)) AS prev_t"
    return (
        intervals.join(materialize(modal_steps, "usual-steps"), RECORD_KEYS)
        .filter("gap_minutes > 2 * usual_step_minutes")
        .selectExpr(
            *RECORD_KEYS, "step", "gap_minutes", "usual_step_minutes", gap_starts_sql
        )
        .join(null_counts, [*RECORD_KEYS, "prev_t"], "left")
        .select(
            *RECORD_KEYS,
            from_micros("prev_t").alias("gap_start"),
            from_micros("prev_t + step").alias("gap_end"),
            "gap_minutes",
            "usual_step_minutes",
            expr("coalesce(blank_times, 0) AS blank_times"),
        )
    )


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each station's record, relative to its most frequent sampling interval."""
    inputs = Inputs(spark, data_dir)
    return find_record_gaps(parse_downloads(inputs), read_raw_downloads(inputs).count())


def flag_suspect_readings(levels: DataFrame) -> DataFrame:
    """Add a ``kind`` column that flags each water-level reading as 'spike', 'stuck' or null."""
    # This much overlap is enough to tell whether a reading is one of MIN_STUCK_READINGS consecutive identical values.
    overlap = (MIN_STUCK_READINGS - 1) * MAX_CONTINUOUS_STEP
    block_window = Window.partitionBy("station_id", "block").orderBy("t")
    t, value = col("t"), col("value")
    neighbour_diffs = {
        name: when(
            F.abs(t - shift(t).over(block_window)) <= MAX_CONTINUOUS_STEP,
            value - shift(value).over(block_window),
        )
        for name, shift in (("above_prev", lag), ("above_next", lead))
    }
    chain_start = F.max(expr("if(above_prev = 0, NULL, t)")).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    spike_height_sql = "least(abs(above_prev), abs(above_next))"
    kind_sql = f"""CASE WHEN chain_length >= {MIN_STUCK_READINGS} THEN 'stuck'
                    WHEN above_prev * above_next > 0 AND round({spike_height_sql}, 6) > {SPIKE_THRESHOLD_M}D THEN 'spike' END"""
    return (
        assign_overlapping_blocks(levels, SPAN, look_back=overlap, look_ahead=overlap)
        .withColumns(neighbour_diffs)
        .withColumn("chain_start", chain_start)
        .withColumn(
            "chain_length",
            F.count("*").over(Window.partitionBy("station_id", "block", "chain_start")),
        )
        .filter("at_home")
        .select(*levels.columns, expr(kind_sql).alias("kind"))
    )


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return water-level spikes and stuck-gauge readings, which would distort validation metrics."""
    levels = readings(parse_downloads(Inputs(spark, data_dir), [WATERLEVEL]))
    suspects = flag_suspect_readings(levels).filter("kind IS NOT NULL")
    return suspects.select("station_id", from_micros("t").alias("ts"), "value", "kind")


def review_cases(downloads: DataFrame) -> DataFrame:
    """Return the latest provisional ``value`` and ``flag`` per observation, with its ``final_value`` and review ``outcome``."""
    outcome_sql = """CASE WHEN final IS NULL THEN 'pending' WHEN final.value IS NULL THEN 'withdrawn'
                      WHEN final.value = provisional.value THEN 'confirmed' ELSE 'changed' END"""
    return (
        downloads.filter("t IS NOT NULL AND is_provisional IS NOT NULL")
        .groupBy("t", *RECORD_KEYS)
        .agg(
            *named_exprs(
                provisional="max(struct(retrieved_at, value, flag)) FILTER (WHERE is_provisional)",
                final="max(struct(retrieved_at, value)) FILTER (WHERE NOT is_provisional)",
            )
        )
        .filter("provisional.value IS NOT NULL")
        .selectExpr(
            *RECORD_KEYS,
            "t",
            "provisional.value",
            "provisional.flag",
            "final.value AS final_value",
            f"{outcome_sql} AS outcome",
        )
    )


def provisional_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and by how much each station's provisional observations are revised on review."""
    outcomes = ("pending", "withdrawn", "confirmed", "changed")
    return (
        review_cases(parse_downloads(Inputs(spark, data_dir)))
        .withColumn(
            "change", expr("if(outcome = 'changed', final_value - value, NULL)")
        )
        .groupBy(*RECORD_KEYS)
        .agg(
            F.count("*").alias("cases"),
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in outcomes
            ),
            *named_exprs(mean_change="avg(change)", max_abs_change="max(abs(change))"),
        )
    )


def approx_duration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each record's duration curve (exceedance percentiles) using mergeable quantile sketches."""
    quantiles = percentile_approx(
        "value", list(_DURATION_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        readings(parse_downloads(Inputs(spark, data_dir)))
        .groupBy(*RECORD_KEYS)
        .agg(
            F.count("*").alias("readings"),
            *(quantiles[i].alias(name) for i, name in enumerate(_DURATION_QUANTILES)),
        )
    )


def approx_archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and station-hour counts per month, per year and for the whole archive.

    Raw rows are scanned once to build monthly theta sketches, which are then merged. A merged sketch retains
    the smallest hashes, so the estimates are unaffected by row order and duplicate rows.
    """
    date = date_from_unix_date(floor(col("t") / DAY).cast("int"))
    key_hashes = {
        "stations": xxhash64("station_id"),
        "station_hours": xxhash64("station_id", floor_to("t", HOUR)),
    }
    return (
        parse_downloads(Inputs(spark, data_dir))
        .filter("t IS NOT NULL AND value IS NOT NULL")
        .groupBy(trunc(date, "month").alias("month"), "variable")
        .agg(
            F.count("*").alias("raw_rows"),
            *(
                theta_sketch_agg(key_hash, _SKETCH_BITS).alias(name)
                for name, key_hash in key_hashes.items()
            ),
        )
        .selectExpr(
            "*",
            "explode(array(left(string(month), 7), left(string(month), 4), 'all')) AS period",
        )
        .groupBy("variable", "period")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            *(
                theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
                for name in key_hashes
            ),
        )
    )
