"""Tables maintained incrementally from the download stream, handling duplicates, updates and retractions.

Each table ingests parsed downloads, which ``parse_downloads`` produces from the raw streams.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, explode, isnull, lag, lit

from gaugeline.functions.clock import (
    DAY,
    HOUR,
    SPAN,
    floor_to,
    periods_between,
    from_micros,
)
from gaugeline.functions.columns import named_exprs
from gaugeline.functions.grades import grade_columns
from gaugeline.operators.interpolation import borders, interpolate_in_blocks
from gaugeline.operators.membership import KeyFilter
from gaugeline.operators.metrics import (
    compute_block_moments,
    merge_block_moments,
    with_metrics,
)
from gaugeline.operators.observations import (
    DOWNLOAD_TABLES,
    parse_downloads,
    pivot_readings,
)
from gaugeline.operators.ordered import partitioned_by_block, with_neighbours
from gaugeline.operators.packing import pack_points
from gaugeline.operators.stations import alert_stage, parse_stations
from gaugeline.plans.validation import SeriesValidation, Validation
from gaugeline.session import run_concurrently, materialize
from gaugeline.sinks.readings import ReadingStore
from gaugeline.sinks.store import Store, build_period_filter
from gaugeline.sources.tables import Inputs
from gaugeline.streaming.live_table import LiveTable, replay
from gaugeline.variables import (
    RECORD_KEYS,
    SERIES_KEYS,
    SERIES_NO_KEYS,
    VARIABLES,
    WATERLEVEL,
)

WINDOW_LENGTH = 6 * HOUR
WINDOW_SLIDE = 3 * HOUR


class LiveReadings(LiveTable):
    """The current water-level and discharge readings."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self.readings = ReadingStore(spark, f"{self.root}/readings")

    def absorb(self, batch: DataFrame) -> None:
        self.readings.merge(batch)

    def current(self) -> DataFrame:
        return self.readings.readings().select(
            *RECORD_KEYS, from_micros("t").alias("ts"), "value", "retrieved_at"
        )


class LiveStageDischargePairs(LiveTable):
    """Stage and discharge readings paired by station and event time, regardless of when each arrives."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self.readings = ReadingStore(
            spark, f"{self.root}/readings", pairs=lambda df: pivot_readings(df).dropna()
        )

    def absorb(self, batch: DataFrame) -> None:
        self.readings.merge(batch)

    def current(self) -> DataFrame:
        pairs = self.readings.store.read("pairs")
        return pairs.select(
            "station_id",
            from_micros("t").alias("ts"),
            "level_m",
            "discharge_m3s",
            "completed_at",
        )


class LiveLevelWindows(LiveTable):
    """Sliding-window water-level statistics. A window crossing a span boundary is stored as two partial aggregates."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self.readings = ReadingStore(
            spark, f"{self.root}/readings", windows=self._window_parts
        )

    @staticmethod
    def _window_parts(levels: DataFrame) -> DataFrame:
        window_starts = periods_between(
            f"t - {WINDOW_LENGTH - WINDOW_SLIDE}", "t", WINDOW_SLIDE
        )
        return (
            levels.withColumn("start_t", explode(window_starts))
            .groupBy("span", "station_id", "start_t")
            .agg(
                *named_exprs(
                    readings="count(*)",
                    min_m="min(value)",
                    sum_m="sum(value)",
                    max_m="max(value)",
                ),
                *named_exprs(first_m="min_by(value, t)", last_m="max_by(value, t)"),
            )
        )

    def absorb(self, batch: DataFrame) -> None:
        self.readings.merge(batch)

    def current(self) -> DataFrame:
        return (
            self.readings.store.read("windows")
            .groupBy("station_id", from_micros("start_t").alias("window_start"))
            .agg(
                *named_exprs(
                    readings="sum(readings)",
                    min_m="min(min_m)",
                    mean_m="sum(sum_m) / sum(readings)",
                    max_m="max(max_m)",
                    rise_m="max_by(last_m, span) - min_by(first_m, span)",
                )
            )
        )


class LiveAlertLog(LiveTable):
    """A log of each station's alert stage transitions.

    Each span stores its first reading and the transitions within it. A station's log is rebuilt from these
    rows, so a late-arriving reading corrects the log without rescanning the station's full history.
    """

    def __init__(self, stations: DataFrame, root: str | None = None):
        super().__init__(stations.sparkSession, root)
        self._stations = materialize(stations, "stations")
        self.readings = ReadingStore(
            self.spark, f"{self.root}/readings", marks=self._marks
        )
        self.log = Store(self.spark, f"{self.root}/log", ["station_id"])

    def _marks(self, levels: DataFrame) -> DataFrame:
        levels_with_stage = levels.join(self._stations, "station_id").select(
            "station_id", "span", "t", "value", alert_stage("value").alias("stage")
        )
        return (
            partitioned_by_block(levels_with_stage, ["station_id"], "span")
            .withColumn(
                "stage_before",
                lag("stage").over(
                    Window.partitionBy("station_id", "span").orderBy("t")
                ),
            )
            .filter("stage IS DISTINCT FROM stage_before")
            .drop("stage_before")
        )

    def absorb(self, batch: DataFrame) -> None:
        with self.log.replacing(
            self.readings.merge(batch).units.select("station_id").distinct()
        ) as txn:
            candidate_transitions = self.readings.store.read("marks").join(
                txn.units, "station_id", "left_semi"
            )
            transitions = (
                with_neighbours(
                    candidate_transitions, ["station_id"], "span", ["stage"]
                )
                .withColumn("previous_stage", coalesce("prev_stage", lit(0)))
                .filter("stage != previous_stage")
                .select(
                    "station_id",
                    from_micros("t").alias("ts"),
                    "previous_stage",
                    "stage",
                    "value",
                )
            )
            txn.write("changes", transitions)

    def current(self) -> DataFrame:
        return self.log.read("changes")


class LiveScores(LiveTable):
    """Running scores of completed simulations against the readings received so far.

    Each span stores the moments of its simulated/observed pairs. A batch realigns only the affected spans and merges
    their stations' stored moments into updated scores. Downloads for a station and day that no run simulates can
    never be paired and may be dropped, so a ``root`` is valid for only one set of simulations.
    """

    def __init__(self, validation: Validation, root: str | None = None):
        super().__init__(validation.spark, root)
        self._alignment = validation.alignment
        spans = validation.series.withColumn(
            "block", explode(periods_between("start_t", "end_t", SPAN))
        )
        packed_df = pack_points(
            self._in_spans(self._alignment.simulated),
            [*SERIES_KEYS, *SERIES_NO_KEYS, "block"],
        )
        packed_df = materialize(packed_df.sortWithinPartitions("block"), "knots")
        self._knots = packed_df.unionByName(
            materialize(
                self._alignment.named(borders(packed_df, spans, SERIES_NO_KEYS)),
                "borders",
            )
        )
        days = validation.series.select(
            *RECORD_KEYS, explode(periods_between("start_t", "end_t", DAY)).alias("day")
        )
        self._simulated_days = KeyFilter.of(days, days.count())
        self.readings = ReadingStore(
            self.spark, f"{self.root}/readings", with_units=True, moments=self._moments
        )
        self.scores = Store(self.spark, f"{self.root}/scores", ["station_id"])

    @staticmethod
    def _in_spans(df: DataFrame) -> DataFrame:
        return df.withColumn("block", floor_to("t", SPAN))

    def _moments(self, readings: DataFrame, units: DataFrame) -> DataFrame:
        affected_blocks = units.selectExpr("station_id", "span AS block")
        knots = self._knots.filter(build_period_filter(affected_blocks, "block")).join(
            affected_blocks, affected_blocks.columns, "left_semi"
        )
        batch_alignment = replace(self._alignment, load_readings=lambda: readings)
        observed = self._in_spans(
            batch_alignment.observed.select(*SERIES_NO_KEYS, "t", "obs")
        )
        pairs = interpolate_in_blocks(
            knots, observed, SERIES_NO_KEYS, "sim", self._alignment.step_count
        ).drop("prev_t")
        # Series numbers are only stable within one Spark application, so store moments under the natural series key.
        moments = self._alignment.named(
            compute_block_moments(pairs, SERIES_NO_KEYS)
        ).drop(*SERIES_NO_KEYS)
        return moments.withColumn("span", col("block"))

    def absorb(self, batch: DataFrame) -> None:
        filtered_batch = batch.filter(
            isnull("t")
            | self._simulated_days.may_hold(*RECORD_KEYS, f"t - pmod(t, {DAY})")
        )
        with self.scores.replacing(
            self.readings.merge(filtered_batch).units.select("station_id").distinct()
        ) as txn:
            span_moments = self.readings.store.read("moments").join(
                txn.units, "station_id", "left_semi"
            )
            scores = with_metrics(
                merge_block_moments(span_moments, SERIES_KEYS)
            ).select(
                *SERIES_KEYS,
                "n_points",
                "rmse_m",
                "bias_m",
                "nse",
                *grade_columns(),
                from_micros("last_t").alias("last_ts"),
            )
            txn.write("scores", scores)

    def current(self) -> DataFrame:
        return self.scores.read("scores")


def _replay_downloads(
    spark: SparkSession, data_dir: str, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    tables = [DOWNLOAD_TABLES[variable][0] for variable in variables]
    streams = run_concurrently(
        spark, *(partial(replay, spark, table, data_dir) for table in tables)
    )
    return parse_downloads(Inputs(spark, **dict(zip(tables, streams))), variables)


def stream_observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the download stream into a table of current readings and return that table."""
    return LiveReadings(spark).catch_up(_replay_downloads(spark, data_dir))


def stream_stage_discharge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the stage and discharge streams by station and timestamp for rating curve validation."""
    return LiveStageDischargePairs(spark).catch_up(_replay_downloads(spark, data_dir))


def stream_level_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the water-level stream per station over six-hour windows that slide by three hours."""
    return LiveLevelWindows(spark).catch_up(
        _replay_downloads(spark, data_dir, [WATERLEVEL])
    )


def stream_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log of each station's flood alert stage transitions from the water-level stream."""
    alert_log = LiveAlertLog(parse_stations(Inputs(spark, data_dir)["stations"]))
    return alert_log.catch_up(_replay_downloads(spark, data_dir, [WATERLEVEL]))


def stream_running_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running scores for all simulations from the water-level stream."""
    validation = SeriesValidation.of(spark, data_dir, WATERLEVEL)
    scores = LiveScores(validation).catch_up(
        _replay_downloads(spark, data_dir, [WATERLEVEL])
    )
    return scores.drop("variable", "index_color")
