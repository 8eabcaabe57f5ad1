"""Streaming jobs that process run configurations and solver output files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from gaugeline.functions.clock import from_micros
from gaugeline.functions.columns import named_exprs
from gaugeline.operators import solver_files
from gaugeline.operators.ordered import peak_aggregates
from gaugeline.plans.publishing import RESULT_TABLES
from gaugeline.plans.subsets import StaticInputCache
from gaugeline.plans.validation import Validation
from gaugeline.session import materialize
from gaugeline.sinks.store import RunStore, Store
from gaugeline.sources.tables import SCHEMAS, Inputs
from gaugeline.streaming.live_table import LiveTable, replay
from gaugeline.variables import SOLVER_COLUMN_KEYS


class LiveValidation(LiveTable):
    """Maintains the outcome and scores of each run as its configuration arrives. All other inputs are static.

    A long-running stream clusters the static inputs once, so each batch reads only the files and stations of its runs.
    """

    def __init__(self, inputs: Inputs, root: str | None = None):
        super().__init__(inputs.spark, root)
        empty_runs = self.spark.createDataFrame([], SCHEMAS["model_runs"]).limit(0)
        self._archive = StaticInputCache(inputs.replace(model_runs=empty_runs))
        self.store = RunStore(self.spark, f"{self.root}/runs")

    def absorb(self, batch_df: DataFrame) -> None:
        validation = Validation(
            self._archive.narrowed(materialize(batch_df, "arrived-runs"))
        )
        self.store.replace(
            validation.outcomes, scores=RESULT_TABLES["scores"](validation)
        )

    def current(self) -> DataFrame:
        score_counts = (
            self.store.read("scores")
            .groupBy("run_id")
            .agg(count("*").alias("score_rows"))
        )
        return (
            self.store.units()
            .join(score_counts, "run_id", "left")
            .fillna({"score_rows": 0})
        )


class LiveSolverPeaks(LiveTable):
    """Maintains the peak and latest value of every column in the solver files seen so far.

    A solver restart can supersede the line that held a peak, so lines are stored by file and day along with the
    daily peaks. A batch parses only the days it affects, plus all days of any file whose header is in the batch.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self._headers = f"{self.root}/headers"
        self.days = Store(spark, f"{self.root}/days", ["day", "file_path"])
        self.files = Store(spark, f"{self.root}/files", ["file_path"])

    def absorb(self, batch_df: DataFrame) -> None:
        with self.files.replacing(
            self._absorb_days(batch_df).select("file_path").distinct()
        ) as update:
            daily_peaks = self.days.read("peaks").join(
                update.units, "file_path", "left_semi"
            )
            file_peaks = daily_peaks.groupBy(*SOLVER_COLUMN_KEYS).agg(
                *peak_aggregates("peak_value", "peak_t"),
                *named_exprs(
                    value_count="sum(value_count)",
                    last_t="max(last_t)",
                    last_value="max_by(last_value, last_t)",
                ),
            )
            update.write("peaks", file_peaks)

    def current(self) -> DataFrame:
        return self.files.read("peaks").select(
            "file_path",
            "i_id",
            "value_count",
            "peak_value",
            from_micros("peak_t").alias("peak_ts"),
            from_micros("last_t").alias("last_ts"),
            "last_value",
        )

    def _absorb_days(self, batch_df: DataFrame) -> DataFrame:
        new_headers = batch_df.filter("line_no = 2")
        # Headers are immutable, so appending a duplicate is harmless.
        new_headers.write.mode("append").parquet(self._headers)
        headers = self.spark.read.schema(batch_df.schema).parquet(self._headers)
        new_lines = solver_files.parse_line_times(batch_df).filter("t IS NOT NULL")
        affected_keys = new_lines.select(*self.days.keys)
        if not self.days.is_empty:
            affected_keys = affected_keys.unionByName(
                self.days.units().join(new_headers, "file_path", "left_semi")
            )
        with self.days.replacing(affected_keys.distinct()) as update:
            combined_lines = new_lines.unionByName(
                update.stored("lines", like=new_lines).drop("slice")
            )
            sliced_lines = solver_files.split_into_slices(combined_lines)
            lines = update.write("lines", solver_files.time_steps(sliced_lines))
            columns = solver_files.parse_header_columns(
                headers.join(update.units, "file_path", "left_semi").distinct()
            )
            daily_peaks = (
                solver_files.select_cells(
                    lines,
                    solver_files.explode_slices(columns, sliced_lines),
                    value="position",
                )
                .groupBy(*SOLVER_COLUMN_KEYS, "day")
                .agg(
                    *peak_aggregates(),
                    *named_exprs(
                        value_count="count(*)",
                        last_t="max(t)",
                        last_value="max_by(value, t)",
                    ),
                )
            )
            update.write("peaks", daily_peaks)
        return update.units


def stream_run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run manifest, validate each run as it arrives and return the outcomes of all runs."""
    outcomes = LiveValidation(Inputs(spark, data_dir)).catch_up(
        replay(spark, "model_runs", data_dir)
    )
    return outcomes.select(
        "run_id",
        "status",
        "matched",
        "unmatched",
        "level_nse",
        "discharge_state",
        "discharge_nse",
        "score_rows",
    )


def stream_solver_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lines of all solver files and return the peak and latest value for each section."""
    return LiveSolverPeaks(spark).catch_up(replay(spark, "solver_lines", data_dir))
