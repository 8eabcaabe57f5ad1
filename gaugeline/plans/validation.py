"""Validation pipeline that composes the operators, from raw inputs to graded stations."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from gaugeline.functions.grades import grade_columns
from gaugeline.operators import catalogs, checks, reports, scoring, solver_files
from gaugeline.operators.alignment import (
    TIME_AXIS_COLUMNS,
    Alignment,
    build_comparison_series,
)
from gaugeline.operators.matching import UNMATCHED_COLUMNS, match
from gaugeline.operators.metrics import METRIC_COLUMNS
from gaugeline.operators.observations import parse_downloads, get_readings_by_span
from gaugeline.operators.packing import pack_points, unpack_points
from gaugeline.operators.runs import run_catalogs, list_run_files, run_sources
from gaugeline.operators.stations import compute_alert_levels, parse_stations
from gaugeline.session import built_once, run_concurrently, materialize
from gaugeline.sinks.file_index import FileIndex
from gaugeline.sinks.readings import BucketedReadings
from gaugeline.sinks.solver_store import SolverStore
from gaugeline.sources.tables import Inputs
from gaugeline.variables import (
    COLUMN_NO_KEYS,
    RECORD_KEYS,
    SERIES_KEYS,
    SERIES_NO_KEYS,
    VARIABLES,
    WATERLEVEL,
    only,
)

_RUN_VARIABLE_KEYS = ["run_id", "variable"]


class Validation:
    """The DataFrames that make up a validation of all runs in ``inputs``, each built on first access.

    Tables with one row per run, file or station are reused by several steps and are materialized once. Tables with
    one row per time step stay lazy, so that a job reads only the columns and series it needs.

    Two optional arguments avoid the largest scans on reruns without affecting results. With a ``file_index``, only new
    and changed solver files are parsed for their periods. A ``snapshot`` of the readings replaces the raw downloads.
    """

    def __init__(
        self,
        inputs: Inputs,
        variables: Sequence[str] = VARIABLES,
        file_index: FileIndex | SolverStore | None = None,
        snapshot: BucketedReadings | None = None,
    ):
        self.inputs = inputs
        self.spark = inputs.spark
        self.variables = tuple(variables)
        self._file_index = file_index
        self._snapshot = snapshot
        # A water-level error also blocks a run's discharge, so water level is checked even when it is not scored.
        self._checked_variables = tuple(dict.fromkeys((WATERLEVEL, *variables)))

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, *variables: str) -> "Validation":
        """Create a validation of the tables in ``data_dir`` for the given variables (both by default)."""
        return cls(Inputs(spark, data_dir), variables or VARIABLES)

    # Input tables.

    @property
    def runs(self) -> DataFrame:
        """The run manifest."""
        return self.inputs["model_runs"]

    @property
    def studies(self) -> DataFrame:
        """The ``study`` of each run that belongs to one."""
        return self.runs.select("run_id", "study").filter("study IS NOT NULL")

    @property
    def lines(self) -> DataFrame:
        """The text lines of all solver files."""
        return self.inputs["solver_lines"]

    @built_once
    def sliced_lines(self) -> solver_files.SlicedLines:
        """The data lines below the headers, with their timestamps and slices."""
        return solver_files.sliced_lines(self.lines)

    @built_once
    def stations(self) -> DataFrame:
        """The station registry, parsed into typed columns."""
        return parse_stations(self.inputs["stations"])

    @built_once
    def sections(self) -> DataFrame:
        """The cross-sections of all catalogs."""
        return catalogs.clean_sections(self.inputs["cross_sections"])

    @built_once
    def downloads(self) -> DataFrame:
        """The parsed raw observations."""
        return parse_downloads(self.inputs, self.variables)

    # Solver output per run.

    @built_once
    def files(self) -> DataFrame:
        """The solver file for each run and variable."""
        return list_run_files(self.runs)

    @built_once
    def run_catalogs(self) -> DataFrame:
        """Each run's ``catalog_path``."""
        return run_catalogs(self.files, self.lines)

    @built_once
    def sources(self) -> DataFrame:
        """Each run's files and catalog, and whether they exist."""
        lines = self.lines if self._outlines is None else self._outlines
        return materialize(run_sources(self.files, lines, self.sections), "sources")

    @built_once
    def file_profiles(self) -> DataFrame:
        """The line counts and the simulated period of each solver file."""
        if self._file_index:
            return self._file_index.profiles(self.lines)
        if self._outlines is not None:
            # Materialize the profiles without the long headers so downstream joins get an accurate size estimate.
            return materialize(
                solver_files.extract_outline_profiles(self._outlines), "files"
            )
        return materialize(
            solver_files.file_profiles(solver_files.parse_line_times(self.lines)),
            "files",
        )

    @built_once
    def solver_columns(self) -> DataFrame:
        """The numbered header columns of the validated variables' files. Files shared by several runs appear once."""
        referenced_files = only(self.files, *self.variables).select("file_path")
        columns = solver_files.parse_header_columns(
            self.lines.join(referenced_files, "file_path", "left_semi")
        )
        return materialize(
            columns.withColumn("column_no", monotonically_increasing_id()), "columns"
        )

    @built_once
    def solver_values(self) -> DataFrame:
        """Every ``value`` of the ``solver_columns``, by ``column_no``, ``slice`` and ``t``."""
        sliced, columns = run_concurrently(
            self.spark, lambda: self.sliced_lines, lambda: self.solver_columns
        )
        return solver_files.extract_cell_values(sliced, columns).select(
            *COLUMN_NO_KEYS, "slice", "t", "value"
        )

    def per_run(self, df: DataFrame) -> DataFrame:
        """Join rows keyed by ``file_path`` to each run and validated variable that uses the file."""
        return (
            only(self.files, *self.variables)
            .select("run_id", "variable", "file_path")
            .join(df, "file_path")
        )

    def per_section(self, df: DataFrame) -> DataFrame:
        """Replace ``column_no`` in ``df`` with each run, variable and ``i_id`` that the column maps to."""
        columns = self.per_run(self.solver_columns).select(
            "run_id", "variable", "i_id", *COLUMN_NO_KEYS
        )
        return columns.join(df, COLUMN_NO_KEYS).drop(*COLUMN_NO_KEYS)

    @property
    def _outlines(self) -> DataFrame | None:
        """None in the base class, so that jobs that only need sources or matches skip timestamp parsing."""
        return None

    # Station matching and series alignment.

    @built_once
    def matches(self) -> DataFrame:
        """Each station's matched section, or the reason it is unmatched, for every run with a valid catalog."""
        runs = only(self.sources, WATERLEVEL).filter(
            "state = 'ready' AND NOT ambiguous"
        )
        return materialize(
            match(runs, self.stations, self.sections, self.inputs["crs_params"]),
            "matches",
        )

    @built_once
    def series(self) -> DataFrame:
        """One row per run, matched station and validated variable."""
        return materialize(self._series(self.variables), "series")

    @built_once
    def alignment(self) -> Alignment:
        """The aligned values of all ``series``, whether or not they pass the checks.

        Downloads are deduplicated into readings before the join fans them out to each run.
        """
        return self._aligned(self.series, lambda: self._near_downloads)

    @property
    def pairs(self) -> DataFrame:
        """Each observation paired with the simulated value at its timestamp."""
        return self.alignment.pairs

    def _series(self, variables: Sequence[str]) -> DataFrame:
        matches, profiles = run_concurrently(
            self.spark, lambda: self.matches, lambda: self.file_profiles
        )
        return build_comparison_series(
            matches, only(self.sources, *variables), profiles
        )

    def _aligned(
        self, series: DataFrame, load_downloads: Callable[[], DataFrame]
    ) -> Alignment:
        if self._snapshot:
            return Alignment(series, self.lines, lambda: self._snapshot.readings)
        return Alignment(
            series,
            self.lines,
            lambda: get_readings_by_span(load_downloads()),
            load_records=load_downloads,
        )

    @built_once
    def _near_downloads(self) -> DataFrame:
        return self._screen(self.alignment, self.downloads)

    @staticmethod
    def _screen(alignment: Alignment, downloads: DataFrame) -> DataFrame:
        return materialize(
            checks.screen_downloads(alignment.marked_near(downloads)), "screened"
        )

    # Checks and scores.

    @built_once
    def checked_series(self) -> DataFrame:
        """The series with their error columns. They are numbered independently of ``series``."""
        corrupt_records = (
            self._snapshot.records
            if self._snapshot
            else checks.find_corrupt_records(self._screened)
        )
        return materialize(
            checks.with_series_errors(self._series_to_check, corrupt_records),
            "checked-series",
        )

    @built_once
    def measured_series(self) -> DataFrame:
        """``checked_series`` with metrics, grade and ``is_stopped``. Series without pairs are kept with zero points."""
        blocked, metrics = run_concurrently(
            self.spark, lambda: self._stopped, lambda: self._checked_values.metrics
        )
        blocked_flags = blocked.withColumn("is_stopped", lit(True))
        series = self.checked_series.join(
            blocked_flags, _RUN_VARIABLE_KEYS, "left"
        ).fillna({"is_stopped": False})
        with_metrics = series.join(
            metrics.select(*SERIES_NO_KEYS, *METRIC_COLUMNS), SERIES_NO_KEYS, "left"
        ).fillna({"n_points": 0})
        graded = with_metrics.withColumnRenamed(
            "distance_m", "match_distance_m"
        ).select("*", *grade_columns())
        return materialize(graded, "measured")

    @built_once
    def scores(self) -> DataFrame:
        """The ``measured_series`` of the runs and variables that pass all checks."""
        return only(
            self.measured_series.filter("NOT is_stopped").drop("is_stopped"),
            *self.variables
        )

    @built_once
    def summary(self) -> DataFrame:
        """The mean scores per run and variable."""
        return materialize(scoring.summarize_scores(self.scores), "summary")

    @built_once
    def findings(self) -> DataFrame:
        """All errors for each run, plus its warnings for the validated variables."""
        ambiguous_rivers = (
            catalogs.collect_river_codes(self.sections)
            .filter("ambiguous")
            .select("catalog_path", "river_name")
        )
        all_findings = checks.findings(
            self.sources,
            self.stations,
            ambiguous_rivers,
            self.measured_series,
            self._verdicts,
        )
        return all_findings.filter(
            (col("severity") == "error") | col("variable").isin(*self.variables)
        )

    @built_once
    def unmatched(self) -> DataFrame:
        """The stations with no matching section, for runs whose water-level series are valid."""
        blocked_runs = (
            only(self.checked_series, WATERLEVEL)
            .filter(checks.IS_DEFECTIVE)
            .select("run_id")
        )
        unmatched_stations = self.matches.filter("NOT matched").join(
            blocked_runs, "run_id", "left_anti"
        )
        return unmatched_stations.withColumnRenamed(
            "distance_m", "nearest_distance_m"
        ).select("run_id", *UNMATCHED_COLUMNS)

    @built_once
    def hydrograph_lines(self) -> DataFrame:
        """The lines to plot for each series that passes the checks, as packed points."""
        alignment = self._drawn_values
        return reports.hydrograph_lines(
            alignment.series,
            alignment.packs,
            self._observed_packs,
            compute_alert_levels(self.stations),
        )

    @property
    def hydrograph_sizes(self) -> DataFrame:
        """Upper bounds on the ``points`` in each run's ``hydrograph_lines``, with multiple rows per run."""
        return reports.hydrograph_sizes(self._sound.series, self._observed_packs)

    @built_once
    def outcomes(self) -> DataFrame:
        """The final status of each run."""
        run_errors, summary = run_concurrently(
            self.spark, lambda: self._verdicts, lambda: self.summary
        )
        return scoring.build_run_outcomes(
            self.sources, self.matches, run_errors, summary
        )

    @built_once
    def _verdicts(self) -> DataFrame:
        return materialize(checks.summarize_run_errors(self.checked_series), "verdicts")

    @built_once
    def _stopped(self) -> DataFrame:
        return materialize(
            checks.find_blocked_variables(self.checked_series).distinct(), "stopped"
        )

    @built_once
    def _series_to_check(self) -> DataFrame:
        return materialize(self._series(self._checked_variables), "series")

    @built_once
    def _promising(self) -> Alignment:
        """The aligned values of the candidate series: those not already ruled out by their solver file."""
        series = self._series_to_check.filter(
            "position IS NOT NULL AND data_lines <=> time_steps"
        )
        return self._aligned(only(series, *self.variables), lambda: self._screened)

    @built_once
    def _screened(self) -> DataFrame:
        """The screened downloads, computed in a single scan and shared by the checks and the scores."""
        return self._screen(
            self._promising, parse_downloads(self.inputs, self._checked_variables)
        )

    @property
    def _checked_values(self) -> Alignment:
        return self._promising

    @built_once
    def _sound(self) -> Alignment:
        """The aligned values of the series that pass all checks."""
        valid_series = self._promising.series.join(
            self._stopped, _RUN_VARIABLE_KEYS, "left_anti"
        )
        return self._promising.narrowed(materialize(valid_series, "series"))

    @property
    def _drawn_values(self) -> Alignment:
        return self._sound

    @built_once
    def _observed_packs(self) -> DataFrame:
        return materialize(
            pack_points(self._sound.observed, [*SERIES_KEYS, *TIME_AXIS_COLUMNS]),
            "observed",
        )


class SeriesValidation(Validation):
    """A validation for jobs that always need the series. Reads file headers and periods in a single scan."""

    @built_once
    def _outlines(self) -> DataFrame | None:
        return (
            None
            if self._file_index
            else materialize(solver_files.build_file_outlines(self.lines), "outlines")
        )


class ValidationWithHydrographs(SeriesValidation):
    """A validation for jobs that need both scores and hydrographs. Parses the values once and reuses them."""

    @built_once
    def _drawn_values(self) -> Alignment:
        return self._sound.stored(lambda: unpack_points(self._observed_packs))

    @property
    def _checked_values(self) -> Alignment:
        """The aligned values of valid series only. Blocked series are not scored, so they need no pairing."""
        return self._drawn_values
