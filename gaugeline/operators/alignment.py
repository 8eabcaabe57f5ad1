"""Align observations and simulations to a common datum and time axis."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import collect_list, expr, max_by, sort_array, struct

from gaugeline.functions.clock import DAY, MINUTE, floor_to
from gaugeline.functions.columns import named_exprs, with_columns_once
from gaugeline.operators.interpolation import (
    MAX_PACK_KNOTS,
    interpolate_in_packs,
    with_boundary_knots,
)
from gaugeline.operators.metrics import (
    compute_block_moments,
    merge_block_moments,
    with_metrics,
)
from gaugeline.operators.packing import compress_times, decompress_times, unpack_points
from gaugeline.operators.skew import join_in_period, marked_near
from gaugeline.operators.solver_files import (
    FILE_STRETCH_KEY,
    explode_stretches,
    extract_gauged_cells,
    extract_gauged_steps,
    parse_header_labels,
    partition_steps_by_stretch,
)
from gaugeline.session import (
    get_broadcast_series_limit,
    built_once,
    run_concurrently,
    materialize,
    partitioned,
    get_rows_per_block,
)
from gaugeline.variables import RECORD_KEYS, SERIES_KEYS, SERIES_NO_KEYS, WATERLEVEL

# Columns needed to assign a timestamp to a block of its series.
TIME_AXIS_COLUMNS = [*SERIES_NO_KEYS, "start_t", "block_length"]

_BLOCK_SQL = "(t - start_t) DIV block_length AS block"
_EXPLODE_BLOCKS_SQL = (
    "explode(sequence(0, (end_t - start_t) DIV block_length)) AS block"
)
_IS_MULTI_BLOCK = "datum IS NOT NULL AND end_t - start_t >= block_length"
_IS_RESTARTED = "data_lines > time_steps"
_FILE_BLOCK_KEY = ["file_no", "block"]
# Memory used per simulated value while sorting time steps.
_VALUE_BYTES = 48


def build_comparison_series(
    matches: DataFrame, sources: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per matched station and variable with an available solver file. Both variables share the match.

    In addition to the match and file profile columns, each row has:

    - ``series_no``, a surrogate key that is stable once the rows are materialized;
    - ``position``, the section's column index in the file, null if missing from the header;
    - ``datum``, the offset to add to readings, null for a level gauge with unknown zero;
    - ``block_length``, the duration in which neither the solver nor a gauge writes more than one block of rows.
      A typical series fits in a single block; only long or dense series are split.
    """
    min_interval_sql = f"least({MINUTE}, try_divide({DAY} * days, time_steps))"
    return (
        matches.filter("matched")
        .join(
            sources.filter("state = 'ready'").select(
                "run_id", "variable", "file_path", parse_header_labels("header")
            ),
            "run_id",
        )
        .join(profiles, "file_path", "left")
        .select(
            "*",
            *named_exprs(
                series_no="monotonically_increasing_id()",
                position="int(nullif(array_position(labels, i_id), 0) - 1)",
                datum=f"if(variable = '{WATERLEVEL}', gauge_zero_m, 0D)",
                block_length=f"ceil({get_rows_per_block(matches.sparkSession)} * {min_interval_sql})",
            ),
        )
        .drop("labels")
    )


def build_simulated_packs(
    lines: DataFrame,
    series: DataFrame,
    broadcast: bool,
    value_count: int = 0,
    stretch_length: int = DAY,
) -> DataFrame:
    """Collect the parseable values of materialized series into packs of consecutive times, each within one ``block``.

    A file's time steps are shuffled and sorted once, with all gauged cells in one row, before being split by series.
    This avoids shuffling one row per value. The estimated ``value_count`` is used to bound the data per task.
    Without ``broadcast``, a line's block is not yet known, so lines are partitioned into ``stretch_length`` intervals.
    """
    series = series.filter("position IS NOT NULL AND time_steps > 0")
    size_bytes = value_count * _VALUE_BYTES
    files = series.groupBy("file_path", "start_t", "end_t", "block_length").agg(
        *named_exprs(
            file_no="min(series_no)", positions="sort_array(collect_set(position))"
        )
    )
    slot_columns = named_exprs(
        file_no="min(series_no) OVER (PARTITION BY file_path)",
        slot="dense_rank() OVER (PARTITION BY file_path ORDER BY position) - 1",
        is_divided=_IS_MULTI_BLOCK,
    )
    # Replicate the series per block or stretch so the join reuses the existing partitioning of the steps.
    if broadcast:
        join_keys = _FILE_BLOCK_KEY
        slots = series.select("*", *slot_columns).selectExpr("*", _EXPLODE_BLOCKS_SQL)
        steps = partitioned(
            extract_gauged_steps(lines, files, broadcast).selectExpr("*", _BLOCK_SQL),
            *join_keys,
            size=size_bytes,
        )
    else:
        join_keys = FILE_STRETCH_KEY
        slots = explode_stretches(series.select("*", *slot_columns), stretch_length)
        steps = partition_steps_by_stretch(
            lines, files, stretch_length, size_bytes
        ).selectExpr("*", _BLOCK_SQL)
    group_keys = list(dict.fromkeys([*_FILE_BLOCK_KEY, *join_keys]))
    window_sql = f"OVER (PARTITION BY {', '.join(group_keys)} ORDER BY t, line_no DESC)"
    window_columns = named_exprs(
        prev_t=f"lag(t) {window_sql}",
        pack_no=f"(row_number() {window_sql} - 1) DIV {MAX_PACK_KNOTS}",
    )
    packed_steps = (
        steps.select(*group_keys, "t", "values", *window_columns)
        .filter("t IS DISTINCT FROM prev_t")
        .groupBy(*group_keys, "pack_no")
        .agg(sort_array(collect_list(struct("t", "values"))).alias("steps"))
        .select(*group_keys, *named_exprs(times="steps.t", cells="steps.`values`"))
        .join(
            slots.select(
                *join_keys, *SERIES_KEYS, *SERIES_NO_KEYS, "slot", "is_divided"
            ).hint("shuffle_hash"),
            join_keys,
        )
    )
    # Values are never NaN, so array_contains is null exactly when a cell failed to parse. Other packs skip the filter.
    drop_nulls_template = "if(array_contains(own, double('nan')) IS NULL, filter({0}, (kept, at) -> own[at] IS NOT NULL), {0})"
    point_columns = named_exprs(
        t=drop_nulls_template.format("times"), value=drop_nulls_template.format("own")
    )
    return (
        with_columns_once(
            packed_steps, own=expr("transform(cells, step -> step[slot])")
        )
        .filter("array_max(own) IS NOT NULL")
        .select(*SERIES_KEYS, *SERIES_NO_KEYS, "block", *point_columns, "is_divided")
    )


@dataclass(frozen=True)
class Alignment:
    """Align raw solver ``lines`` with readings for the materialized output of ``build_comparison_series``.

    ``load_readings`` is called only when needed and must return at least the readings within the simulated periods.
    ``load_records`` must return at least the stations and variables with such readings, so pairing can skip the rest.
    """

    series: DataFrame
    lines: DataFrame
    load_readings: Callable[[], DataFrame]
    stored_packs: DataFrame | None = None
    stored_observed: DataFrame | None = None
    load_records: Callable[[], DataFrame] | None = None
    stored_extent: Row | None = None

    def marked_near(self, downloads: DataFrame) -> DataFrame:
        """Flag downloads that a series may need as ``is_near``, to avoid sorting the rest of the archive."""
        return marked_near(
            downloads, self._periods, RECORD_KEYS, few=self._has_few_series
        )

    @cached_property
    def observed(self) -> DataFrame:
        """Each series' readings within the simulated period (inclusive), as ``obs`` on the solver's datum."""
        if self.stored_observed is not None:
            return self.stored_observed
        in_period = join_in_period(self.load_readings(), self._periods, RECORD_KEYS)
        return in_period.selectExpr(
            *SERIES_KEYS, *TIME_AXIS_COLUMNS, "t", "value + datum AS obs"
        )

    @cached_property
    def simulated(self) -> DataFrame:
        """Each series' simulated ``value`` at the solver's time steps. Ungauged columns are never parsed."""
        if self.stored_packs is not None:
            return unpack_points(self.stored_packs).drop("is_divided")
        values = self._cells(restarted=False)
        if self._extent.any_restarted:
            by_time = self._cells(restarted=True).groupBy(
                "t", *TIME_AXIS_COLUMNS, *SERIES_KEYS
            )
            deduplicated = by_time.agg(max_by("value", "line_no").alias("value"))
            values = values.select(deduplicated.columns).union(deduplicated)
        return values.filter("value IS NOT NULL").selectExpr(
            *SERIES_KEYS, *SERIES_NO_KEYS, _BLOCK_SQL, "t", "value"
        )

    @cached_property
    def packs(self) -> DataFrame:
        """The ``simulated`` values, packed into arrays of consecutive time steps."""
        if self.stored_packs is not None:
            return self.stored_packs
        stretch_length = max(DAY, self._extent.shortest_block or 0)
        return build_simulated_packs(
            self.lines,
            self.series,
            self._has_few_series,
            self.step_count,
            stretch_length,
        )

    def simulated_at(self, query_points: DataFrame) -> DataFrame:
        """Add ``block`` and the interpolated ``sim`` to rows with ``t`` and the ``TIME_AXIS_COLUMNS``."""
        return self._interpolated(self._knots, query_points)

    @cached_property
    def pairs(self) -> DataFrame:
        """Each observation paired with the simulated value at its time, partitioned by series number and ``block``.

        Observations are never interpolated, since that would hide the gaps in a record.
        """
        day = floor_to("t", DAY).alias("day")
        knots, observed = run_concurrently(
            self.series.sparkSession,
            lambda: self._recorded._knots,
            lambda: self.observed,
        )
        return self._interpolated(knots, observed).select(
            *SERIES_KEYS, *SERIES_NO_KEYS, "block", day, "t", "obs", "sim"
        )

    @property
    def metrics(self) -> DataFrame:
        """The moments and metrics of each series that has pairs, keyed by series number."""
        moments = compute_block_moments(self.pairs, SERIES_NO_KEYS)
        return with_metrics(
            merge_block_moments(moments, SERIES_NO_KEYS)
            if self._extent.any_divided
            else moments
        )

    @property
    def step_count(self) -> int:
        """The total number of time steps across all series."""
        return self._extent.steps or 0

    def named(self, df: DataFrame) -> DataFrame:
        """Add run, station and variable by joining on the series number."""
        return df.join(
            self.series.select(*SERIES_KEYS, *SERIES_NO_KEYS), SERIES_NO_KEYS
        )

    def narrowed(self, series: DataFrame) -> "Alignment":
        """Restrict to a materialized subset of the series, reusing the plan. Call before materializing any values."""
        return replace(self, series=series, stored_extent=self._extent)

    def stored(
        self, materialize_observed: Callable[[], DataFrame] | None = None
    ) -> "Alignment":
        """Eagerly materialize the values in one read of the raw tables, for jobs that need both values and pairs.

        A job that already materializes the ``observed`` values can pass a callback that does so and returns them.
        """
        materialize_observed = materialize_observed or (
            lambda: materialize(self.observed, "observed")
        )
        packs, observed = run_concurrently(
            self.series.sparkSession, self._store_packs, materialize_observed
        )
        return replace(
            self,
            stored_packs=packs,
            stored_observed=observed,
            stored_extent=self._extent,
        )

    def _interpolated(self, knots: DataFrame, query_points: DataFrame) -> DataFrame:
        points_with_block = query_points.selectExpr("*", _BLOCK_SQL)
        return interpolate_in_packs(
            knots, points_with_block, SERIES_NO_KEYS, "sim", self.step_count
        ).drop("prev_t")

    def _store_packs(self) -> DataFrame:
        materialized = materialize(
            self.packs.withColumn("t", compress_times("t")), "simulated"
        )
        return materialized.withColumn("t", decompress_times("t", "value"))

    def _cells(self, restarted: bool) -> DataFrame:
        series = self.series.filter("position IS NOT NULL").filter(
            expr(_IS_RESTARTED) == restarted
        )
        cell_positions = series.select(
            *SERIES_KEYS, *TIME_AXIS_COLUMNS, "file_path", "position"
        )
        return extract_gauged_cells(self.lines, cell_positions, self._has_few_series)

    @property
    def _periods(self) -> DataFrame:
        return self.series.filter("datum IS NOT NULL").select(
            *SERIES_KEYS, *TIME_AXIS_COLUMNS, "end_t", "datum"
        )

    @property
    def _has_few_series(self) -> bool:
        return self._extent.series <= get_broadcast_series_limit(
            self.series.sparkSession
        )

    @built_once
    def _extent(self) -> Row:
        """Planning statistics: series and step counts, and whether any series has multiple blocks or duplicate times."""
        if self.stored_extent is not None:
            return self.stored_extent
        multi_block_sql = f"bool_or({_IS_MULTI_BLOCK})"
        restarted_sql = f"bool_or({_IS_RESTARTED})"
        stats = named_exprs(
            series="count(*)",
            steps="sum(time_steps)",
            any_divided=multi_block_sql,
            any_restarted=restarted_sql,
        )
        return self.series.agg(
            *stats, *named_exprs(shortest_block="min(block_length)")
        ).first()

    @built_once
    def _recorded(self) -> "Alignment":
        """The alignment pruned to series that can have pairs, to avoid parsing, shuffling or storing the rest."""
        if self.load_records is None or self.stored_packs is not None:
            return self
        records = self.load_records().select(*RECORD_KEYS).distinct()
        series = self.series.filter("datum IS NOT NULL").join(
            records, RECORD_KEYS, "left_semi"
        )
        return replace(self, series=materialize(series, "series"), load_records=None)

    @built_once
    def _knots(self) -> DataFrame:
        """The ``packs``, plus copies of the values adjacent to each block boundary."""
        if not self._extent.any_divided:
            return self.packs
        # Boundaries and blocks both need the values, so materialize them to avoid reading the solver output twice.
        knots = self.packs if self.stored_packs is not None else self._store_packs()
        blocks = self.series.filter(_IS_MULTI_BLOCK).selectExpr(
            *SERIES_NO_KEYS, _EXPLODE_BLOCKS_SQL
        )
        return with_boundary_knots(
            knots, blocks, SERIES_NO_KEYS, divided=knots.filter("is_divided")
        )
