"""The solver's wide CSV files, held as a table of text lines.

Line 1 names the section catalog, line 2 is ``TIME`` and one section label (``i_id``) per column, and
the rest are time steps. Every file has its own columns, so headers are data that is joined to the lines.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, explode, expr, struct

from gaugeline.functions.clock import DAY, HOUR, MINUTE, floor_to, periods_between
from gaugeline.functions.columns import named_exprs, with_columns_once
from gaugeline.functions.parsing import (
    number,
    numbers,
    parse_solver_time,
    strip_whitespace,
)
from gaugeline.functions.paths import parent_dir, resolve_path
from gaugeline.operators.membership import PositionFilter
from gaugeline.operators.ranking import top_n_per_group
from gaugeline.operators.skew import salted_join
from gaugeline.session import get_bytes_per_slice, materialize, partitioned

FILE_STRETCH_KEY = ["stretch", "file_path"]

_FILE_SLICE_KEY = ["slice", "file_path"]
_SPLIT_CELLS_SQL = "split(line, ',') AS cells"
_SLOT_VALUES_SQL = "transform(slots, slot -> get(passed, slot)) AS `values`"
# How many times the bytes of its text a line takes in memory, and its cells once they are numbers.
_EXPANSION_FACTOR = 3
_PICKS_PER_LIST = 1024


def resolve_catalog_path(file_path: str, first_line: str) -> Column:
    """The catalog that a file's first line names, resolved against the file's folder."""
    return resolve_path(parent_dir(file_path), strip_whitespace(first_line))


def extract_catalog_paths(lines: DataFrame) -> DataFrame:
    """The ``catalog_path`` of each file that has a first line."""
    pointers = with_columns_once(
        lines.filter("line_no = 1"),
        catalog_path=resolve_catalog_path("file_path", "line"),
    )
    return pointers.select("file_path", "catalog_path")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with its ``first_line`` and its ``header``, empty where absent.

    The text of other lines is not read: their paths alone tell which files exist.
    """
    heads = named_exprs(
        first_line="max(if(line_no = 1, line, ''))",
        header="max(if(line_no = 2, line, ''))",
    )
    existing = lines.select("file_path").distinct()
    return (
        lines.filter("line_no <= 2")
        .unionByName(existing, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(*heads)
    )


def parse_header_labels(header: str) -> Column:
    """The ``i_id`` at every position of a header, null for TIME and for anything that is no label."""
    label = r"if(position > 0 AND cell RLIKE r'^ *\d{1,18} *\z', try_cast(cell AS bigint), NULL)"
    return expr(
        f"transform(split({header}, ','), (cell, position) -> {label}) AS labels"
    )


def parse_header_columns(lines: DataFrame) -> DataFrame:
    """The ``position`` of each ``i_id`` in its file, TIME being 0. Of a repeated label the leftmost counts."""
    return (
        lines.filter("line_no = 2")
        .select("file_path", parse_header_labels("line"))
        .selectExpr("file_path", "posexplode_outer(labels) AS (position, i_id)")
        .filter("i_id IS NOT NULL")
        .groupBy("file_path", "i_id")
        .agg(F.min("position").alias("position"))
    )


def parse_line_times(lines: DataFrame, keep_all: bool = False) -> DataFrame:
    """The lines below the header with their ``t`` and ``day``, both null where a line is not a time step.

    With ``keep_all`` the other lines stay too, and the caller has to tell them apart by their ``line_no``.
    """
    kept = lines if keep_all else lines.filter("line_no > 2")
    body = with_columns_once(kept, seconds=number("substring_index(line, ',', 1)"))
    return (
        with_columns_once(body, t=parse_solver_time("seconds"))
        .withColumn("day", floor_to("t", DAY))
        .drop("seconds")
    )


class SlicedLines(NamedTuple):
    """Timed ``lines`` with the start of their ``slice``, and the list of each file's ``slices``.

    ``skipped`` has the lines below the header that hold text but are not a time step, and ``size`` is about how many
    bytes the time steps take in memory.
    """

    lines: DataFrame
    slices: DataFrame
    skipped: DataFrame
    size: int


def split_into_slices(timed: DataFrame) -> SlicedLines:
    """Divide ``timed_lines`` into the parts of a file that one task parses, with one pass that measures every line.

    A slice is a day, or an equal share of a day that holds too much text. The same pass sets the skipped lines aside.
    """
    limit = get_bytes_per_slice(timed.sparkSession)
    extent = "max(t) - min(t) + 1"
    shares = f"nullif(ceil(sum(octet_length(line)) / {limit}), 1)"
    measures = named_exprs(
        first_t="min(t)", last_t="max(t)", slice_length=f"ceil(({extent}) / {shares})"
    )
    measures += named_exprs(text_bytes="sum(octet_length(line))")
    untimed = named_exprs(
        skipped_no="if(t IS NULL, line_no, NULL)",
        skipped_line="if(t IS NULL, line, NULL)",
    )
    measured = materialize(
        timed.groupBy("day", "file_path", *untimed).agg(*measures), "days"
    )
    days = measured.filter("day IS NOT NULL").drop("skipped_no", "skipped_line")
    with_text = measured.filter(r"skipped_line RLIKE r'(?U)\S'")
    skipped = with_text.selectExpr(
        "file_path", "skipped_no AS line_no", "skipped_line AS line"
    )
    start_of = "coalesce({0} - pmod({0} - day, slice_length), day)".format
    starts = f"sequence({start_of('first_t')}, last_t, coalesce(slice_length, {DAY}))"
    slices = days.selectExpr(f"explode({starts}) AS slice", "file_path")
    dense_days = days.dropna()
    size, dense_count = days.selectExpr(
        f"coalesce(sum(text_bytes), 0) * {_EXPANSION_FACTOR}", "count(slice_length)"
    ).first()
    if not dense_count:
        return SlicedLines(timed.selectExpr("*", "day AS slice"), slices, skipped, size)
    start = f"{start_of('t')} AS slice"
    divided = timed.join(dense_days, ["day", "file_path"], "left").selectExpr(
        *timed.columns, start
    )
    return SlicedLines(divided, slices, skipped, size)


def sliced_lines(lines: DataFrame) -> SlicedLines:
    """The lines below the header with their ``t``, ``day`` and ``slice``."""
    return split_into_slices(parse_line_times(lines))


def file_profiles(timed: DataFrame, *more_keys: str) -> DataFrame:
    """Each file's line counts, its simulated period and the number of ``days`` on which it has time steps.

    The times of an hour that lie whole minutes apart are told apart by the bits of one word, and shuffled as one row.
    Lines that differ in any ``more_keys`` are profiled apart.
    """
    in_first_minute = expr(
        f"t - pmod(t, {HOUR}L) + pmod(t, {MINUTE}L) AS in_first_minute"
    )
    minutes = f"bit_or(shiftleft(1L, int(pmod(t, {HOUR}L) DIV {MINUTE})))"
    return (
        timed.groupBy(in_first_minute, "day", "file_path", *more_keys)
        .agg(
            *named_exprs(
                line_count="count(*)",
                minutes=minutes,
                first_t="min(t)",
                last_t="max(t)",
            )
        )
        .groupBy("day", "file_path", *more_keys)
        .agg(
            *named_exprs(
                line_count="sum(line_count)",
                time_steps="coalesce(sum(bit_count(minutes)), 0)",
            ),
            *named_exprs(first_t="min(first_t)", last_t="max(last_t)"),
        )
        .groupBy("file_path", *more_keys)
        .agg(
            *named_exprs(
                data_lines="sum(if(day IS NULL, 0, line_count))",
                skipped_lines="sum(if(day IS NULL, line_count, 0))",
                time_steps="sum(time_steps)",
                start_t="min(first_t)",
                end_t="max(last_t)",
                days="count(day)",
            )
        )
    )


def build_file_outlines(lines: DataFrame) -> DataFrame:
    """A few rows per file, from one pass, that give the same ``file_heads`` as its lines and also hold its profile.

    The head lines stay. All lines below them become a single empty line 3.
    """
    folded = {
        "line": expr("if(line_no <= 2, line, '')"),
        "line_no": expr("if(line_no > 2, 3, line_no)"),
    }
    return file_profiles(
        parse_line_times(lines, keep_all=True).withColumns(folded), *folded
    )


def extract_outline_profiles(outlines: DataFrame) -> DataFrame:
    """The ``file_profiles`` that ``file_outlines`` hold."""
    return outlines.filter("line_no > 2").drop("line", "line_no")


def _select_steps_by_position(lines: DataFrame, files: DataFrame) -> DataFrame:
    steps = parse_line_times(lines.join(F.broadcast(files), "file_path")).filter(
        "t IS NOT NULL"
    )
    # As a column of their own, the cells would be inlined and the line split once for each position.
    picked = "transform(array(split(line, ',')), cells -> transform(positions, place -> get(cells, place)))[0]"
    return steps.withColumn("values", numbers(picked))


def _prefilter_cells(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The time steps with the cells that ``passed`` a filter of the files, and the files with their ``slots`` in these.

    The position of TIME stands for the file, so a line that is cut short stays and can overrule an earlier one.
    """
    wanted = PositionFilter.of(
        files.selectExpr("file_path", "array(0) || positions AS positions"), "file_path"
    )
    passes = f"place > 0 AND {wanted.may_hold('place')}"
    steps = parse_line_times(
        wanted.with_mask(lines, "octet_length(line)").filter(wanted.may_hold("0"))
    )
    passed = numbers(f"filter(split(line, ','), (cell, place) -> {passes})").alias(
        "passed"
    )
    thinned = steps.filter("t IS NOT NULL").select(
        "file_path", "line_no", "t", "day", passed
    )
    passing = expr(f"filter(sequence(0, array_max(positions)), place -> {passes})")
    slots = "transform(positions, place -> int(array_position(passing, place)) - 1) AS slots"
    masked = with_columns_once(
        wanted.with_mask(files, "array_max(positions)"), passing=passing
    )
    return thinned, masked.selectExpr(*files.columns, slots).hint("shuffle_hash")


def _select_steps_with_prefilter(lines: DataFrame, files: DataFrame) -> DataFrame:
    return salted_join(
        *_prefilter_cells(lines, files), ["file_path"], spread_by="day"
    ).selectExpr("*", _SLOT_VALUES_SQL)


def extract_gauged_steps(
    lines: DataFrame, files: DataFrame, broadcast: bool
) -> DataFrame:
    """Join ``files`` (``file_path``, ``positions``) to their time steps: ``line_no``, ``t`` and an array of ``values``.

    Cells are cut out where the lines are read, so that the wide text is never shuffled: with ``broadcast`` by the list
    of the files, and else by a filter of bounded size. Either way the cells of a step stay together in one row. An
    unreadable cell is null. A time that the solver wrote again appears again, and then its highest ``line_no`` counts.
    """
    steps = (
        _select_steps_by_position(lines, files)
        if broadcast
        else _select_steps_with_prefilter(lines, files)
    )
    return steps.select(*files.columns, "line_no", "t", "values")


def explode_stretches(rows: DataFrame, length: int) -> DataFrame:
    """Repeat rows for every ``stretch`` of time, of the given length, from their ``start_t`` to their ``end_t``."""
    return rows.withColumn(
        "stretch", explode(periods_between("start_t", "end_t", length))
    )


def partition_steps_by_stretch(
    lines: DataFrame, files: DataFrame, length: int, size: int = 0
) -> DataFrame:
    """The ``gauged_steps`` of files with ``start_t`` and ``end_t``, partitioned by ``FILE_STRETCH`` with no broadcast.

    A line alone tells its stretch, so the shuffle that brings a step to its file also brings it to its neighbours in
    time. The ``size`` that the steps take in memory bounds each task's share.
    """
    thinned, located = _prefilter_cells(lines, files)
    steps = partitioned(
        thinned.withColumn("stretch", floor_to("t", length)),
        *FILE_STRETCH_KEY,
        size=size,
    )
    joined = steps.join(explode_stretches(located, length), FILE_STRETCH_KEY)
    return joined.selectExpr(
        *files.columns, "stretch", "line_no", "t", _SLOT_VALUES_SQL
    )


def extract_gauged_cells(
    lines: DataFrame, picks: DataFrame, broadcast: bool
) -> DataFrame:
    """The ``gauged_steps`` of picks (``file_path``, ``position``), as one row with a ``value`` per pick and step."""
    list_no = f"row_number() OVER (PARTITION BY file_path ORDER BY position) DIV {_PICKS_PER_LIST} AS list_no"
    listed = collect_list(struct(*picks.drop("file_path").columns)).alias("picks")
    files = picks.selectExpr("*", list_no).groupBy("file_path", "list_no").agg(listed)
    steps = extract_gauged_steps(
        lines,
        files.selectExpr("file_path", "picks", "picks.position AS positions"),
        broadcast,
    )
    cells = steps.selectExpr(
        "file_path",
        "line_no",
        "t",
        "inline_outer(arrays_zip(picks, `values`)) AS (pick, value)",
    )
    return cells.select("file_path", "pick.*", "line_no", "t", "value")


def explode_slices(picks: DataFrame, sliced: SlicedLines) -> DataFrame:
    """Repeat rows about files for every slice that their file has."""
    return picks.join(sliced.slices, "file_path")


def time_steps(sliced: SlicedLines) -> DataFrame:
    """The last line written for each time, as a restarted solver repeats some.

    This shuffles whole lines, for jobs that read all their cells. It goes by slice, so a very long file is spread
    over many tasks.
    """
    steps = partitioned(
        sliced.lines.filter("t IS NOT NULL"), *_FILE_SLICE_KEY, size=sliced.size
    )
    return top_n_per_group(steps, [*_FILE_SLICE_KEY, "t"], [desc("line_no")])


def _parse_cells(picked: DataFrame, **values: str) -> DataFrame:
    parsed = with_columns_once(
        picked,
        **{
            name: number(f"get(cells, {position})") for name, position in values.items()
        },
    )
    readable = parsed.filter(" AND ".join(f"{name} IS NOT NULL" for name in values))
    return readable.drop("line_no", "line", "cells", *values.values())


def select_cells(steps: DataFrame, picks: DataFrame, **values: str) -> DataFrame:
    """Join each of the ``time_steps`` to the ``picks`` of its file and slice, and read the picked cells.

    ``values`` names each new column and the column of ``picks`` that holds its position. No other cell is
    parsed, and a row is left out unless all its cells are numbers.
    """
    # The steps are already sorted for a merge join, which also splits each line once and not once per pick.
    return _parse_cells(
        steps.selectExpr("*", _SPLIT_CELLS_SQL).join(
            picks.hint("merge"), _FILE_SLICE_KEY
        ),
        **values,
    )


def extract_cell_values(sliced: SlicedLines, columns: DataFrame) -> DataFrame:
    """Unpivot the given ``header_columns`` of sliced lines into one row with a ``value`` per time."""
    return select_cells(
        time_steps(sliced), explode_slices(columns, sliced), value="position"
    )


def join_steps_with_layout(sliced: SlicedLines, columns: DataFrame) -> DataFrame:
    """The first half of ``cell_values``: time steps that are still whole lines, and so cheap to shuffle again.

    A ``layout`` holds no more than one header does.
    """
    owner = columns.drop("i_id", "position").columns
    layouts = columns.groupBy(*owner).agg(
        expr("collect_list(struct(i_id, position)) AS layout")
    )
    return time_steps(sliced).join(
        explode_slices(layouts, sliced).hint("merge"), _FILE_SLICE_KEY
    )


def unpivot(steps: DataFrame) -> DataFrame:
    """The second half of ``cell_values``: one row per readable cell of ``steps_with_layout``."""
    return _parse_cells(
        steps.selectExpr("*", _SPLIT_CELLS_SQL)
        .selectExpr("*", "inline(layout)")
        .drop("layout"),
        value="position",
    )
