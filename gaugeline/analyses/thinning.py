"""Thin simulated series to the points needed to reconstruct them by linear interpolation within a tolerance.

Series are split into blocks of bounded length, which are thinned independently. This always retains each
block's endpoints and peak, even if the full series does not need them. These potentially redundant points
are flagged as ``loose`` and pruned wherever they make up a significant fraction of the result.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, inline, row_number

from gaugeline.functions.clock import from_micros
from gaugeline.functions.columns import named_exprs
from gaugeline.operators import solver_files
from gaugeline.operators.interpolation import interpolate
from gaugeline.operators.ordered import peak_aggregates, with_neighbours
from gaugeline.operators.packing import lists_to_numpy, merge_packs, pack_points
from gaugeline.operators.skew import join_in_period
from gaugeline.plans.validation import Validation
from gaugeline.session import materialize, partitioned
from gaugeline.variables import COLUMN_NO_KEYS, WATERLEVEL

TOLERANCE_M = 0.02
STEPS_PER_BLOCK = 4096

# Allow for floating-point error so that a deviation equal to the tolerance still passes.
_EPSILON_M = 5e-10
_MAX_LOOSE_FRACTION = 0.1
_BLOCK_KEY = [*COLUMN_NO_KEYS, "block"]


def _thin_segments(
    t: np.ndarray,
    value: np.ndarray,
    anchor: np.ndarray,
    end: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a mask of the points to keep between each ``anchor`` and its ``end``, vectorized across segments.

    Each point after an anchor narrows the range of slopes that stay within the tolerance. The next anchor
    is the farthest point whose slope is in that range, so no retained point can be removed individually.
    """
    keep_mask = np.zeros(len(t), bool)
    cursor, next_anchor = anchor.copy(), anchor + 1
    low, high = np.full(len(anchor), -np.inf), np.full(len(anchor), np.inf)
    while (active := anchor < end).any():
        anchor, end, cursor, next_anchor, low, high = (
            state[active] for state in (anchor, end, cursor, next_anchor, low, high)
        )
        cursor += 1
        dt = t[cursor] - t[anchor]
        dv = value[cursor] - value[anchor]
        next_anchor = np.where(
            (low <= dv / dt) & (dv / dt <= high), cursor, next_anchor
        )
        low, high = np.maximum(low, (dv - tolerance) / dt), np.minimum(
            high, (dv + tolerance) / dt
        )
        closed = (low > high) | (cursor == end)
        keep_mask[next_anchor[closed]] = True
        anchor[closed] = cursor[closed] = next_anchor[closed]
        low[closed], high[closed], next_anchor[closed] = (
            -np.inf,
            np.inf,
            next_anchor[closed] + 1,
        )
    return keep_mask


def _thin_block_arrays(times: pa.Array, values: pa.Array, tolerance: float) -> pa.Array:
    sizes = times.value_lengths().to_numpy()
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    order = np.concatenate(
        [t.argsort(kind="stable") for t in lists_to_numpy(times)]
    ) + np.repeat(starts, sizes)
    t = times.flatten().to_numpy()[order]
    value = values.flatten().to_numpy()[order]
    max_indices = np.flatnonzero(
        value == np.repeat(np.maximum.reduceat(value, starts), sizes)
    )
    peaks = max_indices[np.searchsorted(max_indices, starts)]
    pinned = np.zeros(len(t), bool)
    pinned[np.concatenate([starts, peaks, ends])] = True
    keep_mask = pinned | _thin_segments(
        t,
        value,
        np.concatenate([starts, peaks]),
        np.concatenate([peaks, ends]),
        tolerance,
    )
    points = pa.StructArray.from_arrays(
        [t[keep_mask], value[keep_mask], pinned[keep_mask]], ["t", "value", "pinned"]
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(keep_mask)[ends]).astype(np.int32), points
    )


def _thin_by_block(packs: DataFrame, tolerance: float, size: int) -> DataFrame:
    @arrow_udf("array<struct<t bigint, value double, pinned boolean>>")
    def thin_udf(times: pa.Array, values: pa.Array) -> pa.Array:
        return _thin_block_arrays(times, values, tolerance)

    blocks = merge_packs(partitioned(packs, *_BLOCK_KEY, size=size), _BLOCK_KEY)
    thinned = materialize(
        blocks.select(*_BLOCK_KEY, inline(thin_udf("t", "value"))), "thinned"
    )
    key_points = (
        thinned.filter("pinned")
        .groupBy(*COLUMN_NO_KEYS)
        .agg(*named_exprs(start_t="min(t)", end_t="max(t)"), *peak_aggregates())
    )
    return join_in_period(thinned, key_points, COLUMN_NO_KEYS).selectExpr(
        *COLUMN_NO_KEYS,
        "block",
        "t",
        "value",
        "t NOT IN (start_t, end_t, peak_t) AS optional",
        "pinned AND optional AS loose",
    )


def _prune_points_once(
    thinned: DataFrame, values: DataFrame, tolerance: float, seed: int
) -> DataFrame:
    """Test a non-adjacent subset of ``loose`` points, dropping the redundant ones and unflagging the others."""
    # Assign pseudo-random priorities. A loose point is a removal candidate if it sorts before both neighbours.
    priorities = thinned.selectExpr(
        "*", f"struct(NOT loose AS exempt, hash(t, {seed}) AS draw, t) AS lot"
    )
    neighbours = with_neighbours(priorities, COLUMN_NO_KEYS, "block", ["t", "lot"])
    flagged = materialize(
        neighbours.selectExpr(
            "*", "loose AND lot < least(prev_lot, next_lot) AS on_trial"
        ),
        "trial",
    )
    interpolated = interpolate(
        flagged.filter("NOT on_trial"),
        values.withColumnRenamed("value", "exact"),
        COLUMN_NO_KEYS,
    )
    violations = interpolated.filter(
        F.abs(col("exact") - col("value")) > tolerance
    ).select(*COLUMN_NO_KEYS, "prev_t")
    # Dropping a point lengthens its neighbours' segments, so the neighbours must be tested again.
    updates = (
        flagged.filter("on_trial")
        .join(violations.distinct(), [*COLUMN_NO_KEYS, "prev_t"], "left_anti")
        .selectExpr(
            *COLUMN_NO_KEYS,
            "stack(3, t, true, prev_t, false, next_t, false) AS (t, dropped)",
        )
        .distinct()
    )
    return (
        flagged.join(updates, [*COLUMN_NO_KEYS, "t"], "left")
        .filter("dropped IS NOT true")
        .withColumn(
            "loose", expr("optional AND (dropped IS false OR (loose AND NOT on_trial))")
        )
        .select(*thinned.columns)
    )


def _assign_time_blocks(
    sliced: solver_files.SlicedLines, columns: DataFrame, steps_per_stretch: int
) -> DataFrame:
    """Pack the columns' values into arrays by ``block``, the index of each ``steps_per_stretch`` time steps."""
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_sizes = (
        sliced.lines.filter("t IS NOT NULL").groupBy("file_path", "slice").count()
    )
    slice_offsets = slice_sizes.select(
        "file_path",
        "slice",
        F.sum("count").over(preceding_window).alias("earlier_steps"),
    )
    slice_window = Window.partitionBy("slice", "file_path").orderBy("t")
    steps = solver_files.time_steps(sliced).withColumn(
        "step", row_number().over(slice_window) - 1
    )
    values = solver_files.select_cells(
        steps, columns.join(slice_offsets, "file_path"), value="position"
    )
    block_sql = f"(coalesce(earlier_steps, 0) + step) DIV {steps_per_stretch} AS block"
    return pack_points(
        values.selectExpr(*COLUMN_NO_KEYS, block_sql, "t", "value"), _BLOCK_KEY
    )


def _find_columns_to_prune(thinned: DataFrame, columns: DataFrame) -> DataFrame:
    """Return all columns of the files whose fraction of ``loose`` points exceeds ``_MAX_LOOSE_FRACTION``."""
    counts = thinned.groupBy(*COLUMN_NO_KEYS).agg(
        *named_exprs(points="count(*)", loose="count_if(loose)")
    )
    fractions = (
        counts.join(columns, COLUMN_NO_KEYS)
        .groupBy("file_path")
        .agg(expr("sum(loose) / sum(points) AS share"))
    )
    return columns.join(
        fractions.filter(col("share") > _MAX_LOOSE_FRACTION), "file_path", "left_semi"
    )


def thin_columns(
    sliced: solver_files.SlicedLines,
    columns: DataFrame,
    tolerance_m: float = TOLERANCE_M,
    steps_per_stretch: int = STEPS_PER_BLOCK,
) -> DataFrame:
    """Thin the series in the numbered header ``columns``, always keeping each one's endpoints and first peak."""
    tolerance, results, original = tolerance_m + _EPSILON_M, [], None
    thinned = _thin_by_block(
        _assign_time_blocks(sliced, columns, steps_per_stretch), tolerance, sliced.size
    )
    while True:
        columns = materialize(_find_columns_to_prune(thinned, columns), "slack-columns")
        results.append(
            thinned.join(columns, COLUMN_NO_KEYS, "left_anti").select(
                *COLUMN_NO_KEYS, "t", "value"
            )
        )
        if columns.isEmpty():
            return reduce(DataFrame.unionByName, results)
        if original is None:
            pending_lines = sliced._replace(
                lines=sliced.lines.join(columns, "file_path", "left_semi")
            )
            original = materialize(
                _assign_time_blocks(pending_lines, columns, steps_per_stretch),
                "slack-values",
            )
        pending_points, values = (
            df.join(columns, COLUMN_NO_KEYS, "left_semi") for df in (thinned, original)
        )
        thinned = materialize(
            _prune_points_once(pending_points, values, tolerance, seed=len(results)),
            "thinned",
        )


def hydrograph_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thin all simulated water levels to the points needed to reconstruct them within two centimetres."""
    validation = Validation.of(spark, data_dir, WATERLEVEL)
    thinned = validation.per_section(
        thin_columns(validation.sliced_lines, validation.solver_columns)
    )
    return thinned.select("run_id", "i_id", from_micros("t").alias("ts"), "value")
