"""Compare hash bucket members pairwise inside tasks, in bounded-size tiles, without materializing pairs as rows.

A bucket's probe side (``seeks``) and build side (``offers``) are each hash-partitioned into lanes, and each combination
of a probe lane and a build lane forms a tile. This spreads a skewed bucket over many tasks without missing any pair.
Most large buckets need no tiling: their members are first linked through a leader and then not paired with each other.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    struct,
)

from gaugeline.llm.arrays import (
    to_numpy_columns,
    slice_by_size,
    concat_ranges,
    mark_run_starts,
)
from gaugeline.llm.frames import get_shuffle_partitions
from gaugeline.operators.skew import aggregate_for_skew_join

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

_TILE_KEY = ("bucket", "seeking_lane", "offering_lane")
_PAIR_BATCH_SIZE = 4096


def with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Add the minimum ``id`` of each ``bucket`` as ``leader``, dropping single-row buckets."""
    leaders = aggregate_for_skew_join(
        members, "bucket", F.min("id").alias("leader"), count("*").alias("crowd")
    )
    return members.join(leaders.filter("crowd > 1").drop("crowd"), "bucket")


def find_most_frequent_leaders(
    members_with_leaders: DataFrame, least_meetings: int
) -> DataFrame:
    """Pair each id ``a`` with its most frequent leader ``b``, if it leads at least ``least_meetings`` of the id's buckets."""
    pair_counts = (
        members_with_leaders.filter("id != leader")
        .groupBy(col("id").alias("a"), "leader")
        .count()
    )
    frequent_pairs = pair_counts.filter(col("count") >= least_meetings)
    return frequent_pairs.groupBy("a").agg(
        F.min(struct(-col("count"), "leader"))["leader"].alias("b")
    )


def filter_mixed_buckets(members: DataFrame, group_col: str) -> DataFrame:
    """Keep the rows of each ``bucket`` with multiple groups, flagging rows not in its largest group as ``outside``."""
    largest_group = F.max(struct("count", group_col))[group_col].alias("largest")
    bucket_stats = aggregate_for_skew_join(
        members.groupBy("bucket", group_col).count(),
        "bucket",
        largest_group,
        count("*").alias("groups"),
    )
    mixed_members = members.join(bucket_stats.filter("groups > 1"), "bucket")
    return mixed_members.selectExpr(
        *members.columns, f"{group_col} != largest AS outside"
    )


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return mark_run_starts(*to_numpy_columns(batch, *_TILE_KEY))


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        if last_tile_start := np.flatnonzero(_find_tile_starts(batch))[-1]:
            yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending


def _iter_candidate_pairs(batch: pa.RecordBatch) -> Pairs:
    """Yield the row indices of all (probe, build) pairs within each tile, a few thousand pairs at a time."""
    is_tile_start, (is_probe,) = _find_tile_starts(batch), to_numpy_columns(
        batch, "is_seeker"
    )
    tile_starts = np.flatnonzero(is_tile_start)
    probe_rows = np.flatnonzero(is_probe)
    tile_indices = (np.cumsum(is_tile_start) - 1)[probe_rows]
    build_counts = np.add.reduceat(~is_probe, tile_starts, dtype=np.int64)[tile_indices]
    for chunk in slice_by_size(build_counts, _PAIR_BATCH_SIZE):
        yield np.repeat(probe_rows[chunk], build_counts[chunk]), concat_ranges(
            tile_starts[tile_indices[chunk]], build_counts[chunk]
        )


def compare_in_buckets(
    members: DataFrame,
    payloads: DataFrame,
    compare: Callable[[pa.RecordBatch, Pairs], pa.RecordBatch],
    schema: str,
    rows_per_lane: int,
) -> DataFrame:
    """Apply ``compare`` to every pair of a probe row (``seeks``) and a build row (``offers``) in the same ``bucket``.

    ``payloads`` is joined on ``id`` only to members of buckets with candidate pairs. ``compare`` receives a batch of
    these rows and their pair indices, grouped by probe row, and returns a batch of results.
    """
    bucket_stats = aggregate_for_skew_join(
        members,
        "bucket",
        count("*").alias("crowd"),
        ceil(count_if("seeks") / rows_per_lane).alias("seeking_lanes"),
        ceil(count_if("offers") / rows_per_lane).alias("offering_lanes"),
    )
    candidates = members.join(
        bucket_stats.filter("crowd > 1 AND seeking_lanes > 0 AND offering_lanes > 0"),
        "bucket",
    )
    probe_tiles_sql = "transform(sequence(0, offering_lanes - 1), lane -> (pmod(xxhash64(id), seeking_lanes), lane, true))"
    build_tiles_sql = "transform(sequence(0, seeking_lanes - 1), lane -> (lane, pmod(xxhash64(id), offering_lanes), false))"
    tiles_type = (
        "array<struct<seeking_lane long, offering_lane long, is_seeker boolean>>"
    )
    tiles = concat(
        *(
            expr(f"if({flag_col}, {tiles_sql}, array())").cast(tiles_type)
            for flag_col, tiles_sql in (
                ("seeks", probe_tiles_sql),
                ("offers", build_tiles_sql),
            )
        )
    )
    tiled = candidates.join(payloads, "id").select(
        *members.columns, *payloads.drop("id").columns, inline(tiles)
    )
    sorted_tiles = tiled.repartition(
        get_shuffle_partitions(members.sparkSession), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY, "is_seeker")
    return sorted_tiles.mapInArrow(
        lambda batches: (
            compare(batch, _iter_candidate_pairs(batch))
            for batch in _align_batches_to_tiles(batches)
        ),
        schema,
    )
