"""Test that packing series into arrays for shuffles is lossless. All series are synthetic."""

import numpy as np
import pytest

from gaugeline.operators.alignment import build_simulated_packs
from gaugeline.operators.interpolation import (
    MAX_PACK_KNOTS,
    interpolate,
    interpolate_in_packs,
)
from gaugeline.operators.packing import (
    compress_times,
    merge_packs,
    pack_points,
    decompress_times,
    unpack_points,
)
from gaugeline.session import partitioned
from gaugeline.sources.tables import SCHEMAS
from tests.plans import get_plan_nodes
from tests.support import assert_same_rows, make_df


def test_packing_round_trip_preserves_nulls_and_duplicates(spark):
    points_df = spark.range(600, numPartitions=2).selectExpr(
        "nullif(string(id % 3), '0') AS key",
        "id * 37 % 100 AS t",
        "double(nullif(id % 5, 0)) AS value",
    )
    packs_df = pack_points(points_df, ["key"])
    assert [row.t == sorted(row.t) for row in packs_df.collect()] == [True] * 6
    assert_same_rows(unpack_points(merge_packs(packs_df, ["key"])), points_df)


def test_packed_interpolation_spans_empty_blocks_without_extrapolating(spark):
    knots_df = make_df(
        spark,
        [(1, 3, 30, 7.0), (1, 0, 5, 2.0), (1, 0, 0, 9.0)],
        "key int, block long, t long, value double",
    )
    probes_df = make_df(
        spark,
        [(1, t // 10, t) for t in (-1, 0, 15, 30, 31)] + [(2, 0, 5)],
        "key int, block long, t long",
    )
    result_df = interpolate(pack_points(knots_df, ["key", "block"]), probes_df, ["key"])
    assert sorted(result_df.select("t", "value", "prev_t").collect()) == [
        (0, 9, 0),
        (15, 4, 5),
        (30, 7, 30),
    ]


@pytest.mark.parametrize(
    "broadcast, filter_bytes", [(True, 8), (False, 8), (False, 1 << 20)]
)
def test_interpolate_in_packs_skips_invalid_and_superseded_values(
    spark, broadcast, filter_bytes
):
    session = spark.newSession()
    session.conf.set("spark.gaugeline.filterBytes", filter_bytes)
    # Synthetic solver files with descending times, some invalid cells, and one line truncated by a restart.
    cells = {
        t: ["inf" if (t + pos) % 7 == 0 else t * t + pos for pos in range(1, 71)]
        for t in range(400, 0, -2)
    }
    raw_lines = [",".join(map(str, [t, *values])) for t, values in cells.items()] + [
        "128"
    ]
    lines = [
        (path, line_no, line)
        for path in ("/a", "/b", "/unused")
        for line_no, line in enumerate(raw_lines, start=3)
    ]
    selected_columns = [("/a", 70), ("/a", 3), ("/a", 3), ("/b", 64), ("/b", 5)]
    schema = (
        "series_no long, file_path string, position int, run_id long, station_id string, variable string, "
        "time_steps long, start_t long, end_t long, block_length long, datum double"
    )
    series = [
        (i, *column, 1, "s", "v", 200, 0, 10**9, 10**10, 0.0)
        for i, column in enumerate(selected_columns)
    ]
    packs_df = build_simulated_packs(
        make_df(session, lines, SCHEMAS["solver_lines"]),
        make_df(session, series, schema),
        broadcast,
    )
    probes_df = session.range(5 * 403).selectExpr(
        "id % 5 AS series_no", "0L AS block", "id DIV 5 * 1000000 AS t"
    )
    actual = interpolate_in_packs(packs_df, probes_df, ["series_no"]).collect()

    expected = {}
    for i, (_, pos) in enumerate(selected_columns):
        times = sorted(t for t in cells if (t + pos) % 7 and t != 128)
        values = [t * t + pos for t in times]
        expected |= {
            (i, t): np.interp(t, times, values) for t in range(times[0], times[-1] + 1)
        }
    assert len(cells) > 3 * MAX_PACK_KNOTS and len(actual) == len(expected)
    assert {
        (row.series_no, row.t // 1_000_000): row.value for row in actual
    } == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("gibibytes, tasks", [(1, 17), (10, 161)])
def test_partition_count_scales_with_data_size(spark, gibibytes, tasks):
    nodes = get_plan_nodes(partitioned(spark.range(9), "id", size=gibibytes << 30))
    assert [
        node.numPartitions() for node in nodes if node.nodeName() == "Exchange"
    ] == [tasks]


def test_time_compression_shrinks_evenly_spaced_times_and_is_lossless(spark):
    times = [
        [5],
        [5, 9],
        [-10, 0, 10, 20],
        [0, 10, 15, 30],
        [0, 1, 9 * 10**15],
        list(range(0, 640, 10)),
    ]
    packs_df = make_df(
        spark,
        [(t, [0.0] * len(t)) for t in times],
        "t array<long>, value array<double>",
    )
    compressed_df = packs_df.withColumn("t", compress_times("t"))
    assert [len(row.t) for row in compressed_df.collect()] == [1, 2, 2, 4, 3, 2]
    assert [
        t for (t,) in compressed_df.select(decompress_times("t", "value")).collect()
    ] == times
