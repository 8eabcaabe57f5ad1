"""Test skew-safe operators against brute force, with thresholds low enough to treat every group as a hot key."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from gaugeline.analyses.network import EARTH_RADIUS_M, cluster_stations
from gaugeline.operators.dominance import with_dominance_counts
from gaugeline.operators.graphs import connected_components, resolve_chain_roots
from gaugeline.operators.interpolation import interpolate
from gaugeline.operators.nearest import NearestJoin
from gaugeline.operators.ordered import with_neighbours, with_running_sums
from gaugeline.operators.ranking import compute_medians, with_rank, with_next_values
from tests.support import assert_same_rows, make_df


@pytest.fixture(scope="module")
def points() -> pd.DataFrame:
    """Return three time-ordered series: a hot key, a sparse series with empty blocks, and a single row."""
    rng = random.Random(1)
    rows = [
        (key, t, rng.random())
        for key, size in enumerate((900, 12, 1))
        for t in sorted(rng.sample(range(-500, 1500), size))
    ]
    return pd.DataFrame(rows, columns=["key", "t", "value"]).eval("block = t // 40")


def test_neighbours_are_found_across_blocks(spark, points):
    eligible_values = points.value.where(points.value > 0.8).groupby(points.key)
    expected = points.assign(
        prev_value=eligible_values.transform(lambda values: values.shift(1).ffill()),
        next_value=eligible_values.transform(lambda values: values.shift(-1).bfill()),
    )
    assert_same_rows(
        with_neighbours(
            spark.createDataFrame(points),
            ["key"],
            "block",
            ["value"],
            among="value > 0.8",
        ),
        expected,
    )


def test_running_sums_continue_across_blocks(spark, points):
    values = points.groupby("key").value
    expected = points.assign(mass=values.cumsum(), mass_total=values.transform("sum"))
    assert_same_rows(
        with_running_sums(
            spark.createDataFrame(points), ["key"], "block", {"mass": col("value")}
        ),
        expected,
    )


def test_interpolation_spans_empty_blocks_without_extrapolating(spark, points):
    probes = pd.DataFrame(
        [(key, t, t // 40) for key in range(4) for t in range(-600, 1600)],
        columns=["key", "t", "block"],
    )
    expected = pd.concat(
        probes[probes.key == key].assign(
            value=np.interp(range(-600, 1600), knots.t, knots.value, np.nan, np.nan)
        )
        for key, knots in points.groupby("key")
    )
    result_df = interpolate(
        spark.createDataFrame(points), spark.createDataFrame(probes), ["key"]
    )
    assert_same_rows(result_df.drop("prev_t"), expected.dropna())


def test_ranks_next_values_and_medians_across_partitions(spark, points):
    df = spark.createDataFrame(points)
    groups = points.groupby("key")
    ranked = points.assign(
        group_size=groups.t.transform("size"), rank=groups.value.rank(ascending=False)
    )
    assert_same_rows(with_rank(df, ["key"], [desc("value")]), ranked)
    assert_same_rows(
        with_next_values(df, ["key"], ["t"], ["t"]),
        points.assign(next_t=groups.t.shift(-1)).dropna(),
    )
    assert_same_rows(
        compute_medians(df, ["key"], "value", "value"),
        groups.value.median().reset_index(),
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"within": "reach", "unlike": ("own_kind", "kind")}],
    ids=["any", "other kind in reach"],
)
def test_nearest_join_is_exact_in_dense_groups(spark, options):
    rng = random.Random(2)

    def sample_position() -> tuple[float, float]:
        spread = rng.choice([0, 6, 40, 100_000])
        return float(rng.randint(-spread, spread)), float(rng.randint(-spread, spread))

    targets = [
        (min(i % 9, 1), i, rng.choice("aab"), *sample_position()) for i in range(600)
    ]
    probes = [(i % 3, i, rng.choice("ab"), 5.0, *sample_position()) for i in range(240)]
    expected = {}
    for group, probe, probe_kind, radius, *position in probes:
        candidates = [
            (math.sqrt((x - position[0]) ** 2 + (y - position[1]) ** 2), i, kind)
            for g, i, kind, x, y in targets
            if g == group
        ]
        eligible = [
            (d, i)
            for d, i, kind in candidates
            if not options or (d <= radius and kind != probe_kind)
        ]
        expected |= {probe: min(eligible)} if eligible else {}

    join = NearestJoin(
        on=["river"], probe_key=["probe"], tie_break="target", capacity=4, **options
    )
    result_df = join(
        make_df(
            spark,
            probes,
            "river int, probe int, own_kind string, reach double, x double, y double",
        ),
        make_df(
            spark, targets, "river int, target int, kind string, x double, y double"
        ),
    )
    assert {
        row.probe: (row.distance, row.target) for row in result_df.collect()
    } == expected


def _find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def test_connected_components_with_long_chains_and_hubs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((450, i) for i in range(400, 500)),
        *(rng.sample(range(600, 700), 2) for _ in range(60)),
    ]
    components = _find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(connected_components(make_df(spark, edges, "a int, b int")).collect())
    assert actual == {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_resolves_chain_roots_with_and_without_cycles(spark):
    rng = random.Random(4)
    graphs = {
        "chain": {i: i - 1 if i else None for i in range(70)},
        "tail into a cycle": {i: i - 1 if i else 10 for i in range(50)},
        "random": {
            i: rng.choice([None, *(other for other in range(60) if other != i)])
            for i in range(60)
        },
    }
    expected = []
    for scope, parents in graphs.items():
        paths = {node: [node] for node in parents}
        for path in paths.values():
            while parents[path[-1]] not in (None, *path):
                path.append(parents[path[-1]])
        for node, path in paths.items():
            root_info = (
                (path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)
            )
            expected.append(
                (
                    scope,
                    node,
                    parents[node],
                    *root_info,
                    sum(node in other for other in paths.values()) - 1,
                )
            )
    nodes_df = make_df(
        spark, (row[:3] for row in expected), "scope string, node int, parent int"
    )
    assert sorted(
        map(tuple, resolve_chain_roots(nodes_df, ["scope"]).collect())
    ) == sorted(expected)


def test_dominance_counts_with_ties_and_duplicates(spark):
    rng = random.Random(5)
    rows = [
        (study, *(float(rng.randint(-3, 3)) for _ in "xyz"))
        for study, size in enumerate((300, 2, 1))
        for _ in range(size)
    ]
    expected = [
        (
            *row,
            sum(
                other[0] == row[0]
                and other != row
                and all(a <= b for a, b in zip(other, row))
                for other in rows
            ),
        )
        for row in rows
    ]
    result_df = with_dominance_counts(
        make_df(spark, rows, "study int, x double, y double, z double"),
        "study",
        ("x", "y", "z"),
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_clusters_stations_in_dense_area_near_pole_and_across_antimeridian(spark):
    rng = random.Random(6)
    coords = [
        (35 + rng.uniform(0, 0.012), 135 + rng.uniform(0, 0.012)) for _ in range(150)
    ] + [(35.0, 135.0)] * 50
    coords += [
        (90 - rng.uniform(1e-6, 0.004), rng.uniform(-180, 180)) for _ in range(40)
    ]
    coords += [
        (
            rng.uniform(-0.003, 0.003),
            rng.choice([-1, 1]) * (180 - rng.uniform(0, 0.003)),
        )
        for _ in range(40)
    ]
    coords_rad = {
        f"{i:03}": tuple(map(math.radians, coord)) for i, coord in enumerate(coords)
    }

    def haversine(a: tuple, b: tuple) -> float:
        hav = (
            math.sin((a[0] - b[0]) / 2) ** 2
            + math.cos(a[0]) * math.cos(b[0]) * math.sin((a[1] - b[1]) / 2) ** 2
        )
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(hav))

    groups = _find_connected_components(
        coords_rad,
        [
            (a, b)
            for a in coords_rad
            for b in coords_rad
            if a < b and haversine(coords_rad[a], coords_rad[b]) <= 100
        ],
    )
    stations_df = make_df(
        spark,
        ((station_id, *coord, True) for station_id, coord in zip(coords_rad, coords)),
        "station_id string, lat double, lon double, is_active boolean",
    )
    expected = [
        (station_id, min(group), len(group), len(group))
        for station_id, group in groups.items()
        if len(group) > 1
    ]
    assert sorted(map(tuple, cluster_stations(stations_df).collect())) == expected
