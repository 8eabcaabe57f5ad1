"""Infer river network topology and co-located gauges from coordinates."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, floor, lit, struct

from gaugeline.functions.columns import named_exprs
from gaugeline.operators.graphs import connected_components, resolve_chain_roots
from gaugeline.operators.nearest import CAPACITY_WITH_LIMIT, NearestJoin
from gaugeline.operators.stations import HAS_POSITION
from gaugeline.plans.validation import Validation
from gaugeline.session import materialize

MAX_CONFLUENCE_DISTANCE_M = 200.0
COLOCATION_DISTANCE_M = 100.0
EARTH_RADIUS_M = 6371008.8

_AXES = ("x", "y", "z")

_nearest_other_river = NearestJoin(
    on=("catalog_path", "crs"),
    probe_key=("catalog_path", "node"),
    tie_break="section_id",
    within="reach",
    unlike=("node", "river_name"),
    capacity=CAPACITY_WITH_LIMIT,
)
_nearest_in_cube = NearestJoin(
    on=("cube",),
    probe_key=("visitor", "cube"),
    tie_break="station_id",
    axes=_AXES,
    within="reach",
)


def build_river_tree(sections: DataFrame, crs_params: DataFrame) -> DataFrame:
    """Link each river mouth to the nearest other river within ``MAX_CONFLUENCE_DISTANCE_M`` and resolve its outlet."""
    projected_sections = (
        sections.select(
            "catalog_path", "river_name", "section_id", "kp", "x", "y", "crs"
        )
        .dropna()
        .join(crs_params.filter("projected"), "crs", "left_semi")
    )
    mouths = materialize(
        projected_sections.groupBy("catalog_path", col("river_name").alias("node"))
        .agg(F.min(struct("kp", "section_id", "x", "y", "crs")).alias("mouth"))
        .select(
            "catalog_path",
            "node",
            "mouth.x",
            "mouth.y",
            "mouth.crs",
            lit(MAX_CONFLUENCE_DISTANCE_M).alias("reach"),
        ),
        "mouths",
    )
    parents = _nearest_other_river(mouths, projected_sections).selectExpr(
        "catalog_path", "node", "river_name AS parent"
    )
    return resolve_chain_roots(
        mouths.join(parents, ["catalog_path", "node"], "left"), ["catalog_path"]
    ).selectExpr(
        "catalog_path",
        "node AS river_name",
        "parent AS parent_river",
        "root AS outlet_river",
        "CAST(depth AS int) AS depth",
        "descendants AS upstream_rivers",
    )


def river_network_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each river's parent, outlet, depth and upstream river count within its catalog's river tree."""
    validation = Validation.of(spark, data_dir)
    return build_river_tree(validation.sections, validation.inputs["crs_params"])


def cluster_stations(
    stations: DataFrame, distance_m: float = COLOCATION_DISTANCE_M
) -> DataFrame:
    """Cluster stations by single linkage, using a maximum great-circle distance of ``distance_m``.

    Stations are converted to 3D Cartesian coordinates, which avoids special cases at the poles and antimeridian,
    and bucketed into grid cells (``cube``) small enough that all stations in a cell are linked. Each station is then
    checked only against the nearest station in each nearby cell, so station pairs are never enumerated.
    """
    max_chord_m = 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))
    cell_size_m = 0.99 * max_chord_m / math.sqrt(3)
    points = materialize(
        stations.filter(HAS_POSITION)
        .selectExpr(
            "station_id",
            "is_active",
            f"{EARTH_RADIUS_M}D * cos(radians(lat)) * cos(radians(lon)) AS x",
            f"{EARTH_RADIUS_M}D * cos(radians(lat)) * sin(radians(lon)) AS y",
            f"{EARTH_RADIUS_M}D * sin(radians(lat)) AS z",
        )
        .withColumn(
            "cube", concat_ws(",", *(floor(col(axis) / cell_size_m) for axis in _AXES))
        ),
        "placed-stations",
    )

    def bucket_sql(coordinate: str) -> str:
        """Return SQL for the coarse bucket index. Buckets are four cells wide, so a search spans at most two per axis."""
        return f"shiftright(floor(({coordinate}) / {cell_size_m}D), 2)"

    bucket_cols = [f"district_{axis}" for axis in _AXES]
    cells = points.selectExpr(
        "cube", *(f"{bucket_sql(axis)} AS district_{axis}" for axis in _AXES)
    ).distinct()
    probes = points.selectExpr(
        "station_id AS visitor", "cube AS home", *_AXES, f"{max_chord_m}D AS reach"
    )
    for axis, bucket_col in zip(_AXES, bucket_cols):
        nearby_buckets_sql = f"explode(sequence({bucket_sql(f'{axis} - reach')}, {bucket_sql(f'{axis} + reach')}))"
        probes = probes.withColumn(bucket_col, expr(nearby_buckets_sql))
    candidates = (
        probes.join(cells, bucket_cols).filter("home < cube").drop(*bucket_cols)
    )
    edges = _nearest_in_cube(candidates, points).selectExpr("home AS a", "cube AS b")
    components = connected_components(edges).withColumnRenamed("node", "cube")
    members = points.join(components, "cube", "left").withColumn(
        "site", coalesce("component", "cube")
    )
    sites = members.groupBy("site").agg(
        *named_exprs(
            group_id="min(station_id)",
            group_size="count(*)",
            active_stations="count_if(is_active)",
        )
    )
    colocated = members.join(sites.filter("group_size > 1"), "site")
    return colocated.select("station_id", "group_id", "group_size", "active_stations")


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of co-located stations, such as a closed gauge and its replacements."""
    return cluster_stations(Validation.of(spark, data_dir).stations)
