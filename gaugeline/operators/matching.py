"""Match gauging stations to the cross-sections whose simulated series they are compared with."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugeline.functions.projection import project
from gaugeline.operators.catalogs import filter_usable_sections
from gaugeline.operators.nearest import NearestJoin
from gaugeline.operators.ranking import get_max_count
from gaugeline.operators.skew import salted_join
from gaugeline.operators.stations import HAS_POSITION

_SECTION_COLUMNS = ("river_code", "kp", "i_id", "x", "y", "crs")
MATCH_COLUMNS = (
    "run_id",
    "station_id",
    "station_name",
    "river_name",
    "matched",
    "reason",
    "distance_m",
    *_SECTION_COLUMNS,
)
UNMATCHED_COLUMNS = (
    "station_id",
    "station_name",
    "river_name",
    "reason",
    "nearest_distance_m",
)

_UNMATCHED_REASON_SQL = f"""CASE WHEN NOT {HAS_POSITION} THEN 'no_coordinates'
                   WHEN distance IS NULL THEN 'river_not_in_network'
                   WHEN distance > max_distance_m THEN 'no_cross_section_within_max_distance' END"""

_nearest_on_same_river = NearestJoin(
    on=("catalog_path", "river_name", "crs"),
    probe_key=("catalog_path", "station_id"),
    tie_break="section_id",
)


def match(
    runs: DataFrame, stations: DataFrame, sections: DataFrame, crs_params: DataFrame
) -> DataFrame:
    """Match each station in a run's water system to the nearest section on the same river.

    ``runs`` holds water-level rows of ``run_sources``. Returns one row per run and station, with the
    section if ``matched`` and a ``reason`` otherwise. Sections on other rivers are ignored even if closer.
    The search is performed once per catalog and station, regardless of how many runs share them.
    """
    catalog_crs = runs.selectExpr(
        "catalog_path", "water_system", "explode(systems) AS crs"
    ).distinct()
    located_stations = stations.filter(HAS_POSITION).join(catalog_crs, "water_system")
    probes = project(
        located_stations.select(
            "catalog_path", "river_name", "crs", "station_id", "lat", "lon"
        ),
        crs_params,
    )
    nearest_sections = _nearest_on_same_river(
        probes,
        filter_usable_sections(sections),
        largest_group=get_max_count(runs, "longest_river"),
    )
    return (
        salted_join(stations, runs, ["water_system"], spread_by="station_id")
        .join(
            nearest_sections.drop("river_name", "lat", "lon"),
            ["catalog_path", "station_id"],
            "left",
        )
        .withColumn("reason", expr(_UNMATCHED_REASON_SQL))
        .selectExpr(
            "run_id",
            "station_id",
            "station_name",
            "river_name",
            "reason IS NULL AS matched",
            "reason",
            "distance AS distance_m",
            *(
                f"if(reason IS NULL, {name}, NULL) AS {name}"
                for name in _SECTION_COLUMNS
            ),
            "water_system",
            "lat",
            "lon",
            "gauge_zero_m",
            "catalog_path",
            "max_distance_m",
        )
    )
