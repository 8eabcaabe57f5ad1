"""Resolve run metadata that needs no time series: source files, rivers, stations and matched cross-sections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugeline.functions.projection import project
from gaugeline.operators.catalogs import collect_river_codes
from gaugeline.operators.matching import MATCH_COLUMNS
from gaugeline.operators.runs import run_sources
from gaugeline.operators.stations import HAS_POSITION, compute_alert_levels
from gaugeline.plans.validation import Validation
from gaugeline.sources.coordinate_systems import on_tokyo_datum

MAX_ZONE_OFFSET_DEGREES = 10


def resolve_run_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's solver files, section catalog and maximum match distance, flagging any that are missing."""
    validation = Validation.of(spark, data_dir)
    sources = run_sources(validation.files, validation.lines, validation.sections)
    return sources.select(
        "run_id", "variable", "file_path", "catalog_path", "state", "max_distance_m"
    )


def river_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each river name in every catalog to its river codes, exposing names that have more than one."""
    return collect_river_codes(Validation.of(spark, data_dir).sections)


def _get_positions_by_crs(validation: Validation) -> DataFrame:
    """Return each valid station position once per ``crs`` in the catalogs the station is matched against."""
    crs_by_water_system = (
        validation.run_catalogs.join(validation.runs, "run_id")
        .join(
            validation.sections.select("catalog_path", "crs").distinct(), "catalog_path"
        )
        .select("water_system", "crs")
        .distinct()
    )
    positions = validation.stations.filter(HAS_POSITION).join(
        crs_by_water_system, "water_system"
    )
    return positions.select("station_id", "crs", "lat", "lon")


def project_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each station's position into the coordinate systems of the catalogs it is matched against."""
    validation = Validation.of(spark, data_dir)
    return project(
        _get_positions_by_crs(validation), validation.inputs["crs_params"]
    ).drop("lat", "lon")


def shift_station_datum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each station into its plane zones on the old Tokyo datum, and compute the error of ignoring that datum.

    Legacy surveys use these zones for their sections. ``shift_m`` is the distance from the position returned by
    ``project_stations``. A station too far from a zone's central meridian gets only latitude and longitude.
    """
    validation = Validation.of(spark, data_dir)
    zones = validation.inputs["crs_params"].filter("projected")
    unshifted = project(_get_positions_by_crs(validation), zones).join(
        zones.select("crs", "lon0"), "crs"
    )
    unshifted = unshifted.withColumn(
        "in_zone", F.abs(col("lon") - col("lon0")) <= MAX_ZONE_OFFSET_DEGREES
    ).drop("lon0")
    shifted = project(
        unshifted.withColumnsRenamed({"x": "plain_x", "y": "plain_y"}),
        on_tokyo_datum(zones),
    )
    planar_exprs = {"x": "x", "y": "y", "shift_m": "hypot(x - plain_x, y - plain_y)"}
    return shifted.selectExpr(
        *("station_id", "crs", "lat AS tokyo_lat", "lon AS tokyo_lon"),
        *(
            f"if(in_zone, {expr}, NULL) AS {name}"
            for name, expr in planar_exprs.items()
        ),
    )


def match_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each station to the nearest cross-section on its river within the run's maximum match distance.

    Unmatched stations are returned with the reason.
    """
    return Validation.of(spark, data_dir).matches.select(*MATCH_COLUMNS)


def reference_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's flood alert levels as heights above datum, with their legend labels."""
    return compute_alert_levels(Validation.of(spark, data_dir).stations)
