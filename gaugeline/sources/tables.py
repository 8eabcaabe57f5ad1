"""The raw input tables and their schemas."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gaugeline import filesystem

# Partition column of a clustered table.
PART = "part"

_DOWNLOAD_SCHEMA_TEMPLATE = "station_id string, datetime string, {} string, flag string, is_provisional boolean, retrieved_at timestamp_ntz"

SCHEMAS = {
    "model_runs": (
        "run_id bigint, event_name string, study string, water_system string, result_dir string, "
        "waterlevel_csv string, discharge_csv string, max_distance_m double, output_dir string"
    ),
    "solver_lines": "file_path string, line_no bigint, line string",
    "cross_sections": (
        "section_id bigint, catalog_path string, river_name string, river_code string, kp double, i_id bigint, "
        "x double, y double, crs string"
    ),
    "section_packages": "package_id bigint, catalog_path string, received_at timestamp_ntz, content binary",
    "stations": (
        "station_id string, station_name string, river_name string, water_system string, latitude_wgs84 string, "
        "longitude_wgs84 string, detail_gauge_zero_m string, is_active string, flood_watch_level_m string, "
        "flood_advisory_level_m string, evacuation_judgment_level_m string, flood_danger_level_m string, "
        "design_high_water_level_m string"
    ),
    "obs_levels": _DOWNLOAD_SCHEMA_TEMPLATE.format("water_level_m"),
    "obs_discharges": _DOWNLOAD_SCHEMA_TEMPLATE.format("discharge_m3s"),
    "crs_params": (
        "crs string, projected boolean, semi_major_m double, inverse_flattening double, lat0 double, lon0 double, "
        "k0 double, false_easting_m double, false_northing_m double"
    ),
    "result_archives": "archive_path string, content binary",
    "run_configs": "config_id bigint, path string, text string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def get_part_index_path(data_dir: str, name: str) -> str:
    """Return the path of a table's partition index, which may not exist."""
    return f"{data_dir}/{name}.parts.parquet"


class ClusteredTable(NamedTuple):
    """A clustered table's ``rows``, including ``part``, and its key-to-partition index (``directory``)."""

    rows: DataFrame
    directory: DataFrame


class Inputs:
    """A job's raw input tables, accessed by name.

    Each table is either passed as a DataFrame or loaded lazily from ``<data_dir>/<name>.parquet``, so
    only the tables that a job uses need to exist.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **tables: DataFrame
    ):
        unknown = tables.keys() - SCHEMAS.keys()
        if unknown:
            raise ValueError(f"Unknown input tables: {', '.join(sorted(unknown))}")
        self.spark = spark
        self._data_dir = data_dir
        self._tables = tables
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._tables[name] if name in self._tables else self._open(name).drop(PART)
        )

    def parts(self, name: str) -> ClusteredTable | None:
        """Return a table with its partition index, or None if it was passed as a DataFrame or is not clustered."""
        if name in self._tables or not filesystem.exists(
            self.spark, path := get_part_index_path(self._data_dir, name)
        ):
            return None
        return (
            ClusteredTable(self._open(name), self.spark.read.parquet(path))
            if PART in self._open(name).columns
            else None
        )

    def replace(self, **tables: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the given tables overridden."""
        updated_inputs = Inputs(self.spark, self._data_dir, **(self._tables | tables))
        updated_inputs._opened = self._opened
        return updated_inputs

    def _open(self, name: str) -> DataFrame:
        if self._data_dir is None:
            raise KeyError(f"The job needs the table {name}, which was not given.")
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                get_table_path(self._data_dir, name)
            )
        return self._opened[name]
