"""Parse the station register, validate coordinates and derive flood alert levels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, greatest, lit, when

from gaugeline.functions.columns import ColumnOrName, as_column
from gaugeline.functions.display import format_fixed
from gaugeline.functions.parsing import is_true, number

REQUIRED_COLUMNS = ("station_id", "station_name", "river_name", "water_system")

# Official alert levels, numbered from 1 in this order. Maps each register column to its legend label.
ALERT_LEVELS = {
    "flood_watch_level_m": "水防団待機",
    "flood_advisory_level_m": "氾濫注意",
    "evacuation_judgment_level_m": "避難判断",
    "flood_danger_level_m": "氾濫危険",
    "design_high_water_level_m": "計画高水位",
}

HAS_POSITION = "coalesce(abs(lat) < 90 AND abs(lon) <= 180, false)"


def parse_stations(register: DataFrame) -> DataFrame:
    """Parse the register into typed columns. Closed stations are kept, as they may have recorded the simulated flood."""
    available_columns = set(register.columns)
    missing_columns = [
        name for name in REQUIRED_COLUMNS if name not in available_columns
    ]
    if missing_columns:
        raise ValueError(
            f"The station register lacks the columns {', '.join(missing_columns)}."
        )

    def column_or_null(name: str) -> str:
        return name if name in available_columns else "string(NULL)"

    return register.select(
        *REQUIRED_COLUMNS,
        number(column_or_null("latitude_wgs84")).alias("lat"),
        number(column_or_null("longitude_wgs84")).alias("lon"),
        number(column_or_null("detail_gauge_zero_m")).alias("gauge_zero_m"),
        is_true(column_or_null("is_active")).alias("is_active"),
        *(number(column_or_null(name)).alias(name) for name in ALERT_LEVELS),
    )


def unpivot_alert_heights(stations: DataFrame) -> DataFrame:
    """Return one row per station and non-null alert level, with ``height_m`` above the gauge zero."""
    stack_args = ", ".join(
        f"{level_no}, '{label}', {name}"
        for level_no, (name, label) in enumerate(ALERT_LEVELS.items(), start=1)
    )
    return stations.selectExpr(
        "station_id",
        "gauge_zero_m",
        f"stack({len(ALERT_LEVELS)}, {stack_args}) AS (level_no, label, height_m)",
    ).filter("height_m IS NOT NULL")


def compute_alert_levels(stations: DataFrame) -> DataFrame:
    """Compute alert levels above datum (``level_m``) and their legend text for stations with a gauge zero."""
    return (
        unpivot_alert_heights(stations)
        .filter("gauge_zero_m IS NOT NULL")
        .selectExpr(
            "station_id", "level_no", "label", "gauge_zero_m + height_m AS level_m"
        )
        .withColumn(
            "legend", format_string("%s (%s m)", "label", format_fixed("level_m", 2))
        )
    )


def alert_stage(value: ColumnOrName, gauge_zero: Column | float = 0.0) -> Column:
    """Return the highest alert level number that ``value`` reaches, or 0 if it reaches none.

    Rows must already be joined to their station. Pass ``gauge_zero`` for values measured above datum.
    """
    value = as_column(value)
    reached_levels = (
        when(value >= gauge_zero + col(name), level_no)
        for level_no, name in enumerate(ALERT_LEVELS, start=1)
    )
    return greatest(lit(0), *reached_levels)
