"""Build the DataFrames behind the reports: score sheets, hydrographs and map layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    replace,
    when,
)

from gaugeline.functions.display import DECIMALS, SIGNED_COLUMNS, format_fixed
from gaugeline.functions.paths import sanitize_filename
from gaugeline.operators.ranking import with_rank
from gaugeline.operators.stations import ALERT_LEVELS
from gaugeline.variables import DISCHARGE, SERIES_KEYS, WATERLEVEL, only

# Score sheet text: titles, column headings and summary row labels.
SHEET_TITLES = {
    WATERLEVEL: "観測所別 水位 総合評価スコア表",
    DISCHARGE: "観測所別 流量 総合評価スコア表",
}
SHEET_HEADINGS = {
    WATERLEVEL: {
        "station_name": "観測所",
        "river_name": "河川名",
        "kp": "KP",
        "match_distance_m": "マッチ距離[m]",
        "n_points": "点数",
        "rmse_m": "RMSE[m]",
        "bias_m": "Bias[m]",
        "peak_diff_m": "ピーク差[m]",
        "peak_time_diff_hours": "ピーク時刻差[h]",
        "nse": "NSE",
        "index_score": "総合評価",
    },
    DISCHARGE: {
        "station_name": "観測所",
        "river_name": "河川名",
        "kp": "KP",
        "match_distance_m": "マッチ距離[m]",
        "n_points": "点数",
        "nse": "NSE",
        "kge": "KGE",
        "pbias_percent": "PBIAS[%]",
        "peak_diff_m": "ピーク差[m3/s]",
        "peak_time_diff_hours": "ピーク時刻差[h]",
        "volume_diff_percent": "総量差[%]",
        "index_score": "総合評価",
    },
}
_OVERALL_LABEL = "全体 (平均)"
_STATION_COUNT_FORMAT = "%d観測所"

# Hydrograph text: axis labels, and metrics box entries as (template, column, always show sign).
_AXIS_LABELS = {WATERLEVEL: "Water level [m, T.P.]", DISCHARGE: "Discharge [m3/s]"}
_METRICS_BOX = {
    WATERLEVEL: (
        ("RMSE={} m", "rmse_m", False),
        ("Bias={} m", "bias_m", True),
        ("NSE={}", "nse", False),
        ("Peak diff={} m", "peak_diff_m", True),
        ("Peak time diff={} h", "peak_time_diff_hours", True),
        ("Match dist={} m", "match_distance_m", False),
    ),
    DISCHARGE: (
        ("NSE={}", "nse", False),
        ("KGE={}", "kge", False),
        ("PBIAS={}%", "pbias_percent", True),
        ("Peak diff={} m3/s", "peak_diff_m", True),
        ("Peak time diff={} h", "peak_time_diff_hours", True),
        ("Volume diff={}%", "volume_diff_percent", True),
        ("Match dist={} m", "match_distance_m", False),
    ),
}

STATION_LAYER = "stations"
SECTION_LAYER = "matched_cross_sections"
LAYER_ATTRIBUTES = (
    "station_id",
    "station_name",
    "river_name",
    "water_system",
    "river_code",
    "kp",
    "i_id",
    "match_dist_m",
    "gauge_zero_m",
    "n_points",
    "used_in_cmp",
    "rmse_m",
    "nse",
    "bias_m",
)


def score_sheets(scores: DataFrame, summary: DataFrame) -> DataFrame:
    """Build a formatted score sheet per run and variable, ranked by descending NSE with the summary row last."""
    display_columns = ["run_id", "variable", "index_score", "index_color", *DECIMALS]
    station_count = col("stations_with_data")
    overall = summary.withColumn("kp", lit(None)).select(
        *display_columns,
        lit(None).alias("station_id"),
        lit(_OVERALL_LABEL).alias("station_name"),
        when(station_count > 0, format_string(_STATION_COUNT_FORMAT, station_count))
        .otherwise("-")
        .alias("river_name"),
    )
    rows = scores.select(
        *display_columns, "station_id", "station_name", "river_name"
    ).unionByName(overall)
    order_by = [
        col("station_id").isNull(),
        F.round("nse", 9).desc_nulls_last(),
        "station_id",
    ]
    return (
        with_rank(rows, ["run_id", "variable"], order_by)
        .fillna("", ["station_name", "river_name"])
        .select(
            "run_id",
            "variable",
            col("rank").cast("int").alias("row_no"),
            "station_id",
            "station_name",
            "river_name",
            *(
                coalesce(
                    format_fixed(name, decimals, name in SIGNED_COLUMNS), lit("-")
                ).alias(name)
                for name, decimals in DECIMALS.items()
            ),
            "index_score",
            "index_color",
        )
    )


def hydrograph_lines(
    series: DataFrame, simulated: DataFrame, observed: DataFrame, levels: DataFrame
) -> DataFrame:
    """Union the plot data for each hydrograph: the full simulation, all observations and the alert levels.

    Both the input curves and the result store points in arrays. An alert level is a single point with a null time.
    """
    curves = simulated.selectExpr(
        *SERIES_KEYS, "'sim' AS series_kind", "'Simulated' AS label", "t", "value"
    ).unionByName(
        observed.selectExpr(
            *SERIES_KEYS,
            "'obs' AS series_kind",
            "'Observed' AS label",
            "t",
            "obs AS value",
        )
    )
    alerts = (
        only(series, WATERLEVEL)
        .join(levels, "station_id")
        .selectExpr(
            *SERIES_KEYS,
            "'level' AS series_kind",
            "label",
            "array(bigint(NULL)) AS t",
            "array(level_m) AS value",
        )
    )
    return curves.unionByName(alerts)


def hydrograph_sizes(series: DataFrame, observed: DataFrame) -> DataFrame:
    """Return (``run_id``, ``points``) rows that bound the size of ``hydrograph_lines`` without reading simulated values."""
    max_points_sql = f"coalesce(time_steps, 0) + if(variable = '{WATERLEVEL}', {len(ALERT_LEVELS)}, 0) AS points"
    return series.selectExpr("run_id", max_points_sql).unionByName(
        observed.selectExpr("run_id", "size(t) AS points")
    )


def _format_metrics_box(variable: str) -> Column:
    lines = (
        replace(lit(template), lit("{}"), format_fixed(name, DECIMALS[name], signed))
        for template, name, signed in _METRICS_BOX[variable]
    )
    return concat_ws("\n", *lines)


def hydrograph_captions(scores: DataFrame) -> DataFrame:
    """Build the file name, title, axis label and metrics box for each hydrograph. Null metrics are omitted."""
    is_level = col("variable") == WATERLEVEL
    chainage = coalesce(format_fixed("kp", DECIMALS["kp"]), lit("?"))
    metrics_box = when(is_level, _format_metrics_box(WATERLEVEL)).otherwise(
        _format_metrics_box(DISCHARGE)
    )
    return scores.fillna("", ["station_name", "river_name"]).select(
        *SERIES_KEYS,
        sanitize_filename(
            format_string("%s_%s.png", "station_id", "station_name")
        ).alias("file_name"),
        format_string(
            "%s (%s) — %s KP=%s", "station_name", "station_id", "river_name", chainage
        ).alias("title"),
        when(is_level, _AXIS_LABELS[WATERLEVEL])
        .otherwise(_AXIS_LABELS[DISCHARGE])
        .alias("y_label"),
        when(col("n_points") > 0, metrics_box).alias("annotation"),
    )


def build_point_layers(scores: DataFrame) -> DataFrame:
    """Build a gauge point and a cross-section point per compared station, both with its water-level metrics."""
    points_sql = f"stack(2, '{STATION_LAYER}', lon, lat, 'EPSG:4326', '{SECTION_LAYER}', x, y, crs) AS (layer, x, y, crs)"
    return (
        only(scores, WATERLEVEL)
        .withColumns(
            {
                "match_dist_m": col("match_distance_m"),
                "used_in_cmp": col("n_points") > 0,
            }
        )
        .selectExpr("run_id", *LAYER_ATTRIBUTES, points_sql)
        .select("run_id", "layer", *LAYER_ATTRIBUTES, "x", "y", "crs")
    )
