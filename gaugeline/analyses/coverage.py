"""Measure gauge coverage of the modelled rivers and identify ways to match more stations."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pandas_udf

from gaugeline.functions.columns import named_exprs
from gaugeline.functions.projection import project
from gaugeline.operators.catalogs import filter_usable_sections
from gaugeline.operators.nearest import CAPACITY_WITH_LIMIT, NearestJoin
from gaugeline.operators.ranking import with_next_values
from gaugeline.operators.skew import salted_join
from gaugeline.plans.validation import Validation

CANDIDATE_CAPS_M = (50, 100, 200, 500, 1000)

_nearest_on_any_river = NearestJoin(
    on=("catalog_path", "crs"),
    probe_key=("catalog_path", "station_id"),
    tie_break="section_id",
    within="widest_cap",
    capacity=CAPACITY_WITH_LIMIT,
)


def match_cap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations each run would match, and the net gain or loss, under each candidate distance cap."""
    return (
        Validation.of(spark, data_dir)
        .matches.withColumn("cap_m", explode(lit(list(CANDIDATE_CAPS_M))))
        .groupBy("run_id", "cap_m")
        .agg(
            *named_exprs(
                candidates="count(distance_m)",
                matched="count_if(distance_m <= cap_m)",
                gained="count_if(distance_m <= cap_m) - count_if(reason IS NULL)",
                mean_distance_m="avg(distance_m) FILTER (WHERE distance_m <= cap_m)",
            )
        )
    )


def _normalize_name(col_name: str) -> Column:
    """Apply NFKC normalization and remove whitespace. Uses a pandas UDF because Spark has no built-in NFKC."""

    def normalize(names: pd.Series) -> pd.Series:
        return (
            names.astype("string")
            .str.normalize("NFKC")
            .str.replace(r"\s+", "", regex=True)
        )

    return pandas_udf(normalize, "string")(col_name)


def river_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station whose river is not in the model, suggest the nearest section of any river within the distance cap."""
    validation = Validation.of(spark, data_dir)
    unmatched = validation.matches.where("reason = 'river_not_in_network'")
    targets = filter_usable_sections(validation.sections).selectExpr(
        "catalog_path",
        "crs",
        "x",
        "y",
        "section_id",
        "i_id",
        "river_name AS suggested_river",
    )
    station_locations = (
        unmatched.groupBy("catalog_path", "station_id", "lat", "lon")
        .agg(F.max("max_distance_m").alias("widest_cap"))
        .join(targets.select("catalog_path", "crs").distinct(), "catalog_path")
    )
    nearest_sections = _nearest_on_any_river(
        project(station_locations, validation.inputs["crs_params"]), targets
    )
    return (
        unmatched.select(
            "run_id", "catalog_path", "station_id", "river_name", "max_distance_m"
        )
        .join(nearest_sections, ["catalog_path", "station_id"])
        .where("distance <= max_distance_m")
        .select(
            "run_id",
            "station_id",
            "river_name",
            "suggested_river",
            "i_id",
            col("distance").alias("distance_m"),
            _normalize_name("river_name")
            .eqNullSafe(_normalize_name("suggested_river"))
            .alias("spelling_only"),
        )
    )


def gauge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gauge count and longest ungauged stretch for each run and modelled river."""
    validation = Validation.of(spark, data_dir)
    river_keys = ["run_id", "river_name"]
    rivers = (
        validation.sections.where("river_name IS NOT NULL")
        .groupBy("catalog_path", "river_name")
        .agg(*named_exprs(sections="count(*)", mouth_kp="min(kp)", head_kp="max(kp)"))
    )
    matched = validation.matches.where("matched")
    gauge_stats = matched.groupBy(*river_keys).agg(
        *named_exprs(
            gauges="count(*)",
            gauged_sections="count(DISTINCT i_id)",
            lowest_kp="min(kp)",
            highest_kp="max(kp)",
        )
    )
    max_spacing = (
        with_next_values(
            matched.select(*river_keys, "kp").dropna(), river_keys, ["kp"], ["kp"]
        )
        .groupBy(*river_keys)
        .agg(*named_exprs(widest_km="max(next_kp - kp)"))
    )
    runs = validation.matches.select("run_id", "catalog_path").distinct()
    return (
        salted_join(rivers, runs, ["catalog_path"], spread_by="river_name")
        .join(gauge_stats, river_keys, "left")
        .join(max_spacing, river_keys, "left")
        .select(
            *river_keys,
            "sections",
            *named_exprs(
                gauges="coalesce(gauges, 0)",
                gauged_sections="coalesce(gauged_sections, 0)",
                length_km="head_kp - mouth_kp",
                longest_ungauged_km=(
                    "coalesce(greatest(lowest_kp - mouth_kp, widest_km, head_kp - highest_kp), head_kp - mouth_kp)"
                ),
            ),
        )
    )
