"""Section catalogs: the cross-section points that correspond to a solver's output columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from gaugeline.functions.columns import named_exprs, finite_or_null
from gaugeline.operators.ranking import with_rank

SECTION_ATTRIBUTES = ("river_name", "river_code", "kp", "i_id", "x", "y", "crs")


def clean_sections(sections: DataFrame) -> DataFrame:
    """Replace NaN and infinite chainages and coordinates with null."""
    return sections.withColumns(
        {name: finite_or_null(name) for name in ("kp", "x", "y")}
    )


def filter_usable_sections(sections: DataFrame) -> DataFrame:
    """Keep sections that have the river name, column label, coordinates and CRS needed to match a station."""
    return sections.dropna(subset=["river_name", "i_id", "x", "y", "crs"])


def collect_river_codes(sections: DataFrame) -> DataFrame:
    """Collect codes per catalog and river name. A name with multiple codes is ambiguous; null counts as a code."""
    return (
        sections.filter("river_name IS NOT NULL")
        .groupBy("catalog_path", "river_name", col("river_code").alias("code"))
        .count()
        .groupBy("catalog_path", "river_name")
        .agg(
            *named_exprs(
                sections="sum(count)",
                code_count="count(*)",
                ambiguous="count(*) > 1",
                codes="array_join(sort_array(collect_list(code)), ',')",
                river_code="if(count(*) = 1, max(code), NULL)",
            )
        )
    )


def profile_catalogs(sections: DataFrame) -> DataFrame:
    """Return each catalog's coordinate ``systems``, section counts and whether any river name is ``ambiguous``."""
    has_multiple_codes = (
        "river_name IS NOT NULL AND min(array(river_code)) != max(array(river_code))"
    )
    return (
        sections.groupBy("catalog_path", "river_name")
        .agg(
            *named_exprs(
                ambiguous=has_multiple_codes,
                systems="collect_set(crs)",
                sections="count(*)",
            )
        )
        .groupBy("catalog_path")
        .agg(
            *named_exprs(
                ambiguous="bool_or(ambiguous)",
                systems="array_distinct(flatten(collect_set(systems)))",
                longest_river="max(if(river_name IS NULL, 0, sections))",
                sections="sum(sections)",
            )
        )
    )


def number_sections(sections: DataFrame, order_by: str) -> DataFrame:
    """Number each catalog's sections from 1 as ``section_ord`` and return them in the catalog store's schema."""
    ranked = with_rank(sections, ["catalog_path"], [order_by])
    return ranked.select(
        "catalog_path",
        col("rank").alias("section_ord"),
        "package_id",
        *SECTION_ATTRIBUTES
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the ``received_at`` and ``package_id`` of each catalog's latest delivery, breaking ties by highest id."""
    latest = F.max(struct("received_at", "package_id")).alias("newest")
    return (
        deliveries.groupBy("catalog_path")
        .agg(latest)
        .select("catalog_path", "newest.*")
    )
