"""Ingest resurveyed section catalogs delivered as GeoPackages, and preview their effect on station matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    format_string,
    lit,
    md5,
    regexp_replace,
    struct,
)

from gaugeline.functions.paths import storable_name
from gaugeline.operators.catalogs import (
    SECTION_ATTRIBUTES,
    get_latest_deliveries,
    number_sections,
)
from gaugeline.plans.publishing import get_table_dir
from gaugeline.plans.validation import Validation
from gaugeline.session import run_concurrently, materialize, resolve_output_dir, spread
from gaugeline.sinks.geopackage import write_packages
from gaugeline.sinks.store import Store
from gaugeline.sources import geopackage
from gaugeline.sources.tables import Inputs


def _decode_packages(packages: DataFrame) -> geopackage.FeatureReadResult:
    return geopackage.split_valid_and_failed_packages(
        geopackage.decode_packages(spread(packages, "package_id")), "package_id"
    )


def _get_distinct_deliveries(points: DataFrame) -> DataFrame:
    return points.select("catalog_path", "received_at", "package_id").distinct()


class CatalogStore:
    """A cross-section store in which each resurvey replaces its entire catalog.

    The store tracks each catalog's source delivery, so applying packages is idempotent and
    order-independent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root, ["catalog_path"])

    def initialize(self, sections: DataFrame) -> None:
        """Seed the store from the raw ``cross_sections`` table, unless it already has data."""
        if not self.store.is_empty:
            return
        initial_sections = sections.selectExpr(
            "*", "NULL::timestamp_ntz AS received_at", "NULL::bigint AS package_id"
        )
        catalogs = initial_sections.select(
            "catalog_path", "received_at", "package_id"
        ).distinct()
        self.store.replace(
            catalogs, sections=number_sections(initial_sections, "section_id")
        )

    def apply(self, packages: DataFrame) -> None:
        """Upsert the catalogs for which ``packages`` contains a newer readable delivery."""
        points = _decode_packages(packages).points
        stored_catalogs = self.store.units()
        latest_deliveries = get_latest_deliveries(
            _get_distinct_deliveries(points).unionByName(
                stored_catalogs.filter("package_id IS NOT NULL")
            )
        )
        with self.store.replacing(
            latest_deliveries.join(
                stored_catalogs, ["catalog_path", "package_id"], "left_anti"
            )
        ) as transaction:
            transaction.write(
                "sections",
                number_sections(
                    points.join(transaction.units, "package_id", "left_semi"), "fid"
                ),
            )

    def sections(self) -> DataFrame:
        """Return the current sections, numbered within each catalog."""
        return self.store.read("sections")


def ingest_section_packages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the delivered GeoPackages into cross-section points, and quarantine corrupt packages with the reason."""
    packages = Inputs(spark, data_dir)["section_packages"]
    points, failed_packages = _decode_packages(packages)
    store = Store(
        spark,
        get_table_dir(resolve_output_dir(spark, output_dir), "section_packages"),
        ["package_id"],
    )
    points = points.select("package_id", "fid", "catalog_path", *SECTION_ATTRIBUTES)
    store.replace(
        packages.select("package_id"), points=points, quarantine=failed_packages
    )
    return store.read("points")


def consolidate_survey_packages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each catalog's resurveys to one GeoPackage with a layer per delivery, and return the written sections.

    Files are written to ``surveys/``. The latest delivery is the first layer, so a solver file that references the
    GeoPackage gets the current sections, while older layers remain available. Unreadable deliveries are quarantined.
    """
    packages, output_dir = Inputs(spark, data_dir)[
        "section_packages"
    ], resolve_output_dir(spark, output_dir)
    points, failed_packages = _decode_packages(packages)
    # File names are not unique, so each catalog gets its own directory and records its path in the layer descriptions.
    file_name = storable_name(
        concat(regexp_replace("catalog_path", r"(?s)^.*/|\.gpkg\z", ""), lit(".gpkg"))
    )
    layers = points.select(
        concat_ws("/", md5("catalog_path"), file_name).alias("path"),
        format_string("survey_%d", "package_id").alias("layer"),
        col("catalog_path").alias("description"),
        struct("received_at", "package_id").alias("layer_order"),
        *(
            col(column).alias(attribute)
            for column, attribute in geopackage.LAYER_ATTRIBUTES.items()
        ),
        *("fid", "x", "y", "crs"),
    )
    store = Store(spark, get_table_dir(output_dir, "survey_packages"), ["package_id"])
    written_files, _ = run_concurrently(
        spark,
        lambda: write_packages(
            layers, f"{output_dir}/surveys", [desc("layer_order")], col("fid")
        ),
        lambda: store.overwrite(
            packages.select("package_id"), quarantine=failed_packages
        ),
    )
    stored_points = geopackage.read_packages(
        spark, f"{output_dir}/surveys", geopackage.ALL_LAYERS
    ).points
    current_points = stored_points.join(
        written_files.selectExpr("'/' || path AS file_path"), "file_path", "left_semi"
    )
    return current_points.selectExpr(
        "description AS catalog_path",
        "layer",
        "fid",
        "layer_no",
        "layer_no = 1 AS is_default",
        *SECTION_ATTRIBUTES,
    )


def merge_section_catalogs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the resurveys into the catalog store and return the resulting cross-sections."""
    inputs = Inputs(spark, data_dir)
    catalog_store = CatalogStore(
        spark, get_table_dir(resolve_output_dir(spark, output_dir), "catalogs")
    )
    catalog_store.initialize(inputs["cross_sections"])
    catalog_store.apply(inputs["section_packages"])
    return catalog_store.sections()


def resurveyed(inputs: Inputs) -> Inputs:
    """Return the inputs with each catalog's latest readable delivery applied."""
    points = _decode_packages(inputs["section_packages"]).points
    latest_deliveries = get_latest_deliveries(_get_distinct_deliveries(points))
    unchanged_sections = inputs["cross_sections"].join(
        latest_deliveries, "catalog_path", "left_anti"
    )
    new_sections = geopackage.to_cross_sections(
        points.join(latest_deliveries, "package_id", "left_semi")
    )
    return inputs.replace(
        cross_sections=materialize(
            unchanged_sections.unionByName(new_sections), "resurveyed"
        )
    )


def _get_match_outcomes(inputs: Inputs, side: str) -> DataFrame:
    return Validation(inputs).matches.selectExpr(
        "run_id",
        "station_id",
        f"coalesce(reason, 'matched') AS {side}_outcome",
        f"i_id AS {side}_i_id",
        f"distance_m AS {side}_distance_m",
    )


def resurvey_match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations whose match outcome or matched section would change if the resurveys were applied."""
    inputs = Inputs(spark, data_dir)
    old_matches, new_matches = run_concurrently(
        spark,
        lambda: _get_match_outcomes(inputs, "old"),
        lambda: _get_match_outcomes(resurveyed(inputs), "new"),
    )
    comparison_columns = [
        f"{side}_{name}"
        for name in ("outcome", "i_id", "distance_m")
        for side in ("old", "new")
    ]
    return (
        old_matches.join(new_matches, ["run_id", "station_id"], "full")
        .fillna("not_covered", ["old_outcome", "new_outcome"])
        .filter("old_outcome != new_outcome OR old_i_id != new_i_id")
        .select("run_id", "station_id", *comparison_columns)
    )
