"""Read cross-section points from GeoPackage files (OGC 12-128), one row per feature.

Features are streamed in batches, and large files are split across tasks by ``fid`` range. Corruption may therefore be
detected only after some features have been emitted. It is reported as a row with ``problem`` set, and
``split_valid_and_failed_packages`` then drops the package's other rows.
"""

import math
import sqlite3
import struct
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gaugeline import filesystem
from gaugeline.operators.catalogs import SECTION_ATTRIBUTES
from gaugeline.session import get_bytes_per_slice, materialize
from gaugeline.sources.raw_files import describe_files, for_each_file

# Layer attribute names for river name, river code, chainage and solver column label.
LAYER_ATTRIBUTES = {
    "river_name": "河川名",
    "river_code": "W05_002",
    "kp": "KP",
    "i_id": "i_ID",
}
ALL_LAYERS = "*"
# The SRS name that a GeoPackage uses for an unknown coordinate system.
UNDEFINED_CRS = "Undefined SRS"

_POINT_TYPE = pa.struct(
    {
        "fid": pa.int64(),
        "river_name": pa.string(),
        "river_code": pa.string(),
        "kp": pa.float64(),
        "i_id": pa.int64(),
        "x": pa.float64(),
        "y": pa.float64(),
    }
)
_LAYER_SCHEMA = pa.schema(
    {
        "layer_no": pa.int32(),
        **dict.fromkeys(("layer", "description", "crs", "problem"), pa.string()),
    }
)
FEATURE_SCHEMA = pa.schema([*_POINT_TYPE, *_LAYER_SCHEMA])
_FILE_FEATURE_SCHEMA = from_arrow_schema(
    FEATURE_SCHEMA.insert(0, pa.field("file_path", pa.string()))
)

_FEATURE_TABLES_QUERY = f"""
    SELECT contents.table_name, CAST(contents.description AS TEXT),
           CASE WHEN srs.srs_name IS NOT '{UNDEFINED_CRS}' THEN organization || ':' || organization_coordsys_id END,
           geometry.column_name
    FROM gpkg_contents AS contents
    JOIN gpkg_geometry_columns AS geometry USING (table_name)
    LEFT JOIN gpkg_spatial_ref_sys AS srs ON srs.srs_id = geometry.srs_id
    WHERE contents.data_type = 'features'
    ORDER BY contents.rowid
"""
_FETCH_BATCH_SIZE = 10_000
_ENVELOPE_BYTES = (0, 32, 48, 48, 64)
_EMPTY_GEOMETRY_FLAG = 0b10000


def _parse_coordinates(geometry: bytes | None) -> tuple[float | None, float | None]:
    if not geometry:
        return None, None
    if geometry[:2] != b"GP":
        raise ValueError("a geometry is not in GeoPackage format")
    if geometry[3] & _EMPTY_GEOMETRY_FLAG:
        return None, None
    wkb_offset = 8 + _ENVELOPE_BYTES[(geometry[3] >> 1) & 0b111]
    geometry_type, x, y = struct.unpack_from(
        "<Idd" if geometry[wkb_offset] else ">Idd", geometry, wkb_offset + 1
    )
    if geometry_type % 1000 != 1:
        raise ValueError("a geometry is not a point")
    return (None, None) if math.isnan(x) or math.isnan(y) else (x, y)


def _parse_point(
    fid: int, river_name, river_code, kp, i_id, geometry: bytes | None
) -> tuple:
    """Parse a feature, casting its attributes to the expected types because SQLite does not enforce column types."""
    is_valid_label = i_id is None or (
        float(i_id).is_integer() and int(i_id).bit_length() < 64
    )
    if (
        isinstance(river_name, bytes)
        or isinstance(river_code, bytes)
        or not is_valid_label
    ):
        raise ValueError(f"feature {fid} has an attribute of the wrong type")
    casts = zip((str, str, float, int), (river_name, river_code, kp, i_id))
    return (
        fid,
        *(None if value is None else cast(value) for cast, value in casts),
        *_parse_coordinates(geometry),
    )


def quote_identifier(name: str) -> str:
    """Quote a name for use as an SQLite identifier."""
    return '"' + name.replace('"', '""') + '"'


def _validate_package(conn: sqlite3.Connection, size: int) -> sqlite3.Connection:
    try:
        [(expected_size,)] = conn.execute(
            "SELECT page_count * page_size FROM pragma_page_count, pragma_page_size"
        )
        if size < expected_size or not size:
            raise ValueError("the file is cut off" if size else "no content")
    except Exception:
        conn.close()
        raise
    return conn


def in_memory(content: bytes | None) -> sqlite3.Connection:
    """Open GeoPackage bytes as an in-memory SQLite database."""
    conn = sqlite3.connect(":memory:")
    if content:
        # Header bytes 18 and 19 may enable write-ahead logging, which in-memory databases do not support.
        conn.deserialize(content[:18] + b"\x01\x01" + content[20:])
    return _validate_package(conn, len(content or b""))


def _connect_from_storage(
    system: pyarrow.fs.FileSystem, path: str
) -> sqlite3.Connection:
    if filesystem.is_mounted(system):
        conn = sqlite3.connect(f"{Path(path).as_uri()}?mode=ro&immutable=1", uri=True)
        return _validate_package(conn, Path(path).stat().st_size)
    with system.open_input_file(path) as file:
        return in_memory(file.read())


def _build_feature_batch(points: pa.StructArray, **layer_values) -> pa.RecordBatch:
    layer_cols = (
        pa.repeat(pa.scalar(layer_values.get(field.name), field.type), len(points))
        for field in _LAYER_SCHEMA
    )
    return pa.record_batch([*points.flatten(), *layer_cols], FEATURE_SCHEMA)


def build_error_row(message: str) -> pa.RecordBatch:
    """Build a single ``FEATURE_SCHEMA`` row that marks a package as unreadable."""
    return _build_feature_batch(
        pa.nulls(1, _POINT_TYPE), problem=message.encode(errors="replace")
    )


def _read_layer_split(
    conn: sqlite3.Connection, table: str, geometry_col: str, share: int, shares: int
) -> Iterator[pa.Array]:
    bound_queries = (
        f"(SELECT coalesce({agg}(rowid), 0) FROM {quote_identifier(table)})"
        for agg in ("min", "max")
    )
    [(min_rowid, max_rowid)] = conn.execute(f"SELECT {', '.join(bound_queries)}")
    start, stop = (
        min_rowid + (max_rowid + 1 - min_rowid) * boundary // shares
        for boundary in (share, share + 1)
    )
    columns = ", ".join(
        f"layer.{quote_identifier(name)}"
        for name in (*LAYER_ATTRIBUTES.values(), geometry_col)
    )
    split_filter = f"rowid BETWEEN {start} AND {stop - 1}"
    cursor = conn.execute(
        f"SELECT rowid, {columns} FROM {quote_identifier(table)} AS layer WHERE {split_filter}"
    )
    while rows := cursor.fetchmany(_FETCH_BATCH_SIZE):
        yield pa.array([_parse_point(*row) for row in rows], _POINT_TYPE)


def read_features(
    connect: Callable[[], sqlite3.Connection],
    layer: str | None = None,
    share: int = 0,
    shares: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Yield ``FEATURE_SCHEMA`` batches for split ``share`` of ``shares``. Runs inside a task.

    ``layer`` is a layer name, ``ALL_LAYERS``, or None for the first layer.
    """
    try:
        with closing(connect()) as conn:
            layers = enumerate(conn.execute(_FEATURE_TABLES_QUERY), start=1)
            selected_layers = [
                (layer_no, *row)
                for layer_no, row in layers
                if layer in (ALL_LAYERS, row[0]) or (layer is None and layer_no == 1)
            ]
            if not selected_layers:
                raise ValueError(
                    "no such feature table" if layer else "no feature table"
                )
            for layer_no, table, description, crs, geometry_col in selected_layers:
                for points in _read_layer_split(
                    conn, table, geometry_col, share, shares
                ):
                    yield _build_feature_batch(
                        points,
                        layer_no=layer_no,
                        layer=table,
                        description=description,
                        crs=crs,
                    )
    except (
        sqlite3.Error,
        struct.error,
        ValueError,
        TypeError,
        IndexError,
        AttributeError,
    ) as error:
        # A disk I/O error does not mean the file is corrupt, so re-raise it and let Spark retry the task.
        if (getattr(error, "sqlite_errorname", None) or "").startswith("SQLITE_IOERR"):
            raise
        yield build_error_row(str(error))


class FeatureReadResult(NamedTuple):
    """The ``points`` of all fully readable packages, and ``problems`` with one error per failed package."""

    points: DataFrame
    problems: DataFrame


def split_valid_and_failed_packages(
    features: DataFrame, package_col: str
) -> FeatureReadResult:
    """Materialize ``features`` and separate valid packages from those with errors, keyed by ``package_col``."""
    features = materialize(features, "features")
    metadata_cols = features.drop(*FEATURE_SCHEMA.names).columns
    errors_df = (
        features.where("problem IS NOT NULL")
        .select(*metadata_cols, "problem")
        .dropDuplicates([package_col])
    )
    errors_df = materialize(errors_df, "package-problems")
    return FeatureReadResult(
        features.join(errors_df, package_col, "left_anti").drop("problem"), errors_df
    )


def decode_packages(packages: DataFrame) -> DataFrame:
    """Decode each row's ``content`` into one row per feature of its first layer, keeping the other columns."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, content in enumerate(batch["content"]):
                for features in read_features(partial(in_memory, content.as_py())):
                    metadata = batch.drop_columns("content").take(
                        pa.repeat(row_index, len(features))
                    )
                    yield pa.record_batch(
                        [*metadata.columns, *features.columns],
                        [*metadata.schema.names, *FEATURE_SCHEMA.names],
                    )

    return packages.mapInArrow(
        decode,
        StructType(
            [*packages.drop("content").schema, *from_arrow_schema(FEATURE_SCHEMA)]
        ),
    )


class _PackageDirectory(NamedTuple):
    """A directory of GeoPackage files, with the layer to read and the target number of bytes per task."""

    system: pyarrow.fs.FileSystem
    base: str
    layer: str | None
    task_bytes: int

    def shares(self, file_path: str, size: int) -> list[dict]:
        """Plan a file's input splits. Only mounted files are splittable; others are fetched whole by a single task."""
        num_splits = (
            size // self.task_bytes + 1 if filesystem.is_mounted(self.system) else 1
        )
        return [
            {"file_path": file_path, "share": index, "shares": num_splits}
            for index in range(num_splits)
        ]

    def read(self, file_path: str, share: int, shares: int) -> Iterator[pa.RecordBatch]:
        connect = partial(_connect_from_storage, self.system, self.base + file_path)
        for features in read_features(connect, self.layer, share, shares):
            yield features.add_column(
                0, "file_path", pa.repeat(file_path, len(features))
            )


class _GeoPackageReader(DataSourceReader):
    def __init__(self, directory: _PackageDirectory):
        self._folder = directory

    def partitions(self) -> list[InputPartition]:
        """Plan partitions from the file listing alone, splitting large files and combining small ones."""
        directory = self._folder
        splits_by_task = {0: []}
        planned_bytes = 0
        for file in filesystem.list_files_recursive(directory.system, directory.base):
            if file.extension == "gpkg":
                for split in directory.shares(
                    file.path.removeprefix(directory.base), file.size
                ):
                    splits_by_task.setdefault(
                        planned_bytes // directory.task_bytes, []
                    ).append(split)
                    planned_bytes += file.size // split["shares"]
        return [InputPartition(splits) for splits in splits_by_task.values()]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for split in partition.value:
            yield from self._folder.read(**split)


class GeoPackageSource(DataSource):
    """The ``geopackage`` data source for a file or directory of ``.gpkg`` files. Options: ``layer``, ``taskBytes``."""

    @classmethod
    def name(cls) -> str:
        return "geopackage"

    def schema(self) -> StructType:
        return _FILE_FEATURE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        location = filesystem.get_arrow_filesystem(self.options["path"])
        return _GeoPackageReader(
            _PackageDirectory(
                *location,
                self.options.get("layer"),
                int(self.options.get("taskBytes", 16_000_000)),
            )
        )


def read_packages(
    spark: SparkSession, directory: str, layer: str | None = None
) -> FeatureReadResult:
    """Recursively read all GeoPackages under ``directory``, identifying each by ``file_path``.

    ``layer`` is a layer name, ``ALL_LAYERS``, or None for the first layer.
    """
    spark.dataSource.register(GeoPackageSource)
    options = {"taskBytes": get_bytes_per_slice(spark)} | (
        {"layer": layer} if layer else {}
    )
    features = spark.read.load(
        filesystem.to_arrow_location(spark, directory),
        GeoPackageSource.name(),
        **options,
    )
    return split_valid_and_failed_packages(features, "file_path")


def to_cross_sections(points: DataFrame) -> DataFrame:
    """Convert points with a ``catalog_path`` to the raw ``cross_sections`` schema.

    ``fid`` becomes ``section_id``, so tie-breaking does not depend on how the points were read.
    """
    return points.selectExpr("fid AS section_id", "catalog_path", *SECTION_ATTRIBUTES)


def read_catalogs(catalog_refs: DataFrame, root: str) -> FeatureReadResult:
    """Read the first layer of each distinct ``catalog_path`` under ``root``, without listing the directory."""
    spark = catalog_refs.sparkSession
    directory = _PackageDirectory(
        *filesystem.get_task_filesystem(spark, root), None, get_bytes_per_slice(spark)
    )

    def plan_splits(file: pa.NativeFile, row: dict) -> list[dict]:
        return directory.shares(row["file_path"], file.size())

    def on_permission_denied(split: dict) -> list[pa.RecordBatch]:
        return [
            build_error_row("permission denied").add_column(
                0, "file_path", pa.array([split["file_path"]])
            )
        ]

    paths = catalog_refs.selectExpr("catalog_path AS file_path").distinct()
    splits = describe_files(
        paths, root, plan_splits, "file_path string, share bigint, shares bigint"
    )
    features = for_each_file(
        splits,
        root,
        lambda _, split: directory.read(**split),
        _FILE_FEATURE_SCHEMA,
        on_permission_denied,
    )
    return split_valid_and_failed_packages(
        features.withColumnRenamed("file_path", "catalog_path"), "catalog_path"
    )
