"""Transform WGS 84 coordinates to another geodetic datum using column expressions.

Positions at height 0 are converted to geocentric coordinates, shifted with a Helmert transform, and converted back to
geodetic coordinates on the target ellipsoid using Bowring's (1976) iteration.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from gaugeline.functions.columns import named_exprs, with_columns_once

HELMERT_SCHEMA = "struct<dx: double, dy: double, dz: double, rx: double, ry: double, rz: double, scale_ppm: double>"
# Near the surface, one iteration is accurate to a micrometre and two reach double precision.
_BOWRING_ITERATIONS = 2


class Ellipsoid(NamedTuple):
    """The reference ellipsoid of a datum."""

    semi_major_m: float
    inverse_flattening: float


class Helmert(NamedTuple):
    """Parameters from WGS 84 to a datum: translations (metres), position-vector rotations (arc seconds) and scale."""

    dx: float
    dy: float
    dz: float
    rx: float = 0.0
    ry: float = 0.0
    rz: float = 0.0
    scale_ppm: float = 0.0


WGS84 = Ellipsoid(6378137.0, 298.257223563)


def _with_formulas(df: DataFrame, **exprs: str) -> DataFrame:
    return df.withColumns(dict(zip(exprs, named_exprs(**exprs))))


def _to_geocentric(points: DataFrame) -> DataFrame:
    axis_ratio_squared = f"{(1 - 1 / WGS84.inverse_flattening) ** 2}D"
    normal_radius = f"{WGS84.semi_major_m}D / sqrt(1 - (1 - {axis_ratio_squared}) * pow(sin(radians(lat)), 2))"
    return _with_formulas(
        _with_formulas(points, normal=normal_radius),
        gx="normal * cos(radians(lat)) * cos(radians(lon))",
        gy="normal * cos(radians(lat)) * sin(radians(lon))",
        gz=f"normal * {axis_ratio_squared} * sin(radians(lat))",
    )


def _apply_helmert(points: DataFrame) -> DataFrame:
    rotation_sql = "g{0} + radians(helmert.r{1} * g{2} - helmert.r{2} * g{1}) / 3600"
    transform_sql = (
        "helmert.d{0} + (1 + helmert.scale_ppm / 1e6) * (" + rotation_sql + ")"
    )
    return _with_formulas(
        points,
        **{
            f"g{axes[0]}": transform_sql.format(*axes) for axes in ("xyz", "yzx", "zxy")
        },
    )


def _to_geodetic(points: DataFrame) -> DataFrame:
    """Add ``latitude`` in radians, iterating from the reduced latitude the point would have on the ellipsoid."""
    points = _with_formulas(
        points, from_axis="hypot(gx, gy)", ratio="1 - try_divide(1, inverse_flattening)"
    )
    points = _with_formulas(
        points,
        reduced="atan2(gz, ratio * from_axis)",
        reach="semi_major_m * (1 - ratio * ratio)",
    )
    latitude = "atan2(gz + try_divide(reach, ratio) * pow(sin(reduced), 3), from_axis - reach * pow(cos(reduced), 3))"
    for _ in range(_BOWRING_ITERATIONS):
        points = _with_formulas(
            _with_formulas(points, latitude=latitude),
            reduced="atan2(ratio * sin(latitude), cos(latitude))",
        )
    return points


def transform_to_datum(points: DataFrame) -> DataFrame:
    """Transform ``lat`` and ``lon`` from WGS 84 to each row's datum, discarding the ellipsoidal height.

    The datum is defined by ``semi_major_m``, ``inverse_flattening`` and ``helmert``. Rows with a null ``helmert`` are
    left unchanged.
    """
    lat, lon = named_exprs(
        lat="nvl2(helmert, degrees(latitude), lat)",
        lon="nvl2(helmert, degrees(atan2(gy, gx)), lon)",
    )
    shifted = with_columns_once(
        _to_geodetic(_apply_helmert(_to_geocentric(points))),
        shifted_lat=lat,
        shifted_lon=lon,
    )
    return _with_formulas(shifted, lat="shifted_lat", lon="shifted_lon").select(
        points.columns
    )
