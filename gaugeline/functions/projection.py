"""Ellipsoidal transverse Mercator projection as column expressions.

Implements Krueger's series to sixth order in the third flattening ``n``, as given by Karney (2011),
"Transverse Mercator with an accuracy of a few nanometers".
"""

from pyspark.sql import DataFrame

from gaugeline.functions.columns import named_exprs, with_columns_once
from gaugeline.functions.datums import transform_to_datum

# Row j holds the coefficients of n^j, n^(j+1), ... n^6 in the series' j-th amplitude.
_SERIES_COEFFICIENTS = (
    ("1/2", "-2/3", "5/16", "41/180", "-127/288", "7891/37800"),
    ("13/48", "-3/5", "557/1440", "281/630", "-1983433/1935360"),
    ("61/240", "-103/140", "15061/26880", "167603/181440"),
    ("49561/161280", "-179/168", "6601661/7257600"),
    ("34729/80640", "-3418889/1995840"),
    ("212378941/319334400",),
)


def _conformal_tangent(lat_deg: str) -> str:
    return f"sinh(asinh(tan(radians({lat_deg}))) - eccentricity * atanh(eccentricity * sin(radians({lat_deg}))))"


def _series(term: str) -> str:
    """Build the SQL sum of ``term`` weighted by each amplitude, substituting 2, 4, ... 12 for ``{k}``."""
    return " + ".join(
        f"amplitude_{j} * {term.format(k=2 * j)}"
        for j in range(1, len(_SERIES_COEFFICIENTS) + 1)
    )


def _add_projection_constants(crs_params: DataFrame) -> DataFrame:
    amplitudes = {
        f"amplitude_{j}": " + ".join(
            f"{coeff} * pow(n, {power})" for power, coeff in enumerate(row, start=j)
        )
        for j, row in enumerate(_SERIES_COEFFICIENTS, start=1)
    }
    return (
        crs_params.selectExpr("*", "try_divide(1, 2 * inverse_flattening - 1) AS n")
        .select(
            "*",
            *named_exprs(
                eccentricity="try_divide(2 * sqrt(n), 1 + n)",
                radius="try_divide(k0 * semi_major_m, 1 + n) * (1 + pow(n, 2) / 4 + pow(n, 4) / 64 + pow(n, 6) / 256)",
                **amplitudes,
            ),
        )
        .selectExpr("*", f"atan({_conformal_tangent('lat0')}) AS xi0")
        .selectExpr("*", f"xi0 + {_series('sin({k} * xi0)')} AS origin_arc")
    )


def project(points: DataFrame, crs_params: DataFrame) -> DataFrame:
    """Add easting ``x`` and northing ``y`` to rows with ``lat``, ``lon`` and a target ``crs``.

    For a geographic (unprojected) CRS, ``x`` and ``y`` are longitude and latitude. Rows whose CRS is missing from
    ``crs_params`` are dropped. A CRS with a ``helmert`` transform uses a different datum, so ``lat`` and ``lon``
    are transformed to that datum first.
    """
    points_with_crs = points.join(_add_projection_constants(crs_params), "crs")
    conformal_coords = (
        (
            transform_to_datum(points_with_crs)
            if "helmert" in crs_params.columns
            else points_with_crs
        )
        .selectExpr(
            "*",
            f"{_conformal_tangent('lat')} AS tangent",
            "radians(lon - lon0) AS turn",
        )
        .selectExpr(
            "*",
            "atan2(tangent, cos(turn)) AS xi",
            "asinh(try_divide(sin(turn), hypot(tangent, cos(turn)))) AS eta",
        )
    )
    easting = f"false_easting_m + radius * (eta + {_series('cos({k} * xi) * sinh({k} * eta)')})"
    northing = f"false_northing_m + radius * (xi + {_series('sin({k} * xi) * cosh({k} * eta)')} - origin_arc)"
    x, y = named_exprs(
        x=f"if(projected, {easting}, lon)", y=f"if(projected, {northing}, lat)"
    )
    return with_columns_once(conformal_coords, x=x, y=y).select(
        *points.columns, "x", "y"
    )
