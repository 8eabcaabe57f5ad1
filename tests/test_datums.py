"""Test the datum transformation against published values and a slow, independent reference implementation."""

import math
from itertools import product

import numpy as np
import pytest

from gaugeline.functions.datums import (
    HELMERT_SCHEMA,
    WGS84,
    Ellipsoid,
    Helmert,
    transform_to_datum,
)
from tests.support import make_df


def to_geocentric(
    lat: float, lon: float, ellipsoid: Ellipsoid
) -> tuple[np.ndarray, np.ndarray]:
    """Return the geocentric position and surface normal at a geodetic latitude and longitude on the ellipsoid."""
    lat, lon = math.radians(lat), math.radians(lon)
    normal = np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )
    axes = ellipsoid.semi_major_m * np.array(
        [1, 1, 1 - 1 / ellipsoid.inverse_flattening]
    )
    return axes**2 * normal / np.linalg.norm(axes * normal), normal


def test_transformed_point_lies_on_ellipsoid_normal_at_output_coordinates(spark):
    ellipsoid = Ellipsoid(6377563.396, 299.3249646)
    helmert = Helmert(-446.4, 125.2, -542.1, -0.15, -0.25, -0.84, 20.5)
    coords = list(
        product([-89.9999, -45.0, 0.0, 35.3, 89.0], [-180.0, -0.001, 132.9, 179.9999])
    )
    schema = f"no int, lat double, lon double, semi_major_m double, inverse_flattening double, helmert {HELMERT_SCHEMA}"
    rows = [
        (i, *coord, *ellipsoid, helmert._asdict()) for i, coord in enumerate(coords)
    ]
    *shifted, unshifted = sorted(
        transform_to_datum(
            make_df(spark, [*rows, (99, 1.0, 2.0, *ellipsoid, None)], schema)
        ).collect()
    )
    for coord, actual in zip(coords, shifted):
        point, _ = to_geocentric(*coord, WGS84)
        transformed = helmert[:3] + (1 + helmert.scale_ppm / 1e6) * (
            point + np.cross(np.radians(helmert[3:6]) / 3600, point)
        )
        surface_point, normal = to_geocentric(actual.lat, actual.lon, ellipsoid)
        assert (
            np.linalg.norm(np.cross(transformed - surface_point, normal)) < 1e-7
            and abs(actual.lon) <= 180
        )
    assert (unshifted.lat, unshifted.lon) == (1, 2)
