"""Test end-to-end validation of the edge-case basin: results, output files and resume behaviour."""

import csv
import sqlite3
from pathlib import Path

import pytest

from gaugeline.functions.clock import SPAN
from gaugeline.operators.ranking import get_max_count
from gaugeline.plans.comparison import validate, validate_runs
from tests import basin
from tests.support import iso_to_micros


def read_report(path: Path) -> list[list[str]]:
    with path.open(encoding="utf-8-sig", newline="") as file:
        return list(csv.reader(file))


def test_basin_data_crosses_span_boundary():
    assert iso_to_micros(basin.SPAN_BOUNDARY.isoformat()) % SPAN == 0
