"""Test that reading and computing shared data once per job gives the same results. Edge-case rows are synthetic."""

from datetime import datetime

import pytest

from gaugeline.operators import solver_files
from gaugeline.sources.tables import SCHEMAS
from tests.support import assert_same_rows, make_df

EDGE_CASE_LINES = [
    *(
        ("/whole", line_no, line)
        for line_no, line in enumerate(
            ["60", "120,1", "180,1", "180,2", "x", None, "90000,1"], start=1
        )
    ),
    *[
        ("/twice", 1, "a"),
        ("/twice", 1, "b"),
        ("/twice", 2, "TIME,1"),
        ("/twice", 3, "60,1"),
    ]
    * 2,
    ("/whole", None, "5,1"),
    ("/whole", 0, "7,1"),
    ("/heads", 1, "catalog"),
    ("/heads", 2, None),
    ("/body", 9, "60,1"),
    ("/unnumbered", None, "60,1"),
    (None, 1, "catalog"),
    (None, 3, "60,1"),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_LINES, []])
def test_outlines_yield_same_headers_and_profiles_as_raw_lines(spark, rows):
    lines_df = make_df(spark, rows, SCHEMAS["solver_lines"])
    outlines_df = solver_files.build_file_outlines(lines_df)
    profiles_df = solver_files.file_profiles(solver_files.parse_line_times(lines_df))
    assert_same_rows(
        solver_files.extract_file_headers(outlines_df),
        solver_files.extract_file_headers(lines_df),
    )
    assert_same_rows(solver_files.extract_outline_profiles(outlines_df), profiles_df)
