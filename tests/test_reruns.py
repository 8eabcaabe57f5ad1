"""Test that validation reruns leave no stale output, and that file paths never collide or escape their directory."""

from datetime import datetime

import pytest

from gaugeline.operators.reports import SHEET_HEADINGS
from gaugeline.plans.comparison import discharge_comparison, waterlevel_comparison
from gaugeline.plans.ingest import ingest_stations
from gaugeline.sinks.files import write_files
from tests.support import make_df


def make_run_folders_df(spark, *run_ids: int):
    return make_df(
        spark,
        [(run_id, f"run{run_id}") for run_id in run_ids],
        "run_id bigint, folder string",
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leads out of the output folder"):
        write_files(
            make_df(spark, [("a/../../escaped", "x")], "path string, content string"),
            str(tmp_path / "root"),
        )
    assert not list(tmp_path.iterdir())
