"""Test that state persisted between jobs avoids rescanning the archive without changing results."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from gaugeline.operators.observations import parse_downloads
from gaugeline.plans.comparison import validate_runs
from gaugeline.plans.ingest import ingest_observations, sync_solver_output
from gaugeline.plans.publishing import get_table_dir
from gaugeline.sinks.file_index import FileIndex
from gaugeline.sinks.readings import ReadingStore, TooManyMalformedError
from gaugeline.sinks.solver_store import SolverStore
from gaugeline.sources.tables import SCHEMAS, Inputs
from tests.support import make_arrow_table, make_df


def make_line_rows(**files: str) -> list[tuple]:
    return [
        (f"/{name}", line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(text.split(), start=1)
    ]


def test_file_index_reparses_only_redelivered_files(spark, tmp_path):
    def write_and_profile(**deliveries: list[tuple]) -> dict:
        for name, rows in deliveries.items():
            pq.write_table(
                make_arrow_table(rows, SCHEMAS["solver_lines"]),
                tmp_path / f"solver_lines.parquet/{name}.parquet",
            )
        profiles_df = index.profiles(Inputs(spark, str(tmp_path))["solver_lines"])
        return {
            row.file_path: (row.time_steps, row.end_t // 1_000_000)
            for row in profiles_df.collect()
        }

    (tmp_path / "solver_lines.parquet").mkdir()
    index = FileIndex(spark, str(tmp_path / "index"))
    first = write_and_profile(
        old=make_line_rows(kept="p h 10 20"),
        new=make_line_rows(rerun="p h 10 20", gone="p h 5"),
    )
    assert first == {"/kept": (2, 20), "/rerun": (2, 20), "/gone": (1, 5)}
    second = write_and_profile(new=make_line_rows(rerun="p h 10 30", came="p h 7"))
    assert second == {"/kept": (2, 20), "/rerun": (2, 30), "/came": (1, 7)}
    assert index.store.history().filter("file_path = '/kept'").count() == 1
    assert write_and_profile(appended=[("/kept", 5, "40")])["/kept"] == (3, 40)


def test_sync_replaces_only_changed_files_and_reports_stale_runs(
    strained_spark, tmp_path
):
    def sync(**files: str) -> dict:
        runs = [
            (1, "", None, "", "/", "same"),
            (2, "", None, "", "/", "digit", "digit"),
            (3, "", None, "", "/", "gone", "new"),
        ]
        tables = {"model_runs": runs, "solver_lines": make_line_rows(**files)}
        inputs = Inputs(
            strained_spark,
            **{
                name: make_df(strained_spark, rows, SCHEMAS[name])
                for name, rows in tables.items()
            },
        )
        summary_rows = (
            sync_solver_output(inputs, str(tmp_path))
            .drop("sim_start", "sim_end")
            .collect()
        )
        return {row.file_path: row[1:] for row in summary_rows}

    store = SolverStore(strained_spark, get_table_dir(str(tmp_path), "solver_store"))
    text = "p TIME,1 60,5 60,7"
    sync(same=text, digit=text, swapped=text, gone=text)
    updated_files = {
        "same": text,
        "digit": text.replace("7", "8"),
        "swapped": "p TIME,1 60,7 60,5",
        "new": "p",
    }
    assert sync(**updated_files) == {
        "/same": ("unchanged", 1, 1, 7, 0),
        "/digit": ("changed", 1, 1, 8, 1),
        "/swapped": ("changed", 1, 1, 5, 0),
        "/gone": ("removed", None, None, None, 1),
        "/new": ("added", 0, 0, 0, 1),
    }
    assert {row[0] for row in sync(**updated_files).values()} == {"unchanged"}
    values_df = store.values().select("file_path", "value")
    assert sorted(values_df.collect()) == [("/digit", 8), ("/same", 7), ("/swapped", 5)]
    stale_runs_df = store.stale_runs(after_sync=1).select("run_id", "action")
    assert sorted(stale_runs_df.collect()) == [
        (2, "changed"),
        (3, "added"),
        (3, "removed"),
    ]
    assert (
        sorted(row.sync_no for row in store.store.history().collect())
        == [1] * 4 + [2] * 4
    )
    assert sync(**updated_files, gone=text)["/gone"] == ("added", 1, 1, 7, 1)


def test_merge_rejects_batch_above_malformed_threshold(spark, tmp_path):
    def make_downloads(*times: str | None):
        raw = [("s", time, "1", None, False, datetime(2021, 1, 1)) for time in times]
        return parse_downloads(
            Inputs(session, obs_levels=make_df(session, raw, SCHEMAS["obs_levels"])),
            ["waterlevel"],
        )

    session = spark.newSession()
    store = ReadingStore(session, str(tmp_path))
    batch = make_downloads("2020-01-01 00:00", "noon", "", None)
    with pytest.raises(TooManyMalformedError, match="1 of 4"):
        store.merge(batch, max_malformed_share=0.2)
    assert store.store.is_empty
    for accepted_batch in (make_downloads(), batch, make_downloads(None)):
        store.merge(accepted_batch, max_malformed_share=0.25)
    assert store.readings().count() == store.quarantined().count() == 1
