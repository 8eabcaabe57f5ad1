"""Test that stores replace units atomically, tolerate interrupted writes and preserve unrelated data."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from gaugeline.operators.observations import parse_downloads
from gaugeline.plans.ingest import ingest_solver_output, ingest_stations
from gaugeline.session import (
    run_concurrently,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from gaugeline.sinks.readings import ReadingStore
from gaugeline.sinks.store import ConcurrentChangeError, RunStore
from gaugeline.sources.tables import SCHEMAS, Inputs
from tests.support import make_df


def _replace(store: RunStore, run_ids: list[int], rows: list[tuple]) -> None:
    notes_df = RunStore.sharded(
        make_df(store.spark, rows, "run_id bigint, note string")
    )
    store.replace(make_df(store.spark, zip(run_ids), "run_id bigint"), notes=notes_df)


@pytest.fixture
def store(spark, tmp_path) -> RunStore:
    seeded_store = RunStore(spark, str(tmp_path / "store"))
    _replace(seeded_store, [1, 2, 500], [(1, "a"), (1, "b"), (2, "c"), (500, "d")])
    return seeded_store


def test_replace_upserts_and_clears_units_and_compaction_preserves_result(store):
    _replace(store, [1, 2, 3], [(1, "new"), (3, "added")])
    expected = [(1, "new"), (3, "added"), (500, "d")]
    assert sorted(store.read("notes").collect()) == expected
    store.compact()
    reopened = RunStore(store.spark, store.root)
    assert sorted(reopened.read("notes").collect()) == expected
    assert reopened.history().count() == 4


def test_small_commits_are_compacted_into_fewer_versions(store):
    store.fold_after = 2
    for note in "wxyz":
        _replace(store, [1, 2], [(2, note)])
    assert sorted(store.read("notes").collect()) == [(2, "z"), (500, "d")]
    assert store.history().select("version").distinct().count() == 2


def test_interrupted_write_is_not_visible_to_readers(store):
    with pytest.raises(KeyboardInterrupt), store.replacing(
        store.units()
    ) as pending_version:
        pending_version.write("notes", store.read("notes").limit(1))
        raise KeyboardInterrupt
    assert store.read("notes").count() == 4
    _replace(store, [2], [])
    assert sorted(store.read("notes").collect()) == [(1, "a"), (1, "b"), (500, "d")]


def test_later_concurrent_commit_fails_without_changing_data(store):
    with pytest.raises(ConcurrentChangeError), store.replacing(
        store.units()
    ) as pending_version:
        pending_version.write("notes", RunStore.sharded(store.read("notes").limit(1)))
        _replace(RunStore(store.spark, store.root), [2], [(2, "first")])
    assert sorted(store.read("notes").collect()) == [
        (1, "a"),
        (1, "b"),
        (2, "first"),
        (500, "d"),
    ]


def test_replace_requires_all_tables(store):
    with pytest.raises(ValueError, match="exactly the tables"):
        store.replace(store.units())


def test_read_run_prunes_partitions(store, capsys):
    run_df = store.read_run("notes", 500)
    run_df.explain("formatted")
    assert "= 448)" in next(
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    )
    assert run_df.collect() == [(500, "d")]


def test_older_download_does_not_restore_deleted_reading(spark, tmp_path):
    def make_downloads(year: int, *rows: tuple):
        raw = [
            ("s", time, value, None, False, datetime(year, 1, 1))
            for time, value in rows
        ]
        return parse_downloads(
            Inputs(spark, obs_levels=make_df(spark, raw, SCHEMAS["obs_levels"])),
            ["waterlevel"],
        )

    older_batch = make_downloads(
        2020,
        ("2019-01-01 00:00", "1"),
        ("2019-01-01 01:00", "2"),
        ("2015-06-01 00:00", "7"),
        ("noon", "3"),
    )
    newer_batch = make_downloads(
        2022,
        ("2019-01-01 00:00", ""),
        ("2019-01-01 01:00", "2.0"),
        ("2019-01-01 02:00", "4"),
    )
    reading_store = ReadingStore(spark, str(tmp_path))
    reading_store.merge(older_batch)
    changes_df = reading_store.merge(newer_batch).changes()
    assert sorted(changes_df.select("action", "old_value", "new_value").collect()) == [
        ("delete", 1, None),
        ("insert", None, 4),
    ]
    assert reading_store.merge(older_batch).changes().isEmpty()
    assert sorted(row.value for row in reading_store.readings().collect()) == [2, 4, 7]
    assert [row.datetime for row in reading_store.quarantined().collect()] == ["noon"]


def test_ingest_stations_requires_only_four_columns(spark, tmp_path):
    stations_df = make_df(
        spark,
        [("007", "a", "b", "c")],
        "station_id string, station_name string, river_name string, water_system string",
    )
    stations_df.write.parquet(str(tmp_path / "bare/stations.parquet"))
    stations_df.drop("river_name").write.parquet(
        str(tmp_path / "broken/stations.parquet")
    )
    [station] = ingest_stations(spark, str(tmp_path / "bare")).collect()
    assert (station.station_id, station.lat, station.is_active) == ("007", None, False)
    with pytest.raises(ValueError, match="river_name"):
        ingest_stations(spark, str(tmp_path / "broken"))


def test_scratch_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark, tmp_path):
    session = spark.newSession()
    stub_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    assert Path(create_scratch_dir(stub_session, "kept")).is_relative_to(tmp_path)
    unscoped_df = materialize(session.range(3), "kept")
    with scratch_scope():
        [scoped_df] = run_concurrently(
            session, lambda: materialize(session.range(3), "passing")
        )
        [file, *_] = (Path(urlparse(uri).path) for uri in scoped_df.inputFiles())
        assert file.exists()
    assert not file.exists() and unscoped_df.count() == 3


def test_scratch_requires_checkpoint_dir_on_cluster():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(stub_session, "anything")
