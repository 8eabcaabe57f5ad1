"""Test that an incrementally extended snapshot matches a full rebuild. All downloads are synthetic."""

from datetime import datetime

import pytest
from gaugeline.operators.observations import UNREADABLE_FILE_PREFIX
from gaugeline.plans.ingest import extend_snapshot, snapshot_readings
from gaugeline.sinks.readings import BucketedReadings
from gaugeline.sinks.store import PendingVersion
from gaugeline.sources.tables import SCHEMAS, Inputs
from tests.support import make_df

NOON = "2020-01-01 12:00"


def make_download_inputs(spark, levels=(), flows=()) -> Inputs:
    """Build download inputs from (station, time, value, retrieval day) tuples."""

    def make_table(name: str, rows):
        return make_df(
            spark,
            [(*row, None, False, datetime(2021, 1, day)) for *row, day in rows],
            SCHEMAS[name],
        )

    return Inputs(
        spark,
        obs_levels=make_table("obs_levels", levels),
        obs_discharges=make_table("obs_discharges", flows),
    )


def values(snapshot: BucketedReadings) -> list[tuple]:
    return sorted(snapshot.readings.select("station_id", "value").collect())


def test_keeps_latest_retrieval_regardless_of_arrival_order(spark, tmp_path):
    def extend(**downloads) -> list[tuple]:
        changes_df = extend_snapshot(
            make_download_inputs(spark, **downloads), str(tmp_path)
        )
        return sorted(
            changes_df.select(
                "station_id", "action", "old_value", "new_value"
            ).collect()
        )

    levels = [
        (station, NOON, "1", 5)
        for station in ("revised", "withdrawn", "newer", "tied", "left")
    ]
    levels += [("void", NOON, None, 5), ("revised", "2020-01-01 12:10", "2", 5)]
    initial_snapshot = snapshot_readings(
        make_download_inputs(spark, levels, [("revised", NOON, "70", 5)]), str(tmp_path)
    )
    initial_values = values(initial_snapshot)
    updates = [
        ("revised", NOON, "3", 6),
        ("withdrawn", NOON, "", 6),
        ("tied", NOON, "4", 5),
        ("new", NOON, "5", 1),
    ]
    updates += [("newer", NOON, "9", 4), ("void", NOON, "9", 4), ("left", None, "9", 9)]
    assert extend(levels=updates * 2) == [
        ("new", "insert", None, 5),
        ("revised", "update", 1, 3),
        ("tied", "update", 1, 4),
        ("withdrawn", "delete", 1, None),
    ]
    assert extend(levels=updates, flows=[("revised", NOON, "80", 6)]) == [
        ("revised", "update", 70, 80)
    ]
    assert extend() == []
    assert values(BucketedReadings.open(spark, str(tmp_path))) == [
        *(("left", 1), ("new", 5), ("newer", 1)),
        *(("revised", 2), ("revised", 3), ("revised", 80), ("tied", 4)),
    ]
    assert values(initial_snapshot) == initial_values
    assert (
        spark.read.parquet(str(tmp_path / "later/winners"))
        .filter("station_id = 'left'")
        .isEmpty()
    )


def test_malformed_data_in_any_batch_flags_its_record_once(spark, tmp_path):
    snapshot_readings(
        make_download_inputs(
            spark, [("early", "noon", "1", 1), ("both", "noon", "1", 1)]
        ),
        str(tmp_path),
    )
    updates = [
        ("late", "noon", "1", 2),
        ("both", f"{UNREADABLE_FILE_PREFIX}both.csv", None, 2),
    ]
    extend_snapshot(make_download_inputs(spark, updates), str(tmp_path))
    assert sorted(
        BucketedReadings.open(spark, str(tmp_path)).records.drop("variable").collect()
    ) == [
        ("both", "unreadable_gauge_file", "both.csv"),
        ("early", "bad_datetime", "early"),
        ("late", "bad_datetime", "late"),
    ]


def test_interrupted_extension_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    def interrupt(*args):
        raise InterruptedError

    snapshot_readings(make_download_inputs(spark, [("s", NOON, "1", 1)]), str(tmp_path))
    monkeypatch.setattr(PendingVersion, "write_all", interrupt)
    with pytest.raises(InterruptedError):
        extend_snapshot(
            make_download_inputs(spark, [("s", NOON, "2", 2)]), str(tmp_path)
        )
    assert (tmp_path / "later/winners").exists() and values(
        BucketedReadings.open(spark, str(tmp_path))
    ) == [("s", 1)]
