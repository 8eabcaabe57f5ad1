"""Test gap detection on a synthetic time series that is regularly sampled for months."""

from itertools import accumulate

from gaugeline.analyses import records
from gaugeline.functions.clock import MINUTE, to_micros
from gaugeline.session import materialize
from tests.support import make_df


def test_regular_intervals_are_fully_counted_but_not_materialized(spark, monkeypatch):
    def spy_materialize(df, label):
        row_counts.append((materialized_df := materialize(df, label)).count())
        return materialized_df

    row_counts = []
    monkeypatch.setattr(records, "materialize", spy_materialize)
    minutes = accumulate([0, *[10] * 10_000, 60, 60, 60, 60, *[5, 7] * 9, 100_000, 10])
    rows = [(minute, 1.0, 1) for minute in minutes] + [
        (minute, None, 2) for minute in (500, 510, 100_200, 150_000)
    ]
    schema = (
        "station_id string, variable string, t long, value double, retrieved_at long"
    )
    downloads_df = make_df(
        spark,
        [("s", "waterlevel", minute * MINUTE, *rest) for minute, *rest in rows],
        schema,
    )
    gaps_df = records.find_record_gaps(downloads_df)
    actual_df = gaps_df.select(
        to_micros("gap_start") / MINUTE,
        "gap_minutes",
        "usual_step_minutes",
        "blank_times",
    )
    assert sorted(actual_df.collect()) == [
        (490, 30, 10, 2),
        *(
            (100_000, 60, 10, 0),
            (100_060, 60, 10, 0),
            (100_120, 60, 10, 0),
            (100_180, 60, 10, 1),
        ),
        (100_348, 100_000, 10, 1),
    ]
    assert max(row_counts) < 100
