"""Test that validation scans and shuffles little more than its runs need, and never shuffles wide solver text."""

import pytest
from pyspark.sql.functions import col, count, count_if, max_by
from gaugeline.operators import solver_files
from gaugeline.operators.membership import KeyFilter
from gaugeline.operators.ranking import get_max_count
from gaugeline.operators.skew import aggregate_for_skew_join
from gaugeline.plans import incremental, subsets
from gaugeline.plans.comparison import validate
from gaugeline.plans.ingest import ingest_solver_output
from gaugeline.plans.validation import Validation
from gaugeline.sinks.store import RunStore
from gaugeline.sources.tables import SCHEMAS, Inputs
from tests.plans import get_plan_nodes, get_scan_metric
from tests.support import make_df


def test_slicing_reports_non_blank_lines_without_valid_time_as_skipped(spark):
    raw_lines = ["catalog", "TIME,1", "60,1", "restart", "", " \t", "restart", "-5,1"]
    lines_df = make_df(
        spark,
        [("/f", line_no, line) for line_no, line in enumerate(raw_lines, start=1)],
        SCHEMAS["solver_lines"],
    )
    sliced = solver_files.sliced_lines(lines_df)
    assert sorted(sliced.skipped.collect()) == [
        ("/f", 4, "restart"),
        ("/f", 7, "restart"),
        ("/f", 8, "-5,1"),
    ]
    assert sliced.slices.collect() == [(0, "/f")]


def test_each_batch_scans_only_its_subset_of_the_archive(
    spark, sample_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    scanned_row_counts = []
    session.conf.set("spark.gaugeline.rowGroupBytes", "30000")

    def validation_spy(inputs: Inputs) -> Validation:
        scanned_row_counts.append(
            get_scan_metric(inputs["solver_lines"], "numOutputRows")
        )
        return Validation(inputs)

    monkeypatch.setattr(incremental, "Validation", validation_spy)
    inputs = Inputs(session, sample_dir)
    incremental.validate_pending(
        inputs, RunStore(session, str(tmp_path)), batches=8, stop_after=2
    )
    assert (
        len(scanned_row_counts) == 2
        and 0 < max(scanned_row_counts) < inputs["solver_lines"].count() / 3
    )


def test_prunes_partitions_for_thousands_of_scattered_keys(strained_spark, tmp_path):
    lines_df = strained_spark.range(180_000).selectExpr(
        "printf('/%05d.csv', id DIV 3) AS file_path", "id AS line_no", "'' AS line"
    )
    subsets.cluster_table(
        Inputs(strained_spark, solver_lines=lines_df),
        "solver_lines",
        str(tmp_path),
        parts=30,
    )
    inputs = Inputs(strained_spark, str(tmp_path))
    # Select every other file from three ranges: the start, middle and end of the sort order.
    keys_df = strained_spark.range(3000).selectExpr(
        "printf('/%05d.csv', id DIV 1000 * 29000 + id % 1000 * 2) AS file_path"
    )
    pruned_df = subsets.with_keys(inputs, keys_df, "solver_lines")["solver_lines"]
    expected_partitions = (
        inputs.parts("solver_lines")
        .rows.join(keys_df, "file_path")
        .select("part")
        .distinct()
        .count()
    )
    assert get_scan_metric(pruned_df, "numPartitions") == expected_partitions <= 8
    assert (
        pruned_df.join(keys_df, "file_path").count() == 9000
        and pruned_df.count() < 9300
    )


@pytest.mark.parametrize(
    "most_bytes, most_strangers", [(1 << 20, 1000), (2000, 60_000)]
)
def test_key_filter_has_no_false_negatives_under_size_limit(
    spark, most_bytes, most_strangers
):
    session = spark.newSession()
    session.conf.set("spark.gaugeline.filterBytes", most_bytes)
    key_filter = KeyFilter.of(session.range(0, 100_000, 20), 5000)
    filtered_df = session.range(100_000).filter(key_filter.may_hold("id"))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 != 0)"
    ).first()
    assert (
        true_positives == 5000
        and false_positives < most_strangers
        and 8 * len(key_filter.stored.first().bits) <= most_bytes
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_truncated_line_supersedes_earlier_line_with_same_time(spark, broadcast):
    lines_df = make_df(
        spark,
        [("/f", 3, "60,1,2"), ("/f", 4, "120,3,4"), ("/f", 5, "60,5")],
        SCHEMAS["solver_lines"],
    )
    cells_df = solver_files.extract_gauged_cells(
        lines_df,
        make_df(spark, [("/f", 2)], "file_path string, position int"),
        broadcast,
    )
    assert cells_df.groupBy("t").agg(
        max_by("value", "line_no").alias("last")
    ).dropna().collect() == [(120_000_000, 4)]


def test_day_with_few_wide_lines_is_split_into_slices(strained_spark):
    lines = [
        ("/wide.csv", step + 3, f"{step * 600},{'1.5,' * 250}") for step in range(24)
    ]
    sliced = solver_files.sliced_lines(
        make_df(strained_spark, lines, SCHEMAS["solver_lines"])
    )
    assert get_max_count(sliced.lines.groupBy("slice").count(), "count") <= 3
    assert sliced.lines.join(sliced.slices, ["file_path", "slice"]).count() == 24


def test_parses_header_with_sixty_thousand_columns(spark):
    labels = [*range(60_000), 7]
    rows = [
        ("/wide.csv", line_no, ",".join(map(str, [first, *labels])))
        for line_no, first in ((2, "TIME"), (3, 600))
    ]
    lines_df = make_df(spark, rows, SCHEMAS["solver_lines"])
    columns_df = solver_files.parse_header_columns(lines_df)
    assert columns_df.agg(
        count("*"), count_if(col("position") == col("i_id") + 1)
    ).first() == (60_000, 60_000)
    cells_df = solver_files.extract_gauged_cells(
        lines_df, columns_df.filter("i_id IN (7, 59999)"), broadcast=True
    )
    assert sorted(cells_df.select("i_id", "value").collect()) == [
        (7, 7),
        (59_999, 59_999),
    ]


def test_hot_key_triggers_skew_join_against_its_own_aggregate(spark):
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(20_000).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    joined_df = skewed_df.join(
        aggregate_for_skew_join(skewed_df, "key", count("*")), "key"
    )
    assert (
        len(joined_df.collect()) == 20_000
        and "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_counts_distinct_times_without_shuffling_one_row_per_time(spark):
    seconds = [*range(0, 36_000, 60), 60, 3540, 60.5, 60.5, 120.5, "TIME"]
    lines_df = make_df(
        spark,
        [("/f", line_no, f"{t},1") for line_no, t in enumerate(seconds, start=3)],
        SCHEMAS["solver_lines"],
    )
    profiles_df = solver_files.file_profiles(solver_files.parse_line_times(lines_df))
    assert profiles_df.collect() == [("/f", 605, 1, 602, 0, 35_940_000_000, 1)]
    shuffles = (
        node
        for node in get_plan_nodes(profiles_df, as_run=True)
        if node.nodeName() == "Exchange"
    )
    assert (
        sum(node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles)
        < 60
    )
