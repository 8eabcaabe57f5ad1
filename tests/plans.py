"""Helpers for inspecting physical plans, so tests can assert limits on scans and shuffles."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def walk_plan(node, as_run: bool = False) -> Iterator:
    """Yield a node and its descendants from the initial plan (with all shuffles), or the executed plan if ``as_run``."""
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan() if as_run else node.initialPlan()
    node = node.plan() if node.nodeName().endswith("QueryStage") else node
    yield node
    for i in range(node.children().size()):
        yield from walk_plan(node.children().apply(i), as_run)


def get_plan_nodes(df: DataFrame, as_run: bool = False) -> Iterator:
    """Iterate over the nodes of a DataFrame's physical plan."""
    return walk_plan(df._jdf.queryExecution().executedPlan(), as_run)


def outputs_line_column(node) -> bool:
    """Return whether a node outputs a wide solver text column (``line`` or ``cells``)."""
    return bool({"line", "cells"} & set(node.schema().fieldNames()))


def is_scan(node) -> bool:
    """Return whether a node is a Parquet scan."""
    return node.nodeName().startswith("Scan parquet")


def get_scan_metric(lines_df: DataFrame, metric_name: str) -> int:
    """Execute a DataFrame and return a metric from its single scan of solver lines."""
    lines_df.collect()
    [scan] = (
        node
        for node in get_plan_nodes(lines_df, as_run=True)
        if is_scan(node) and outputs_line_column(node)
    )
    return scan.metrics().apply(metric_name).value()


@contextmanager
def written_plans() -> Iterator[list]:
    """Capture the plan nodes of every Parquet write inside the ``with`` block."""
    nodes = []
    original_write = DataFrameWriter.parquet

    def record_plan(writer, *args, **kwargs):
        nodes.extend(list(get_plan_nodes(writer._df)))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan)
        yield nodes


def count_table_scans(nodes: Iterable) -> Counter:
    """Count the scans of each raw, intermediate or stored table, keyed by table name."""
    paths = (
        node.relation().location().rootPaths().head().toString()
        for node in nodes
        if is_scan(node)
    )
    return Counter(
        re.sub(r"(\.parquet|-[0-9a-f]{32}|/version=\d+)$", "", path).rpartition("/")[2]
        for path in paths
    )


def find_per_value_shuffles(nodes: Iterable) -> list[str]:
    """Return the schema of each shuffle that has one row per simulated value or plotted point."""
    schemas = (
        node.schema().catalogString() for node in nodes if node.nodeName() == "Exchange"
    )
    series_schemas = (
        schema
        for schema in schemas
        if re.search(r"\b(series_no|position|label):", schema)
    )
    return [schema for schema in series_schemas if re.search(r"\bvalue:double", schema)]


@contextmanager
def counted_scans() -> Iterator[Counter]:
    """Count scans of the downloads and of non-header solver lines by Parquet writes inside the ``with`` block."""
    scan_counts = Counter()
    scanned_sources = []
    original_write = DataFrameWriter.parquet

    def record_scans(writer, *args, **kwargs):
        for node in filter(is_scan, get_plan_nodes(writer._df)):
            scanned_sources.extend(
                re.findall(
                    r"(obs_\w+)\.parquet",
                    node.relation().location().rootPaths().toString(),
                )
            )
            pushed_filters = node.metadata().apply("PushedFilters")
            if outputs_line_column(node) and not re.search(
                r"Equal\w*\(line_no,[12]\)", pushed_filters
            ):
                scanned_sources.append("solver text")
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_scans)
        yield scan_counts
    scan_counts.update(scanned_sources)
