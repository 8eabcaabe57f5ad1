"""Test the physical layout of values in the solver store, using synthetic files."""

from gaugeline.sinks.solver_store import SolverStore
from gaugeline.sources.tables import SCHEMAS
from tests.plans import written_plans
from tests.support import make_df


def test_values_are_stored_in_file_path_order_without_a_sort(spark, tmp_path):
    raw_lines = ["catalog", "TIME,1,2", *(f"{day * 86400},1,2" for day in range(4))]
    lines = [
        (path, line_no, line)
        for line_no, line in enumerate(raw_lines, start=1)
        for path in ("/c", "/a", "/b")
    ]
    store = SolverStore(spark, str(tmp_path))
    with written_plans() as nodes:
        store.sync(
            make_df(spark, lines, SCHEMAS["solver_lines"]),
            make_df(spark, [], "run_id long, file_path string"),
        )
    assert not [
        node
        for node in nodes
        if node.nodeName() == "Sort" and "value" in list(node.schema().fieldNames())
    ]
    parts = [
        [row.file_path for row in spark.read.parquet(part).collect()]
        for part in store.values().inputFiles()
    ]
    assert sum(map(len, parts)) == 24 and all(paths == sorted(paths) for paths in parts)
