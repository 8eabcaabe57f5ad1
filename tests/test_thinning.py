"""Test thinning scan counts on a synthetic constant series whose segment boundaries take several passes to remove."""

from gaugeline.analyses.thinning import thin_columns
from gaugeline.operators.solver_files import parse_header_columns, sliced_lines
from gaugeline.session import materialize
from gaugeline.sources.tables import SCHEMAS
from tests.plans import counted_scans
from tests.support import make_df


def test_boundary_pruning_passes_share_one_read_of_solver_text(spark):
    raw_lines = ["catalog", "TIME,1", *(f"{60 * step},5" for step in range(20))]
    lines_df = make_df(
        spark,
        (("/f", line_no, line) for line_no, line in enumerate(raw_lines, start=1)),
        SCHEMAS["solver_lines"],
    )
    sliced = sliced_lines(materialize(lines_df, "lines"))
    columns_df = parse_header_columns(lines_df).withColumnRenamed("i_id", "column_no")
    with counted_scans() as scans:
        thinned_df = thin_columns(sliced, columns_df, steps_per_stretch=10)
    # Each read scans the text twice: once to count the time steps and once to parse them.
    assert scans == {"solver text": 4}
    assert sorted(row.t for row in thinned_df.collect()) == [0, 19 * 60_000_000]
