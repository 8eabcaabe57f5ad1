"""Grades for the Nash-Sutcliffe efficiency (NSE)."""

from pyspark.sql import Column

from gaugeline.functions.columns import named_exprs

# The rating bands of Moriasi et al. (2007), best first: exclusive lower limit, grade, display colour.
BANDS = (
    (0.75, "Very good", "#63be7b"),
    (0.65, "Good", "#b7e1a1"),
    (0.50, "Satisfactory", "#ffeb84"),
)
LOWEST_GRADE = ("Unsatisfactory", "#f4777f")
NO_DATA = ("No data", "#d9d9d9")

COLORS = dict([*(band[1:] for band in BANDS), LOWEST_GRADE, NO_DATA])


def grade_columns(nse: str = "nse") -> list[Column]:
    """Return the ``index_score`` and ``index_color`` columns derived from the given NSE column."""
    cases = [
        (f"{nse} IS NULL OR isnan({nse})", NO_DATA),
        *((f"{nse} > {limit}D", rating) for limit, *rating in BANDS),
    ]

    def build_case_sql(index: int) -> str:
        branches = " ".join(
            f"WHEN {condition} THEN '{rating[index]}'" for condition, rating in cases
        )
        return f"CASE {branches} ELSE '{LOWEST_GRADE[index]}' END"

    return named_exprs(index_score=build_case_sql(0), index_color=build_case_sql(1))
