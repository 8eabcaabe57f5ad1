"""Number formatting for sheets, legends and captions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Decimal places for each reported column, and the columns that are always formatted with a sign.
DECIMALS = {
    "kp": 1,
    "match_distance_m": 0,
    "n_points": 0,
    "rmse_m": 2,
    "bias_m": 2,
    "nse": 2,
    "kge": 2,
    "pbias_percent": 1,
    "peak_diff_m": 2,
    "peak_time_diff_hours": 1,
    "volume_diff_percent": 1,
}
SIGNED_COLUMNS = frozenset(
    {"bias_m", "pbias_percent", "peak_time_diff_hours", "volume_diff_percent"}
)


def format_fixed(col_name: str, decimals: int, signed: bool = False) -> Column:
    """Format a column with a fixed number of decimal places, preserving nulls.

    Values are first rounded to nine decimals to remove floating-point noise from summation order, so ties
    round half to even on any cluster. Small negative values keep their sign, as in ``-0.00``.
    """
    value = f"CAST(`{col_name}` AS double)"
    decimal_value = f"try_cast({value} AS decimal(37, 9))"
    sign = f"if(coalesce({decimal_value} < 0, {value} < 0), '-', '{'+' if signed else ''}')"
    digits = f"coalesce(CAST(bround(abs({decimal_value}), {decimals}) AS string), printf('%.{decimals}f', abs({value})))"
    return expr(f"if({value} IS NULL, NULL, {sign} || {digits})")
