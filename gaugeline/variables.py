"""The two compared variables and the key columns that identify their time series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

WATERLEVEL = "waterlevel"
DISCHARGE = "discharge"
VARIABLES = (WATERLEVEL, DISCHARGE)

# Identifies a gauge record: one station's observations of one variable.
RECORD_KEYS = ["station_id", "variable"]
# Identifies the solver output for one section in one file.
SOLVER_COLUMN_KEYS = ["i_id", "file_path"]
# Identifies a gauge record compared with one simulation run.
SERIES_KEYS = ["run_id", "station_id", "variable"]
# Surrogate keys for solver columns and series, scoped to one validation. They are far cheaper to shuffle and sort by.
COLUMN_NO_KEYS = ["column_no"]
SERIES_NO_KEYS = ["series_no"]


def only(df: DataFrame, *variables: str) -> DataFrame:
    """Filter ``df`` to the given variables."""
    return df.filter(col("variable").isin(*variables))
