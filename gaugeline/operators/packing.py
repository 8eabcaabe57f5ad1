"""Reduce shuffle overhead with *packs*: rows that store multiple points of one series in parallel arrays.

A pack stores its keys once and is shuffled, sorted and joined as one row. Packs are built within each partition,
one bounded chunk of rows at a time, so packing neither shuffles nor spills. The result is correct for any input
order, but input clustered by series produces fewer packs.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, collect_list, expr, flatten, inline
from pyspark.sql.types import ArrayType, StructField, StructType

_CHUNK_BYTES = 16 << 20


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine consecutive Arrow batches into tables of bounded size. Runs on executors."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def group_into_lists(chunk: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Group by ``keys`` and collect the other columns into lists, preserving row order. Runs on executors."""
    value_columns = [name for name in chunk.column_names if name not in keys]
    grouped = chunk.group_by(keys, use_threads=False).aggregate(
        [(name, "list") for name in value_columns]
    )
    return grouped.select(
        [*keys, *(f"{name}_list" for name in value_columns)]
    ).rename_columns([*keys, *value_columns])


def lists_to_numpy(list_array: pa.Array) -> list[np.ndarray]:
    """Convert an Arrow list column without nulls to one NumPy array per row. Runs on executors."""
    return np.split(
        list_array.flatten().to_numpy(),
        np.cumsum(list_array.value_lengths().to_numpy()),
    )[:-1]


def _get_array_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]


def is_packed(df: DataFrame) -> bool:
    """Return whether the DataFrame contains packs rather than individual points."""
    return "t" in _get_array_columns(df)


def pack_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group points into packs by ``keys``. All other columns become arrays, ordered by ``t`` within each pack."""
    points = points.select(*keys, *points.drop(*keys).columns)
    dtypes = {field.name: field.dataType for field in points.schema}
    schema = StructType(
        [
            StructField(name, dtype if name in keys else ArrayType(dtype))
            for name, dtype in dtypes.items()
        ]
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            chunk = chunk.combine_chunks()
            sort_indices = np.argsort(chunk["t"].to_numpy(), kind="stable")
            yield from group_into_lists(chunk.take(sort_indices), keys).to_batches()

    return points.mapInArrow(pack_batches, schema)


def merge_packs(packs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's packs into a single unordered pack. Groups must be bounded in size.

    Null arrays are treated as empty. Non-array columns must be constant within a group, ignoring nulls.
    """
    array_columns = _get_array_columns(packs)
    return packs.groupBy(*keys).agg(
        *(
            (
                flatten(collect_list(name)) if name in array_columns else F.max(name)
            ).alias(name)
            for name in packs.drop(*keys).columns
        )
    )


def _regular_times_sql(times: str, count: str) -> str:
    first = f"get({times}, 0)"
    step = f"(get({times}, 1) - get({times}, 0))"
    return f"sequence({first}, {first} + {step} * ({count} - 1), {step})"


def compress_times(times: str) -> Column:
    """Compress a pack's times for shuffling or storage, keeping only the first two if all are evenly spaced."""
    return expr(
        f"if({times} = {_regular_times_sql(times, f'size({times})')}, slice({times}, 1, 2), {times})"
    )


def decompress_times(times: str, values: str) -> Column:
    """Reverse ``compress_times``, restoring one time for each value in the pack."""
    return expr(
        f"if(size({times}) < size({values}), {_regular_times_sql(times, f'size({values})')}, {times})"
    )


def unpack_points(packs: DataFrame) -> DataFrame:
    """Explode packs into one row per point, preserving columns and partitioning."""
    array_columns = _get_array_columns(packs)
    return packs.select(
        *packs.drop(*array_columns).columns, inline(arrays_zip(*array_columns))
    ).select(packs.columns)
