"""Shuffle many small integer records by packing them into a few compressed rows.

Spark's per-row overhead exceeds the cost of a three-word record, so each task sends each shard a single *packet*
containing all its records for that shard. Records are stored as uint64 matrices with one row per field.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugeline.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    release_memory,
    mark_run_starts,
)
from gaugeline.llm.frames import get_shuffle_partitions

SCHEMA = "kind string, shard long, lane long, tag long, data binary"
_ARROW_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
# Values below this sentinel take three bytes before compression. Others are replaced by it and appended at full width.
_ESCAPE = (1 << 24) - 1


class Packet(NamedTuple):
    """Compressed records for one ``shard``. ``lane`` salts a shard across tasks, and ``tag`` is defined by the sender."""

    kind: str
    shard: int
    lane: int
    tag: int
    data: bytes


def _low_byte_views(values: np.ndarray) -> list[np.ndarray]:
    """Return views of the three low bytes of little-endian integers. A shard's table is too large to copy per byte."""
    return [values.view(np.uint8)[byte_index::8] for byte_index in range(3)]


def pack(records: np.ndarray, keyed: bool = False) -> bytes:
    """Serialize and compress records. Set ``keyed`` to delta-encode a first field that changes slowly."""
    values = records.astype("<u8", order="C").reshape(-1)
    if keyed:
        values[1 : records.shape[1]] = np.diff(records[0])
    escaped = values[values >= _ESCAPE]
    np.minimum(values, _ESCAPE, out=values)
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [bytes([len(records), keyed]), records.shape[1].to_bytes(6)]
    # Flush each byte plane of each field as a separate block so it gets its own entropy coding table.
    for planes in _low_byte_views(values):
        for plane in planes.copy().reshape(records.shape):
            parts += [
                compressor.compress(plane),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, compressor.compress(escaped), compressor.flush()])


def unpack(data: bytes) -> np.ndarray:
    """Decompress and deserialize records written by ``pack``."""
    num_fields = data[0]
    keyed = data[1]
    num_records = int.from_bytes(data[2:8])
    raw = zstandard.ZstdDecompressor().decompressobj().decompress(memoryview(data)[8:])
    values = np.zeros(num_fields * num_records, "<u8")
    for byte_index, planes in enumerate(_low_byte_views(values)):
        planes[:] = np.frombuffer(
            raw, np.uint8, len(values), offset=byte_index * len(values)
        )
    values[values == _ESCAPE] = np.frombuffer(raw, "<u8", offset=3 * len(values))
    records = values.reshape(num_fields, num_records)
    if keyed:
        records[0] = np.cumsum(records[0])
    return records


def group_indices_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return (shard id, record indices) pairs in ascending shard order, preserving record order within each shard."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(mark_run_starts(shard_ids[order]))
    return zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:]))


def partition_into_packets(
    kind: str,
    records: np.ndarray,
    shard_ids: np.ndarray,
    tag: int = 0,
    keyed: bool = False,
) -> Iterator[Packet]:
    """Partition records into one packet per non-empty shard."""
    return (
        Packet(kind, shard, 0, tag, pack(records.take(indices, axis=1), keyed))
        for shard, indices in group_indices_by_shard(shard_ids)
    )


def _batch_by_size[T](
    items: Iterable[T], size: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + size(item)) >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def iter_record_chunks(
    packets: Iterable[Packet], chunk_size: int
) -> Iterator[np.ndarray]:
    """Unpack packets and yield their records in chunks of about ``chunk_size``."""
    for batch in _batch_by_size(
        (unpack(packet.data) for packet in packets),
        lambda records: records.shape[1],
        chunk_size,
    ):
        records = np.concatenate(batch, axis=1)
        batch.clear()
        yield records


def to_record_batches(packets: Iterable[Packet]) -> Iterator[pa.RecordBatch]:
    """Convert packets to Arrow record batches for Spark, with one row per packet."""
    for batch in _batch_by_size(packets, lambda packet: len(packet.data), SLICE_BYTES):
        yield pa.record_batch(
            list(map(pa.array, zip(*batch), _ARROW_TYPES)), Packet._fields
        )


def map_shards(
    packets_df: DataFrame,
    handler: Callable[[int, Iterator[Packet]], Iterable[pa.RecordBatch]],
    schema: str = SCHEMA,
) -> DataFrame:
    """Shuffle packets to their shards and stream each shard's packets through ``handler``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packets = (
            Packet(*(value.as_py() for value in row))
            for batch in batches
            for row in zip(*batch.columns)
        )
        for shard, shard_packets in groupby(packets, attrgetter("shard")):
            yield from handler(shard, shard_packets)
        release_memory()

    num_partitions = get_shuffle_partitions(packets_df.sparkSession)
    repartitioned_df = packets_df.select(*Packet._fields).repartitionById(
        num_partitions, expr(f"int((shard + lane) % {num_partitions})")
    )
    return repartitioned_df.sortWithinPartitions("shard").mapInArrow(
        process_partition, schema
    )


def _sum_by_key(keys: np.ndarray, values: Iterable[np.ndarray]) -> np.ndarray:
    group_ids, unique_keys = pd.factorize(keys)
    sums = (
        np.bincount(group_ids, column, len(unique_keys)).astype(float).view(np.uint64)
        for column in values
    )
    return np.stack([unique_keys, *sums])


def partial_sums(
    keys: np.ndarray, values: Iterable[np.ndarray], num_shards: int, tag: int = 0
) -> Iterator[Packet]:
    """Pre-aggregate numeric columns by key into packets of kind ``sums`` for ``merge_partial_sums``."""
    run_starts = np.flatnonzero(mark_run_starts(keys))
    records = _sum_by_key(
        keys[run_starts],
        (np.add.reduceat(column, run_starts, dtype=float) for column in values),
    )
    return partition_into_packets(
        "sums", records, pd.util.hash_array(records[0]) % num_shards, tag, keyed=True
    )


def merge_partial_sums(packets_df: DataFrame) -> DataFrame:
    """Merge the output of ``partial_sums`` into one row per ``key`` with an array of its ``sums``."""

    def merge_shard(
        _: int, shard_packets: Iterator[Packet]
    ) -> Iterator[pa.RecordBatch]:
        totals = []
        for records in iter_record_chunks(shard_packets, 1 << 20):
            records = np.concatenate([*totals, records], axis=1)
            totals = [_sum_by_key(records[0], records[1:].view(float))]
        keys = totals[0][0].view(np.int64)
        sums = totals[0][1:].view(float)
        yield pa.record_batch(
            {
                "key": keys,
                "sums": to_list_array(sums.T.flatten(), np.full(len(keys), len(sums))),
            }
        )

    return map_shards(packets_df, merge_shard, "key long, sums array<double>")
