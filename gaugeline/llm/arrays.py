"""NumPy and Arrow helpers for vectorized batch processing inside a Spark task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
# Estimated per-row overhead, which also bounds the row count of a slice of empty strings.
_ROW_OVERHEAD_BYTES = 256
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 mixer. Each seed gives a different bijection."""
    mixed = values + np.uint64((seed + 1) * GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_rows(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Combine unsigned 64-bit columns into one hash per row. The result depends on column order."""
    hashes = np.zeros(num_rows, np.uint64)
    for column in columns:
        hashes = mix64(hashes ^ column)
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(mark_run_starts(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle Python workers, which would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _estimate_row_bytes(*columns: pa.Array) -> np.ndarray:
    return (
        sum(
            pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
            for column in columns
        )
        + _ROW_OVERHEAD_BYTES
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes in their ``text`` column to bound memory usage."""
    for batch in batches:
        for row_slice in slice_by_size(_estimate_row_bytes(batch["text"]), limit):
            yield batch[row_slice]
    release_memory()


def apply_in_slices(
    func: Callable[..., pa.Array], *texts: pa.Array, limit: int = SLICE_BYTES
) -> pa.Array:
    """Apply ``func`` to text columns in slices of about ``limit`` bytes and concatenate the results."""
    results = [
        func(*(column[row_slice] for column in texts))
        for row_slice in slice_by_size(_estimate_row_bytes(*texts), limit)
    ]
    release_memory()
    return pa.concat_arrays(results)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets. The input must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as a byte string."""
    data = np.ascontiguousarray(matrix).view(np.uint8)
    return to_binary_array(data, np.arange(len(data) + 1) * data.shape[1]).cast(
        pa.binary()
    )


def binary_to_matrix(rows: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize equal-length byte strings into the rows of a matrix. Inverse of ``matrix_to_binary``."""
    return flatten_bytes(rows)[0].view(dtype).reshape(len(rows), -1)


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a list array without nulls. Inverse of ``to_list_array``."""
    return lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy().astype(
        np.int64
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the word count per text, and each word's index into the ``distinct`` vocabulary."""

    lengths: np.ndarray
    indices: np.ndarray
    distinct: pa.Array


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split non-null texts on ASCII whitespace. Return all words and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    words = pc.ascii_split_whitespace(trimmed.filter(has_words))
    lengths = np.zeros(len(texts), np.int64)
    lengths[has_words] = pc.list_value_length(words).to_numpy()
    return words.flatten(), lengths


def encode_words(texts: pa.Array) -> EncodedWords:
    """Tokenize and dictionary-encode texts so that each distinct word only needs to be processed once."""
    words, lengths = tokenize(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(lengths, encoded.indices.to_numpy(), encoded.dictionary)
