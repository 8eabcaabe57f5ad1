"""Subtractable document fingerprints based on invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each distinct paragraph adds its digest to three cells of a small table (an IBLT). Subtracting two tables cancels any
number of shared paragraphs, and peeling recovers the digests of the rest. A paragraph is a line with its surrounding
whitespace trimmed; blank lines, paragraph order and duplicate paragraphs are ignored.

The operators are column functions. They treat null as an empty string, never truncate a text and process each row
independently, so other columns, duplicate rows and empty DataFrames do not affect them.
"""

import base64
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, length, lit, try_to_binary, when

from gaugeline.llm.arrays import (
    hash_strings,
    apply_in_slices,
    to_list_array,
    mix64,
    mark_run_starts,
)
from gaugeline.llm.frames import sanitize_text

DIFFERENCE_SCHEMA = "removed array<long>, added array<long>, likeness double, cells int"
DEFAULT_CELLS = 18

# A digest maps to one cell in each subtable. A cell holds a count, a digest sum and a checksum, all modulo 2^64.
_NUM_SUBTABLES = 3


class _Entries(NamedTuple):
    """Parallel arrays of row indices, digests and signs (1 or -1)."""

    row: np.ndarray
    digest: np.ndarray
    sign: np.ndarray

    def take(self, selector: np.ndarray) -> "_Entries":
        return _Entries(*(column[selector] for column in self))

    def distinct(self) -> "_Entries":
        ordered = self.take(np.lexsort((self.digest, self.row)))
        return ordered.take(mark_run_starts(ordered.row, ordered.digest))


def _concat_entries(parts: list[_Entries]) -> _Entries:
    return _Entries(*map(np.concatenate, zip(*parts)))


def _hash_paragraphs(texts: pa.Array) -> _Entries:
    lines = pc.split_pattern(texts, "\n")
    paragraphs = pc.ascii_trim_whitespace(lines.flatten())
    row_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(lines).to_numpy()
    )
    entries = _Entries(
        row_indices, hash_strings(paragraphs), np.ones(len(row_indices), np.uint64)
    )
    return entries.take(pc.binary_length(paragraphs).to_numpy() > 0).distinct()


def _insert(tables: np.ndarray, entries: _Entries) -> np.ndarray:
    """Add signed digests to tables of shape (field, row, cell), and return the flat indices of the updated cells."""
    cells = tables.shape[2]
    width = cells // _NUM_SUBTABLES
    slots = [
        (mix64(entries.digest, cells + subtable) % width).astype(np.int64)
        + subtable * width
        for subtable in range(_NUM_SUBTABLES)
    ]
    updated_cells = np.concatenate([entries.row * cells + slot for slot in slots])
    for sums, value in zip(tables, (1, entries.digest, mix64(entries.digest))):
        np.add.at(
            sums.reshape(-1),
            updated_cells,
            np.tile(entries.sign * value, _NUM_SUBTABLES),
        )
    return updated_cells


def _tables(entries: _Entries, num_rows: int, cells: int) -> np.ndarray:
    tables = np.zeros((3, num_rows, cells), np.uint64)
    _insert(tables, entries)
    return tables


def _count_entries(tables: np.ndarray) -> np.ndarray:
    counts, _, _ = tables
    return counts.sum(axis=1).astype(np.int64) // _NUM_SUBTABLES


def _peel(tables: np.ndarray) -> tuple[_Entries, np.ndarray]:
    """Peel difference tables in place. Return the entries of the fully decoded tables and a mask of those tables."""
    flat_cells = tables.reshape(3, -1)
    recovered = []
    candidate_cells = np.flatnonzero(flat_cells[0])
    while not recovered or len(candidate_cells):
        sign, digest, checksum = flat_cells[:, candidate_cells]
        is_pure = (np.abs(sign.view(np.int64)) == 1) & (
            mix64(sign * digest) == sign * checksum
        )
        recovered.append(
            _Entries(candidate_cells // tables.shape[2], sign * digest, sign)
            .take(is_pure)
            .distinct()
        )
        candidate_cells = _insert(
            tables, recovered[-1]._replace(sign=-recovered[-1].sign)
        )
    entries = _concat_entries(recovered)
    is_decoded = ~tables.any(axis=(0, 2))
    return entries.take(is_decoded[entries.row]), is_decoded


def _to_difference_structs(
    entries: _Entries, old_sizes: np.ndarray, cells: np.ndarray
) -> pa.Array:
    """Convert recovered entries to ``DIFFERENCE_SCHEMA`` structs; undecoded rows (``cells`` is 0) are null."""
    entries = entries.distinct()
    sides = entries.take(entries.sign == 1), entries.take(entries.sign != 1)
    num_removed, num_added = (
        np.bincount(side.row, minlength=len(cells)) for side in sides
    )
    union_sizes = old_sizes + num_added
    jaccard = np.divide(
        old_sizes - num_removed,
        union_sizes,
        out=np.ones(len(cells)),
        where=union_sizes > 0,
    )
    digests = [
        to_list_array(side.digest.view(np.int64), lengths)
        for side, lengths in zip(sides, (num_removed, num_added))
    ]
    field_names = ["removed", "added", "likeness", "cells"]
    return pa.StructArray.from_arrays(
        [*digests, jaccard, cells.astype(np.int32)],
        field_names,
        mask=pa.array(cells == 0),
    )


def _validate_cell_count(cells: int) -> None:
    if cells <= 0 or cells % _NUM_SUBTABLES:
        raise ValueError(f"cells must be a positive multiple of {_NUM_SUBTABLES}")


def fingerprint(text: Column | str, cells: int = DEFAULT_CELLS) -> Column:
    """Encode a text's IBLT as a fixed-size Base64 string. Equal texts have equal fingerprints."""
    _validate_cell_count(cells)

    def encode(texts: pa.Array) -> pa.Array:
        tables = (
            _tables(_hash_paragraphs(texts), len(texts), cells)
            .astype("<u8")
            .swapaxes(0, 1)
        )
        return pa.array(
            [base64.b64encode(table.tobytes()) for table in tables], pa.string()
        )

    @arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return apply_in_slices(encode, texts)

    return fingerprints(sanitize_text(text))


def subtract_fingerprints(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two stored fingerprints without their texts into a ``DIFFERENCE_SCHEMA`` struct; see ``compare_versions``.

    The result is null if the difference exceeds the table's capacity, or if either input is not a valid fingerprint
    of that size.
    """
    _validate_cell_count(cells)
    num_bytes = 3 * cells * 8

    def subtract(*serialized: pa.Array) -> pa.Array:
        is_valid = np.logical_and(
            *(side.is_valid().to_numpy(zero_copy_only=False) for side in serialized)
        )
        buffers = (
            b"".join(side.fill_null(bytes(num_bytes)).to_pylist())
            for side in serialized
        )
        old_tables, new_tables = (
            np.frombuffer(side, "<u8").reshape(-1, 3, cells).swapaxes(0, 1)
            for side in buffers
        )
        entries, is_decoded = _peel(np.ascontiguousarray(old_tables - new_tables))
        return _to_difference_structs(
            entries, _count_entries(old_tables), cells * (is_decoded & is_valid)
        )

    @arrow_udf(DIFFERENCE_SCHEMA)
    def differences(old_bytes: pa.Array, new_bytes: pa.Array) -> pa.Array:
        return apply_in_slices(subtract, old_bytes, new_bytes)

    tables = (try_to_binary(side, lit("base64")) for side in (old, new))
    return differences(*(when(length(table) == num_bytes, table) for table in tables))


def _compare(old: pa.Array, new: pa.Array, cells: int) -> pa.Array:
    versions = [_hash_paragraphs(old), _hash_paragraphs(new)]
    old_sizes = np.bincount(versions[0].row, minlength=len(old))
    pending_rows, cells_needed, recovered = (
        np.arange(len(old)),
        np.zeros(len(old), np.int64),
        [],
    )
    while len(pending_rows):
        old_tables, new_tables = (
            _tables(version, len(pending_rows), cells) for version in versions
        )
        entries, is_decoded = _peel(old_tables - new_tables)
        recovered.append(entries._replace(row=pending_rows[entries.row]))
        cells_needed[pending_rows[is_decoded]] = cells
        new_indices = np.cumsum(~is_decoded) - 1
        versions = [
            version._replace(row=new_indices[version.row]).take(
                ~is_decoded[version.row]
            )
            for version in versions
        ]
        pending_rows, cells = pending_rows[~is_decoded], 2 * cells
    return _to_difference_structs(_concat_entries(recovered), old_sizes, cells_needed)


def compare_versions(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two texts by subtracting and decoding their fingerprints, doubling the cell count until decoding succeeds.

    The struct holds the digests of the ``removed`` and ``added`` paragraphs, the ``likeness`` (the Jaccard
    similarity of the two paragraph sets; 1 if both are empty) and the number of ``cells`` needed to decode.
    """
    _validate_cell_count(cells)

    @arrow_udf(DIFFERENCE_SCHEMA)
    def differences(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda *texts: _compare(*texts, cells), old_texts, new_texts
        )

    return differences(sanitize_text(old), sanitize_text(new))
