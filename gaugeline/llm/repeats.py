"""Exact substring deduplication: remove every text window that occurs more than once in the corpus (Lee et al., 2022).

Merging the shards' suffix arrays pairwise would be quadratic, so the data is partitioned by content:

1. A window's *anchor* is its minimizer (smallest n-gram hash), so equal windows have equal anchors. Consecutive windows
   with the same anchor form a *segment*. If an anchor occurs once in the corpus, its windows must be unique.
2. All other segments are partitioned by anchor. Identical segments are deduplicated and shuffled once, with a count.
3. Each shard's suffix array and longest common prefix (LCP) array are used to group and count equal windows.
4. A skewed anchor is salted across several shards. Each emits its windows as a sorted run, and the runs are
   range-partitioned and merged by binary search.

Windows within a shard are compared by bytes. Segments, and windows across shards, are compared by 128-bit digests.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from gaugeline.llm import arrays
from gaugeline.llm.frames import get_shuffle_partitions, stored
from gaugeline.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from gaugeline.operators.skew import aggregate_for_skew_join

_SCAN_BYTES = 1 << 15
_SEGMENT_WINDOWS = 1024
# Each range partition of the merged runs is sized for the windows of this many lanes (salt buckets) of segments.
_LANES_PER_RANGE = 2

# Documents are keyed by id and text hash, so that rows with a duplicate id keep their own spans.
_DOCUMENT_KEY = ["doc", "tag"]
# A segment's content is identified by the two 64-bit halves of its digest.
_DIGEST_COLUMNS = ["high", "low"]
_SPAN_SCHEMA = "high long, low long, start long, stop long"
_SEGMENT_SCHEMA = "doc long, tag long, start long, stop long, anchor long, high long, low long, loops boolean"
# A window record in a sorted run. Windows already found to be duplicates within their shard need no location.
_WINDOW_DTYPE = np.dtype(
    [("key", "S16"), ("high", np.int64), ("low", np.int64), ("start", np.int64)]
)
_RESOLVED = -1
_RESULT_INT_COLUMNS = (*_DIGEST_COLUMNS, "start", "stop", "anchor", "range")
_SEARCH_RESULT_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _RESULT_INT_COLUMNS), ("run", pa.binary())]
)


def _find_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the leftmost minimizer changes position, and each minimizer's hash."""
    hashes = arrays.mix64(np.arange(256, dtype=np.uint64)).take(data)
    gram_size = 1
    while 2 * gram_size <= window // 3:
        hashes = (hashes ^ hashes >> 29)[:-gram_size] * arrays.GOLDEN_GAMMA + hashes[
            gram_size:
        ]
        gram_size = 2 * gram_size
    position_mask = np.uint64((1 << len(data).bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window - gram_size + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    run_starts = np.flatnonzero(arrays.mark_run_starts(minima))
    return run_starts, hashes[minima[run_starts] & position_mask]


def _find_minimizers_chunked(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``_find_minimizers`` to data of any length, in cache-sized chunks that overlap by one window."""
    run_starts, anchors = [], []
    for start in range(0, len(data) - window + 1, _SCAN_BYTES):
        chunk_run_starts, chunk_anchors = _find_minimizers(
            data[start : start + _SCAN_BYTES + window], window
        )
        run_starts.append(start + chunk_run_starts[bool(start) :])
        anchors.append(chunk_anchors[bool(start) :])
    return np.concatenate(run_starts), np.concatenate(anchors).view(np.int64)


def _hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> bytes:
    text = data.tobytes()
    return b"".join(
        [
            xxhash.xxh3_128_digest(text[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split texts of at least ``window`` bytes into segments. ``loops`` flags those in which the anchor recurs."""
    for batch in arrays.slice_text_batches(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        run_starts, anchors = _find_minimizers_chunked(data, window)
        start_limits = offsets[1:] - window + 1
        boundaries = np.unique(
            np.concatenate(
                [
                    run_starts[arrays.mark_run_starts(anchors)],
                    offsets[:-1],
                    start_limits,
                ]
            )
        )
        split_counts = -(-np.diff(boundaries) // _SEGMENT_WINDOWS)
        boundaries = np.append(
            np.repeat(boundaries[:-1], split_counts)
            + arrays.concat_ranges(0, split_counts) * _SEGMENT_WINDOWS,
            boundaries[-1],
        )
        doc_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        in_bounds = boundaries[:-1] < start_limits[doc_indices]
        doc_indices, first_windows, last_windows = (
            doc_indices[in_bounds],
            boundaries[:-1][in_bounds],
            boundaries[1:][in_bounds] - 1,
        )
        first_run, last_run = (
            np.searchsorted(run_starts, positions, side="right") - 1
            for positions in (first_windows, last_windows)
        )
        high, low = (
            np.frombuffer(
                _hash_spans(data, first_windows, last_windows + window), np.int64
            )
            .reshape(-1, 2)
            .T
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(doc_indices) for name in _DOCUMENT_KEY},
                "start": first_windows - offsets[doc_indices],
                "stop": last_windows + window - offsets[doc_indices],
                "anchor": anchors[first_run],
                "high": high,
                "low": low,
                "loops": first_run != last_run,
            }
        )


def _extract_segment_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract the text of each segment listed in a document's ``wanted`` column."""
    for batch in arrays.slice_text_batches(batches):
        segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        data, offsets = arrays.flatten_bytes(batch["text"])
        doc_offsets = np.repeat(
            offsets[:-1], batch["wanted"].value_lengths().to_numpy()
        )
        starts, stops = (
            doc_offsets + bound
            for bound in arrays.to_numpy_columns(segments, "start", "stop")
        )
        for chunk in arrays.slice_by_size(stops - starts, arrays.SLICE_BYTES):
            texts = [
                data[start:stop].tobytes()
                for start, stop in zip(starts[chunk].tolist(), stops[chunk].tolist())
            ]
            yield segments[chunk].append_column("text", pa.array(texts, pa.binary()))


def _spans(windows: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Merge windows at consecutive byte offsets into spans."""
    is_span_start = arrays.mark_run_starts(
        windows["high"], windows["low"], windows["start"] - np.arange(len(windows))
    )
    first_windows = windows[is_span_start]
    last_windows = windows[np.roll(is_span_start, -1)]
    return {
        "high": first_windows["high"],
        "low": first_windows["low"],
        "start": first_windows["start"],
        "stop": last_windows["start"] + window,
    }


def _partition_run_by_range(
    run: np.ndarray, anchor: int, range_count: int
) -> pa.RecordBatch:
    """Partition a sorted run into equal-width ranges of the digest space, using binary search."""
    splitters = np.array(
        [((i << 128) // range_count).to_bytes(16) for i in range(1, range_count)], "S16"
    )
    parts = enumerate(np.split(run, np.searchsorted(run["key"], splitters)))
    rows = [
        {"anchor": anchor, "range": range_id, "run": part.tobytes()}
        for range_id, part in parts
        if len(part)
    ]
    return pa.RecordBatch.from_pylist(rows, _SEARCH_RESULT_SCHEMA)


def _search_shard(
    shard: pa.RecordBatch, window: int, lane_segments: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans duplicated within a shard, then sorted runs of windows whose anchor also occurs in other shards."""
    data, offsets = arrays.flatten_bytes(shard["text"])
    highs, lows = arrays.to_numpy_columns(shard, *_DIGEST_COLUMNS)
    anchors, copies, occurrences = arrays.to_numpy_columns(
        shard, "anchor", "copies", "occurrences"
    )
    suffix_array = build_suffix_array(data)
    # Suffixes that start with the same window are adjacent in the suffix array and share a window id.
    window_ids = np.empty(len(data), np.int64)
    window_ids[suffix_array] = np.cumsum(
        build_lcp_array(data, suffix_array, window) < window
    )
    window_counts = np.diff(offsets) - window + 1
    positions = arrays.concat_ranges(offsets[:-1], window_counts)
    segment_indices = np.repeat(np.arange(len(shard)), window_counts)
    window_ids = window_ids[positions]

    def build_window_records(indices: np.ndarray) -> np.ndarray:
        records = np.zeros(len(indices), _WINDOW_DTYPE)
        segments = segment_indices[indices]
        records["high"], records["low"], records["start"] = (
            highs[segments],
            lows[segments],
            positions[indices] - offsets[segments],
        )
        return records

    is_duplicate = np.bincount(window_ids, copies[segment_indices])[window_ids] > 1
    spans = _spans(build_window_records(np.flatnonzero(is_duplicate)), window)
    yield pa.record_batch(
        [
            spans.get(name, [None] * len(spans["low"]))
            for name in _SEARCH_RESULT_SCHEMA.names
        ],
        schema=_SEARCH_RESULT_SCHEMA,
    )

    group_starts = np.flatnonzero(arrays.mark_run_starts(anchors))
    group_offsets = arrays.lengths_to_offsets(
        np.add.reduceat(window_counts, group_starts)
    )
    for group in np.flatnonzero(
        np.add.reduceat(copies, group_starts) < occurrences[group_starts]
    ):
        distinct = (
            group_offsets[group]
            + np.unique(
                window_ids[group_offsets[group] : group_offsets[group + 1]],
                return_index=True,
            )[1]
        )
        run = build_window_records(distinct)
        run[is_duplicate[distinct]] = (b"", 0, 0, _RESOLVED)
        run["key"] = np.frombuffer(
            _hash_spans(data, positions[distinct], positions[distinct] + window), "S16"
        )
        range_count = -(
            -int(occurrences[group_starts[group]]) // (_LANES_PER_RANGE * lane_segments)
        )
        yield _partition_run_by_range(
            run[np.argsort(run["key"])], anchors[group_starts[group]], range_count
        )


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_bytes: int, lane_segments: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover all duplicated windows."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in arrays.slice_text_batches(batches, shard_bytes):
            yield from _search_shard(shard, window, lane_segments)

    def find_cross_shard_spans(runs: pa.Table) -> pa.Table:
        merged = merge_runs(
            [np.frombuffer(run, _WINDOW_DTYPE) for run in runs["run"].to_pylist()]
        )
        is_key_start = arrays.mark_run_starts(merged["key"])
        duplicates = merged[
            ~(is_key_start & np.roll(is_key_start, -1)) & (merged["start"] != _RESOLVED)
        ]
        return pa.table(
            _spans(
                duplicates[np.lexsort((duplicates["start"], duplicates["low"]))], window
            )
        )

    long_texts = texts.filter(length("text") >= window).select(*_DOCUMENT_KEY, "text")
    segments = stored(
        long_texts.mapInArrow(
            partial(_split_into_segments, window=window), _SEGMENT_SCHEMA
        ),
        "segments",
    )
    anchor_stats = aggregate_for_skew_join(
        segments,
        "anchor",
        count("*").alias("occurrences"),
        bool_or("loops").alias("loops"),
    )
    repeated_anchors = anchor_stats.filter("occurrences > 1 OR loops").drop("loops")
    candidates = stored(
        segments.drop("loops").join(repeated_anchors, "anchor"), "suspects"
    )

    location_cols = [*_DOCUMENT_KEY, "start", "stop"]
    distinct_segments = candidates.groupBy(
        *_DIGEST_COLUMNS, "anchor", "occurrences"
    ).agg(
        count("*").alias("copies"),
        *(min_by(name, xxhash64(*location_cols)).alias(name) for name in location_cols),
    )
    segments_by_doc = distinct_segments.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct(*distinct_segments.columns)).alias("wanted")
    )
    segment_texts = long_texts.join(segments_by_doc, _DOCUMENT_KEY).mapInArrow(
        _extract_segment_texts, distinct_segments.withColumn("text", lit(b"")).schema
    )
    salt = pmod("low", ceil(col("occurrences") / lane_segments))
    shards = segment_texts.drop(*location_cols).repartition(
        get_shuffle_partitions(texts.sparkSession), "anchor", salt
    )
    shard_results = shards.sortWithinPartitions("anchor").mapInArrow(
        search_partition, f"{_SPAN_SCHEMA}, anchor long, range long, run binary"
    )
    shard_results = stored(shard_results, "shard-findings")
    runs = shard_results.filter("run IS NOT NULL").select("anchor", "range", "run")
    cross_shard_spans = runs.groupBy("anchor", "range").applyInArrow(
        find_cross_shard_spans, _SPAN_SCHEMA
    )
    segment_spans = (
        shard_results.filter("start IS NOT NULL")
        .select(cross_shard_spans.columns)
        .union(cross_shard_spans)
    )
    doc_spans = candidates.selectExpr(
        *_DOCUMENT_KEY, *_DIGEST_COLUMNS, "start AS base"
    ).join(segment_spans, _DIGEST_COLUMNS)
    return doc_spans.selectExpr(
        *_DOCUMENT_KEY, "base + start AS start", "base + stop AS stop"
    )


def _merge_spans(found: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans within each row."""
    row_indices = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
    starts, stops = (
        np.sort(row_indices << 32 | bound.to_numpy())
        for bound in found.flatten().flatten()
    )
    is_span_start = np.append(True, starts[1:] > stops[:-1])
    bounds = [
        bound % (1 << 32)
        for bound in (starts[is_span_start], stops[np.roll(is_span_start, -1)])
    ]
    return arrays.to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "stop"]),
        np.bincount(row_indices[is_span_start]),
    )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], whole_characters: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each ``text`` with the bytes outside its ``spans``."""
    for batch in arrays.slice_text_batches(batches):
        cleaned_texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            bounds = [
                0,
                *(bound for span in spans for bound in span.values()),
                len(text),
            ]
            fragments = [
                text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            ]
            if spans and whole_characters:
                fragments = [
                    fragment.decode(errors="ignore").encode() for fragment in fragments
                ]
            cleaned_texts.append(b"".join(fragments))
        yield batch.drop_columns("text").append_column(
            "text", pa.array(cleaned_texts, pa.binary())
        )


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    whole_characters: bool = False,
    shard_bytes: int = 1 << 19,
    lane_segments: int = 512,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove every occurrence, including the first, of each duplicated sequence of ``window`` UTF-8 bytes.

    Returns each row's ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets ``start`` and ``stop``)
    and the ``kept`` bytes. With ``whole_characters``, characters truncated by a span are removed entirely.
    Columns listed in ``carry`` are passed through in the ``carried`` struct, and others are ignored. ``shard_bytes``
    and ``lane_segments`` limit the work per task and do not affect the result.

    Matches may overlap or fall within one document, but never cross documents. Null text is treated as empty, and
    text shorter than the window is unchanged. Long texts are distributed across shards. Duplicate rows match each
    other, so both are emptied. Ids may be null or duplicated, and empty input produces an empty result.
    """
    texts = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(0)).alias("doc"),
        xxhash64("text").alias("tag"),
        *([struct(*carry).alias("carried")] if carry else []),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    spans_type = "array<struct<start: long, stop: long>>"
    spans_by_doc = _find_repeated_spans(
        texts, window, shard_bytes, lane_segments
    ).groupBy(*_DOCUMENT_KEY)
    spans_by_doc = spans_by_doc.agg(
        collect_list(struct("start", "stop")).alias("spans")
    )
    spans = stored(
        spans_by_doc.withColumn("spans", arrow_udf(_merge_spans, spans_type)("spans")),
        "repeated-spans",
    )
    # Force a sort-merge join: spans grow with the corpus and are far larger in memory than on disk, so broadcast is unsafe.
    texts_with_spans = texts.join(spans.hint("merge"), _DOCUMENT_KEY, "left").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array().cast(spans_type)).alias("spans"),
        *(["carried"] if carry else []),
        "text",
    )
    deduplicated = texts_with_spans.mapInArrow(
        partial(_remove_spans, whole_characters=whole_characters),
        texts_with_spans.schema,
    )
    return deduplicated.withColumnRenamed("text", "kept")
