"""A positional inverted index of a corpus, with phrase and proximity search.

The corpus is split into *segments* of whole documents, a few megabytes each, with word positions numbered consecutively
across a segment. The index stores one row of positions per segment and term, which bounds row size even for the most
frequent term. A phrase is routed only to the segments that contain its rarest term. That term's positions are then
intersected with those of the other terms, shifted by their offsets, in ascending order of term frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    translate,
)

from gaugeline.llm import arrays
from gaugeline.llm.frames import get_shuffle_partitions, stored, sanitize_text
from gaugeline.operators.skew import salted_join

# A word is a run of digits, letters and non-ASCII characters, matched after lowercasing A-Z.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS_AS_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# Each segment has one extra row with a null term that holds its document metadata.
_POSTINGS_SCHEMA = "segment long, term string, count int, positions array<int>, doc_ids array<long>, lengths array<long>"
_MATCH_SCHEMA = "phrase_no long, doc_no long, doc_id long, start long, stop long"
_POSITION_BITS = 32
_CANDIDATE_BATCH_SIZE = 1 << 20


def split_words(text: Column | str) -> Column:
    """Tokenize text into words the same way the index does. Null text yields an empty array."""
    return regexp_extract_all(
        translate(sanitize_text(text), ascii_uppercase, ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )


def _build_segment_postings(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the index entries of each segment, using its first ``doc_no`` as the segment id."""
    for docs in arrays.slice_text_batches(batches, segment_bytes):
        data, offsets = arrays.flatten_bytes(docs["text"])
        normalized = np.frombuffer(
            data.tobytes().translate(_SEPARATORS_AS_SPACES), np.uint8
        )
        words = arrays.encode_words(
            arrays.to_binary_array(normalized, offsets).view(pa.large_string())
        )
        posting_keys = np.sort(
            words.indices.astype(np.int64) << _POSITION_BITS
            | np.arange(len(words.indices))
        )
        counts = np.bincount(words.indices, minlength=len(words.distinct) + 1)
        metadata_lengths = np.append(np.zeros(len(words.distinct), np.int64), len(docs))
        yield pa.record_batch(
            {
                "segment": pa.repeat(docs["doc_no"][0], len(counts)),
                "term": pa.concat_arrays(
                    [words.distinct.cast(pa.string()), pa.nulls(1, pa.string())]
                ),
                "count": counts.astype(np.int32),
                "positions": arrays.to_list_array(
                    posting_keys.astype(np.int32), counts
                ),
                "doc_ids": arrays.to_list_array(docs["doc_id"], metadata_lengths),
                "lengths": arrays.to_list_array(words.lengths, metadata_lengths),
            }
        )


class _Segment:
    """One segment's document metadata and query-term postings, packed into a sorted array of (term, position) keys."""

    def __init__(self, entries: pa.RecordBatch):
        metadata, postings = entries[:1], entries[1:]
        self.number = metadata["segment"][0].as_py()
        self.doc_ids = metadata["doc_ids"].flatten()
        self.doc_starts = arrays.lengths_to_offsets(
            metadata["lengths"].flatten().to_numpy()
        )
        self.terms = postings["term_no"].to_numpy()
        positions, self.counts = arrays.flatten_lists(postings["positions"])
        keys = (
            np.repeat(np.arange(len(postings)) << _POSITION_BITS, self.counts)
            + positions
        )
        # Add sentinels so a search past a posting list lands far from any valid position, even at the array's ends.
        self.keys = np.concatenate(
            [[-1 << _POSITION_BITS], keys, [len(postings) << _POSITION_BITS]]
        )

    def following(self, base_keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each posting list's first position at or after the given position."""
        return (
            self.keys.take(
                np.searchsorted(self.keys, base_keys + positions), mode="clip"
            )
            - base_keys
        )

    def preceding(self, base_keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each posting list's last position before the given position."""
        return (
            self.keys.take(
                np.searchsorted(self.keys, base_keys + positions) - 1, mode="clip"
            )
            - base_keys
        )

    def intersect(
        self, terms: np.ndarray, rarest_first: np.ndarray, slack: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row, start and stop of all matches for equal-length phrases, given as rows of term numbers."""
        term_indices = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
        candidate_rows = np.flatnonzero((self.terms[term_indices] == terms).all(axis=1))
        base_keys = term_indices << _POSITION_BITS
        anchors = term_indices[candidate_rows, rarest_first[candidate_rows, 0]]
        list_starts = arrays.lengths_to_offsets(self.counts)[anchors] + 1
        sizes = self.counts[anchors]
        for chunk in arrays.slice_by_size(sizes, _CANDIDATE_BATCH_SIZE):
            rows = np.repeat(candidate_rows[chunk], sizes[chunk])
            offsets = rarest_first[rows, 0]
            starts = (
                self.keys[arrays.concat_ranges(list_starts[chunk], sizes[chunk])]
                - base_keys[rows, offsets]
                - offsets
            )
            for rank in range(1, terms.shape[1]):
                offsets = rarest_first[rows, rank]
                is_near = (
                    self.following(base_keys[rows, offsets], starts + offsets - slack)
                    <= starts + offsets + slack
                )
                rows, starts = rows[is_near], starts[is_near]
            yield (
                self._tightest(base_keys, rows, starts, slack)
                if slack
                else (rows, starts, starts + terms.shape[1])
            )

    def _tightest(
        self, base_keys: np.ndarray, rows: np.ndarray, starts: np.ndarray, slack: int
    ) -> tuple[np.ndarray, ...]:
        """Return the minimal matching spans that begin up to ``slack`` words before the candidate starts."""
        width, spans = base_keys.shape[1], []
        for shift in range(slack + 1):
            stops = starts - shift
            for offset in range(width):
                stops = self.following(base_keys[rows, offset], stops) + 1
            latest_starts = stops
            for offset in reversed(range(width)):
                latest_starts = self.preceding(base_keys[rows, offset], latest_starts)
            is_match = (
                (latest_starts == starts - shift)
                & (latest_starts < stops)
                & (stops - latest_starts <= width + slack)
            )
            spans.append(np.stack([rows, latest_starts, stops])[:, is_match])
        return tuple(np.unique(np.hstack(spans), axis=1))

    def matches(self, phrases: pa.RecordBatch, slack: int) -> Iterator[pa.RecordBatch]:
        """Yield the phrase matches that lie within a single document, with document-relative positions."""
        (terms, widths), (order, _) = arrays.flatten_lists(
            phrases["terms"]
        ), arrays.flatten_lists(phrases["rarest_first"])
        for width in np.unique(widths).tolist():
            phrase_nos = phrases["phrase_no"].to_numpy()[widths == width]
            flat_indices = arrays.lengths_to_offsets(widths)[:-1][
                widths == width, None
            ] + np.arange(width)
            for rows, starts, stops in self.intersect(
                terms[flat_indices], order[flat_indices], slack
            ):
                doc_indices = np.searchsorted(self.doc_starts, starts, side="right") - 1
                columns = {
                    "phrase_no": phrase_nos[rows],
                    "doc_no": self.number + doc_indices,
                    "doc_id": self.doc_ids.take(doc_indices),
                }
                columns |= {
                    "start": starts - self.doc_starts[doc_indices],
                    "stop": stops - self.doc_starts[doc_indices],
                }
                yield pa.record_batch(columns).filter(
                    stops <= self.doc_starts[doc_indices + 1]
                )


def _split_by_segment(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Split sorted batches at segment boundaries and between a segment's index entries and its phrases."""
    for batch in batches:
        segments = batch["segment"].to_numpy()
        is_phrase = batch["phrase_no"].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [
                *np.flatnonzero(arrays.mark_run_starts(segments, is_phrase)).tolist(),
                len(batch),
            ]
        ):
            yield segments[start], is_phrase[start], batch[start:stop]


def _search_segments(
    batches: Iterator[pa.RecordBatch], slack: int
) -> Iterator[pa.RecordBatch]:
    """Load one segment's index entries at a time and match its phrases as they stream in."""
    for _, runs in groupby(_split_by_segment(batches), key=itemgetter(0)):
        entries, segment = [], None
        for _, is_phrase, rows in runs:
            if is_phrase:
                segment = segment or _Segment(pa.concat_batches(entries))
                yield from segment.matches(rows, slack)
            else:
                entries.append(rows)
    arrays.release_memory()


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index of a corpus that can be saved and reloaded for later searches."""

    entries: DataFrame

    def write(self, path: str) -> None:
        """Write the index to a new directory as Parquet."""
        self.entries.write.parquet(path, compression="zstd")

    @classmethod
    def read(cls, spark: SparkSession, *paths: str) -> "PositionalIndex":
        """Read and union saved indexes, so that a growing corpus can be indexed incrementally.

        Document numbering continues across paths. A document present in two indexes is counted twice.
        """
        parts, offset = [], 0
        for path in paths:
            part = cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))
            parts.append(part.entries.withColumn("segment", col("segment") + offset))
            offset += part._listings.agg(
                expr("coalesce(max(segment + size(doc_ids)), 0)")
            ).first()[0]
        return cls(reduce(DataFrame.unionByName, parts))

    @property
    def postings(self) -> DataFrame:
        """One row per ``segment`` and ``term``, with its occurrence ``count`` and ascending ``positions``."""
        return self.entries.filter("term IS NOT NULL").select(
            "segment", "term", "count", "positions"
        )

    @property
    def documents(self) -> DataFrame:
        """One row per indexed document, with its ``doc_id``, ``n_words`` and unique surrogate key ``doc_no``."""
        exploded = self._listings.selectExpr(
            "segment", "posexplode(arrays_zip(doc_ids, lengths)) AS (place, doc)"
        )
        return exploded.selectExpr(
            "segment + place AS doc_no",
            "doc.doc_ids AS doc_id",
            "doc.lengths AS n_words",
        )

    @property
    def _listings(self) -> DataFrame:
        return self.entries.filter("count = 0").select("segment", "doc_ids", "lengths")

    def find(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, a materialized DataFrame with a unique ``phrase_no`` and ``words``.

        Returns ``phrase_no``, ``doc_no``, ``doc_id`` and the zero-based word offsets ``start`` (inclusive) and
        ``stop`` (exclusive). Up to ``slack`` other words in total may appear between the phrase's words, which must
        stay in order; only minimal spans, which contain no shorter match, are returned. Matches may overlap but never
        cross documents. An empty phrase matches nothing.
        """
        phrase_terms = phrases.selectExpr(
            "phrase_no", "size(words) AS width", "posexplode(words) AS (offset, term)"
        )
        query_terms = stored(
            phrase_terms.select("term")
            .distinct()
            .withColumn("term_no", monotonically_increasing_id()),
            "terms",
        )
        postings = self.postings.join(query_terms, "term")
        term_counts = stored(
            postings.select("segment", "term_no", "count"), "term-counts"
        )
        frequencies = query_terms.join(
            term_counts.groupBy("term_no").agg(F.sum("count").alias("frequency")),
            "term_no",
        )
        # Skip phrases that contain an out-of-vocabulary word.
        plans = (
            phrase_terms.join(frequencies, "term")
            .groupBy("phrase_no", "width")
            .agg(
                expr(
                    "sort_array(collect_list(struct(offset, term_no))).term_no AS terms"
                ),
                expr(
                    "sort_array(collect_list(struct(frequency, offset))).offset AS rarest_first"
                ),
            )
            .filter("size(terms) = width")
            .selectExpr(
                "phrase_no",
                "terms",
                "rarest_first",
                "terms[rarest_first[0]] AS term_no",
            )
        )
        routed_phrases = salted_join(
            term_counts, stored(plans, "phrase-plans"), ["term_no"], "segment"
        ).drop("term_no", "count")
        return (
            self._listings.unionByName(
                postings.drop("term", "count"), allowMissingColumns=True
            )
            .unionByName(routed_phrases, allowMissingColumns=True)
            .repartition(get_shuffle_partitions(phrases.sparkSession), "segment")
            .sortWithinPartitions("segment", "phrase_no", "term_no")
            .mapInArrow(partial(_search_segments, slack=slack), _MATCH_SCHEMA)
        )


def build_index(docs: DataFrame, segment_bytes: int = 8 << 20) -> PositionalIndex:
    """Build a positional index of ``text``. Terms are stored as strings, so hash collisions cannot affect matches.

    Null and empty texts become documents with no words, and a text longer than ``segment_bytes`` is not split.
    Duplicate rows and rows with duplicate or null ids are indexed as separate documents. Other columns are ignored,
    and empty input produces an empty index.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    numbered = texts.withColumn("doc_no", monotonically_increasing_id())
    entries = numbered.mapInArrow(
        partial(_build_segment_postings, segment_bytes=segment_bytes), _POSTINGS_SCHEMA
    )
    return PositionalIndex(stored(entries, "index"))
