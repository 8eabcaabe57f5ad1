"""Near-duplicate detection using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding.

1. Sketch each text's shingles and deduplicate exact copies to a single representative.
2. Bucket representatives by band hash. Verify each against its most frequent bucket leader, which connects a group
   of any size with one comparison per member.
3. Search buckets that still contain multiple components for cross-component edges until no candidates remain.

Every edge is verified against the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, first, lit, sha2, unhex

from gaugeline.llm import arrays
from gaugeline.llm.frames import get_shuffle_partitions, stored
from gaugeline.llm.tiles import (
    Pairs,
    compare_in_buckets,
    filter_mixed_buckets,
    find_most_frequent_leaders,
    with_bucket_leaders,
)
from gaugeline.operators.graphs import connected_components
from gaugeline.operators.skew import aggregate_for_skew_join

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 12
_PARITY_BITS = 4096
# Probability that the sketch agreement filter drops a true match before verification.
_MISS_PROBABILITY = 1e-6
# A leader that shares fewer bands than this is rarely a match, so it is left to the cross-component search.
_LEADER_BANDS = 3
_FIRST_QUOTA, _QUOTA_GROWTH = 4, 32


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, a pair with similarity exactly 0.8 has a 1 in 17,000 chance of sharing no bucket.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    lane_rows: int = 512

    @property
    def bins(self) -> int:
        """Number of bins in a sketch."""
        return self.bands * self.band_rows

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether ``intersection`` / ``union`` meets the threshold, using exact integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator()
        return intersection * threshold.denominator >= union * threshold.numerator


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
    words = arrays.encode_words(texts)
    offsets = arrays.lengths_to_offsets(words.lengths + shingle_size - 1)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], words.lengths)] = arrays.hash_strings(
        words.distinct
    )[words.indices]
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    hashes = arrays.hash_rows(
        (padded[shift : shift + offsets[-1]] for shift in range(shingle_size)),
        offsets[-1],
    )
    hashes = hashes[arrays.concat_ranges(offsets[:-1], counts)]
    for text_hashes in np.split(hashes, np.cumsum(counts)):
        text_hashes.sort()
    text_indices = np.repeat(np.arange(len(texts)), counts)
    is_first = arrays.mark_run_starts(text_indices, hashes)
    return hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def compute_similarity_sketches(
    elements: np.ndarray, sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute one sketch per set. Two sketches match in a bin with probability equal to the sets' Jaccard similarity.

    Each round hashes every element to a bin, and each bin keeps the minimum value from the earliest round. A set is
    done once it has no empty bins, which takes one round for large sets. From round ``num_bins`` on, all elements are
    assigned to each bin in turn, which guarantees that every bin of a non-empty set is eventually filled.
    """
    sketches = np.full((len(sizes), num_bins), _EMPTY_BIN, np.uint64)
    unfilled = np.flatnonzero(sizes)
    for round_index in range(2 * num_bins):
        if not len(unfilled):
            break
        hashes = arrays.mix64(elements, round_index)
        bin_indices = (
            (hashes % num_bins).view(np.int64)
            if round_index < num_bins
            else round_index - num_bins
        )
        values = (hashes >> _ROUND_BITS) | np.uint64(round_index << (64 - _ROUND_BITS))
        np.minimum.at(
            sketches.reshape(-1),
            np.repeat(unfilled * num_bins, sizes[unfilled]) + bin_indices,
            values,
        )
        has_empty_bin = sketches[unfilled].max(axis=1) == _EMPTY_BIN
        elements = elements[np.repeat(has_empty_bin, sizes[unfilled])]
        unfilled = unfilled[has_empty_bin]
    return sketches


def _compute_parity_bitmaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set by flipping one bit per element.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    flip_counts = np.zeros(len(sizes) * _PARITY_BITS, np.uint8)
    bit_indices = np.repeat(np.arange(len(sizes)) * _PARITY_BITS, sizes) + (
        elements & (_PARITY_BITS - 1)
    ).view(np.int64)
    np.add.at(flip_counts, bit_indices, np.uint8(1))
    return np.packbits(flip_counts & 1).reshape(len(sizes), -1)


def _sketch_texts(texts_df: DataFrame, settings: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            shingles, sizes = compute_shingle_sets(
                batch["text"], settings.shingle_words
            )
            sketches = compute_similarity_sketches(shingles, sizes, settings.bins)
            band_indices = np.tile(
                np.arange(settings.bands, dtype=np.uint64), len(batch)
            )
            buckets = arrays.hash_rows(
                (band_indices, *sketches.reshape(-1, settings.band_rows).T),
                len(band_indices),
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "digest": batch["digest"],
                    "n_shingles": sizes,
                    "buckets": arrays.to_list_array(
                        buckets.view(np.int64), np.full(len(batch), settings.bands)
                    ),
                    "low_bytes": arrays.matrix_to_binary(sketches.astype(np.uint8)),
                    "parities": arrays.matrix_to_binary(
                        _compute_parity_bitmaps(shingles, sizes)
                    ),
                }
            )

    schema = "id long, digest binary, n_shingles long, buckets array<long>, low_bytes binary, parities binary"
    return texts_df.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
        sketch_batches, schema
    )


def _verify_pairs(
    pairs: DataFrame, texts_df: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the id pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            shingle_sets = [
                compute_shingle_sets(batch[name], settings.shingle_words)
                for name in ("text", "other")
            ]
            set_pairs = zip(
                *(
                    np.split(shingles, np.cumsum(sizes)[:-1])
                    for shingles, sizes in shingle_sets
                )
            )
            intersection = np.array(
                [
                    len(np.intersect1d(left, right, assume_unique=True))
                    for left, right in set_pairs
                ]
            )
            union = sum(sizes for _, sizes in shingle_sets) - intersection
            yield batch.select(["a", "b"]).filter(settings.reached(intersection, union))

    text_pairs_df = pairs.join(texts_df.toDF("a", "text"), "a").join(
        texts_df.toDF("b", "other"), "b"
    )
    return text_pairs_df.mapInArrow(verify_batches, "a long, b long")


def _select_top_candidates(
    rows: pa.RecordBatch, pairs: Pairs, settings: MinHashConfig, quota: int
) -> pa.RecordBatch:
    """Return the top ``quota`` candidates from other components for each probe row (``seeks``).

    ``more`` flags probe rows whose candidates were truncated. The size and parity filters never drop a true match.
    The sketch filter is probabilistic, with a cutoff derived from Hoeffding's inequality.
    """
    ids, components, is_probe, sizes = arrays.to_numpy_columns(
        rows, "id", "component", "seeks", "n_shingles"
    )
    low_bytes = arrays.binary_to_matrix(rows["low_bytes"], np.uint8)
    parities = arrays.binary_to_matrix(rows["parities"], np.uint64)
    min_matching_bins = settings.bins * settings.threshold - math.sqrt(
        settings.bins * math.log(1 / _MISS_PROBABILITY) / 2
    )
    buckets = rows["bucket"].to_numpy()
    results = [(ids[:0], ids[:0], ids[:0], is_probe[:0])]
    for a, b in pairs:
        is_candidate = (components[a] != components[b]) & (
            ~is_probe[b] | (ids[b] < ids[a])
        )
        is_candidate &= settings.reached(
            np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        )
        a, b = a[is_candidate], b[is_candidate]
        sketches_agree = (low_bytes[a] == low_bytes[b]).sum(
            axis=1, dtype=np.int16
        ) >= min_matching_bins
        a, b = a[sketches_agree], b[sketches_agree]
        hamming = np.bitwise_count(parities[a] ^ parities[b]).sum(
            axis=1, dtype=np.int64
        )
        order = np.lexsort((ids[b], hamming, a))
        order = order[
            settings.reached(
                sizes[a] + sizes[b] - hamming, sizes[a] + sizes[b] + hamming
            )[order]
        ]
        a, b = a[order], b[order]
        group_start = np.searchsorted(a, a)
        group_end = np.searchsorted(a, a, side="right")
        in_quota = np.arange(len(a)) - group_start < quota
        results.append(
            (
                ids[a[in_quota]],
                ids[b[in_quota]],
                buckets[a[in_quota]],
                (group_end - group_start > quota)[in_quota],
            )
        )
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*results)],
        ["a", "b", "bucket", "more"],
    )


def _find_candidate_pairs(
    collisions_df: DataFrame,
    labels_df: DataFrame,
    sketches_df: DataFrame,
    settings: MinHashConfig,
    quota: int,
) -> DataFrame:
    """Find candidate pairs across components that share a bucket, skipping pairs within its largest component."""
    members_df = collisions_df.join(
        labels_df.withColumnRenamed("node", "id"), "id", "left"
    ).selectExpr("bucket", "id", "coalesce(component, id) AS component")
    mixed_buckets_df = stored(
        filter_mixed_buckets(members_df, "component"), "mixed-buckets"
    )
    roles_df = mixed_buckets_df.selectExpr(
        *members_df.columns, "outside AS seeks", "true AS offers"
    )
    signatures_df = sketches_df.select("id", "n_shingles", "low_bytes", "parities")
    select_candidates = partial(_select_top_candidates, settings=settings, quota=quota)
    return compare_in_buckets(
        roles_df,
        signatures_df,
        select_candidates,
        "a long, b long, bucket long, more boolean",
        settings.lane_rows,
    )


def _find_connected_components(
    sketches_df: DataFrame, texts_df: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the ``component`` of each matched representative (``node``), omitting each component's minimum id."""
    repartitioned_df = sketches_df.select("id", "buckets").repartition(
        get_shuffle_partitions(sketches_df.sparkSession), "id"
    )
    exploded_df = repartitioned_df.select("id", explode("buckets").alias("bucket"))
    collisions_df = stored(with_bucket_leaders(exploded_df), "shared-buckets")
    texts_df = stored(
        texts_df.join(
            collisions_df.select("id").distinct(), "id", "left_semi"
        ).distinct(),
        "compared-texts",
    )
    leader_pairs_df = find_most_frequent_leaders(
        collisions_df, min(_LEADER_BANDS, settings.bands)
    )
    labels_df = connected_components(
        stored(_verify_pairs(leader_pairs_df, texts_df, settings), "links")
    )
    quota = _FIRST_QUOTA
    while not (
        pairs := stored(
            _find_candidate_pairs(
                collisions_df, labels_df, sketches_df, settings, quota
            ),
            "open-pairs",
        )
    ).isEmpty():
        edges_df = stored(
            _verify_pairs(pairs.select("a", "b").distinct(), texts_df, settings),
            "links",
        )
        if not edges_df.isEmpty():
            labels_df = connected_components(
                edges_df.union(labels_df.select("node", "component"))
            )
        pending_buckets_df = pairs.filter("more").select("bucket")
        if pending_buckets_df.isEmpty():
            break
        collisions_df = collisions_df.join(
            aggregate_for_skew_join(pending_buckets_df, "bucket"), "bucket"
        )
        quota = quota * _QUOTA_GROWTH
    return labels_df


def _merge_components_by_id(groups_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Merge components that contain rows with the same document id."""
    duplicate_ids_df = stored(
        ids_df.dropna().toDF("doc_id").groupBy("doc_id").count().filter("count > 1"),
        "shared-ids",
    )
    if duplicate_ids_df.isEmpty():
        return groups_df
    edges_df = (
        groups_df.join(duplicate_ids_df, "doc_id", "left_semi")
        .selectExpr("doc_id AS a", "component_id AS b")
        .filter("a != b")
    )
    merged_df = connected_components(
        stored(edges_df.distinct(), "links")
    ).withColumnRenamed("node", "component_id")
    label = coalesce("component", "component_id")
    relabelled_df = groups_df.join(merged_df, "component_id", "left").withColumn(
        "component_id", label
    )
    return relabelled_df.select(groups_df.columns)


def find_near_duplicate_groups(
    docs_df: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its group) and ``kept`` flag.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size yields
    a single shingle of all its words. A null or blank text has no shingles and matches nothing. Texts are never
    truncated, and the threshold is inclusive. Rows that share an id are treated as one document with the union of
    their matches, and each still gets an output row. A row with a null id matches nothing and is kept. Other columns
    are ignored, and empty input produces an empty result.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("long").alias("id"), coalesce("text", lit("")).alias("text")
    )
    sketches_df = stored(_sketch_texts(texts_df, settings), "sketches")
    eligible_df = sketches_df.filter("n_shingles > 0 AND id IS NOT NULL")
    sketch_aggs = (
        first(name).alias(name) for name in sketches_df.drop("id", "digest").columns
    )
    deduped_df = stored(
        eligible_df.groupBy("digest").agg(F.min("id").alias("id"), *sketch_aggs),
        "representatives",
    )
    digest_labels_df = deduped_df.selectExpr("digest", "id AS node").join(
        _find_connected_components(deduped_df, texts_df, settings), "node", "left"
    )
    groups_df = sketches_df.join(digest_labels_df, "digest", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "nvl2(id, coalesce(component, node, id), NULL) AS component_id",
    )
    return _merge_components_by_id(groups_df, sketches_df.select("id")).withColumn(
        "kept", expr("doc_id <=> component_id")
    )
