"""Near-duplicate vector detection with cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each vector is pseudo-randomly rotated by three rounds of sign flips and fast Hadamard transforms, then hashed to the
nearest signed axis. Several such hashes are concatenated to form its home bucket in a hash table, and multi-probe
lookup also checks the next closest buckets. Candidate pairs are verified by cosine similarity in double precision.

By the triangle inequality, vectors within half the threshold angle of a common centre are all linked. Such a *clique*
is verified against its centre only, so a large group of near-duplicates costs one cosine computation per member.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, mode, size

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

_ROUNDS = 3
# With fewer dimensions, three rounds approximate a random rotation too poorly.
_MIN_WIDTH = 64
_VALUES_PER_CHUNK = 1 << 16
_TRIAL_PAIRS = 2000
# Buckets per vector in each table. This keeps random collisions per vector and table roughly constant.
_SPARSITY = 128
_EPSILON = 1e-12


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the unnormalized Walsh-Hadamard transform of each column in n log n additions; n is a power of two."""
    for level in range(len(columns).bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        ).reshape(columns.shape)
    return columns


def _padded_width(dimensions: int) -> int:
    return max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())


@dataclass(frozen=True)
class CrossPolytopes:
    """An LSH family in which each table concatenates ``polytopes`` hashes and is probed ``probes`` times.

    The last hash uses only ``last_axes`` axes, so that the bucket count can scale with the number of vectors.
    """

    tables: int
    polytopes: int
    last_axes: int
    probes: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, rows: int, dimensions: int, threshold: float, recall: float, probes: int
    ) -> "CrossPolytopes":
        """Build a family with enough hashes to keep buckets sparse and enough tables for ``recall`` at the threshold.

        After rotation, the collision probability depends only on the angle, so it is estimated from random pairs.
        """
        width = _padded_width(dimensions)
        num_buckets = _SPARSITY * max(rows, 1)
        num_full_hashes = math.ceil(math.log(num_buckets, 2 * width)) - 1
        single_table = cls(
            1,
            num_full_hashes + 1,
            math.ceil(num_buckets / (2 * width) ** num_full_hashes / 2),
            probes,
        )
        planes = np.linalg.qr(
            np.random.default_rng(0).standard_normal((_TRIAL_PAIRS, width, 2))
        ).Q
        directions = ([1, 0], [threshold, math.sqrt(1 - threshold**2)])
        left, right = (
            single_table.buckets(planes @ direction)[:, 0] for direction in directions
        )
        miss_rate = (
            np.count_nonzero(
                ~(_probes_home_bucket(left, right) | _probes_home_bucket(right, left))
            )
            + 1
        ) / (_TRIAL_PAIRS + 2)
        return replace(single_table, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def _nearest_axes(
        self, columns: np.ndarray, table: int, polytope: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each rotated vector's nearest signed axes, best first, and their squared gaps to the best axis."""
        sign_bits = arrays.mix64(
            np.arange(len(columns), dtype=np.uint64), hash((self.seed, table, polytope))
        )
        for round_idx in range(_ROUNDS):
            columns = hadamard_transform(
                columns
                * np.where(sign_bits >> round_idx & 1, 1, -1).astype(np.float32)[
                    :, None
                ]
            )
        rotated = np.ascontiguousarray(
            columns[: self.last_axes if polytope == self.polytopes - 1 else None].T
        )
        magnitudes = np.abs(rotated)
        row_indices = np.arange(len(rotated))
        axes = []
        for _ in range(min(self.probes, rotated.shape[1])):
            axes.append(magnitudes.argmax(axis=1))
            magnitudes[row_indices, axes[-1]] = -1
        nearest = np.stack(axes, axis=1)
        values = np.take_along_axis(rotated, nearest, axis=1)
        return (2 * nearest + (values < 0)).astype(np.uint64), (
            np.abs(values[:, :1]) - np.abs(values)
        ) ** 2

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Hash equal-length vectors to bucket keys of shape (vector, table, probe); probe 0 is the home bucket."""
        num_vectors, dimensions = vectors.shape
        columns = np.zeros((_padded_width(dimensions), num_vectors), np.float32)
        columns[:dimensions] = vectors.T
        keys_by_table = []
        for table in range(self.tables):
            keys = arrays.mix64(np.full((num_vectors, 1), dimensions, np.uint64), table)
            costs = np.zeros((num_vectors, 1))
            for polytope in range(self.polytopes):
                axes, axis_costs = self._nearest_axes(columns, table, polytope)
                keys = (keys[:, :, None] ^ axes[:, None]).reshape(num_vectors, -1)
                costs = (costs[:, :, None] + axis_costs[:, None]).reshape(
                    num_vectors, -1
                )
                best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
                keys = arrays.mix64(np.take_along_axis(keys, best, 1))
                costs = np.take_along_axis(costs, best, 1)
            keys_by_table.append(keys)
        return np.stack(keys_by_table, axis=1).view(np.int64)


def _probes_home_bucket(
    query_buckets: np.ndarray, candidate_buckets: np.ndarray
) -> np.ndarray:
    """Return whether each query probes its candidate's home bucket, given the probes of both in one table."""
    return (query_buckets == candidate_buckets[:, :1]).any(axis=1)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to zero-padded rows, each scaled by a power of two so that squaring cannot overflow."""
    values, lengths = arrays.flatten_lists(vectors)
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], family: CrossPolytopes
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = arrays.flatten_lists(batch["vector"])[1]
        for length in np.unique(lengths).tolist():
            same_length = batch.filter(lengths == length)
            for chunk in arrays.slice_by_size(
                np.full(len(same_length), _padded_width(length)), _VALUES_PER_CHUNK
            ):
                buckets = family.buckets(
                    _to_scaled_matrix(same_length["vector"][chunk])
                )
                bucket_lists = arrays.to_list_array(
                    buckets.reshape(-1), np.full(len(buckets), buckets[0].size)
                )
                yield same_length[chunk].append_column("buckets", bucket_lists)


def _filter_first_collisions(
    buckets: np.ndarray,
    ids: np.ndarray,
    tables: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs that collide in no earlier table. For mutual probes, keep only the lower id's."""
    pending = np.arange(len(a))
    is_first = np.zeros(len(a), bool)
    for table in range(buckets.shape[1]):
        queries, candidates = a[pending], b[pending]
        query_buckets = buckets[queries, table]
        candidate_buckets = buckets[candidates, table]
        has_reverse_hit = _probes_home_bucket(candidate_buckets, query_buckets)
        is_current_table = tables[queries] == table
        is_first[pending] = is_current_table & (
            ~has_reverse_hit | (ids[queries] < ids[candidates])
        )
        pending = pending[
            ~(
                is_current_table
                | has_reverse_hit
                | _probes_home_bucket(query_buckets, candidate_buckets)
            )
        ]
        if not len(pending):
            break
    return is_first


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair, in place, in a union-find forest with fully compressed paths."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _verify_candidate_pairs(
    rows: pa.RecordBatch, pairs: Pairs, family: CrossPolytopes, threshold: float
) -> pa.RecordBatch:
    """Verify cross-clique pairs at their first collision, and return a link count and one edge per linked vector."""
    ids, copies, tables, centres = arrays.to_numpy_columns(
        rows, "id", "copies", "table", "centre"
    )
    buckets = arrays.flatten_lists(rows["buckets"])[0].reshape(
        len(rows), family.tables, -1
    )
    vectors = _to_scaled_matrix(rows["vector"])
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for a, b in pairs:
        should_verify = _filter_first_collisions(buckets, ids, tables, a, b) & (
            centres[a] != centres[b]
        )
        a, b = a[should_verify], b[should_verify]
        is_similar = _cosine_similarities(vectors[a], vectors[b]) >= threshold
        a, b = a[is_similar], b[is_similar]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        _union_sets(roots, a, b)
    return pa.record_batch({"a": ids, "b": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _assign_cliques(hashed_df: DataFrame, probes: int, threshold: float) -> DataFrame:
    """Return each ``id`` with its ``copies`` and its clique ``centre``.

    The centre is the most frequent leader of the vector's home buckets if similar enough, otherwise the vector itself.
    """

    @arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            _cosine_similarities(
                *np.split(_to_scaled_matrix(pa.concat_arrays([left, right])), 2)
            )
        )

    home_buckets_df = hashed_df.selectExpr(
        "id", f"explode(filter(buckets, (_, place) -> place % {probes} = 0)) AS bucket"
    )
    vectors_df = hashed_df.select("id", "vector")
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _EPSILON
    leaders_df = find_most_frequent_leaders(
        with_bucket_leaders(home_buckets_df), least_meetings=2
    )
    pairs_df = leaders_df.join(vectors_df.toDF("a", "one"), "a").join(
        vectors_df.toDF("b", "other"), "b"
    )
    matched_df = pairs_df.filter(
        cosine_similarity("one", "other") >= half_angle_cosine
    ).selectExpr("a AS id", "b")
    return hashed_df.join(matched_df, "id", "left").selectExpr(
        "id", "copies", "coalesce(b, id) AS centre"
    )


def _build_bucket_members(
    hashed_df: DataFrame, cliques_df: DataFrame, probes: int
) -> DataFrame:
    """Mark each bucket's queries (``seeks``) and candidates (``offers``), avoiding a self-join of its largest clique.

    That clique's members query a secondary bucket (``~bucket``) whose only candidates are the vectors outside it.
    """
    probes_df = hashed_df.join(cliques_df, "id").selectExpr(
        "id", "centre", "posexplode(buckets) AS (place, bucket)"
    )
    mixed_df = stored(
        filter_mixed_buckets(probes_df, "centre"), "mixed-buckets"
    ).withColumn("home", col("place") % probes == 0)
    roles_expr = "stack(2, bucket, outside, home, ~bucket, NOT outside, outside AND home) AS (bucket, seeks, offers)"
    return mixed_df.selectExpr(
        "id", "centre", f"place DIV {probes} AS table", roles_expr
    ).filter("seeks OR offers")


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    probes: int = 4,
    lane_rows: int = 256,
) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``threshold``.

    ``recall`` applies to pairs exactly at the threshold; more similar pairs have higher recall.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    minimum id in its connected component) and a ``kept`` flag. Exact duplicates are hashed and compared only once.

    Rows with a null id, or whose ``embedding`` is null, empty, all zeros or has a null or non-finite element, are
    kept and never linked. Vectors of different lengths are never linked. Repeated rows count as exact duplicates.
    Other columns are ignored, and an empty input gives an empty result.
    """
    vectors_df = embeddings_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_valid = "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    distinct_df = (
        vectors_df.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    )
    distinct_df = stored(distinct_df, "distinct-vectors")
    num_vectors, dimensions = distinct_df.agg(
        count("*"), mode(size("vector"), deterministic=True)
    ).first()
    family = CrossPolytopes.sized_for(
        num_vectors, dimensions or 1, threshold, recall, probes
    )

    hashed_df = distinct_df.repartition(
        get_shuffle_partitions(vectors_df.sparkSession), "id"
    ).mapInArrow(
        partial(_assign_buckets, family=family),
        "vector array<double>, id long, copies long, buckets array<long>",
    )
    hashed_df = stored(hashed_df, "hashed-vectors")
    cliques_df = stored(_assign_cliques(hashed_df, probes, threshold), "cliques")
    members_df = _build_bucket_members(hashed_df, cliques_df, probes)
    verify_pairs = partial(_verify_candidate_pairs, family=family, threshold=threshold)
    links_df = stored(
        compare_in_buckets(
            members_df, hashed_df, verify_pairs, "a long, b long, links long", lane_rows
        ),
        "links",
    )

    clique_sizes_df = aggregate_for_skew_join(
        cliques_df, "centre", F.sum("copies").alias("size")
    )
    links_df = links_df.union(
        cliques_df.join(clique_sizes_df, "centre").selectExpr(
            "id", "centre", "size - 1"
        )
    )
    link_counts_df = links_df.groupBy(col("a").alias("id")).agg(
        F.sum("links").alias("links")
    )
    components_df = connected_components(links_df).withColumnRenamed("node", "id")
    labeled_df = distinct_df.join(link_counts_df, "id").join(
        components_df, "id", "left"
    )
    return (
        vectors_df.join(labeled_df, "vector", "left")
        .selectExpr(
            "vec_id",
            "nvl2(vec_id, coalesce(links, 0), 0) AS n_links",
            "nvl2(vec_id, coalesce(component, id, vec_id), NULL) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
