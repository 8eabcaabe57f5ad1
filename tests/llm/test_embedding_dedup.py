"""Tests for embedding near-duplicate detection against a brute-force pairwise comparison."""

from dataclasses import replace

import numpy as np
import pandas as pd

from gaugeline.llm import queries
from gaugeline.llm.embedding_dedup import (
    CrossPolytopes,
    hadamard_transform,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import find_component_ids, with_clashing_columns
from tests.support import make_df


def collect_duplicate_groups(spark, rows, **options) -> list[tuple]:
    embeddings = with_clashing_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>")
    )
    return list(
        map(tuple, find_near_duplicate_vectors(embeddings, **options).collect())
    )


def make_pairs_with_cosine(cosine: float, count: int, seed: int) -> np.ndarray:
    planes = np.linalg.qr(np.random.default_rng(seed).standard_normal((count, 48, 2))).Q
    return np.concatenate([planes @ [3, 0], planes @ [cosine, np.sqrt(1 - cosine**2)]])


def test_hadamard_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert (hadamard_transform(np.eye(8)) == np.kron(h2, np.kron(h2, h2))).all()


def test_link_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((3, 48))
    chain = [
        np.cos(angle) * centres[1] + np.sin(angle) * centres[2]
        for angle in np.arange(0, 3, 0.3)
    ]
    vectors = np.vstack(
        [
            centres[0] + 0.3 * rng.standard_normal((80, 48)),
            chain,
            rng.standard_normal((40, 48)),
        ]
    )
    near_duplicates = vectors[
        [1] * 40 + [2] * 15 + [85] * 9
    ] + 0.1 * rng.standard_normal((64, 48))
    vectors = rng.permutation(
        np.vstack([vectors, near_duplicates, vectors[[0] * 20 + [85, 100]]])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = find_component_ids(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(unit_vectors))
    ]
    assert (
        sorted(
            collect_duplicate_groups(
                spark, enumerate(vectors.tolist()), recall=1 - 1e-7, lane_rows=16
            )
        )
        == expected
    )


def test_meets_recall_at_threshold_without_false_positives(spark):
    vectors = np.vstack(
        [
            make_pairs_with_cosine(0.9 + 1e-9, 700, seed=1),
            make_pairs_with_cosine(0.9 - 1e-9, 100, seed=2),
        ]
    )
    link_counts = np.array(
        [
            n_links
            for _, n_links, _, _ in sorted(
                collect_duplicate_groups(spark, enumerate(vectors.tolist()))
            )
        ]
    )
    assert (
        link_counts.max() == 1
        and link_counts[:1400].mean() >= 0.98
        and not link_counts[1400:].any()
    )


def test_random_collision_rate_per_table_is_stable_as_row_count_grows():
    def measure_collisions_per_vector(n_rows: int) -> float:
        single_table_lsh = replace(
            CrossPolytopes.sized_for(n_rows, 64, 0.9, 0.995, probes=4), tables=1
        )
        vectors = np.random.default_rng(n_rows).standard_normal(
            (n_rows // 1000, 1000, 64)
        )
        _, bucket_sizes = np.unique(
            [single_table_lsh.buckets(batch)[:, 0, 0] for batch in vectors],
            return_counts=True,
        )
        return (bucket_sizes * (bucket_sizes - 1)).sum() / n_rows

    rates = [
        measure_collisions_per_vector(n_rows) for n_rows in (4000, 20_000, 100_000)
    ]
    assert max(rates) < min(0.1, 2 * min(rates))


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    embeddings = pd.read_parquet(f"{sample_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = find_component_ids(ids, ids[np.argwhere(adjacency)].tolist())
    expected = [
        (i, degree - 1, component_ids[i], component_ids[i] == i)
        for i, degree in zip(ids, adjacency.sum(axis=1))
    ]
    assert sorted(queries.similar_embeddings(spark, sample_dir).collect()) == expected


def test_counts_links_in_large_group_without_materializing_pairs(spark):
    vectors = 1 + 0.03 * np.random.default_rng(3).standard_normal((20_000, 16))
    assert {
        row[1:3] for row in collect_duplicate_groups(spark, enumerate(vectors.tolist()))
    } == {(19_999, 0)}


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, None]),
        *[(20, 2, 20, True)] * 2,
        (21, 2, 20, False),
    ]
    assert sorted(
        collect_duplicate_groups(spark, [*rows, (None, [1.0, 0.0])]), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_groups(spark):
    assert collect_duplicate_groups(spark, []) == []
