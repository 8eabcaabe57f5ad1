"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from gaugeline.llm import queries
from gaugeline.llm.minhash import (
    MinHashConfig,
    find_near_duplicate_groups,
    compute_similarity_sketches,
)
from tests.llm.corpus import (
    documents,
    find_component_ids,
    generate_text,
    load_sample_texts,
)


def extract_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def mutate_text(text: str, seed: int, n_changes: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"x{seed}y{i}"
    return " ".join(words)


def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity():
    elements = np.random.default_rng(0).integers(0, 2**63, 1200, np.uint64)
    sets = [
        elements[:1],
        elements[:1],
        elements[:900],
        elements[300:],
        elements[:3],
        elements[1:4],
    ]
    sketches = compute_similarity_sketches(
        np.concatenate(sets), np.array(list(map(len, sets))), 512
    )
    assert (sketches != np.iinfo(np.uint64).max).all()
    assert (sketches[::2] == sketches[1::2]).mean(axis=1) == pytest.approx(
        [1, 0.5, 0.5], abs=0.07
    )


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    unique_words = [f"w{number}" for number in range(400)]
    texts = [
        *(generate_text(seed, 40) for seed in range(15)),
        *[generate_text(20, 60)] * 30,
        *(mutate_text(generate_text(21, 150), seed, seed % 14) for seed in range(60)),
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 200, 8)),
        *(" ".join(unique_words[350 : 349 + width + size]) for size in (4, 5, 7)),
        *(
            None,
            "",
            " \t\n",
            "one",
            "ONE\x0b",
            "É",
            "é",
            "a\xa0b",
            "a b",
            "la " * 50,
            "la " * 90,
        ),
        *(generate_text(22, 60_000), mutate_text(generate_text(22, 60_000), 1, 500)),
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    shingles = {
        doc_id: extract_shingles(text, width) for doc_id, text in zip(ids, texts)
    }
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]) > 0
    ]
    component_ids = find_component_ids(ids, edges)
    result = find_near_duplicate_groups(
        documents(spark, zip(ids, texts)), MinHashConfig(width, lane_rows=8)
    )
    assert sorted(result.collect()) == [
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i)
        for i in sorted(ids)
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(2, "a b c"), (2, "a b c"), (3, "a b c"), (None, "a b c"), (None, None)]
    actual = (
        find_near_duplicate_groups(documents(spark, rows))
        .select("doc_id", "component_id", "kept")
        .collect()
    )
    assert sorted(actual, key=str) == [
        (2, 2, True),
        (2, 2, True),
        (3, 2, False),
        *[(None, None, True)] * 2,
    ]


def test_id_shared_by_two_texts_merges_their_groups(spark):
    rows = [
        (1, "a b c"),
        (5, "a b c"),
        (5, "x y z"),
        (5, None),
        (7, "x y z"),
        (9, "other"),
    ]
    actual = (
        find_near_duplicate_groups(documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(actual) == [(1, 1), (5, 1), (5, 1), (5, 1), (7, 1), (9, 9)]


def test_finds_pairs_at_similarity_threshold(spark):
    # Each pair shares 80 of its 100 five-word shingles.
    texts = [
        " ".join(f"p{pair}w{word}" for word in range(shift, shift + 94))
        for pair in range(1000)
        for shift in (0, 10)
    ]
    assert (
        find_near_duplicate_groups(documents(spark, enumerate(texts)))
        .filter("NOT kept")
        .count()
        >= 995
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    shingles = {
        doc_id: extract_shingles(text, 2)
        for doc_id, text in load_sample_texts(sample_dir)
    }
    candidates = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if 0.8 <= len(shingles[a]) / max(len(shingles[b]), 1) <= 1.25
    )
    component_ids = find_component_ids(
        shingles,
        [
            (a, b)
            for a, b in candidates
            if 9 * len(shingles[a] & shingles[b])
            >= 4 * (len(shingles[a]) + len(shingles[b]))
        ],
    )
    expected = [
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i)
        for i in sorted(shingles)
    ]
    assert sorted(queries.similar_documents(spark, sample_dir).collect()) == expected


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
