"""Tests for suffix arrays and exact substring deduplication against brute-force sorting and counting."""

import hashlib
import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import queries
from gaugeline.llm.repeats import remove_repeats
from gaugeline.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from tests.llm.corpus import documents, generate_text, collect_dicts, load_sample_texts


def find_repeats_brute_force(rows: list[tuple], window: int) -> list[dict]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = True
        runs = (
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        )
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        retained_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        expected.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(text),
                "spans": spans,
                "kept": retained_bytes,
            }
        )
    return expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20]), min_size=1).map(
        b"".join
    ),
    st.integers(1, 99),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert build_suffix_array(data).tolist() == expected
    lcp_lengths = [
        min(len(commonprefix([text[a:], text[b:]])), limit)
        for a, b in pairwise(expected)
    ]
    assert build_lcp_array(data, np.array(expected), limit).tolist() == [
        0,
        *lcp_lengths,
    ]


def test_merges_sorted_runs():
    runs = [
        np.array([(key,) for key in keys], [("key", int)])
        for keys in ([1, 5, 5], [], [0, 5, 9], [2])
    ]
    assert merge_runs(runs)["key"].tolist() == [0, 1, 2, 5, 5, 5, 9]


@pytest.mark.parametrize(
    "window, shard_bytes, lane_segments",
    [(400, 1 << 19, 512), (400, 3000, 2), (9, 5000, 16)],
)
def test_removes_exactly_the_repeated_windows(
    spark, window, shard_bytes, lane_segments
):
    passage = generate_text(100, 150, "zu")
    rng = random.Random(1)
    window_text = generate_text(101, 200)[:window]
    texts = [
        *(
            f"{generate_text(seed, 9)} {passage[rng.randrange(500) : rng.randrange(500, 1100)]}{seed}"
            for seed in range(25)
        ),
        *(
            f"1{window_text}2",
            f"3{window_text}4",
            f"5{window_text.upper()[1:]}6",
            f"7{window_text.upper()[1:]}8",
        ),
        *(
            generate_text(102, 200)[:300],
            generate_text(102, 200)[300:600],
            generate_text(102, 200)[100:500],
        ),
        *(
            None,
            "",
            "short",
            "z" * window,
            "y" * (window + 1),
            "ab " * 3000,
            "\0" * 900,
            "é" * 500 + "!",
        ),
        *[generate_text(103, 120)] * 12,
        f"{generate_text(104, 90)} {generate_text(105, 40 * window)} {generate_text(104, 90)}",
    ]
    rows = [
        *enumerate(texts),
        (0, generate_text(106, 99)),
        (None, passage),
        (None, generate_text(107, 99)),
    ]
    rows += [(-1, generate_text(108, 99))] * 2
    result = remove_repeats(
        documents(spark, rows),
        window,
        shard_bytes=shard_bytes,
        lane_segments=lane_segments,
    )
    assert sorted(collect_dicts(result), key=str) == sorted(
        find_repeats_brute_force(rows, window), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_sample_corpus_deduplication_matches_brute_force(spark, sample_dir):
    actual_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.repeated_passages(spark, sample_dir))
    }
    for row in find_repeats_brute_force(load_sample_texts(sample_dir), 400):
        retained_bytes = row.pop("kept")
        row |= {
            "n_removed": row["n_bytes"] - len(retained_bytes),
            "n_spans": len(row["spans"]),
            "text": retained_bytes.decode(errors="replace"),
        }
        assert actual_by_id.pop(row["doc_id"]) == row | {
            "kept_sha256": hashlib.sha256(retained_bytes).hexdigest()
        }
    assert not actual_by_id
