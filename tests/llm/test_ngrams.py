"""Tests that a word's hash depends on all of its bytes and is independent of adjacent words."""

import pyarrow as pa

from gaugeline.llm.ngrams import hash_words


def test_words_differing_by_one_byte_or_length_have_distinct_hashes():
    words = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
        for char in ("a", "b", "\0", "é")
    }
    assert len(set(hash_words(pa.array(sorted(words))).tolist())) == len(words)


def test_hash_is_independent_of_adjacent_words():
    words = pa.array(["abcdefghijklmnopqrstuvwxyz"[:size] for size in range(1, 27)])
    assert hash_words(words).tolist() == [
        hash_words(words[i : i + 1]).item() for i in range(len(words))
    ]


def test_empty_input_returns_no_hashes():
    assert hash_words(pa.array([], pa.string())).size == 0
