"""Tests for cross-parsing against a brute-force substring search, and for language prediction on held-out texts."""

import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm.language_id import (
    count_phrases,
    fit_languages,
    build_suffix_automaton,
)
from tests.llm.corpus import documents, generate_text


def count_phrases_brute_force(text: bytes, reference: bytes) -> int:
    n_phrases = start = 0
    for i in range(len(text)):
        if i == 0 or text[start : i + 1] not in reference:
            n_phrases, start = n_phrases + 1, i
    return n_phrases


def predict_languages(spark, model, texts: list) -> list[tuple]:
    return [
        tuple(prediction)
        for (prediction,) in documents(spark, enumerate(texts))
        .select(model.guess("text"))
        .collect()
    ]


@settings(deadline=None, database=None)
@given(
    st.text("ab é", min_size=1, max_size=80),
    st.lists(st.text("abc é", min_size=1), min_size=1),
    st.integers(1, 60),
)
def test_automaton_phrase_counts_match_brute_force(reference, texts, repeats):
    texts = [text.encode() * repeats for text in texts]
    [counts] = count_phrases(
        [np.frombuffer(text, np.uint8) for text in texts],
        [build_suffix_automaton(reference.encode())],
    )
    assert counts.tolist() == [
        count_phrases_brute_force(text, reference.encode()) for text in texts
    ]


def test_single_phrase_can_span_entire_text():
    text = generate_text(0, 900).encode()
    assert count_phrases(
        [np.frombuffer(text, np.uint8)], [build_suffix_automaton(text)]
    ).tolist() == [[1]]


def test_predictions_match_brute_force(spark):
    def normalize(text: str) -> bytes:
        return re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text} ".lower().encode())

    def estimate_cross_entropy(text: str, lang: str) -> float:
        return count_phrases_brute_force(
            normalize(text), normalize(references[lang])
        ) * math.log2(len(normalize(references[lang])))

    references = {lang: generate_text(0, 400, lang) for lang in ("ka", "zu")}
    model = fit_languages(
        documents(spark, [(0, text, lang) for lang, text in references.items()]),
        excerpt_chars=10_000,
    )
    mixed_texts = [
        f"{generate_text(n_ka, n_ka, 'ka')}, {generate_text(n_ka, 200 - n_ka, 'zu')}"
        for n_ka in range(60, 180, 3)
    ]
    expected = [
        min(references, key=lambda lang: estimate_cross_entropy(text, lang))
        for text in mixed_texts
    ]
    assert [
        lang for lang, _ in predict_languages(spark, model, mixed_texts)
    ] == expected and len(set(expected)) == 2


def test_keeps_most_frequent_languages_when_over_limit(spark):
    docs = documents(
        spark, [(i, generate_text(i, 9), lang) for i, lang in enumerate("abccdde")]
    )
    assert fit_languages(docs, max_excerpts=3).languages == ("a", "c", "d")


def test_handles_unseen_and_edge_case_texts(spark):
    training_rows = [
        (i, generate_text(i, 60, lang), lang)
        for i, lang in enumerate(["ka"] * 40 + ["zu"] * 4)
    ]
    invalid_rows = [(None, None, "xx"), (1, "12", "xx"), (2, "ka", None)]
    model = fit_languages(
        documents(spark, [*training_rows, *training_rows, *invalid_rows])
    )
    assert model.languages == ("ka", "zu")
    texts = [
        generate_text(seed, n_words, lang).upper()
        for seed, n_words in enumerate((8, 40, 90_000), 99)
        for lang in model.languages
    ]
    *predictions, unseen_script_prediction = predict_languages(
        spark, model, [*texts, None, "", "1 + 2 ½", "漢字だけの文章"]
    )
    expected = [(lang, pytest.approx(1, abs=0.1)) for lang in model.languages * 3]
    assert (
        predictions == expected + [("und", 0)] * 3 and unseen_script_prediction[1] < 0.1
    )


def test_tie_returns_first_language_with_half_score(spark):
    model = fit_languages(
        documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    )
    assert predict_languages(spark, model, ["same words"]) == [("a", 0.5)]


def test_training_sample_size_is_bounded(spark):
    docs = documents(
        spark,
        [
            (i, generate_text(i, 99, lang), lang)
            for i, lang in enumerate(["ka", "zu"] * 30)
        ],
    )
    assert (
        sum(fit_languages(docs, excerpt_chars=50, max_excerpts=6).training_bytes)
        < 6 * 70
    )


def test_handles_empty_input(spark):
    untrained = fit_languages(documents(spark, []))
    assert (
        predict_languages(spark, untrained, ["words"]) == [("und", 0)]
        and predict_languages(spark, untrained, []) == []
    )
