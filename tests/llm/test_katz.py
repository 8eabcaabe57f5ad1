"""Tests for the Katz backoff model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import numpy as np
import pytest

from gaugeline.llm.katz import (
    MAX_DISCOUNTED_COUNT,
    good_turing_discount_amounts,
    train_katz,
)
from tests.llm.corpus import documents, collect_dicts

BEGIN, END, UNKNOWN = "begin", "end", "unknown"


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [*[BEGIN] * (order - 1), *(text or "").encode().lower().split(), END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def fit_reference_model(texts: list, order: int):
    """Fit an in-memory Katz model and return its P(word | context) function and unigram counts."""
    counts_by_context = defaultdict(Counter)
    discounts_by_order = {}
    for n in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, n))
        discounts_by_order[n] = [
            0,
            *good_turing_discount_amounts(
                np.bincount(list(counts.values()), minlength=9)[1:]
            ),
        ]
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def get_probs_and_backoff(context: tuple) -> tuple[dict, float]:
        counts = counts_by_context[context]
        discounts = discounts_by_order[len(context) + 1]
        discounted = {
            word: count - (discounts[count] if count <= MAX_DISCOUNTED_COUNT else 0)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        lower_order_mass = (
            sum(probability(context[1:], word) for word in counts) if context else 0
        )
        return {word: count / total for word, count in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_order_mass)

    def probability(context: tuple, word) -> float:
        seen_probs, backoff = get_probs_and_backoff(context)
        return seen_probs.get(word) or backoff * (
            probability(context[1:], word) if context else 1
        )

    return probability, counts_by_context[()]


def generate_zipf_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.45))}" for _ in range(n_words))


TRAINING_TEXTS = [
    *(generate_zipf_text(seed, 80) for seed in range(120)),
    *["new york"] * 9,
    None,
    "",
    "É é\xa0x\x0by",
    "la " * 4000,
]


def test_total_discount_equals_singleton_count():
    count_frequencies = np.array([1000.0, 300, 140, 80, 50, 35, 200])
    discounts = good_turing_discount_amounts(count_frequencies)
    assert discounts[0] == pytest.approx(1 - (0.6 - 0.21) / (1 - 0.21))
    assert count_frequencies[:MAX_DISCOUNTED_COUNT] @ discounts == pytest.approx(1000)
    assert good_turing_discount_amounts(np.zeros(7)).tolist() == [0.5, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "context",
    [(BEGIN, BEGIN), (b"w1", b"w1"), (b"w2", b"w9"), (BEGIN, b"new"), (b"no", b"such")],
)
def test_conditional_probabilities_sum_to_one(context):
    probability, vocabulary = fit_reference_model(TRAINING_TEXTS, 3)
    assert sum(
        probability(context, word) for word in [*vocabulary, UNKNOWN]
    ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(
    "order, layout", [(3, {"shard_tokens": 900, "max_frequent_words": 20}), (2, {})]
)
def test_scores_match_reference_model(spark, order, layout):
    model = train_katz(documents(spark, enumerate(TRAINING_TEXTS)), order, **layout)
    texts = [
        *TRAINING_TEXTS[100:],
        *(generate_zipf_text(-seed, 60) for seed in range(1, 20)),
        "new jersey",
        generate_zipf_text(999, 50_000),
    ]
    rows = [
        *enumerate(texts),
        (-7, "w1 w2"),
        (-7, "w1 w2"),
        (None, "w3"),
        (2**62, "w1"),
    ]
    ngrams_by_doc = defaultdict(list)
    for doc_id, text in rows:
        ngrams_by_doc[doc_id] += extract_ngrams(text, order)
    probability, counts = fit_reference_model(TRAINING_TEXTS, order)
    expected = {
        key: sum(math.log10(probability(ngram[:-1], ngram[-1])) for ngram in ngrams)
        for key, ngrams in ngrams_by_doc.items()
    }
    assert dict(model.score(documents(spark, rows)).collect()) == pytest.approx(
        expected, rel=1e-9
    )

    baseline = collect_dicts(model.unigram_baseline(documents(spark, rows)))
    assert len(baseline) == len(ngrams_by_doc)
    for row in baseline:
        token_counts = np.array(
            [counts[ngram[-1]] for ngram in ngrams_by_doc[row.pop("doc_id")]]
        )
        base_score = np.log10(
            (token_counts + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
        ).sum()
        assert list(row.values()) == pytest.approx(
            [len(token_counts), (token_counts > 0).sum(), counts.total(), base_score],
            rel=1e-9,
        )


def test_missing_shard_raises_instead_of_loading_as_empty(spark, tmp_path):
    folder = train_katz(documents(spark, [(1, "a b")]), order=1).levels[0].folder
    shard = int(folder.written["counts"].argmax())
    assert (
        folder.load("counts", shard, 2).size
        and not folder.load("counts", 10**6, 2).size
    )
    with pytest.raises(FileNotFoundError, match=f"Shard {shard} "):
        replace(folder, path=str(tmp_path)).load("counts", shard, 2)


def test_handles_empty_input(spark):
    untrained = train_katz(documents(spark, []), order=2)
    assert collect_dicts(untrained.score(documents(spark, [(1, "a b")]))) == [
        {"doc_id": 1, "score": 0.0}
    ]
    assert untrained.score(documents(spark, [])).isEmpty()
