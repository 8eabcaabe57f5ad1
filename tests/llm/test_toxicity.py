"""Test block-max search against a dense matrix product, and toxicity scoring on held-out texts."""

import re
from collections import Counter

import numpy as np
import pytest

from gaugeline.llm.block_max import BlockMaxIndex
from gaugeline.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import make_df

# Synthetic insults used only for testing.
INSULTS = ["Grobwit", "grobnik", "grobface", "SNARFLE!", "“plonk”", "dweezil"]


def make_text(seed: int) -> str:
    insults = [INSULTS[seed // 4 % 6], INSULTS[seed // 24 % 6]] if seed % 4 == 0 else []
    return " ".join(
        [generate_text(seed, 30), *insults, generate_text(-seed - 1000, 30)]
    )


def make_labels_df(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            *((i, make_text(i)) for i in range(240)),
            (240, None),
            (None, "plonk"),
            (0, make_text(0)),
        ],
    )
    labels = [
        *((i, int(i % 4 == 0)) for i in range(240)),
        (0, 1),
        (240, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(docs_df, make_labels_df(spark, labels), neighbours=5)


@pytest.mark.parametrize("count", [1, 7, 900])
def test_index_finds_exact_neighbours_and_breaks_ties_by_row(count):
    rng = np.random.default_rng(count)
    dense = rng.integers(1, 3, (640, 12)) * (rng.random((640, 12)) < 0.2)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    rows, terms = np.nonzero(dense[:600])
    index = BlockMaxIndex.build(rows, terms, dense[rows, terms], 12, block_rows=8)
    for query in dense[600:]:
        cosines = (dense[:600] @ query).round(12)
        expected = [
            row
            for row in np.argsort(-cosines, kind="stable")[:count]
            if cosines[row] > 0
        ]
        actual, actual_cosines = index.nearest(
            np.flatnonzero(query), query[query > 0], count
        )
        assert actual.tolist() == expected and actual_cosines == pytest.approx(
            cosines[expected]
        )


def test_scores_held_out_texts_correctly_with_evidence(spark, model):
    for row in collect_dicts(
        model.score(documents(spark, ((i, make_text(i)) for i in range(300, 400))))
    ):
        is_toxic = row["doc_id"] % 4 == 0
        assert row["predicted"] == is_toxic and row["score"] == pytest.approx(
            int(is_toxic), abs=0.2
        )
        if is_toxic:
            assert [example["doc_id"] % 4 for example in row["evidence"]] == [0] * 5


def test_neighbours_and_scores_match_dense_reference(spark):
    def count_terms(text: str) -> np.ndarray:
        words = re.findall(r"\w+", text.lower())
        terms = Counter(
            words
            + [
                word[:size] + "*"
                for word in words
                for size in (4, 5, 6)
                if len(word) >= size
            ]
        )
        counts = np.array([terms[term] for term in model.vocabulary.value.to_pylist()])
        return np.append(counts, np.maximum(counts - 1, 0))

    texts = [make_text(i) for i in range(300)]
    is_toxic = np.arange(240) % 4 == 0
    docs_df = documents(spark, enumerate(texts))
    model = fit_toxicity(
        docs_df,
        make_labels_df(spark, enumerate(is_toxic.astype(int).tolist())),
        neighbours=25,
    )
    counts = np.array(list(map(count_terms, texts)))
    idf = 1 + np.log(len(texts) / np.maximum((counts > 0).sum(axis=0), 1))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    for row in collect_dicts(model.score(docs_df)):
        cosines = vectors[:240] @ vectors[row["doc_id"]]
        neighbour_ids = [example["doc_id"] for example in row["evidence"]]
        assert cosines[neighbour_ids] == pytest.approx(
            sorted(cosines[cosines > 0], reverse=True)[:25]
        )
        weights = cosines[neighbour_ids] ** 2 / (1.05 - cosines[neighbour_ids])
        odds = (weights @ is_toxic[neighbour_ids] + model.base_rate / 4) / (
            weights @ ~is_toxic[neighbour_ids] + (1 - model.base_rate) / 4
        )
        assert row["score"] == pytest.approx(
            1 / (1 + np.exp(-np.polyval(model.calibration, np.log(odds))))
        )


def test_index_respects_max_postings(spark):
    docs_df = documents(spark, ((i, make_text(i)) for i in range(240)))
    model = fit_toxicity(
        docs_df,
        make_labels_df(spark, ((i, int(i % 4 == 0)) for i in range(240))),
        max_postings=40,
    )
    assert 30 <= len(model.examples.value[-1]) <= 40


def test_scores_edge_case_texts(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "grobzilla"),
        (4, f"{generate_text(5, 90_000)} plonk"),
        (None, "plonk"),
        (None, "plonk"),
    ]
    scored = collect_dicts(model.score(documents(spark, rows)))
    assert [row["predicted"] for row in scored] == [0, 0, 1, 1, 1, 1]
    assert (
        scored[0]["score"] == scored[1]["score"] > 0
        and scored[2]["terms"] == ["grob*"]
        and scored[4] == scored[5]
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_detects_word_that_is_toxic_only_when_repeated(spark):
    texts = [
        f"{generate_text(i, 20)} {'blarg ' * (3, 1, 0, 0, 0, 0)[i % 6]}"
        for i in range(120)
    ]
    labels_df = make_labels_df(spark, ((i, int(i % 6 == 0)) for i in range(120)))
    model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    scored = collect_dicts(
        model.score(documents(spark, [(1, "blarg"), (2, "blarg blarg")]))
    )
    assert [row["predicted"] for row in scored] == [0, 1]


def test_predicts_non_toxic_without_training_data(spark):
    untrained_model = fit_toxicity(documents(spark, []), make_labels_df(spark, []))
    (row,) = collect_dicts(untrained_model.score(documents(spark, [(1, "plonk")])))
    assert row["predicted"] == 0 and row["score"] == pytest.approx(0.49)
