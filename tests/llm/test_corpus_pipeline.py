"""Test each pipeline stage on edge cases, and the full pipeline end to end on sample documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, collect_dicts


def run_stage(spark, stage, rows) -> list[dict]:
    docs = documents(spark, rows)
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    return collect_dicts(result)


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_filters_out_unknown_languages(spark):
    valid_rows = [
        (i, generate_text(i, 70, lang), lang) for i, lang in enumerate(["ka", "zu"] * 8)
    ]
    valid_rows += [
        (None, generate_text(50, 9000)),
        (20, generate_text(51, 30, "zu")),
        (20, generate_text(51, 30, "zu")),
    ]
    invalid_rows = [
        (30, None, "ka"),
        (31, "", "ka"),
        (32, "12 + 34", "zu"),
        (33, "Совсем другой язык"),
    ]
    result = run_stage(
        spark, corpus_pipeline.keep_known_languages, valid_rows + invalid_rows
    )
    assert count_doc_ids(result) == Counter(row[0] for row in valid_rows)
    assert count_doc_ids(
        run_stage(
            spark, corpus_pipeline.keep_known_languages, [(1, "unlabelled"), (2, "42")]
        )
    ) == {1: 1}


def test_keeps_one_document_per_near_duplicate_cluster(spark):
    text = generate_text(1, 9000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (9, text),
        *[(7, generate_text(2, 50))] * 2,
        (None, text),
        (10, None),
        (11, ""),
    ]
    assert count_doc_ids(
        run_stage(spark, corpus_pipeline.drop_near_duplicates, rows)
    ) == Counter([3, 7, None, 10, 11])


def test_removes_repeated_passages_at_character_boundaries(spark):
    passage = generate_text(3, 100)
    long_text = generate_text(5, 9000)
    rows = [
        (1, f"ä{passage}ä x"),
        (2, f"Ĥ{passage}ö y"),
        *[(3, generate_text(4, 100))] * 2,
    ]
    result = run_stage(
        spark,
        corpus_pipeline.cut_repeated_passages,
        [*rows, (4, None), (5, ""), (None, long_text)],
    )
    expected = {
        1: (" x", 2),
        2: (" y", 2),
        4: (None, None),
        5: ("", None),
        None: (long_text, None),
    }
    assert {row["doc_id"]: (row["text"], row["n_chars"]) for row in result} == expected


def test_resamples_documents_by_source_weight(spark):
    rows = [
        (i, generate_text(i, 32), None, ["a", "b", None][i % 3]) for i in range(238)
    ]
    rows += [rows[1], (None, generate_text(0, 32)), (300, None), (301, "")]
    mixed = run_stage(spark, corpus_pipeline.mix_to_weights, rows)
    assert Counter(row["source"] for row in mixed) == {"a": 150, "b": 60, None: 30}


def test_sources_with_few_long_documents_match_target_weights(spark):
    doc_sizes = {"a": [9000, 30, 7], "b": [5000, 4000], "c": [2500, *[45] * 30]}
    docs = [
        (generate_text(size, size), None, source)
        for source in doc_sizes
        for size in doc_sizes[source]
    ]
    word_counts = Counter()
    for row in run_stage(
        spark,
        corpus_pipeline.mix_to_weights,
        [(i, *doc, len(doc[0])) for i, doc in enumerate(docs)],
    ):
        assert docs[row["doc_id"]][0].startswith(row["text"]) and row["n_chars"] == len(
            row["text"]
        )
        word_counts[row["source"]] += len(row["text"].split())
    words_per_weight = sum(map(sum, doc_sizes.values())) / 8
    assert word_counts == pytest.approx(
        {"a": 5 * words_per_weight, "b": 2 * words_per_weight, "c": words_per_weight},
        rel=0.02,
    )


def test_encodes_every_row(spark):
    rows = [(1, "a b"), (1, "a b"), (None, None), (2, generate_text(6, 9000))]
    encoded = collect_dicts(
        corpus_pipeline.encode_pieces(spark, documents(spark, rows), "")
    )
    assert count_doc_ids(encoded) == {1: 2, None: 1, 2: 1} and all(
        row["round_trip"] for row in encoded
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_empty_output(spark, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, documents(spark, []), "").isEmpty()


def test_pipeline_tokenizes_sample_documents(spark, sample_dir):
    encoded = collect_dicts(corpus_pipeline.run(spark, sample_dir).drop("ids"))
    assert all(row["round_trip"] and row["n_tokens"] for row in encoded)
    assert (
        len(count_doc_ids(encoded)) > 400 and max(count_doc_ids(encoded).values()) <= 3
    )
