"""Tests for using Merkle proofs and indexes outside the job that built them. All rows and forgeries are synthetic."""

import pytest
from pyspark.sql.functions import expr

from gaugeline.llm.decontamination import find_contamination
from gaugeline.llm.manifest import build_manifest, verify_proof
from gaugeline.llm.postings import PositionalIndex, build_index
from tests.llm import plain
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
DOCUMENT_WITH_PROOF_SCHEMA = (
    f"{DOCUMENT_SCHEMA}, proof array<struct<slot: int, siblings: array<string>>>"
)


def make_document(doc_id: int, text: str | None, lang: str | None = "en") -> dict:
    return {
        "doc_id": doc_id,
        "source": None,
        "lang": lang,
        "n_chars": None,
        "text": text,
    }


@pytest.mark.parametrize("arity", [2, 3])
def test_only_unmodified_rows_verify_against_root(spark, arity):
    rows = [
        make_document(i, [None, "", "é" * i][i % 3], "en" if i else None)
        for i in range(14)
    ]
    docs = make_df(spark, rows, DOCUMENT_SCHEMA)
    manifest = build_manifest(docs, arity=arity)
    docs_with_proofs = docs.join(
        manifest.verify(docs).select("doc_id", "proof"), "doc_id"
    )
    tampered_docs = docs_with_proofs.withColumn(
        "text", expr("if(doc_id IN (3, 8), '', text)")
    )
    actual = tampered_docs.select(
        "doc_id", verify_proof(manifest.root), verify_proof("0" * 64)
    ).collect()
    assert sorted(actual) == [(i, i not in (3, 8), False) for i in range(14)]


def test_rejects_forged_and_malformed_proofs(spark):
    forged = make_document(2, "never in the dataset")
    real = make_document(1, plain.leaf(forged))
    root = plain.leaf(real)
    forged_proof = [{"slot": 1, "siblings": ["1:1-2:en-64:"]}]
    assert plain.compute_root_from_proof(plain.leaf(forged), forged_proof) == root
    malformed = [
        None,
        [None],
        [{"slot": None, "siblings": []}],
        [{"slot": -1, "siblings": [None]}],
    ]
    rows = [
        real | {"proof": []},
        forged | {"proof": forged_proof},
        *(real | {"proof": proof} for proof in malformed),
    ]
    assert [
        row[0]
        for row in make_df(spark, rows, DOCUMENT_WITH_PROOF_SCHEMA)
        .select(verify_proof(root))
        .collect()
    ] == [True] + [False] * 5


def test_per_batch_indexes_are_searchable_as_one_index(spark, tmp_path):
    def build_batch_index(rows: list[tuple]) -> PositionalIndex:
        return build_index(make_df(spark, rows, "doc_id long, text string"))

    batches = [
        [(1, "a b c d"), (2, None), (3, "x a b")],
        [],
        [(4, "c d"), (1, "a b c d"), (None, "y y b c d")],
    ]
    paths = [str(tmp_path / str(i)) for i in range(len(batches))]
    for rows, path in zip(batches, paths):
        build_batch_index(rows).write(path)
    benchmark = make_df(spark, [(7, "A b c d")], "item_id long, text string")
    result = find_contamination(PositionalIndex.read(spark, *paths), benchmark, width=3)
    assert result.sort("doc_id").select(
        "doc_id", "n_words", "n_hit", "items"
    ).collect() == [
        *((None, 5, 3, [7]), (1, 4, 4, [7]), (1, 4, 4, [7])),
        *((2, 0, 0, []), (3, 3, 0, []), (4, 2, 0, [])),
    ]
