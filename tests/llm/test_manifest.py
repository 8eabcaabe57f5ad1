"""Tests for the Merkle manifest against a pure-Python reference tree. All documents are synthetic."""

import pytest

from gaugeline.llm.manifest import Manifest, ParentNode, build_manifest
from tests.llm import plain
from tests.llm.corpus import documents, generate_text, collect_dicts

EDGE_CASE_ROWS = [
    (100, None, None, None, None),
    (101, "", "", "", 0),
    (102, "-", None, "1:a", -5),
    (103, "語" * 200_000, "\U00010000", "web", 200_000),
    (104, "sorts before the last by its bytes, but not in UTF-16", "￿", "web", 1),
    (None, "no id", "ka", "web", 5),
    (7, "shares an id", "ka", "web", 12),
    *[(105, "repeated", "zu", "web", 8)] * 2,
]
ROWS = [
    (doc_id, generate_text(doc_id, 5), "ka" if doc_id % 4 else "zu", "web", doc_id)
    for doc_id in range(-2, 45)
] + EDGE_CASE_ROWS


def row_to_doc(row: tuple) -> dict:
    return dict(zip(("doc_id", "text", "lang", "source", "n_chars"), row))


def test_parent_rehashes_replaced_child_without_reading_left_siblings():
    children = [plain.sha256_hex(str(number)).encode() for number in range(4)]
    parent = ParentNode(list(children))
    parent.children[:2] = [None, None]
    assert (
        parent.fold(2, b"new")
        == ParentNode([*children[:2], b"new", children[3]]).digest
    )
    assert (
        parent.fold(2, children[2])
        == parent.digest
        == plain.sha256_hex(*map(bytes.decode, children)).encode()
    )


@pytest.mark.parametrize("arity, tile_nodes", [(2, 4), (3, 512)])
def test_proofs_match_reference_tree_regardless_of_tile_size(spark, arity, tile_nodes):
    docs = documents(spark, ROWS)
    actual = collect_dicts(
        build_manifest(docs, arity=arity, tile_nodes=tile_nodes).verify(docs)
    )
    reference_rows = plain.manifest([row_to_doc(row) for row in ROWS], arity)
    expected = [
        row | {"folded_root": row["root"], "verified": True} for row in reference_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_saved_manifest_detects_modified_missing_and_added_rows(spark, tmp_path):
    build_manifest(documents(spark, ROWS), tile_nodes=8).write(str(tmp_path))
    manifest = Manifest.read(spark, str(tmp_path))
    modified_rows = [(3, "altered", "ka", "web", 3), (101, None, "", "", 0)]
    added_row = (999, "new", "ka", "web", 3)
    tampered_docs = documents(
        spark,
        [row for row in ROWS if row[0] not in (3, 5, 101)]
        + [*modified_rows, added_row],
    )
    failed = {
        row["doc_id"]: row
        for row in collect_dicts(manifest.verify(tampered_docs).filter("NOT verified"))
    }
    assert failed.keys() == {3, 5, 101} and failed[5]["folded_root"] is None
    for row in modified_rows:
        assert failed[row[0]]["folded_root"] == plain.compute_root_from_proof(
            plain.leaf(row_to_doc(row)), failed[row[0]]["proof"]
        )
    assert sorted(
        row["doc_id"] for row in collect_dicts(manifest.unlisted(tampered_docs))
    ) == [3, 101, 999]
    assert manifest.root == failed[3]["root"]


@pytest.mark.parametrize("rows", [[], ROWS[:1]])
def test_root_is_leaf_for_single_row_and_none_for_empty_input(spark, rows):
    docs = documents(spark, rows)
    manifest = build_manifest(docs)
    assert manifest.root == (plain.leaf(row_to_doc(rows[0])) if rows else None)
    assert [
        (row["proof"], row["verified"]) for row in collect_dicts(manifest.verify(docs))
    ] == [([], True)] * len(rows)
