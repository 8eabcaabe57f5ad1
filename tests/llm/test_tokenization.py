"""Test chunked encoding against SentencePiece run on the full text."""

import os
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gaugeline.llm import queries
from gaugeline.llm.piece_lattice import (
    OUTSIDE,
    Chunk,
    Lattice,
    resolve_boundary_states,
    max_plus_product,
)
from gaugeline.llm.tokenization import DEFAULT_MODEL, PieceTokenizer
from gaugeline.llm.word_lattices import WordLattices
from tests.llm.corpus import documents, generate_text, collect_dicts, load_sample_texts
from tests.support import make_df

MODEL = (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()
# The appended field sets trainer_spec.model_type, so that the same pieces and scores form a unigram model.
LATTICES = {"bpe": Lattice(MODEL), "unigram": Lattice(MODEL + b"\x12\x02\x18\x01")}
WORD_LATTICES = {
    model_type: WordLattices(lattice) for model_type, lattice in LATTICES.items()
}
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL)
FRAGMENTS = [
    "a",
    "aaaaaaa",
    "the",
    "inter",
    "national",
    "=",
    "=" * 19,
    "\n",
    "ß",
    "梦",
    "🌊",
    "12",
]


def tokenize_in_chunks(lattice: Lattice, text: str, chunk_chars: int) -> list[str]:
    chunks = [
        Chunk(text, start, min(start + chunk_chars, len(text)))
        for start in range(0, len(text), chunk_chars)
    ]
    states = resolve_boundary_states(
        [lattice.transfer_matrix(chunk) for chunk in chunks]
    )
    return [
        piece
        for chunk, bounds in zip(chunks, pairwise(states))
        for piece in lattice.backtrace(chunk, *bounds)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, " ", " " * 21]), min_size=1, max_size=12).map(
        "".join
    ),
    st.integers(1, 24),
)
def test_chunked_encoding_matches_bpe(text, chunk_chars):
    encode = LATTICES["bpe"].processor.encode
    assert sum(
        map(encode, tokenize_in_chunks(LATTICES["bpe"], text, chunk_chars)), []
    ) == encode(text)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=12).map("".join),
    st.integers(1, 24),
)
def test_chunked_encoding_finds_highest_scoring_unigram_path(text, chunk_chars):
    processor = LATTICES["unigram"].processor
    ids = sum(
        map(
            processor.encode, tokenize_in_chunks(LATTICES["unigram"], text, chunk_chars)
        ),
        [],
    )
    assert sum(map(processor.get_score, ids)) == sum(
        map(processor.get_score, processor.encode(text))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, " ", "\0"]), min_size=1, max_size=8).map(
            "".join
        ),
        min_size=1,
    )
)
def test_batch_encoding_finds_best_path_for_each_word(words):
    assert WORD_LATTICES["bpe"].encode(pa.array(words)).to_pylist() == LATTICES[
        "bpe"
    ].processor.encode(words)
    words, unigram = [word.replace(" ", "b") for word in words], LATTICES[
        "unigram"
    ].processor
    for word, ids in zip(
        words, WORD_LATTICES["unigram"].encode(pa.array(words)).to_pylist()
    ):
        assert sum(map(unigram.get_score, ids)) == sum(
            map(unigram.get_score, unigram.encode(word))
        )


def test_sample_corpus_ids_match_reference_tokenizer(spark, sample_dir):
    actual = {
        row["doc_id"]: row["ids"]
        for row in collect_dicts(
            queries.encoded_documents(spark, sample_dir).filter("round_trip")
        )
    }
    assert actual == {
        doc_id: REFERENCE_TOKENIZER.encode(text)
        for doc_id, text in load_sample_texts(sample_dir)
    }


def test_max_plus_product_is_associative():
    state_pairs = list(product([OUTSIDE, (1, 0), (2, 1)], repeat=2))
    a, b, c = (
        dict(zip(state_pairs, weights))
        for weights in np.random.default_rng(0).integers(-9, 0, (3, 9))
    )
    assert max_plus_product(max_plus_product(a, b), c) == max_plus_product(
        a, max_plus_product(b, c)
    )


@pytest.mark.parametrize("chunk_chars, long_words", [(23, 300), (1 << 15, 40_000)])
def test_chunked_ids_match_full_text_encoding(spark, chunk_chars, long_words):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "a▁b",
        "<s> </s> <unk>",
        "\0\t\r\n",
        "🌊梦ﬁ" * 30,
        "a" * 333,
        " " * 99,
    ]
    rows = [
        *enumerate(texts),
        *[(20, generate_text(1, long_words, "zu"))] * 2,
        (None, generate_text(2, long_words).replace(" ", "")),
    ]
    encoded_df = PieceTokenizer.load(spark).encode(documents(spark, rows), chunk_chars)
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or "")) for doc_id, text in rows
    ]
    assert sorted(
        ((row["doc_id"], row["ids"]) for row in collect_dicts(encoded_df)), key=str
    ) == sorted(expected, key=str)


def test_round_trip_preserves_text_except_whitespace_marker(spark):
    texts = [None, "", "  a\n\n b ", "🌊梦", generate_text(3, 9000, "zu"), "a▁b"]
    results = collect_dicts(
        PieceTokenizer.load(spark).encode_checked(documents(spark, enumerate(texts)))
    )
    assert {row["doc_id"]: row["round_trip"] for row in results} == {
        doc_id: doc_id != 5 for doc_id in range(6)
    }


def test_decode_handles_null_special_and_invalid_ids(spark):
    hello_ids = REFERENCE_TOKENIZER.encode("hello")
    byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xE6>")
    unk_text = REFERENCE_TOKENIZER.decode([0])
    cases = [
        (None, None),
        ([], ""),
        ([1, *hello_ids, 2], "hello"),
        ([byte_id], "�"),
        ([None, -1, 10**6], 3 * unk_text),
    ]
    df = make_df(spark, cases, "ids array<int>, text string")
    decoded_df = df.select(PieceTokenizer.load(spark).decode("ids"), "text")
    assert all(actual == expected for actual, expected in decoded_df.collect())


def test_empty_input_returns_empty_result(spark):
    assert PieceTokenizer.load(spark).encode_checked(documents(spark, [])).isEmpty()
