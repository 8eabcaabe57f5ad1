"""SentencePiece encoding and decoding, using a max-plus parallel scan to encode very large documents.

A document is split into chunks at arbitrary character offsets. Each chunk yields a transfer matrix, a scan over the
matrices resolves the state at every chunk boundary, and each chunk is then backtraced independently (see
``piece_lattice``). Single-chunk documents have no internal boundary, so they skip the scan and the shuffle. Words that
do not touch a boundary are closed lattices, solved once per distinct word (see ``word_lattices``). The token ids match
the ``sentencepiece`` output for the full text; that package is used only to read the model's vocabulary and to check
which pieces may be adjacent.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    isnotnull,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sha2,
    size,
    when,
)
from sentencepiece import SentencePieceProcessor

from gaugeline.llm import arrays
from gaugeline.llm.frames import get_shuffle_partitions, stored, sanitize_text
from gaugeline.llm.piece_lattice import (
    SPACE_MARK,
    Chunk,
    Lattice,
    resolve_boundary_states,
)
from gaugeline.llm.word_lattices import WordLattices

DEFAULT_MODEL = "piece_bpe_32k.model"

_WORD_CACHE_BYTES = 8 << 20
_WORD_BATCH_BYTES = 1 << 15
_ID_BATCH_SIZE = 1 << 18
_STATES_TYPE = pa.list_(pa.int32())
_MATRIX_TYPE = pa.list_(
    pa.struct(
        [("entry", _STATES_TYPE), ("exit", _STATES_TYPE), ("weight", pa.float64())]
    )
)


@lru_cache(1)
def _get_cached_lattice(model: bytes) -> Lattice:
    """Return the model's lattice, cached so that a Python worker can reuse it across tasks."""
    return Lattice(model)


class _WordEncoder:
    """Word-level encoder with a bounded cache, for text segments whose boundaries no piece crosses."""

    def __init__(self, lattice: Lattice) -> None:
        self._lattices = WordLattices(lattice)
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, segments: pa.Array, segment_counts: np.ndarray) -> pa.Array:
        """Return one list of token ids per group of consecutive segments, with group sizes from ``segment_counts``."""
        data, offsets = arrays.flatten_bytes(segments)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, arrays.to_binary_array(data, boundaries)]
        ).dictionary_encode()
        self._words = words.dictionary
        new_words = self._words[num_cached:]
        batch_slices = arrays.slice_by_size(
            pc.binary_length(new_words).to_numpy(), _WORD_BATCH_BYTES
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(self._lattices.encode(new_words[rows]) for rows in batch_slices),
            ]
        )
        ids_by_word = self._ids.take(words.indices[num_cached:])
        if self._words.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        word_offsets = np.searchsorted(
            boundaries, offsets[arrays.lengths_to_offsets(segment_counts)]
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Apply the model's normalization: replace space markers with spaces and prepend a space to non-empty texts."""
    replaced = pc.replace_substring(texts, SPACE_MARK, " ")
    return pc.if_else(
        pc.equal(replaced, ""), replaced, pc.binary_replace_slice(replaced, 0, 0, " ")
    )


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[Chunk]:
    return map(Chunk, *(batch[name].to_pylist() for name in Chunk._fields))


def _resolve_chunk_states(matrices: pa.Array) -> pa.Array:
    """Resolve the entry and exit state of every chunk from each document's transfer matrices."""
    documents = (
        [
            {
                (tuple(cell["entry"]), tuple(cell["exit"])): cell["weight"]
                for cell in cells
            }
            for cells in document.as_py()
        ]
        for document in matrices
    )
    return pa.array(
        [list(pairwise(resolve_boundary_states(document))) for document in documents],
        pa.list_(pa.list_(_STATES_TYPE)),
    )


class PieceTokenizer:
    """Tokenizer for a trained BPE or unigram model that preserves text, uses byte fallback and has no cross-word pieces."""

    def __init__(self, spark: SparkSession, model: bytes) -> None:
        lattice, probe = Lattice(model), "ﬁ  A\n"
        if SentencePieceProcessor(model_proto=model).normalize(
            probe
        ) != f" {probe}".replace(" ", SPACE_MARK):
            raise ValueError(
                "The model must add a leading space and leave text otherwise unchanged"
            )
        if any(pair[0] != " " == pair[1] for pair in lattice.joinable):
            raise ValueError("The model's pieces must not span words")
        if not lattice.processor.is_byte(lattice.processor.piece_to_id("<0x00>")):
            raise ValueError("The model must spell unknown characters in bytes")
        self._margin = lattice.longest
        self._model = spark.sparkContext.broadcast(model)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "PieceTokenizer":
        """Load a local model file, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            return cls(spark, file.read())

    def encode(self, docs: DataFrame, chunk_chars: int = 1 << 15) -> DataFrame:
        """Return each row's ``doc_id``, the ``text_sha256`` of its sanitized text, and its token ``ids``.

        Null or empty text yields no tokens, and no BOS or EOS tokens are added. As in SentencePiece, U+2581 is treated
        as a space. ``chunk_chars`` does not affect the ids, except where paths of a unigram model tie. Duplicate rows
        are preserved, ``doc_id`` may be null, other columns are ignored, and empty input gives an empty result.
        """
        model = self._model

        def encode_short_texts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = None
            for batch in arrays.slice_text_batches(batches):
                encoder = encoder or _WordEncoder(_get_cached_lattice(model.value))
                ids = encoder.encode(
                    _normalize_texts(batch["text"]), np.ones(len(batch), np.int64)
                )
                yield batch.drop_columns("text").append_column("ids", ids)

        texts = docs.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        texts = texts.withColumn("text_sha256", sha2("text", 256))
        is_short = octet_length("text") < chunk_chars
        encoded_short = texts.filter(is_short).mapInArrow(
            encode_short_texts, "doc_id long, text_sha256 string, ids array<int>"
        )
        return encoded_short.unionByName(
            self._encode_in_chunks(texts.filter(~is_short), chunk_chars)
        )

    def encode_checked(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip`` (whether decoding restores the text)."""
        return self.encode(docs).select(
            "doc_id",
            size("ids").cast("long").alias("n_tokens"),
            "ids",
            (sha2(self.decode("ids"), 256) == col("text_sha256")).alias("round_trip"),
        )

    def _encode_in_chunks(self, texts: DataFrame, chunk_chars: int) -> DataFrame:
        model = self._model
        margin = self._margin
        doc_keys = ["row", "doc_id", "text_sha256"]

        def split_into_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slice_text_batches(batches):
                rows = []
                for doc_index, text in enumerate(
                    _normalize_texts(batch["text"]).to_pylist()
                ):
                    for chunk_index, start in enumerate(
                        range(0, len(text), chunk_chars)
                    ):
                        offset = max(start - margin, 0)
                        stop = min(start + chunk_chars, len(text))
                        rows.append(
                            (
                                doc_index,
                                chunk_index,
                                text[offset : stop + margin],
                                start - offset,
                                stop - offset,
                            )
                        )
                doc_indices, *columns = map(pa.array, zip(*rows))
                names = [*doc_keys, "number", *Chunk._fields]
                yield pa.record_batch(
                    [*batch.select(doc_keys).take(doc_indices).columns, *columns], names
                )

        def compute_transfer_matrices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slice_text_batches(batches):
                matrices = map(
                    _get_cached_lattice(model.value).transfer_matrix,
                    _iter_chunks(batch),
                )
                cells = [
                    [(*states, weight) for states, weight in matrix.items()]
                    for matrix in matrices
                ]
                yield batch.select(["row", "number"]).append_column(
                    "matrix", pa.array(cells, _MATRIX_TYPE)
                )

        def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = None
            for batch in arrays.slice_text_batches(batches):
                lattice = _get_cached_lattice(model.value)
                encoder = encoder or _WordEncoder(lattice)
                boundary_states = (
                    map(tuple, states) for states in batch["states"].to_pylist()
                )
                paths = [
                    lattice.backtrace(chunk, *states)
                    for chunk, states in zip(_iter_chunks(batch), boundary_states)
                ]
                ids = encoder.encode(
                    pa.array(list(chain(*paths)), pa.string()),
                    np.array(list(map(len, paths))),
                )
                yield batch.select([*doc_keys, "number"]).append_column("ids", ids)

        key_schema = "row long, doc_id long, text_sha256 string, number long"
        chunk_schema = f"{key_schema}, text string, start long, stop long"
        # Assign row ids in the same task that writes the chunks, so a task retry cannot mix up two documents.
        chunks = stored(
            texts.withColumn("row", monotonically_increasing_id()).mapInArrow(
                split_into_chunks, chunk_schema
            ),
            "chunks",
        )
        matrices = chunks.mapInArrow(
            compute_transfer_matrices,
            "row long, number long, matrix array<struct<entry array<int>, exit array<int>, weight double>>",
        )
        doc_matrices = matrices.groupBy("row").agg(
            expr("sort_array(collect_list((number, matrix))).matrix AS matrices")
        )
        chunk_states = arrow_udf(_resolve_chunk_states, "array<array<array<int>>>")(
            "matrices"
        )
        states = doc_matrices.select(
            "row", posexplode_outer(chunk_states).alias("number", "states")
        )
        repartitioned = chunks.repartition(
            get_shuffle_partitions(texts.sparkSession), "row", "number"
        )
        encoded = repartitioned.join(states, ["row", "number"]).mapInArrow(
            backtrace, f"{key_schema}, ids array<int>"
        )
        concatenated_ids = expr(
            "flatten(sort_array(collect_list((number, ids))).ids) AS ids"
        )
        return encoded.groupBy(*doc_keys).agg(concatenated_ids).drop("row")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, returning null for null input.

        Control pieces are skipped, null or out-of-vocabulary ids decode as the unknown piece, and byte pieces that
        form invalid UTF-8 become replacement characters.
        """
        model = self._model

        @arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = None
            for id_lists in batches:
                decoder = decoder or _Decoder(model.value)
                sizes = id_lists.value_lengths().to_numpy() + 1
                yield pa.concat_arrays(
                    [
                        decoder.decode(id_lists[rows])
                        for rows in arrays.slice_by_size(sizes, _ID_BATCH_SIZE)
                    ]
                )
            arrays.release_memory()

        text = decode_batches(coalesce(ids, array()).cast("array<int>")).cast("string")
        return when(isnotnull(ids), make_valid_utf8(text))


class _Decoder:
    """Lookup table from token id to bytes: all regular surface forms, followed by their start-of-text variants."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        surfaces, leading_surfaces = [], []
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                surface = leading_surface = bytes([int(piece[1:-1], 16)])
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surface = leading_surface = processor.decode([piece_id]).encode()
            else:
                surface = piece.replace(SPACE_MARK, " ").encode()
                leading_surface = surface.removeprefix(b" ")
            surfaces.append(surface)
            leading_surfaces.append(leading_surface)
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.binary())
        self._unknown = processor.unk_id()
        self._is_visible = np.array([bool(surface) for surface in surfaces])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._is_visible)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        is_visible = self._is_visible.take(ids)
        offsets = arrays.lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = ids[is_visible]
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_visible), offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, byte_offsets = arrays.flatten_bytes(self._surfaces.take(ids))
        return arrays.to_binary_array(data, byte_offsets[offsets]).cast(pa.binary())
