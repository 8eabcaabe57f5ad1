"""Encode n-grams as matrices of word codes and assign them to shards.

A matrix has one row per n-gram position, with the predicted word last. A word's code is its hash, or its rank if it is
frequent, because ranks compress much better. Encoding and sharding affect only performance, not the model's values.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from gaugeline.llm import arrays
from gaugeline.llm.frames import get_shuffle_partitions, stored

SLICE_BYTES = 4 << 20
BEGIN, END, _FIRST_RANK = range(3)

# Hot (skewed) contexts are detected by sampling the context of every Nth token.
_SAMPLE_STRIDE = 509
_MAX_COUNTED_WORDS = 1 << 21
# A word of up to this many bytes fits in two 64-bit integers together with its length.
_MAX_SHORT_WORD_BYTES = 15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each full word to a value that cannot collide with a rank. Only rare long words are hashed individually."""
    data, offsets = arrays.flatten_bytes(words)
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    padded = np.pad(data, (0, 16))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    head, tail = (
        uint64_view[offset:][starts] & _LOW_BYTE_MASKS.take(sizes - offset, mode="clip")
        for offset in (0, 8)
    )
    hashes = arrays.mix64(arrays.mix64(head) ^ tail ^ sizes.view(np.uint64) << 56)
    is_long = sizes > _MAX_SHORT_WORD_BYTES
    hashes[is_long] = arrays.hash_strings(words.filter(is_long))
    return hashes | np.uint64(1 << 63)


def _build_ngrams(codes: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Build the n-gram ending at each token. A text's tokens are its words plus END, left-padded with BEGIN."""
    offsets = arrays.lengths_to_offsets(lengths + order)
    padded = np.full(offsets[-1], BEGIN, np.uint64)
    padded[arrays.concat_ranges(offsets[:-1] + order - 1, lengths)] = codes
    padded[offsets[1:] - 1] = END
    is_token = np.ones(len(padded), bool)
    is_token[offsets[:-1, None] + np.arange(order - 1)] = False
    return np.stack(
        [
            padded[shift : len(padded) - order + 1 + shift][is_token[order - 1 :]]
            for shift in range(order)
        ]
    )


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram or context to a 64-bit key, last word first. The empty context hashes to 0."""
    return arrays.hash_rows(ngrams[::-1], ngrams.shape[1])


def aggregate_counts(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in first-seen order, with summed counts as the last row, and the inverse indices."""
    inverse, keys = pd.factorize(hash_ngrams(ngrams))
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    records = np.empty((len(ngrams) + 1, len(keys)), np.uint64)
    ngrams.take(unique_indices, axis=1, out=records[:-1], mode="clip")
    records[-1] = np.bincount(inverse, counts, len(keys))
    return records, inverse


@dataclass(frozen=True)
class ShardLayout:
    """Sharding plan: the rank-encoded frequent words, the hot contexts too large for one shard, and the shard count."""

    frequent_words: Broadcast
    crowded_contexts: Broadcast
    shards: int

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram for every token in ``texts`` and the token count of each text."""
        words, lengths = arrays.tokenize(texts)
        return (
            _build_ngrams(
                _encode_word_hashes(hash_words(words), self.frequent_words.value),
                lengths,
                order,
            ),
            lengths + 1,
        )

    def is_crowded(self, context_keys: np.ndarray) -> np.ndarray:
        """Return whether each context is hot, meaning its n-grams may be split across shards."""
        return self.crowded_contexts.value.get_indexer(context_keys) >= 0

    def shards_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Shard n-grams by their shortest context suffix that is not hot, falling back to the full n-gram."""
        initial_words, *remaining_words = *ngrams[-2::-1], ngrams[-1]
        keys = arrays.mix64(initial_words)
        hot_indices = np.arange(len(initial_words))
        for words in remaining_words:
            hot_indices = hot_indices[self.is_crowded(keys[hot_indices])]
            keys[hot_indices] = arrays.mix64(keys[hot_indices] ^ words[hot_indices])
        return (keys >> 32) * self.shards >> 32


def _encode_word_hashes(hashes: np.ndarray, frequent_words: pd.Index) -> np.ndarray:
    ranks = frequent_words.get_indexer(hashes)
    return np.where(ranks >= 0, (ranks + _FIRST_RANK).astype(np.uint64), hashes)


def _estimate_frequencies(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield counts of words repeated within a task and estimated context counts. The empty context counts all tokens."""

    def to_batch(is_word: bool, records: np.ndarray) -> pa.RecordBatch:
        words = arrays.to_list_array(
            records[:-1].T.flatten().view(np.int64),
            np.full(records.shape[1], len(records) - 1),
        )
        columns = {
            "is_word": np.full(len(words), is_word),
            "words": words,
            "count": records[-1].astype(np.int64),
        }
        return pa.record_batch(columns)

    def flush_word_counts() -> pa.RecordBatch:
        hashes, counts = map(np.concatenate, zip(*buffered_counts))
        buffered_counts.clear()
        records = aggregate_counts(hashes[None], counts)[0]
        return to_batch(True, records[:, records[-1] > 1])

    buffered_counts = []
    for batch in arrays.slice_text_batches(batches, SLICE_BYTES):
        words, lengths = arrays.tokenize(batch["text"])
        hashes = hash_words(words)
        inverse, unique_hashes = pd.factorize(hashes)
        buffered_counts.append((unique_hashes, np.bincount(inverse)))
        sampled_contexts = _build_ngrams(hashes, lengths, order)[:-1, ::_SAMPLE_STRIDE]
        for suffix_start in range(order):
            yield to_batch(
                False,
                aggregate_counts(
                    sampled_contexts[suffix_start:],
                    np.full(sampled_contexts.shape[1], _SAMPLE_STRIDE),
                )[0],
            )
        if sum(len(hashes) for hashes, _ in buffered_counts) > _MAX_COUNTED_WORDS:
            yield flush_word_counts()
    if buffered_counts:
        yield flush_word_counts()


def plan_layout(
    texts_df: DataFrame,
    order: int,
    shard_tokens: int,
    max_frequent_words: int,
    max_hot_contexts: int,
) -> ShardLayout:
    """Plan shards of at most roughly ``shard_tokens`` tokens. A context is hot if it exceeds a quarter of a shard."""
    spark = texts_df.sparkSession
    counts_df = texts_df.select("text").mapInArrow(
        lambda batches: _estimate_frequencies(batches, order),
        "is_word boolean, words array<long>, count long",
    )
    counts_df = stored(
        counts_df.groupBy("is_word", "words").agg(F.sum("count").alias("count")),
        "frequencies",
    )
    word_counts = counts_df.where("is_word").select(
        col("words")[0].alias("hash"), "count"
    )
    word_counts = (
        word_counts.orderBy(desc("count"), "hash").limit(max_frequent_words).toArrow()
    )
    frequent_words = pd.Index(word_counts["hash"].to_numpy().view(np.uint64))

    num_tokens = counts_df.agg(F.max("count")).first()[0] or 0
    # The packet shuffle is all-to-all, so use no more shards than the token count or core count requires.
    num_cores = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    num_shards = max(math.ceil(num_tokens / shard_tokens), num_cores)
    hot_contexts_df = counts_df.where(
        ~col("is_word") & (col("count") > num_tokens / num_shards / 4)
    )
    contexts = [
        [],
        *(
            row.words
            for row in hot_contexts_df.orderBy(desc("count"), "words")
            .limit(max_hot_contexts)
            .collect()
        ),
    ]
    keys = [
        hash_ngrams(
            _encode_word_hashes(
                np.array(words, np.int64).view(np.uint64), frequent_words
            )[:, None]
        )
        for words in contexts
    ]
    broadcast = spark.sparkContext.broadcast
    return ShardLayout(
        broadcast(frequent_words), broadcast(pd.Index(np.unique(keys))), num_shards
    )
