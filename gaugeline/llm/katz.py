"""An n-gram language model with Katz backoff (1987), stored unpruned in partitioned tables.

The probability of a word seen after a context is its Good-Turing discounted count divided by the context's total count.
The discounted mass is redistributed to unseen words, in proportion to their probability given the context without its
first word. The *backoff weight* scales these so that each context's probabilities sum to exactly one. At the unigram
level, all remaining mass goes to the unknown word.

Each order has a counts table and a backoff weights table, both partitioned by shard. A task reads the partition of its
assigned shard directly, so scoring never shuffles the model. Only the totals of hot (``crowded``) contexts, whose
number is bounded, are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, nullif, when

from gaugeline import filesystem
from gaugeline.llm import arrays, packets
from gaugeline.llm.frames import get_shuffle_partitions, stored, write_table
from gaugeline.llm.ngrams import (
    SLICE_BYTES,
    ShardLayout,
    hash_ngrams,
    plan_layout,
    aggregate_counts,
)
from gaugeline.llm.packets import Packet
from gaugeline.session import create_scratch_dir

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_NULL_ID_SENTINEL = -(2**63)
# Shared aggregation key for all contexts that are not hot.
_OTHER_CONTEXTS = 1
_MERGED_AT_ONCE = 1 << 21
_LOOKUPS_AT_ONCE = 1 << 19
_TABLES = ("counts", "backoffs")


def good_turing_discount_amounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Return the amount to subtract from each count from 1 to ``MAX_DISCOUNTED_COUNT``.

    ``count_of_counts`` holds the number of n-grams seen once, twice, and so on. Katz discounting is applied up to the
    highest count for which all discount ratios lie between 0 and 1. If the corpus is too small or too repetitive for
    any such cutoff, 0.5 is subtracted from the count of singleton n-grams instead.
    """
    discounts = np.zeros(MAX_DISCOUNTED_COUNT)
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, cutoff + 1)
        freqs = count_of_counts[: cutoff + 1]
        if freqs.all() and (correction := (cutoff + 1) * freqs[cutoff] / freqs[0]) < 1:
            ratios = ((counts + 1) * freqs[1:] / (counts * freqs[:-1]) - correction) / (
                1 - correction
            )
            if ((ratios > 0) & (ratios <= 1)).all():
                discounts[:cutoff] = counts * (1 - ratios)
                return discounts
    discounts[0] = 0.5
    return discounts


def _reserve_backoff_mass(
    totals: np.ndarray, discount_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount to contexts with no discounted mass, so that unseen words never get zero probability."""
    return totals + (discount_mass == 0), discount_mass + (discount_mass == 0)


def _backoff_weights(
    totals: np.ndarray, discount_mass: np.ndarray, lower_order_mass: np.ndarray
) -> np.ndarray:
    """Compute each context's backoff weight, given the total lower-order probability of its seen words."""
    return (
        discount_mass / totals / np.maximum(1 - lower_order_mass, np.finfo(float).eps)
    )


@dataclass(frozen=True)
class _PacketStore:
    """Parquet storage for packets, partitioned by kind. Model tables are also partitioned by shard.

    An empty shard has no file, so ``written`` tracks which shards have one to tell a missing file from an empty shard.
    """

    location: str
    system: pyarrow.fs.FileSystem
    path: str
    written: dict[str, np.ndarray] = field(default_factory=dict)

    def write(self, packets_df: DataFrame) -> None:
        part = when(col("kind").isin(*_TABLES), col("shard")).otherwise(0)
        write_table(
            packets_df.withColumns({"table": col("kind"), "part": part}),
            self.location,
            "table",
            "part",
        )
        for table in _TABLES - self.written.keys():
            if parts := self._entries(f"table={table}"):
                self.written[table] = (
                    np.bincount(
                        [int(part.base_name.removeprefix("part=")) for part in parts]
                    )
                    > 0
                )

    @contextmanager
    def passing(self, spark: SparkSession, *kinds: str) -> Iterator[None]:
        """Create temporary directories for the given packet kinds and clean them up on exit."""
        with ExitStack() as stack:
            for kind in kinds:
                stack.callback(
                    filesystem.create_temp_dir(
                        spark, f"{self.location}/table={kind}/part=0"
                    )
                )
            yield

    def read(self, spark: SparkSession, kind: str) -> DataFrame:
        return spark.read.schema(packets.SCHEMA).parquet(
            f"{self.location}/table={kind}/part=0"
        )

    def load(self, table: str, shard: int, num_fields: int) -> np.ndarray:
        """Load the records of one table shard from within a task."""
        for file in self._entries(f"table={table}/part={shard}"):
            if file.extension == "parquet":
                with pq.ParquetFile(file.path, filesystem=self.system) as reader:
                    return packets.unpack(
                        reader.read(["data"], use_threads=False)["data"][0].as_py()
                    )
        if any(self.written.get(table, ())[shard : shard + 1]):
            raise FileNotFoundError(
                f"Shard {shard} of the model's {table} is missing from {self.location}."
            )
        return np.zeros((num_fields, 0), np.uint64)

    def _entries(self, subdir: str) -> list[pyarrow.fs.FileInfo]:
        return self.system.get_file_info(
            pyarrow.fs.FileSelector(f"{self.path}/{subdir}", allow_not_found=True)
        )


def _create_packet_store(spark: SparkSession, label: str) -> _PacketStore:
    location = create_scratch_dir(spark, label)
    return _PacketStore(location, *filesystem.get_task_filesystem(spark, location))


@dataclass(frozen=True)
class _Level:
    """The n-grams of one order.

    ``crowded`` holds the ``total`` count, discounted mass (``freed``) and ``backoff`` weight of each hot context.
    """

    order: int
    folder: _PacketStore
    losses: np.ndarray
    crowded: pd.DataFrame
    lanes: dict[int, int]
    tokens: int
    distinct: int


class _Shard:
    """One shard of a level, loaded into task memory. N-grams with the same context are contiguous."""

    def __init__(self, level: _Level, shard_id: int) -> None:
        self.level, self.number = level, shard_id
        records = level.folder.load("counts", shard_id, level.order + 1)
        self.grams = records[:-1]
        self.counts = records[-1].view(np.int64)
        self.context_of, self.context_keys = _index_contexts(self.grams)
        self.crowded_at = level.crowded.index.get_indexer(self.context_keys)

    def _per_context(self, column: str, values: np.ndarray) -> np.ndarray:
        """Sum per-n-gram values by context, using the precomputed cross-shard sum for hot contexts."""
        sums = np.bincount(self.context_of, values, len(self.context_keys)).astype(
            float
        )
        is_hot = self.crowded_at >= 0
        sums[is_hot] = self.level.crowded[column].to_numpy()[self.crowded_at[is_hot]]
        return sums

    def _lost(self) -> np.ndarray:
        return np.array([0, *self.level.losses, 0]).take(self.counts, mode="clip")

    @cached_property
    def totals_and_freed(self) -> tuple[np.ndarray, np.ndarray]:
        """Each context's total count and the discounted mass reserved for unseen words."""
        return _reserve_backoff_mass(
            self._per_context("total", self.counts),
            self._per_context("freed", self._lost()),
        )

    @cached_property
    def probabilities(self) -> np.ndarray:
        """The conditional probability of each n-gram's last word given its context."""
        return (self.counts - self._lost()) / self.totals_and_freed[0][self.context_of]

    @cached_property
    def _indexes(self) -> tuple[pd.Index, pd.Index]:
        return pd.Index(hash_ngrams(self.grams)), pd.Index(self.context_keys)

    def find(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram, or -1 if it is unseen."""
        return self._indexes[0].get_indexer(hash_ngrams(ngrams))

    @cached_property
    def _backoffs(self) -> np.ndarray:
        return np.append(
            self.level.folder.load("backoffs", self.number, 1)[0].view(float), 1.0
        )

    def backoffs_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return the backoff weight of each context, or 1 if it is unseen."""
        keys = hash_ngrams(contexts)
        hot_contexts = self.level.crowded
        hot_indices = hot_contexts.index.get_indexer(keys)
        weights = np.append(hot_contexts["backoff"].to_numpy(), 1.0)[hot_indices]
        weights[hot_indices < 0] = self._backoffs[
            self._indexes[1].get_indexer(keys[hot_indices < 0])
        ]
        return weights


def _index_contexts(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's context index and each context's hash key. The input must be grouped by context."""
    run_starts = arrays.mark_run_starts(np.zeros(ngrams.shape[1], bool), *ngrams[:-1])
    return np.cumsum(run_starts) - 1, hash_ngrams(
        ngrams[:-1].compress(run_starts, axis=1)
    )


def _merge_counts(shard_packets: Iterator[Packet]) -> np.ndarray:
    """Sum a shard's partial n-gram counts and order the result by the context's last word, then by context."""

    def merge_chunk(acc: np.ndarray | None, chunk: np.ndarray) -> np.ndarray:
        combined = chunk if acc is None else np.concatenate([acc, chunk], axis=1)
        return aggregate_counts(combined[:-1], combined[-1])[0]

    records = reduce(
        merge_chunk, packets.iter_record_chunks(shard_packets, _MERGED_AT_ONCE), None
    )
    contexts, last_words = (
        pd.factorize(hash_ngrams(words))[0] for words in (records[:-2], records[-3:-2])
    )
    return records.take(np.argsort(last_words << 32 | contexts), axis=1)


def _collect_sums(
    partials_df: DataFrame, num_fields: int
) -> tuple[np.ndarray, np.ndarray]:
    table = packets.merge_partial_sums(partials_df).toArrow()
    sums = table["sums"].combine_chunks().flatten().to_numpy()
    return table["key"].to_numpy().view(np.uint64), sums.reshape(-1, num_fields)


def _map_shards(
    packets_df: DataFrame, func: Callable[[int, Iterator[Packet]], Iterator[Packet]]
) -> DataFrame:
    return packets.map_shards(
        packets_df,
        lambda shard, shard_packets: packets.to_record_batches(
            func(shard, shard_packets)
        ),
    )


def _count_level(
    counts_df: DataFrame, order: int, layout: ShardLayout, store: _PacketStore
) -> _Level:
    """Write the n-gram counts of one order, plus their (n-1)-gram suffixes (``endings``) for the next lower order."""
    spark = counts_df.sparkSession
    num_reducers = math.isqrt(layout.shards)

    def count_shard(shard_id: int, shard_packets: Iterator[Packet]) -> Iterator[Packet]:
        records = _merge_counts(shard_packets)
        (context_indices, keys), counts = _index_contexts(records[:-1]), records[
            -1
        ].view(np.int64)
        yield Packet("counts", shard_id, 0, 0, packets.pack(records))
        yield Packet("tokens", shard_id, 0, int(counts.sum()), b"")
        groups, keys = pd.factorize(
            np.where(layout.is_crowded(keys), keys, _OTHER_CONTEXTS)
        )
        groups = groups[context_indices]
        num_bins = MAX_DISCOUNTED_COUNT + 2
        histogram = np.bincount(
            groups * num_bins + np.minimum(counts, num_bins) - 1,
            minlength=len(keys) * num_bins,
        )
        yield from packets.partial_sums(
            keys,
            [np.bincount(groups, counts), *histogram.reshape(-1, num_bins).T],
            num_reducers,
        )
        if order > 1:
            suffixes = aggregate_counts(records[1:-1], counts)[0]
            yield from packets.partition_into_packets(
                "endings", suffixes, layout.shards_of(suffixes[:-1]), tag=shard_id
            )

    with store.passing(spark, "sums", "tokens"):
        store.write(_map_shards(counts_df, count_shard))
        keys, sums = _collect_sums(store.read(spark, "sums"), MAX_DISCOUNTED_COUNT + 3)
        totals, histogram = sums[:, 0], sums[:, 1:]
        # A shard with a very frequent n-gram gets far more lookups than the rest, so spread them over several tasks.
        load_factor = floor(col("tag") * layout.shards / max(float(totals.sum()), 1.0))
        lanes = dict(
            store.read(spark, "tokens")
            .where(load_factor > 2)
            .select("shard", load_factor)
            .collect()
        )
    discounts = good_turing_discount_amounts(histogram.sum(axis=0))
    context_stats = pd.DataFrame(
        {"total": totals, "freed": histogram[:, :MAX_DISCOUNTED_COUNT] @ discounts},
        keys,
    )
    return _Level(
        order,
        store,
        discounts,
        context_stats[keys != _OTHER_CONTEXTS],
        lanes,
        int(totals.sum()),
        int(histogram.sum()),
    )


def _store_backoffs(
    level: _Level, lower_level: _Level, layout: ShardLayout, suffixes_df: DataFrame
) -> pd.Series:
    """Write a level's backoff weights and return the lower-order probability mass of each hot context's seen words.

    The suffix packets used to count ``lower_level`` are reused as queries, each answered with the suffix probabilities.
    """
    spark = suffixes_df.sparkSession
    num_reducers = math.isqrt(layout.shards)

    def look_up_suffixes(shard_id: int, queries: Iterator[Packet]) -> Iterator[Packet]:
        shard = _Shard(lower_level, shard_id)
        for query in queries:
            probabilities = shard.probabilities[
                shard.find(packets.unpack(query.data)[:-1])
            ]
            yield Packet(
                "answers",
                query.tag,
                0,
                shard_id,
                packets.pack(probabilities.view(np.uint64)[None]),
            )

    def compute_backoffs(
        shard_id: int, responses: Iterator[Packet]
    ) -> Iterator[Packet]:
        shard = _Shard(level, shard_id)
        suffixes, suffix_indices = aggregate_counts(shard.grams[1:])
        indices_by_shard = dict(
            packets.group_indices_by_shard(layout.shards_of(suffixes[:-1]))
        )
        probabilities = np.empty(suffixes.shape[1])
        for packet in responses:
            probabilities[indices_by_shard[packet.tag]] = packets.unpack(packet.data)[
                0
            ].view(float)
        lower_order_mass = np.bincount(shard.context_of, probabilities[suffix_indices])
        is_hot = shard.crowded_at >= 0
        weights = _backoff_weights(*shard.totals_and_freed, lower_order_mass)
        yield Packet(
            "backoffs", shard_id, 0, 0, packets.pack(weights.view(np.uint64)[None])
        )
        yield from packets.partial_sums(
            shard.context_keys[is_hot], [lower_order_mass[is_hot]], num_reducers
        )

    with level.folder.passing(spark, "sums"):
        level.folder.write(
            _map_shards(_map_shards(suffixes_df, look_up_suffixes), compute_backoffs)
        )
        keys, sums = _collect_sums(level.folder.read(spark, "sums"), 1)
    return pd.Series(sums[:, 0], keys)


def _fit_levels(
    counts_df: DataFrame, order: int, layout: ShardLayout
) -> tuple[_Level, ...]:
    """Recursively fit all levels from unigrams up to ``order``, given packets of n-gram counts of that order."""
    spark = counts_df.sparkSession
    store = _create_packet_store(spark, f"{order}-grams")
    lower_levels = ()
    lower_order_mass = 0.0
    with store.passing(spark, "endings"):
        level = _count_level(counts_df, order, layout, store)
        if order > 1:
            suffixes_df = store.read(spark, "endings")
            lower_levels = _fit_levels(suffixes_df, order - 1, layout)
            lower_order_mass = _store_backoffs(
                level, lower_levels[-1], layout, suffixes_df
            )
    weights = _backoff_weights(
        *_reserve_backoff_mass(level.crowded["total"], level.crowded["freed"]),
        lower_order_mass,
    )
    return *lower_levels, replace(level, crowded=level.crowded.assign(backoff=weights))


def _route_queries(
    records: np.ndarray, level: _Level, layout: ShardLayout
) -> Iterator[Packet]:
    """Route (document ID, n-gram) records to the shards of a level that own the n-grams.

    Each group of ``layout.shards`` input partitions shares one set of lookup tasks, so parallelism grows when the
    corpus is much larger than the model.
    """
    partition_id = TaskContext.get().partitionId()
    first_lane = partition_id - partition_id % layout.shards
    for packet in packets.partition_into_packets(
        "questions", records, layout.shards_of(records[1:]), keyed=True
    ):
        yield packet._replace(
            lane=first_lane + partition_id % level.lanes.get(packet.shard, 1)
        )


def _build_queries(docs: DataFrame, level: _Level, layout: ShardLayout) -> DataFrame:
    """Build an n-gram query against ``level`` for every token in the documents."""

    def emit_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches, SLICE_BYTES):
            ngrams, token_counts = layout.ngrams(batch["text"], level.order)
            doc_ids = np.repeat(batch["owner"].to_numpy().view(np.uint64), token_counts)
            yield from packets.to_record_batches(
                _route_queries(np.vstack([doc_ids, ngrams]), level, layout)
            )

    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("owner")
    return docs.select(doc_id, coalesce("text", lit("")).alias("text")).mapInArrow(
        emit_queries, packets.SCHEMA
    )


def _look_up_with_backoff(
    queries_df: DataFrame, levels: tuple[_Level, ...], layout: ShardLayout
) -> DataFrame:
    """Score tokens against the last level. Unseen n-grams get the backoff weight and go to the next lower level."""
    num_reducers = get_shuffle_partitions(queries_df.sparkSession)

    def score_shard(shard_id: int, shard_packets: Iterator[Packet]) -> Iterator[Packet]:
        shard = _Shard(levels[-1], shard_id)
        for records in packets.iter_record_chunks(shard_packets, _LOOKUPS_AT_ONCE):
            indices = shard.find(records[1:])
            unseen = records.compress(indices < 0, axis=1)
            factors = np.append(shard.probabilities, 0.0)[indices]
            factors[indices < 0] = shard.backoffs_of(unseen[1:-1])
            yield from packets.partial_sums(
                records[0], [np.log10(factors)], num_reducers
            )
            if len(levels) > 1:
                yield from _route_queries(
                    np.delete(unseen, 1, axis=0), levels[-2], layout
                )

    return _map_shards(queries_df, score_shard)


def _sum_by_document(partials_df: DataFrame) -> DataFrame:
    sums_df = packets.merge_partial_sums(partials_df).select(
        nullif("key", lit(_NULL_ID_SENTINEL)).alias("doc_id"), "sums"
    )
    return stored(sums_df, "document-sums")


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model returned by ``train_katz``. Its tables are stored in the shared scratch directory.

    Both scoring methods return one row per ``doc_id``. Rows with the same ID, including null, are treated as one
    document, and their token counts and scores are summed. Null or empty text has a single end-of-text token. Text is
    never truncated, other columns are ignored, and empty input produces an empty result.
    """

    layout: ShardLayout
    levels: tuple[_Level, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``score``: the log10 probability of its text, or 0 for an untrained model."""
        spark = docs.sparkSession
        queries_df = _build_queries(docs, self.levels[-1], self.layout)
        partial_dfs = []
        with ExitStack() as stack:
            for level in reversed(self.levels):
                store = _create_packet_store(spark, "lookups")
                stack.enter_context(store.passing(spark, "sums", "questions"))
                store.write(
                    _look_up_with_backoff(
                        queries_df, self.levels[: level.order], self.layout
                    )
                )
                partial_dfs.append(store.read(spark, "sums"))
                queries_df = store.read(spark, "questions")
            return _sum_by_document(reduce(DataFrame.union, partial_dfs)).selectExpr(
                "doc_id", "sums[0] AS score"
            )

    def unigram_baseline(self, docs: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """Return each ``doc_id`` with ``n_tokens``, ``n_known`` (in-vocabulary), ``train_tokens`` and ``base_score``.

        ``base_score``, the baseline for ``score``, is the log10 unigram probability with additive ``smoothing``.
        """
        unigrams = self.levels[0]
        num_reducers = get_shuffle_partitions(docs.sparkSession)
        smoothed_total = unigrams.tokens + smoothing * (unigrams.distinct + 1)

        def score_shard(
            shard_id: int, shard_packets: Iterator[Packet]
        ) -> Iterator[Packet]:
            shard = _Shard(unigrams, shard_id)
            for records in packets.iter_record_chunks(shard_packets, _LOOKUPS_AT_ONCE):
                counts = np.append(shard.counts, 0)[shard.find(records[1:])]
                values = [
                    np.ones(len(counts)),
                    counts > 0,
                    np.log10((counts + smoothing) / smoothed_total),
                ]
                yield from packets.partial_sums(records[0], values, num_reducers)

        return _sum_by_document(
            _map_shards(_build_queries(docs, unigrams, self.layout), score_shard)
        ).selectExpr(
            "doc_id",
            "bigint(sums[0]) AS n_tokens",
            "bigint(sums[1]) AS n_known",
            f"{unigrams.tokens}L AS train_tokens",
            "sums[2] AS base_score",
        )


def train_katz(
    docs: DataFrame,
    order: int = 3,
    shard_tokens: int = 1_500_000,
    max_frequent_words: int = 1 << 20,
    max_hot_contexts: int = 1 << 16,
) -> KatzModel:
    """Train a Katz backoff model on all n-grams of up to ``order`` words.

    Text is split on ASCII whitespace and only A-Z is lowercased. Duplicate rows are counted every time they occur.
    The other parameters bound the work per task and the sizes of the two broadcast lists used to assign n-grams to
    shards (see ``ngrams``); they do not affect any probability.
    """
    texts_df = docs.select(coalesce("text", lit("")).alias("text"))
    layout = plan_layout(
        texts_df, order, shard_tokens, max_frequent_words, max_hot_contexts
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches, SLICE_BYTES):
            records = aggregate_counts(layout.ngrams(batch["text"], order)[0])[0]
            yield from packets.to_record_batches(
                packets.partition_into_packets(
                    "counted", records, layout.shards_of(records[:-1])
                )
            )

    return KatzModel(
        layout,
        _fit_levels(texts_df.mapInArrow(count_ngrams, packets.SCHEMA), order, layout),
    )
