"""Tests for Sainte-Lague apportionment against sequential allocation, and for source mixes against their targets."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import expr

from gaugeline.llm import queries
from gaugeline.llm.frames import read_table
from gaugeline.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    apportion_sainte_lague,
)
from tests.llm.corpus import documents, collect_dicts
from tests.support import make_df, local


def allocate_seats_sequentially(votes: list[int], total_seats: int) -> list[int]:
    seats = [0] * len(votes)
    for _ in range(total_seats):
        seats[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
            )
        ] += 1
    return seats


def test_apportionment_matches_sequential_allocation(spark):
    rng = random.Random(0)
    cases = [
        ([53, 24, 23], 7),
        ([1] * 9, 4),
        ([900, *[7] * 40], 50),
        ([5, 0], 3),
        ([0, 0], 0),
    ]
    cases += [
        (rng.choices(range(1, 99), k=rng.randint(1, 12)), rng.randrange(300))
        for _ in range(40)
    ]
    rows = [
        (i, *party, total_seats)
        for i, (votes, total_seats) in enumerate(cases)
        for party in enumerate(votes)
    ]
    actual = apportion_sainte_lague(
        make_df(spark, rows, "no int, party int, votes long, house long"),
        "party",
        ["no"],
    ).collect()
    assert [row.seats for row in sorted(actual)] == [
        seats for case in cases for seats in allocate_seats_sequentially(*case)
    ]


def test_mix_meets_capped_and_redistributed_targets(spark):
    # Sources B, a, é and null get weights 5, 2, 1 and 5. B and null are capped; the others split 91,000 words 2:1.
    sizes = {
        "B": [10] * 100,
        "a": [50_000, *[100] * 70],
        "é": [40] * 1000,
        None: [2000],
    }
    rows = [(size, source) for source, doc_sizes in sizes.items() for size in doc_sizes]
    rows = [
        (i // 2 or None, "\x0bw\xa0x " * size, None, source)
        for i, (size, source) in enumerate(rows)
    ]
    docs = documents(spark, [*rows, (-1, None, None, "a"), (-2, " ", None, "a")])
    mix = mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)), block_words=16)
    actual = collect_dicts(mix)
    sampled_words = Counter()
    for row in actual:
        sampled_words[row["source"]] += row["taken"]
        assert 0 <= row["taken"] <= 3 * row["size"] and row["source_size"] == sum(
            sizes[row["source"]]
        )
    targets = {"B": 3000, "a": 182_000 / 3, "é": 91_000 / 3, None: 6000}
    assert len(actual) == len(rows) + 2
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=48)
    repartitioned_mix = mix_sources(
        docs.repartition(7), assign_cyclic_weights(docs, (5, 2, 1)), block_words=16
    )
    assert sorted(collect_dicts(repartitioned_mix), key=str) == sorted(actual, key=str)


def test_sample_mix_matches_word_by_word_circular_sampling(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").selectExpr(
        "doc_id", "text", "xxhash64(0, doc_id, text) AS draw"
    )
    mix = queries.source_mix(spark, sample_dir).withColumn(
        "start", expr("xxhash64(0, source, shard)")
    )
    rows = local(mix.join(docs, "doc_id")).sort_values("draw")
    for _, shard in rows.groupby(["source", "shard"]):
        word_doc_ids = [
            doc_id
            for doc_id, text in zip(shard.doc_id, shard.text)
            for _ in text.encode().split()
        ]
        offset = int(shard.start.iloc[0]) % (len(word_doc_ids) // 64 + 1) * 64
        sampled_words = Counter(
            word_doc_ids[i % len(word_doc_ids)]
            for i in range(offset, offset + 64 * shard.quota.iloc[0])
        )
        assert shard.taken.tolist() == [
            min(sampled_words[doc_id], 3 * word_doc_ids.count(doc_id))
            for doc_id in shard.doc_id
        ]
    sources = rows.groupby("source").agg({"taken": "sum", "target": "first"})
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.02)


def test_sources_without_weight_or_words_are_not_sampled(spark):
    docs = documents(
        spark,
        [(1, "w " * 64, None, "a"), (2, "w " * 64, None, "b"), (3, "", None, "c")],
    )
    weight_rows = [("a", 1.0), ("b", float("nan")), ("c", 9.0), ("absent", 9.0)]
    weights = make_df(spark, weight_rows, "source string, weight double")
    assert sorted(mix_sources(docs, weights).select("doc_id", "copies").collect()) == [
        (1, 2),
        (2, 0),
        (3, 0),
    ]
    assert mix_sources(documents(spark, []), weights).isEmpty()
