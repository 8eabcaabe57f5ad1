"""Test conversation repair against a brute-force Python reference implementation. All turns are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm import edit_paths
from gaugeline.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from tests.llm import plain
from tests.llm.corpus import collect_dicts, with_clashing_columns
from tests.support import make_df

ROLES = [
    "user",
    "assistant",
    "user",
    "assistant",
    "system",
    "tool",
    "agent",
    "User",
    "",
    None,
]
TEXTS = ["Yes.", "No! \n", "Why?", "and then", " ", " \t\v", "", None]


def make_turns_df(spark, conversations: dict):
    rows = [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows]
    random.Random(0).shuffle(rows)
    return with_clashing_columns(
        make_df(spark, rows, "conv_id long, turn long, role string, text string")
    )


def generate_conversation(seed: int, size: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = TEXTS + [f"Point {i}{rng.choice('..?,')}" for i in range(2 * size)]
    return [
        (rng.choice([None, *range(-1, 2 * size)]), rng.choice(ROLES), rng.choice(texts))
        for _ in range(size)
    ]


CONVERSATIONS = {
    **{
        conv_id: generate_conversation(conv_id, 1 + conv_id % 9)
        for conv_id in range(60)
    },
    60: generate_conversation(60, 70),
    61: [
        (0, "user", "long " * 100_000 + "?"),
        (1, "assistant", "Short."),
        (1, "assistant", "Short."),
    ],
    None: generate_conversation(62, 5),
}


def test_min_edit_cost_and_tie_break_match_reference_for_all_short_sequences():
    sequences = [
        "".join(symbols)
        for size in range(1, 5)
        for symbols in product("suaoSUx", repeat=size)
    ]
    start_states = np.full(len(sequences), edit_paths.START)
    actual = edit_paths.find_min_edits(
        pa.array([sequence + edit_paths.END for sequence in sequences]),
        start_states,
        start_states,
    )
    for sequence, edits in zip(sequences, actual.to_pylist()):
        rows = [
            (i, symbol.lower(), "" if symbol == "x" else f"{i}{'.' * symbol.islower()}")
            for i, symbol in enumerate(sequence)
        ]
        report, _ = plain.repair_conversation(rows)
        assert (edits["cost"], edits["audit"]) == (
            report["cost"],
            report["audit"],
        ), sequence


def test_edit_path_is_independent_of_block_boundaries():
    rng = random.Random(1)
    start_states = np.array([edit_paths.START])
    for _ in range(150):
        sequence, block_size = "".join(
            rng.choices("uuaasoUAx", k=rng.randint(1, 60))
        ) + edit_paths.END, rng.randint(1, 12)
        blocks = pa.array(
            [sequence[i : i + block_size] for i in range(0, len(sequence), block_size)]
        )
        states = edit_paths.find_boundary_states(edit_paths.crossings(blocks))
        block_audits = (
            edit_paths.find_min_edits(blocks, states[:-1], states[1:])
            .field("audit")
            .to_pylist()
        )
        assert (
            "".join(block_audits)
            == edit_paths.find_min_edits(
                pa.array([sequence]), start_states, start_states
            )[0]["audit"].as_py()
        )


@pytest.mark.parametrize("block_bytes", [4 << 20, 5000])
def test_reports_and_turns_match_reference_for_any_block_size(spark, block_bytes):
    repairs = repair_conversations(make_turns_df(spark, CONVERSATIONS), block_bytes)
    expected = {
        conv_id: plain.repair_conversation(rows)
        for conv_id, rows in CONVERSATIONS.items()
    } | {99: plain.repair_conversation([])}
    reports = collect_dicts(
        build_repair_report(
            repairs, expected=make_df(spark, [(99,), (99,), (0,)], "conv_id long")
        )
    )
    assert len(reports) == len(expected)
    assert {row.pop("conv_id"): row for row in reports} == {
        conv_id: report for conv_id, (report, _) in expected.items()
    }
    expected_turns = [
        (conv_id, i, *turn)
        for conv_id, (_, turns) in expected.items()
        for i, turn in enumerate(turns)
    ]
    actual_turns = explode_repaired_turns(repairs).drop("source_turn").collect()
    assert sorted(map(tuple, actual_turns), key=repr) == sorted(
        expected_turns, key=repr
    )


def test_skewed_conversation_is_split_into_bounded_blocks(spark):
    rows = [
        (turn, ("user", "assistant")[turn % 2], f"Turn {turn}.")
        for turn in range(20_000)
        if turn != 12_345
    ]
    blocks = sorted(
        repair_conversations(make_turns_df(spark, {1: rows}), 200_000)
        .select("block", "audit")
        .collect()
    )
    assert max(len(audit) for _, audit in blocks) <= 200
    assert "".join(audit for _, audit in blocks) == "K" * 12_345 + "I" + "K" * 7_654


def test_handles_extreme_turn_numbers_and_empty_input(spark):
    conversations = {1: [(-(2**63), "user", "Hi."), (2**63 - 1, "assistant", "Hello.")]}
    assert build_repair_report(
        repair_conversations(make_turns_df(spark, conversations))
    ).select("gaps", "audit").first() == (None, "KK")
    empty_repairs = repair_conversations(make_turns_df(spark, {}))
    assert (
        build_repair_report(empty_repairs).isEmpty()
        and explode_repaired_turns(empty_repairs).isEmpty()
    )
