"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Turns are processed in *blocks* of bounded size. Most conversations fit in one block. Longer ones are sorted across
the cluster and split. For each of their blocks, a small table holds the transition cost between every pair of grammar
states, and these tables determine the states at the block boundaries. All blocks are then repaired independently
with the same logic.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    struct,
    substring,
    upper,
    when,
)

from gaugeline.functions.columns import named_exprs
from gaugeline.llm import arrays, edit_paths
from gaugeline.llm.edit_paths import END, OTHER_ROLE, START, UNUSABLE
from gaugeline.llm.frames import stored
from gaugeline.operators.ranking import with_rank

FAULT_TYPES = ("blank", "duplicate", "truncated")

_TURN_SORT_COLUMNS = ("turn", "role", "text")
_WHITESPACE = " \t\n\v\f\r"
# Estimated per-turn overhead on top of the text, which bounds the number of turns in a block.
_TURN_BYTES = 1024
_TURNS_PER_SLICE = 1 << 14
_EDITS_SCHEMA = (
    "cost long, audit string, steps array<struct<source: int, role: string>>"
)


def _number_single_block_turns(turns: DataFrame) -> DataFrame:
    """Rank the turns of single-block conversations, flag duplicates, and add the previous turn number and role."""
    turn_window = Window.partitionBy("conv_id").orderBy(*_TURN_SORT_COLUMNS)
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("rank")
    )
    lag_columns = {
        f"previous_{name}": lag(name).over(turn_window) for name in ("turn", "role")
    }
    ranked = turns.withColumns(
        {"rank": row_number().over(turn_window).cast("long"), **lag_columns}
    )
    return ranked.withColumns(
        {
            "is_repeat": occurrence > 1,
            "block": lit(0).cast("long"),
            "is_last": lit(True),
        }
    )


def _number_multi_block_turns(turns: DataFrame) -> DataFrame:
    """Like ``_number_single_block_turns``, for conversations of any length. Requires ``stride`` (turns per block)."""
    ranked = with_rank(
        turns.withColumn("key", struct("conv_id")), ["key"], _TURN_SORT_COLUMNS
    )
    first_occurrences = ranked.groupBy("key", "role", sha2("text", 256)).agg(
        F.min("rank").alias("rank")
    )
    previous_turns = ranked.selectExpr(
        "key", "rank + 1 AS rank", "turn AS previous_turn", "role AS previous_role"
    )
    return (
        ranked.join(
            first_occurrences.selectExpr("key", "rank", "true AS is_first"),
            ["key", "rank"],
            "left",
        )
        .join(previous_turns, ["key", "rank"], "left")
        .select(
            "*",
            *named_exprs(
                is_repeat="is_first IS NULL",
                block="(rank - 1) DIV stride",
                is_last="rank = group_size",
            ),
        )
    )


def _group_into_blocks(ranked_turns: DataFrame) -> DataFrame:
    """Aggregate to one row per block with its ``turns``, ``shape`` and fault counts."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    role_initial = substring("role", 1, 1)
    fault = (
        when(last_char == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    role = when(role_initial.isin(*"sua"), role_initial).otherwise(OTHER_ROLE)
    symbol = (
        when(isnull("fault"), role)
        .when(col("fault") == "truncated", upper(role))
        .otherwise(UNUSABLE)
    )
    agg_exprs = named_exprs(
        gaps="sum(greatest(CAST(turn AS decimal(20)) - previous_turn - 1, 0))",
        **{name: f"count_if(fault = '{name}')" for name in FAULT_TYPES},
        illegal="count_if(left(previous_role, 1) || left(role, 1) NOT IN ('su', 'ua', 'au'))",
        turns="sort_array(collect_list(struct(rank, symbol, turn, role, text)))",
        is_last="bool_or(is_last)",
    )
    blocks = (
        ranked_turns.withColumn("fault", fault)
        .withColumn("symbol", symbol)
        .groupBy("conv_id", "block")
        .agg(*agg_exprs)
    )
    return blocks.selectExpr(
        "*", f"array_join(turns.symbol, '') || if(is_last, '{END}', '') AS shape"
    )


def _slice_shapes(shapes: pa.Array) -> Iterator[slice]:
    return arrays.slice_by_size(pc.binary_length(shapes).to_numpy(), _TURNS_PER_SLICE)


def _compute_crossings(shapes: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [edit_paths.crossings(shapes[row_slice]) for row_slice in _slice_shapes(shapes)]
    )


def _compute_min_edits(
    shapes: pa.Array, entries: pa.Array, exits: pa.Array
) -> pa.Array:
    boundary_states = np.stack([entries.to_numpy(), exits.to_numpy()])
    return pa.concat_arrays(
        [
            edit_paths.find_min_edits(shapes[row_slice], *boundary_states[:, row_slice])
            for row_slice in _slice_shapes(shapes)
        ]
    )


def _compute_boundary_states(blocks: pa.Table) -> pa.Table:
    blocks = blocks.sort_by("block")
    states = edit_paths.find_boundary_states(blocks["crossings"].combine_chunks())
    return pa.table(
        {"block_id": blocks["block_id"], "entry": states[:-1], "exit": states[1:]}
    )


def _add_boundary_states(blocks: DataFrame) -> DataFrame:
    """Add each block's ``entry`` and ``exit`` states in the optimal repair of its conversation."""
    blocks = stored(
        blocks.withColumn("block_id", monotonically_increasing_id()), "turn-blocks"
    )
    crossings = arrow_udf(_compute_crossings, "binary")("shape")
    cost_tables = blocks.select(
        "conv_id", "block", "block_id", crossings.alias("crossings")
    )
    boundary_states = cost_tables.groupBy("conv_id").applyInArrow(
        _compute_boundary_states, "block_id long, entry int, exit int"
    )
    return blocks.join(boundary_states, "block_id").drop("block_id")


def repair_conversations(
    conversations: DataFrame, block_bytes: int = 4 << 20
) -> DataFrame:
    """Detect faults in conversations (``conv_id``, ``turn``, ``role``, ``text``) and compute a minimum-cost repair.

    Each turn is assigned the first fault that applies: ``blank`` if it is all ASCII whitespace, ``duplicate`` if an
    earlier turn has the same role and text, or ``truncated`` if it does not end in ``.``, ``!`` or ``?``. ``gaps``
    counts skipped turn numbers, and ``illegal`` counts adjacent turns whose role initials are not su, ua or au.

    The edit costs are 0 to Keep a turn, 2 to Rerole it as user or assistant, 2 to Insert an empty turn and 3 to Delete
    one. Blanks and duplicates are always deleted, and retaining a truncated turn costs 1 extra. ``audit`` lists the
    initial of each edit. Ties on cost go to the lexicographically smallest audit.

    Returns one row per ``conv_id`` and ``block`` with these counts, the ``cost``, the ``audit`` and the repaired
    ``turns`` (``role``, ``text`` and ``source_turn``). ``is_last`` marks each conversation's final block. Pass the
    result to ``explode_repaired_turns`` or ``build_repair_report``.

    A null role or text is treated as a single space. Turns are sorted by turn number (nulls first), then by role and
    text, so a repeated row counts as a duplicate. Rows with a null ``conv_id`` form one conversation. Texts and
    conversations are never truncated: ``block_bytes`` limits the size of multi-turn blocks and does not affect the
    repair. Other columns are ignored, and empty input produces an empty result.
    """
    coalesced_columns = named_exprs(
        role="coalesce(role, ' ')", text="coalesce(text, ' ')"
    )
    turns = conversations.select(
        "conv_id", col("turn").cast("long"), *coalesced_columns
    )
    stride = (
        f"greatest({block_bytes} DIV (max(octet_length(text)) + {_TURN_BYTES}L), 1)"
    )
    sizes = turns.groupBy(col("conv_id").alias("long_id")).agg(
        *named_exprs(size="count(*)", stride=stride)
    )
    long_convs = stored(sizes.filter("size > stride"), "long-conversations")
    join_condition = expr("conv_id <=> long_id")
    default_states = {"entry": lit(START), "exit": lit(START)}
    if long_convs.isEmpty():
        blocks = _group_into_blocks(_number_single_block_turns(turns)).withColumns(
            default_states
        )
    else:
        single_blocks = _group_into_blocks(
            _number_single_block_turns(
                turns.join(long_convs, join_condition, "left_anti")
            )
        ).withColumns(default_states)
        blocks = single_blocks.unionByName(
            _add_boundary_states(
                _group_into_blocks(
                    _number_multi_block_turns(turns.join(long_convs, join_condition))
                )
            )
        )
    repaired_turns_expr = """transform(edits.steps, step -> struct(
        coalesce(step.role, get(turns, step.source).role) AS role,
        coalesce(get(turns, step.source).text, '') AS text,
        get(turns, step.source).turn AS source_turn)) AS turns"""
    with_edits = blocks.withColumn(
        "edits", arrow_udf(_compute_min_edits, _EDITS_SCHEMA)("shape", "entry", "exit")
    )
    metric_columns = ("gaps", *FAULT_TYPES, "illegal", "edits.cost")
    return with_edits.selectExpr(
        "conv_id",
        "block",
        "is_last",
        *metric_columns,
        "edits.audit",
        repaired_turns_expr,
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return one row per repaired ``turn``, numbered from 0. ``source_turn`` is null for inserted turns."""
    blocks = stored(
        repairs.select(struct("conv_id").alias("key"), "block", "turns"),
        "repaired-blocks",
    )
    turn_offset = F.sum(size("turns")).over(
        Window.partitionBy("key").orderBy("block")
    ) - size("turns")
    with_offsets = blocks.join(
        blocks.select("key", "block", turn_offset.alias("before")), ["key", "block"]
    )
    exploded = with_offsets.selectExpr(
        "key.conv_id", "before", "posexplode(turns) AS (place, row)"
    )
    return exploded.selectExpr("conv_id", "before + place AS turn", "row.*")


def _fill_running_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fill each null ``digest`` with the running SHA-256 of its conversation's ``transcript``. Input must be sorted."""
    hasher, separator = hashlib.sha256(), b""
    for batch in batches:
        digests = batch["digest"].to_pylist()
        for row in (row for row, digest in enumerate(digests) if digest is None):
            if batch["block"][row].as_py() == 0:
                hasher, separator = hashlib.sha256(), b""
            if transcript := batch["transcript"][row].as_py():
                hasher.update(separator + transcript)
                separator = b"\n"
            digests[row] = hasher.hexdigest()
        yield batch.drop_columns(["transcript", "digest"]).append_column(
            "digest", pa.array(digests, pa.string())
        )


def build_repair_report(
    repairs: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with its fault counts, ``cost``, ``audit`` and ``repaired_sha256``.

    The digest covers the repaired turns formatted as ``role:text`` lines. Partial SHA-256 digests cannot be merged,
    so the blocks of a long conversation are hashed sequentially. Each ``conv_id`` in ``expected`` that has no turns
    gets zero counts, an empty audit and the digest of the empty string. ``gaps`` is null if it overflows 64 bits.
    """
    metric_columns = (*FAULT_TYPES, "illegal", "cost")
    transcript = "binary(array_join(transform(turns, turn -> turn.role || ':' || turn.text), '\\n'))"
    is_single_block = "block = 0 AND is_last"
    digest_columns = named_exprs(
        transcript=f"if({is_single_block}, NULL, {transcript})",
        digest=f"if({is_single_block}, sha2({transcript}, 256), NULL)",
    )
    blocks = repairs.select(
        "conv_id", "block", "gaps", *metric_columns, "audit", *digest_columns
    )
    sorted_blocks = blocks.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block"
    )
    hashed = sorted_blocks.mapInArrow(
        _fill_running_digests, blocks.drop("transcript").schema
    )
    if expected is not None:
        hashed = hashed.unionByName(
            expected.select("conv_id"), allowMissingColumns=True
        )
    audits = "collect_list(struct(block, audit)) FILTER (WHERE block IS NOT NULL)"
    return hashed.groupBy("conv_id").agg(
        *named_exprs(
            gaps="try_cast(coalesce(sum(gaps), 0) AS long)",
            **{name: f"coalesce(sum({name}), 0)" for name in metric_columns},
            audit=f"array_join(sort_array({audits}).audit, '')",
            repaired_sha256="coalesce(max_by(digest, block), sha2('', 256))",
        )
    )
