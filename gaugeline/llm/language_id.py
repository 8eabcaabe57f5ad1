"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's training text, which a suffix automaton
matches in one transition per byte. Given c phrases for n bytes of input and m bytes of training text, c * log2(m) / n
estimates the cross-entropy. The language with the lowest cross-entropy is predicted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    greatest,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from gaugeline.llm.arrays import flatten_bytes, apply_in_slices, lengths_to_offsets
from gaugeline.llm.frames import sanitize_text

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# Texts are split into fixed-width strips for vectorised parsing. The width does not affect phrase counts.
STRIP_BYTES = 256
_SLICE_BYTES = 8 << 20
_PADDING, _SPACE = 0, 32
# Mean phrase length, in bytes, at or above which a text is considered a full match for a language.
_FAMILIAR_PHRASE = 3


def _normalise_texts(texts: pa.Array) -> list[np.ndarray]:
    """Return lowercase UTF-8 bytes per text, space-padded, with each run of non-letter ASCII collapsed to one space."""
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 128)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    cleaned = np.maximum(data * is_letter, _SPACE)
    return [
        cleaned[start:stop][keep_mask[start:stop]]
        for start, stop in zip(offsets[:-1], offsets[1:])
    ]


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return the suffix automaton of ``text`` as (state, byte, next state) edges. Each substring is a path from state 0."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    for byte in text:
        state, last = last, add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = next_state = transitions[state][byte]
        if max_lengths[next_state] > max_lengths[state] + 1:
            suffix_links[last] = suffix_links[next_state] = add_state(
                dict(transitions[next_state]),
                suffix_links[next_state],
                max_lengths[state] + 1,
            )
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = suffix_links[last]
                state = suffix_links[state]
    edges = [
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def _build_transition_table(edges: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Convert an automaton's edges to a dense transition table in which a missing edge starts a new phrase.

    Returns the byte-to-column mapping and the table, whose entries are flat row offsets. The table has one row per
    column, entered when a phrase starts with that symbol, then one for padding and strip starts, then one per state.
    """
    states, labels, targets = edges.T
    alphabet = np.flatnonzero(np.bincount(labels))
    width = len(alphabet) + 2
    byte_to_column = np.ones(256, np.uint8)
    byte_to_column[_PADDING] = 0
    byte_to_column[alphabet] = np.arange(2, width)
    restart_offsets = np.array([width, *range(1, width)], np.int32) * width
    root = width + 1
    table = np.tile(restart_offsets, (root + targets.max() + 1, 1))
    table.reshape(-1)[(root + states) * width + byte_to_column[labels]] = (
        root + targets
    ) * width
    table[byte_to_column[labels[states == 0]]] = table[root + targets[states == 0]]
    return byte_to_column.tobytes(), table


def _parse_strips(
    table: np.ndarray, symbol_matrix: np.ndarray, continuations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each strip's phrase count and the indices of unconverged strips, after which counts are unreliable.

    All strips are first parsed speculatively from the start state. Strips in ``continuations`` are then re-parsed from
    the previous strip's final state, but only until the two parses converge, which usually takes a word or two.
    """
    start_state = table.shape[1] ** 2
    transitions = table.reshape(-1)
    states = np.full(symbol_matrix.shape[1], start_state, np.int32)
    phrase_counts = np.zeros(symbol_matrix.shape[1], np.int16)
    for symbols in symbol_matrix:
        states = transitions.take(states + symbols)
        phrase_counts += states < start_state
    state_pairs = np.stack(
        [states[continuations - 1], np.full(len(continuations), start_state)]
    )
    for symbols in symbol_matrix:
        state_pairs = transitions.take(state_pairs + symbols[continuations])
        phrase_counts[continuations] += np.subtract(
            *(state_pairs < start_state), dtype=np.int16
        )
        continuations = continuations[state_pairs[0] != state_pairs[1]]
        state_pairs = state_pairs[:, state_pairs[0] != state_pairs[1]]
    return phrase_counts, continuations


def _parse_sequentially(table: np.ndarray, symbols: bytes) -> int:
    start_state = table.shape[1] ** 2
    transitions = memoryview(table.reshape(-1))
    return sum(
        state < start_state
        for state in accumulate(
            symbols,
            lambda state, symbol: transitions[state + symbol],
            initial=start_state,
        )
    )


def count_phrases(
    texts: Sequence[np.ndarray], automata: Sequence[np.ndarray]
) -> np.ndarray:
    """Return phrase counts with one row per automaton and one column per non-empty text. Phrase length is unbounded."""
    strip_offsets = lengths_to_offsets(
        np.array([-(-len(text) // STRIP_BYTES) for text in texts])
    )
    strips = np.full(strip_offsets[-1] * STRIP_BYTES, _PADDING, np.uint8)
    for start, text in zip(strip_offsets * STRIP_BYTES, texts):
        strips[start : start + len(text)] = text
    transposed = strips.reshape(-1, STRIP_BYTES).T.tobytes()
    continuations = np.setdiff1d(np.arange(strip_offsets[-1]), strip_offsets)
    counts = np.empty((len(automata), len(texts)), np.int64)
    for row, (byte_to_column, table) in zip(
        counts, map(_build_transition_table, automata)
    ):
        symbol_matrix = np.frombuffer(
            transposed.translate(byte_to_column), np.uint8
        ).reshape(STRIP_BYTES, -1)
        phrase_counts, unconverged = _parse_strips(table, symbol_matrix, continuations)
        row[:] = np.add.reduceat(phrase_counts, strip_offsets[:-1], dtype=np.int64)
        # The two parses may never converge on periodic text, so fall back to sequential parsing.
        for text in np.unique(
            np.searchsorted(strip_offsets, unconverged, side="right") - 1
        ):
            row[text] = _parse_sequentially(
                table, texts[text].tobytes().translate(byte_to_column)
            )
    return counts


def _predict_languages(texts: pa.Array, model: "LanguageModel") -> pa.Array:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    if model.languages and has_letter.any():
        normalised = _normalise_texts(texts.filter(has_letter))
        lengths = np.array([len(text) for text in normalised])
        phrase_counts = count_phrases(normalised, model.automata.value)
        entropies = phrase_counts * np.log2(model.training_bytes)[:, None] / lengths
        best = entropies.argmin(axis=0)
        confidence = 1 / np.exp2(
            (entropies.min(axis=0) - entropies) * np.sqrt(lengths)
        ).sum(axis=0)
        mean_phrase_length = lengths / phrase_counts[best, np.arange(len(best))]
        predictions[has_letter] = np.array(model.languages, object)[best]
        scores[has_letter] = confidence * np.minimum(
            (mean_phrase_length - 1) / (_FAMILIAR_PHRASE - 1), 1
        )
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model holding a suffix automaton and the training text size for each language."""

    languages: tuple[str, ...]
    training_bytes: tuple[int, ...]
    automata: Broadcast

    def guess(self, text: Column | str) -> Column:
        """Predict the language of the full text, returning a struct of ``lang_pred`` and a ``score`` from 0 to 1.

        The score is lower when another language is a close match, or when even the best language matches phrases of
        only one or two bytes. The result is ``und`` with score 0 if the text is null or has no letters, or if the
        model has no languages. Ties go to the language that sorts first. Each prediction depends only on its row's text.
        """

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return apply_in_slices(
                lambda chunk: _predict_languages(chunk, self), texts, limit=_SLICE_BYTES
            )

        return predict_language(sanitize_text(text))


def _fit_language(excerpts: pa.Table) -> pa.Table:
    text = b"\n".join(
        map(bytes, _normalise_texts(excerpts["text"].combine_chunks().sort()))
    )
    edges = build_suffix_automaton(text).tobytes()
    return pa.table(
        {"lang": excerpts["lang"][:1], "training_bytes": [len(text)], "edges": [edges]}
    )


def fit_languages(
    docs: DataFrame,
    excerpts_per_language: int = 256,
    excerpt_chars: int = 512,
    max_excerpts: int = 4096,
) -> LanguageModel:
    """Fit a model on a bounded sample of the rows with a non-null ``lang`` and a ``text`` containing a letter.

    Samples up to ``excerpts_per_language`` excerpts of ``excerpt_chars`` characters per language, and at most
    ``max_excerpts`` in total. This bounds the broadcast model, which has at most three edges per sampled byte. Texts
    and excerpt offsets are chosen by text hash, so duplicates count once and IDs, other columns and row order have no
    effect. If there are more than ``max_excerpts`` languages, those with the most rows are kept, with ties broken by name.
    """
    labelled_df = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    top_languages = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_excerpts)
    )
    num_buckets = min(excerpts_per_language, max_excerpts // max(1, len(top_languages)))
    labelled_df = labelled_df.filter(
        col("lang").isin([row.lang for row in top_languages])
    )
    text_hash = xxhash64("text")
    start = (
        pmod(
            shiftright(text_hash, 16),
            greatest(F.length("text") - excerpt_chars + 1, lit(1)),
        )
        + 1
    )
    excerpt = struct(
        text_hash, substring("text", start.cast("int"), excerpt_chars).alias("text")
    )
    buckets = labelled_df.filter(col("text").rlike(LETTER_PATTERN)).groupBy(
        "lang", pmod(text_hash, lit(num_buckets)).alias("slot")
    )
    excerpts_df = buckets.agg(F.min(excerpt)["text"].alias("text"))
    automata_df = excerpts_df.groupBy("lang").applyInArrow(
        _fit_language, "lang string, training_bytes long, edges binary"
    )
    rows = sorted(automata_df.collect())
    automata = [np.frombuffer(row.edges, np.int32).reshape(-1, 3) for row in rows]
    return LanguageModel(
        tuple(row.lang for row in rows),
        tuple(row.training_bytes for row in rows),
        docs.sparkSession.sparkContext.broadcast(automata),
    )
