"""SentencePiece segmentation lattice for a chunk of text, and max-plus operations for combining chunks.

A path through the lattice is a segmentation, and its weight is the sum of its pieces' scores. A unigram model encodes
a text as its maximum-weight (Viterbi) path. For a BPE model, two pieces may be adjacent only if their concatenation
encodes to those same two pieces. This leaves exactly one path, the BPE encoding (Berglund and van der Merwe, 2023).

The state at a chunk boundary identifies the piece covering the preceding character by its character counts before and
after the boundary. A chunk's transfer matrix holds the best weight from each entry state to each exit state.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
# Appending these bytes to a serialized model proto sets normalizer_spec.add_dummy_prefix to false.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 16

State = tuple[int, int]
Matrix = dict[tuple[State, State], float]
Span = tuple[int, int]
# Boundary state at the start and end of a document.
OUTSIDE: State = (0, 0)


class Chunk(NamedTuple):
    """The range from ``start`` to ``stop`` of ``text``, which includes one piece length of context on each side."""

    text: str
    start: int
    stop: int


def _state_at(boundary: int, span: Span) -> State:
    return boundary - span[0], span[1] - boundary


def _exit_state(chunk: Chunk, span: Span) -> State:
    return _state_at(chunk.stop, span) if chunk.stop < len(chunk.text) else OUTSIDE


def _max_by_key[Key](items: Iterable[tuple[Key, float]]) -> dict[Key, float]:
    """Return the maximum weight for each key (addition in max-plus algebra)."""
    best = {}
    for key, weight in items:
        if key not in best or weight > best[key]:
            best[key] = weight
    return best


class Lattice:
    """Lattice over a model's pieces, with space markers replaced by plain spaces. Texts must include their leading space."""

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(
            model_proto=model + _NO_DUMMY_PREFIX
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        self.ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in piece_ids
        }
        self.scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        self.longest = max(map(len, self.scores))
        self.joinable = {
            piece[i : i + 2] for piece in self.scores for i in range(len(piece) - 1)
        }
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        try:
            # Only unigram models support n-best encoding.
            self.is_bpe = not processor.nbest_encode_as_ids("a", 2)
        except RuntimeError:
            self.is_bpe = True
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._are_compatible)

    def _are_compatible(self, left: str, right: str) -> bool:
        if not self.is_bpe:
            return True
        encode = self.processor.encode
        if len(right) > 1 and len(encode(right)) > 1:
            return False
        return left[-1:] + right[0] not in self.joinable or encode(
            left + right
        ) == encode(left) + encode(right)

    def _pieces_from(self, text: str, start: int) -> Iterator[Span]:
        stops = range(start + 1, min(start + self.longest, len(text)) + 1)
        return (
            (start, stop)
            for stop in stops
            if stop == start + 1 or text[start:stop] in self.scores
        )

    def _closed_stretch(self, chunk: Chunk) -> Span:
        """Return the span from the first to the last position no piece can cross. All paths share its best subpath."""
        positions = range(chunk.start, chunk.stop)
        first, last = (
            next(
                (
                    pos
                    for pos in scan_order
                    if chunk.text[max(pos - 1, 0) : pos + 1] not in self.joinable
                ),
                0,
            )
            for scan_order in (positions, reversed(positions))
        )
        return first, last

    def _steps(
        self, chunk: Chunk, entry_spans: Sequence[Span]
    ) -> Iterator[tuple[Span, float, list[Span]]]:
        """Yield each span reachable from ``entry_spans``, left to right, with its score and valid predecessors.

        The shared span from ``_closed_stretch`` is a single step with score 0, since it adds the same weight to every path.
        """
        text = chunk.text
        shared_span = self._closed_stretch(chunk)
        spans_by_end = defaultdict(list)
        for span in entry_spans:
            spans_by_end[span[1]].append(span)
        while spans_by_end and (pos := min(spans_by_end)) < chunk.stop:
            incoming = [
                (prev_span, text[prev_span[0] : pos])
                for prev_span in spans_by_end.pop(pos)
            ]
            is_shared = pos == shared_span[0] < shared_span[1]
            for span in [shared_span] if is_shared else self._pieces_from(text, pos):
                piece = text[pos : span[1]]
                if predecessors := [
                    prev_span
                    for prev_span, prev_piece in incoming
                    if is_shared or self._may_follow(prev_piece, piece)
                ]:
                    spans_by_end[span[1]].append(span)
                    yield span, (
                        0.0 if is_shared else self.scores.get(piece, self.unknown_score)
                    ), predecessors

    def transfer_matrix(self, chunk: Chunk) -> Matrix:
        """Compute the chunk's finite entry-to-exit weights for all entry states in a single forward pass."""
        prefix_spans = (
            span
            for start in range(chunk.start)
            for span in self._pieces_from(chunk.text, start)
        )
        entry_spans = [span for span in prefix_spans if span[1] >= chunk.start] or [
            (0, 0)
        ]
        weights = {span: {_state_at(chunk.start, span): 0.0} for span in entry_spans}
        for span, score, predecessors in self._steps(chunk, entry_spans):
            incoming = (
                item
                for prev_span in predecessors
                for item in weights[prev_span].items()
            )
            weights[span] = _max_by_key(
                (entry, path_weight + score) for entry, path_weight in incoming
            )
        exit_weights = (
            (_exit_state(chunk, span), by_entry)
            for span, by_entry in weights.items()
            if span[1] >= chunk.stop
        )
        return _max_by_key(
            ((entry, state), weight)
            for state, by_entry in exit_weights
            for entry, weight in by_entry.items()
        )

    def backtrace(
        self, chunk: Chunk, entry_state: State, exit_state: State
    ) -> list[str]:
        """Return the pieces starting in the chunk on the best path between two states, leaving the shared span unsplit."""
        entry_span = (chunk.start - entry_state[0], chunk.start + entry_state[1])
        best: dict[Span, tuple[float, Span]] = {entry_span: (0.0, entry_span)}
        for span, score, predecessors in self._steps(chunk, [entry_span]):
            best[span] = max(
                (best[prev_span][0] + score, prev_span) for prev_span in predecessors
            )
        exit_spans = (
            span
            for span in best
            if span[1] >= chunk.stop and _exit_state(chunk, span) == exit_state
        )
        span, pieces = max(exit_spans, key=best.get), []
        while span != entry_span:
            pieces.append(chunk.text[slice(*span)])
            span = best[span][1]
        return pieces[::-1]


def max_plus_product(left: Matrix, right: Matrix) -> Matrix:
    """Combine the transfer matrices of two adjacent text ranges. The product is associative."""
    successors = defaultdict(list)
    for (middle, last), weight in right.items():
        successors[middle].append((last, weight))
    return _max_by_key(
        ((first, last), a + b)
        for (first, middle), a in left.items()
        for last, b in successors[middle]
    )


def resolve_boundary_states(matrices: Sequence[Matrix]) -> list[State]:
    """Return the states on a document's best path before, between and after its chunks.

    Adjacent matrices are multiplied pairwise in a tree reduction. A top-down pass then picks the best middle state
    for each pair, given its already resolved outer states.
    """
    if len(matrices) == 1:
        return [OUTSIDE, OUTSIDE]
    pairs = [matrices[i : i + 2] for i in range(0, len(matrices), 2)]
    outer_states = resolve_boundary_states(
        [max_plus_product(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
    )
    states = [OUTSIDE]
    for (left, *rest), (first, last) in zip(pairs, pairwise(outer_states)):
        for right in rest:
            candidates = (
                middle
                for start, middle in left
                if start == first and (middle, last) in right
            )
            states.append(
                max(
                    candidates,
                    key=lambda middle: (
                        left[first, middle] + right[middle, last],
                        middle,
                    ),
                )
            )
        states.append(last)
    return states
