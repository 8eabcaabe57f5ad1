"""Vectorised Viterbi decoding of many closed lattices in a single max-plus pass.

A word is a chunk with a single entry and a single exit, so its transfer matrix is a scalar and only the backtrace is
needed. One state per character is sufficient: unigram scores do not depend on the previous piece, and under a BPE model
at most one path reaches each position.
"""

from itertools import pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gaugeline.llm import arrays
from gaugeline.llm.piece_lattice import Lattice

_CODE_BITS = 21
# Sentinel for an out-of-vocabulary character, and for the predecessor of the first piece.
_NO_PIECE = -1
_CACHE_BITS = 20


class WordLattices:
    """An array-backed trie of a lattice's pieces, with a bounded cache of which pieces may be adjacent."""

    def __init__(self, lattice: Lattice) -> None:
        self._lattice = lattice
        vocab_size = len(lattice.processor)
        prefixes = [
            "",
            *{piece[: i + 1] for piece in lattice.ids for i in range(len(piece))},
        ]
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        # The edge at index i leads to node i + 1; the root is node 0.
        self._edges = pd.Index(
            np.array(
                [
                    nodes[prefix[:-1]] << _CODE_BITS | ord(prefix[-1])
                    for prefix in prefixes[1:]
                ]
            )
        )
        self._piece_at = np.array(
            [lattice.ids.get(prefix, _NO_PIECE) for prefix in prefixes]
        )
        self._scores = np.full(vocab_size + 1, lattice.unknown_score)
        self._texts = np.full(vocab_size + 1, "", object)
        pieces = list(lattice.ids.values())
        self._scores[pieces], self._texts[pieces] = list(lattice.scores.values()), list(
            lattice.ids
        )
        self._byte_pieces = np.array(
            lattice.processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        # Direct-mapped cache: each slot holds the last pair hashed to it, with the lowest bit set if the pair is allowed.
        self._verdicts = np.full(1 << _CACHE_BITS, -1)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the best-path token ids of each non-empty word, with byte fallback for out-of-vocabulary characters."""
        data, byte_offsets = arrays.flatten_bytes(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        lengths = pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        starts, pieces = self._best_path(
            *self._spans(code_points, np.repeat(np.cumsum(lengths), lengths))
        )
        byte_starts = np.flatnonzero(data & 0xC0 != 0x80)[starts]
        is_fallback = np.repeat(
            pieces == _NO_PIECE, np.diff(byte_starts, append=len(data))
        )
        ids = np.full(len(data), _NO_PIECE, np.int32)
        ids[byte_starts], ids[is_fallback] = (
            pieces,
            self._byte_pieces[data[is_fallback]],
        )
        positions = np.flatnonzero(ids != _NO_PIECE)
        return arrays.to_list_array(
            ids[positions], np.diff(np.searchsorted(positions, byte_offsets))
        )

    def _spans(
        self, code_points: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, stop and piece id of every arc by traversing the trie from all positions at once."""
        starts = stops = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        spans = []
        while len(starts):
            nodes = (
                self._edges.get_indexer(nodes << _CODE_BITS | code_points[stops]) + 1
            )
            stops = stops + 1
            pieces = self._piece_at[nodes]
            arcs = np.flatnonzero(pieces != _NO_PIECE) if spans else slice(None)
            spans.append((starts[arcs], stops[arcs], pieces[arcs]))
            active = np.flatnonzero((nodes > 0) & (stops < word_ends[starts]))
            starts = starts[active]
            stops = stops[active]
            nodes = nodes[active]
        return tuple(map(np.concatenate, zip(*spans)))

    def _best_path(
        self, starts: np.ndarray, stops: np.ndarray, pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece id of each arc on the best path.

        Positions that no arc spans split the lattice into independent segments, which are solved simultaneously.
        """
        positions = np.arange(stops.max() + 1)
        coverage = np.cumsum(
            np.bincount(starts + 1, minlength=len(positions)) - np.bincount(stops)
        )
        depths = stops - np.maximum.accumulate(positions * (coverage == 0))[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        starts = starts[order]
        stops = stops[order]
        pieces = pieces[order]
        # Position 0 is the start state of every segment, with weight 0 and no piece.
        origins = np.where(coverage[starts] > 0, starts, 0)
        weights = np.where(positions > 0, -np.inf, 0)
        last_pieces = np.full(len(positions), _NO_PIECE)
        backpointers = np.zeros(len(positions), np.int64)
        for arcs in starmap(slice, pairwise(np.cumsum(np.bincount(depths)).tolist())):
            allowed = arcs.start + np.flatnonzero(
                self._may_follow(last_pieces[origins[arcs]], pieces[arcs])
            )
            path_scores = weights[origins[allowed]] + self._scores[pieces[allowed]]
            np.maximum.at(weights, stops[allowed], path_scores)
            best_arcs = allowed[path_scores == weights[stops[allowed]]]
            last_pieces[stops[best_arcs]], backpointers[stops[best_arcs]] = (
                pieces[best_arcs],
                starts[best_arcs],
            )
        on_path = np.zeros(len(positions), bool)
        frontier = np.flatnonzero(coverage == 0)[1:]
        while len(frontier):
            on_path[frontier], frontier = True, backpointers[frontier]
            frontier = frontier[coverage[frontier] > 0]
        return backpointers[on_path], last_pieces[on_path]

    def _may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        if not self._lattice.is_bpe:
            return np.ones(len(left_ids), bool)
        pairs = (left_ids + 1) << 32 | (right_ids + 1)
        slots = (
            pairs.view(np.uint64) * np.uint64(arrays.GOLDEN_GAMMA) >> 64 - _CACHE_BITS
        ).view(np.int64)
        cache_entries = self._verdicts[slots]
        if len(cache_misses := np.flatnonzero(cache_entries >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            left, right = np.array(np.divmod(new_pairs, 1 << 32)) - 1
            encodings = self._lattice.processor.encode(
                (self._texts[left] + self._texts[right]).tolist(), num_threads=1
            )
            # A path ending in the left piece can be extended if the pair's BPE encoding ends with the right piece.
            allowed = [
                right_id == _NO_PIECE or ids[-1] == right_id
                for ids, right_id in zip(encodings, right.tolist())
            ]
            self._verdicts[slots[cache_misses]] = cache_entries[cache_misses] = (
                new_pairs << 1 | allowed
            )[inverse]
        return cache_entries & 1 == 1
