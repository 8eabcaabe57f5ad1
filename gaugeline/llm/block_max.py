"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from gaugeline.llm.arrays import concat_ranges, mark_run_starts

# Round cosine scores to this many decimals so that floating-point summation order cannot affect ties.
_DECIMALS = 12


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and row. A *cell* holds the postings of one term in one block of consecutive rows."""

    block_rows: int
    term_cells: np.ndarray
    cell_blocks: np.ndarray
    cell_maxima: np.ndarray
    cell_postings: np.ndarray
    rows_in_block: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_rows: int = 128,
    ) -> "BlockMaxIndex":
        """Build an index from the positive entries of a sparse matrix in coordinate (COO) format."""
        order = np.lexsort((rows, terms))
        terms, weights, (blocks, rows_in_block) = (
            terms[order],
            weights[order],
            np.divmod(rows[order], block_rows),
        )
        cell_starts = np.flatnonzero(mark_run_starts(terms, blocks))
        return cls(
            block_rows,
            np.searchsorted(terms[cell_starts], np.arange(term_count + 1)),
            blocks[cell_starts],
            np.maximum.reduceat(weights, cell_starts),
            np.append(cell_starts, len(terms)),
            rows_in_block.astype(np.int32),
            weights,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows with positive cosine similarity to a query, and their scores.

        Ties go to the lower row index. A block's cell maxima give an upper bound on the scores of its rows. Blocks
        are scanned in descending order of that bound, in batches that double in size, and those whose bound is
        below the current k-th best score are pruned.
        """
        cell_counts = self.term_cells[terms + 1] - self.term_cells[terms]
        cells = concat_ranges(self.term_cells[terms], cell_counts)
        query_weights = np.repeat(weights, cell_counts)
        blocks = self.cell_blocks[cells]
        upper_bounds = np.bincount(blocks, query_weights * self.cell_maxima[cells])
        block_order = np.argsort(-upper_bounds, kind="stable")
        block_ranks = np.argsort(block_order)[blocks]
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        num_scanned = 0
        while num_scanned < (
            num_candidates := np.count_nonzero(
                upper_bounds > (scores[-1] - 1e-9 if len(rows) == k else 0)
            )
        ):
            batch_end = min(num_candidates, 2 * num_scanned + 4)
            batch = np.flatnonzero(
                (block_ranks >= num_scanned) & (block_ranks < batch_end)
            )
            lengths = (
                self.cell_postings[cells[batch] + 1] - self.cell_postings[cells[batch]]
            )
            postings = concat_ranges(self.cell_postings[cells[batch]], lengths)
            slots = (
                np.repeat((block_ranks[batch] - num_scanned) * self.block_rows, lengths)
                + self.rows_in_block[postings]
            )
            batch_scores = np.bincount(
                slots, np.repeat(query_weights[batch], lengths) * self.weights[postings]
            ).round(_DECIMALS)
            slots = np.flatnonzero(
                batch_scores >= scores[-1] if len(rows) == k else batch_scores
            )
            rows = np.append(
                rows,
                block_order[num_scanned + slots // self.block_rows] * self.block_rows
                + slots % self.block_rows,
            )
            scores = np.append(scores, batch_scores[slots])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            num_scanned = batch_end
        return rows, scores
