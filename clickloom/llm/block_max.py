"""Exact top-k search by dot product in a block-max inverted index."""

import numpy as np

from clickloom.llm.batches import lengths_to_offsets, lengths_to_indices

# Scores are rounded so that summation order cannot break a tie or push a score above its upper bound.
DECIMALS = 12


class BlockMaxIndex:
    """Inverted index of sparse vectors, built from positive `(row, term, weight)` entries and split into row blocks.

    A term's postings are stored by block, along with each block's maximum weight. These maxima bound the score of any
    row in a block, so a search scans blocks by descending upper bound and stops when none can affect the top k.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_rows: int = 64,
    ):
        order = np.lexsort((rows, terms))
        rows = rows[order]
        terms = terms[order]
        self._weights = weights[order]
        blocks, self._places = np.divmod(rows, block_rows)
        run_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._block_rows = block_rows
        # A run is the postings of one term in one block.
        self._run_offsets = np.append(run_starts, len(rows))
        self._run_blocks = blocks[run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._term_offsets = lengths_to_offsets(
            np.bincount(terms[run_starts], minlength=n_terms)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to `k` top rows and their positive dot products, sorted by descending score and then by row."""
        runs, run_weights = _expand_ranges(self._term_offsets, terms, weights)
        run_blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(run_blocks, run_weights * self._run_maxima[runs])
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_rows = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = 1
        while len(pending_blocks):
            blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            slots = np.full(len(upper_bounds), -1)
            slots[blocks] = np.arange(len(blocks))
            run_slots = slots[run_blocks]
            in_batch = run_slots >= 0
            postings, query_weights, posting_slots = _expand_ranges(
                self._run_offsets,
                runs[in_batch],
                run_weights[in_batch],
                run_slots[in_batch],
            )
            scores = np.bincount(
                posting_slots * self._block_rows + self._places[postings],
                query_weights * self._weights[postings],
            )
            hits = np.flatnonzero(scores)
            rows = np.append(
                top_rows,
                blocks[hits // self._block_rows] * self._block_rows
                + hits % self._block_rows,
            )
            scores = np.append(top_scores, scores[hits].round(DECIMALS))
            top_indices = np.lexsort((rows, -scores))[:k]
            top_rows = rows[top_indices]
            top_scores = scores[top_indices]
            batch_size = batch_size * 4
            if len(top_indices) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks].round(DECIMALS) >= top_scores[-1]
                ]
        return top_rows, top_scores


def _expand_ranges(
    offsets: np.ndarray, items: np.ndarray, *item_values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Expand the items' offset ranges into element indices, repeating each item's values for all its elements."""
    parent_indices, positions = lengths_to_indices(offsets[items + 1] - offsets[items])
    return offsets[items][parent_indices] + positions, *(
        values[parent_indices] for values in item_values
    )
