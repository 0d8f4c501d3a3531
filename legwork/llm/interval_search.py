"""Top-k retrieval within one shard, using best-first search over document intervals.

Each posting list has a sparse table (Bender and Farach-Colton, 2000) that returns the maximum impact in
any range in constant time. Summing these over a query's lists gives an upper bound on the scores in an interval.
The intervals with the highest bounds are split at their highest-impact document, which is then scored.
The search stops when no remaining interval can improve the current top k.
"""

import numpy as np

POSITION_BITS = 16

_POSITION_MASK = 2**POSITION_BITS - 1
# Break impact ties by hashed position, so a run of duplicates is split near the middle rather than at one end.
_HASH_MULTIPLIER = 40503
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**POSITION_BITS)
_RESULTS_PER_STEP = 2**16


class RangeMaxima:
    """Sparse tables over concatenated posting lists. `scored` counts the documents scored across all searches."""

    def __init__(
        self,
        list_sizes: np.ndarray,
        positions: np.ndarray,
        impacts: np.ndarray,
        documents: int,
    ):
        """Build the tables. List n has `list_sizes[n]` postings of (position in the shard, impact), sorted by position."""
        self.documents, self.scored = documents, 0
        self._keys = (
            np.repeat(np.arange(len(list_sizes)), list_sizes) << POSITION_BITS
            | positions
        )
        max_list_size = int(list_sizes.max(initial=1))
        self._levels = np.log2(np.arange(max_list_size + 1).clip(1)).astype(np.int64)
        self._table = np.zeros(
            (max_list_size.bit_length(), len(positions) + 1), np.int64
        )
        self._table[0, :-1] = (
            impacts << POSITION_BITS | positions * _HASH_MULTIPLIER & _POSITION_MASK
        )
        for level in range(1, len(self._table)):
            prev_level = self._table[level - 1]
            half = 2 ** (level - 1)
            np.maximum(
                prev_level[:-half], prev_level[half:], out=self._table[level, :-half]
            )

    def bounds(
        self, list_ids: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed maxima of `list_ids` and the highest-impact position for each interval in each row of `boundaries`."""
        offsets = np.searchsorted(
            self._keys, (list_ids << POSITION_BITS)[:, None, None] + boundaries
        )
        low, high = offsets[..., :-1], offsets[..., 1:]
        level = self._levels[high - low]
        table = self._table.ravel()
        row_offset = level * self._table.shape[1]
        maxima = np.maximum(
            table[row_offset + low], table[row_offset + high - (1 << level)]
        ) * (low < high)
        return (maxima >> POSITION_BITS).sum(axis=0), (
            maxima.max(axis=0) & _POSITION_MASK
        ) * _HASH_MULTIPLIER_INVERSE & _POSITION_MASK

    def best(
        self, list_ids: np.ndarray, top: int, floor: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and scores of the `top` documents scoring at least `floor`. Ties go to the lowest position.

        Each iteration splits a batch of the best intervals, doubling the batch size to benefit from vectorization.
        """
        positions = scores = np.zeros(0, np.int64)
        upper_bound, pivot = self.bounds(list_ids, np.array([[0, self.documents]]))
        frontier = np.array(
            [[upper_bound.item()], [0], [pivot.item()], [self.documents]]
        )
        batch_size = top
        while True:
            threshold, last_position = (
                (scores[-1], positions[-1])
                if len(scores) == top
                else (floor, self.documents)
            )
            frontier = frontier[
                :, frontier[0] + (frontier[1] < last_position) > threshold
            ]
            if not frontier.size:
                return positions, scores
            frontier = frontier[:, np.lexsort((frontier[1], -frontier[0]))]
            batch_size = max(1, min(2 * batch_size, _RESULTS_PER_STEP // len(list_ids)))
            _, starts, pivots, ends = frontier[:, np.argsort(frontier[1, :batch_size])]
            # The pivot forms a single-document interval, so its upper bound is its exact score.
            boundaries = np.stack([starts, pivots, pivots + 1, ends], axis=1)
            upper_bound, pivot = self.bounds(list_ids, boundaries)
            self.scored += len(pivots)
            positions = np.append(positions, pivots)
            scores = np.append(scores, upper_bound[:, 1])
            top_indices = np.lexsort((positions, -scores))[
                : min(top, np.count_nonzero(scores >= floor))
            ]
            positions = positions[top_indices]
            scores = scores[top_indices]
            subintervals = np.stack(
                [upper_bound, boundaries[:, :-1], pivot, boundaries[:, 1:]]
            )[:, :, ::2].reshape(4, -1)
            frontier = np.hstack([frontier[:, batch_size:], subintervals])
