"""Sort the suffixes within one task, using mergesort with hash-based comparisons.

Polynomial prefix hashes let any two substrings be tested for equality in constant time. A binary search
finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order. The result
is then verified against the raw bytes. If a hash collision corrupted it, the sort is retried with another base.
"""

from collections.abc import Iterable
from itertools import count

import numpy as np

from legwork.llm.arrays import concat_ranges, run_starts

MODULUS = 2**31 - 1
_FIRST_BASE = 1_000_003


def _powers(base: int, length: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < length:
        powers = np.append(
            powers,
            powers[: length - len(powers)] * pow(base, len(powers), MODULUS) % MODULUS,
        )
    return powers


class _Suffixes:
    """Substrings of `data` defined by `starts` and `lengths`. Public methods take arrays of suffix indices."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self.data = np.append(data, np.uint8(0))
        self.starts = starts
        self.lengths = lengths
        self.powers = _powers(base, len(self.data))
        self.prefix_hashes = np.zeros(len(self.data), np.int64)
        np.cumsum(self.powers[:-1] * data, out=self.prefix_hashes[1:])

    def _hash(
        self, starts: np.ndarray, lengths: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        hashes = (
            self.prefix_hashes[starts + lengths] - self.prefix_hashes[starts]
        ) % MODULUS
        return hashes * self.powers[shifts] % MODULUS

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_starts = self.starts[left]
        right_starts = self.starts[right]
        low = np.zeros(len(left), np.int64)
        high = np.minimum(self.lengths[left], self.lengths[right])
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_match = self._hash(left_starts, middle, right_starts) == self._hash(
                right_starts, middle, left_starts
            )
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low

    def byte_after(self, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte at the given offset in each suffix, or -1 if the suffix ends there."""
        next_bytes = self.data[self.starts[indices] + offsets].astype(np.int16)
        return np.where(offsets < self.lengths[indices], next_bytes, -1)

    def precede(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(left, right)
        return self.byte_after(left, lcp) < self.byte_after(right, lcp)

    def confirm(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that each pair is in order and has a common prefix of exactly `lcp` bytes."""
        left_bytes = self.byte_after(left, lcp)
        right_bytes = self.byte_after(right, lcp)
        text = self.data.tobytes()
        spans = zip(
            self.starts[left].tolist(), self.starts[right].tolist(), lcp.tolist()
        )
        return bool(((left_bytes < right_bytes) | (left_bytes == -1)).all()) and all(
            text[i : i + length] == text[j : j + length] for i, j, length in spans
        )


def _mergesort(suffixes: _Suffixes, index_in_group: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort on all groups at once, binary-searching the left run for each right-run suffix."""
    order, width = np.arange(len(index_in_group)), 1
    while len(right_indices := np.flatnonzero(index_in_group // width % 2)):
        high = right_indices - index_in_group[right_indices] % width
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = suffixes.precede(order[right_indices[active]], order[middle])
            high[active[is_less]], low[active[~is_less]] = (
                middle[is_less],
                middle[~is_less] + 1,
            )
        targets = low + index_in_group[right_indices] % width
        # Hash collisions could give two suffixes the same target. Monotonic insert positions keep `order` a permutation.
        ranks = np.arange(len(right_indices))
        order = np.insert(
            np.delete(order, right_indices),
            np.maximum.accumulate(targets - ranks),
            order[right_indices],
        )
        width *= 2
    return order


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings `data[start : start + length]` within each run of equal `groups`.

    Returns the suffix array and the LCP array: the number of leading bytes each entry shares with the
    previous one, or -1 at the start of a group.
    """
    index_in_group = concat_ranges(0, np.diff(run_starts(groups), append=len(groups)))
    non_first = np.flatnonzero(index_in_group)
    for base in count(_FIRST_BASE) if bases is None else bases:
        suffixes = _Suffixes(data, starts, lengths, base)
        order = _mergesort(suffixes, index_in_group)
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        if suffixes.confirm(order[non_first - 1], order[non_first], lcp[non_first]):
            return order, lcp
    raise ArithmeticError("every base led to a hash collision")
