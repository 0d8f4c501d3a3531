"""Logistic regression on hashed features, for classifiers trained on a bounded sample."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from legwork.llm.arrays import to_binary_array, flat_bytes, run_starts

FEATURE_BITS = 16
FEATURES = 2**FEATURE_BITS
_ENTRY = np.dtype([("column", "<u2"), ("value", "<f2")])


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix with `FEATURES` columns. A serialized row takes at most 256 KiB."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @staticmethod
    def count(rows: np.ndarray, columns: np.ndarray, row_count: int) -> "SparseRows":
        """Compute the sublinear count `1 + ln(n)` of each (row, column) pair. Supports up to 65,536 rows."""
        return SparseRows.count_in_parts([(rows, columns)], row_count)

    @staticmethod
    def count_in_parts(
        chunks: Iterable[tuple[np.ndarray, np.ndarray]], row_count: int
    ) -> "SparseRows":
        """Like `count`, but accumulate over chunks of row and column indices."""
        cells = np.zeros(0, np.uint32)
        counts = np.zeros(0, np.int64)
        for rows, columns in chunks:
            keys = np.sort(
                rows.astype(np.uint32, copy=False) << FEATURE_BITS
                | columns.astype(np.uint16, copy=False)
            )
            starts = run_starts(keys)
            is_first = not len(cells)
            cells = np.append(cells, keys[starts])
            counts = np.append(counts, np.diff(starts, append=len(keys)))
            if not is_first:
                cells, inverse = np.unique(cells, return_inverse=True)
                counts = np.bincount(inverse, counts)
        offsets = np.searchsorted(
            cells >> FEATURE_BITS, np.arange(row_count + 1, dtype=np.uint32)
        )
        return SparseRows(
            offsets, cells.astype(np.uint16), 1 + np.log(counts, dtype=np.float32)
        )

    @staticmethod
    def from_arrow(encoded: pa.Array | pa.ChunkedArray) -> "SparseRows":
        data, offsets = flat_bytes(
            encoded.combine_chunks()
            if isinstance(encoded, pa.ChunkedArray)
            else encoded
        )
        entries = data.view(_ENTRY)
        return SparseRows(
            offsets // _ENTRY.itemsize,
            entries["column"],
            entries["value"].astype(np.float32),
        )

    @staticmethod
    def picked(encoded: pa.ChunkedArray, indices: np.ndarray) -> "SparseRows":
        """Deserialize only the rows at `indices`."""
        return SparseRows.from_arrow(
            pa.array([encoded[i].as_py() for i in indices], pa.binary())
        )

    def to_arrow(self) -> pa.Array:
        entries = np.empty(len(self.columns), _ENTRY)
        entries["column"], entries["value"] = self.columns, self.values
        return to_binary_array(entries, self.offsets)

    def unit_rows(self, column_weights: np.ndarray | None = None) -> "SparseRows":
        """Apply the optional column weights, then L2-normalize each row."""
        values = (
            self.values
            if column_weights is None
            else self.values * column_weights[self.columns]
        )
        norms = np.sqrt(self._row_sums(values**2))
        return SparseRows(self.offsets, self.columns, values / self.per_entry(norms))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each row of `weights`."""
        columns = self.columns.astype(np.intp)
        return np.stack(
            [self._row_sums(self.values * w[columns]) for w in weights], axis=1
        ).astype(np.float64)

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, np.diff(self.offsets))

    def _row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros(len(non_empty), entry_values.dtype)
        sums[non_empty] = np.add.reduceat(entry_values, self.offsets[:-1][non_empty])
        return sums


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Mini-batch follow-the-regularized-leader (FTRL) with elastic-net penalties (McMahan et al., 2013)."""

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    batch_rows: int = 64
    least_steps: int = 60

    def fit(
        self,
        load_features: Callable[[np.ndarray], SparseRows],
        labels: np.ndarray,
        classes: int,
    ) -> np.ndarray:
        """Fit and return multinomial weights, one row per class. The L1 penalty leaves most of them exactly zero.

        `load_features` is called once per mini-batch with the examples' indices into `labels`.
        """
        z, sq_grad_sums = np.zeros((2, classes, FEATURES))
        batch_count = -(-len(labels) // self.batch_rows)
        rng = np.random.default_rng(0)
        for _ in range(
            batch_count and max(self.epochs, self.least_steps // batch_count)
        ):
            for indices in np.array_split(rng.permutation(len(labels)), batch_count):
                self._step(load_features(indices), labels[indices], z, sq_grad_sums)
        return self._weights(z, sq_grad_sums).astype(np.float32)

    def _step(
        self,
        batch: SparseRows,
        labels: np.ndarray,
        z: np.ndarray,
        sq_grad_sums: np.ndarray,
    ) -> None:
        is_active = np.bincount(batch.columns, minlength=FEATURES) > 0
        active_cols = np.flatnonzero(is_active)
        local_cols = (np.cumsum(is_active) - 1)[batch.columns]
        old_sums = sq_grad_sums[:, active_cols]
        weights = self._weights(z[:, active_cols], old_sums)
        errors = softmax(
            SparseRows(batch.offsets, local_cols, batch.values).times(weights)
        )
        errors[np.arange(len(labels)), labels] -= 1
        gradient = np.stack(
            [
                np.bincount(local_cols, batch.values * batch.per_entry(error))
                for error in errors.T
            ]
        )
        sq_grad_sums[:, active_cols] = new_sums = old_sums + gradient**2
        z[:, active_cols] += (
            gradient - (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.rate * weights
        )

    def _weights(self, z: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(sq_grad_sums)) / self.rate + self.l2
        )
