"""Feature index and coefficient lookup for Arrow batches of hashed tokens. Runs on the executors."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The ``type`` tag of a sparse vector in Spark's ``VectorUDT`` format.
_SPARSE_VECTOR_TYPE = 0

# The cost of adding a row to a Gram matrix is quadratic in its token count.
_MAX_COVERED_TOKENS = 32


def build_sparse_vectors(
    size: int, offsets: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    """Convert CSR offsets, indices and values to sparse vectors in ``VectorUDT`` format."""
    num_rows = len(offsets) - 1
    offsets = offsets.astype(np.int32)
    fields = {
        "type": pa.array(np.full(num_rows, _SPARSE_VECTOR_TYPE, np.int8)),
        "size": pa.array(np.full(num_rows, size, np.int32)),
        "indices": pa.ListArray.from_arrays(
            offsets, indices.astype(np.int32, copy=False)
        ),
        "values": pa.ListArray.from_arrays(offsets, values),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Slots:
    """A hash space. ``numbers`` maps each slot to a zero-based feature index, or -1 if inactive."""

    numbers: np.ndarray
    used: int

    @classmethod
    def of(cls, size: int, active_slots: np.ndarray) -> "Slots":
        """Assign feature indices to the given distinct slots in ascending order."""
        slot_to_index = np.full(size, -1, np.int32)
        slot_to_index[np.sort(active_slots)] = np.arange(len(active_slots))
        return cls(slot_to_index, len(active_slots))

    def vectors(
        self, hashes: pa.Array, numeric_features: list[pa.Array]
    ) -> pa.StructArray:
        """Build sparse vectors of multi-hot encoded slots followed by the numeric features."""
        (row_idx, slot_idx), num_rows, num_numeric = (
            self.find(hashes),
            len(hashes),
            len(numeric_features),
        )
        token_ends = np.bincount(row_idx, minlength=num_rows).cumsum()
        offsets = np.append(0, token_ends + num_numeric * np.arange(1, num_rows + 1))
        is_token = np.zeros(offsets[-1], bool)
        is_token[np.arange(len(row_idx)) + num_numeric * row_idx] = True
        indices = np.empty(len(is_token), np.int32)
        values = np.ones(len(is_token))
        indices[is_token], indices[~is_token] = slot_idx, np.tile(
            self.used + np.arange(num_numeric), num_rows
        )
        values[~is_token] = np.column_stack(numeric_features).ravel()
        return build_sparse_vectors(self.used + num_numeric, offsets, indices, values)

    def widened(self, points: np.ndarray, common_slots: "Slots") -> pa.StructArray:
        """Convert dense points (common slots, then numeric features) to sparse vectors in this space."""
        num_rows = len(points)
        num_numeric = points.shape[1] - common_slots.used
        indices = np.append(
            self.numbers[common_slots.numbers >= 0], self.used + np.arange(num_numeric)
        )
        indices, values = indices[indices >= 0], points[:, indices >= 0].ravel()
        offsets = len(indices) * np.arange(num_rows + 1)
        return build_sparse_vectors(
            self.used + num_numeric, offsets, np.tile(indices, num_rows), values
        )

    def covers(self, hashes: pa.Array) -> pa.Array:
        """Return whether each row is within the token limit and uses only active slots."""
        row_idx = pc.list_parent_indices(hashes).to_numpy()
        is_covered = np.bincount(row_idx, minlength=len(hashes)) <= _MAX_COVERED_TOKENS
        is_covered[row_idx[self._numbers_of(hashes) < 0]] = False
        return pa.array(is_covered)

    def sums(self, hashes: pa.Array, coefficients: np.ndarray) -> pa.Array:
        """Sum the coefficients of each row's active slots."""
        row_idx, slot_idx = self.find(hashes)
        return pa.array(
            np.bincount(row_idx, coefficients[slot_idx], len(hashes)), pa.float64()
        )

    def find(self, hashes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted row and feature indices of each row's distinct active slots."""
        slot_idx = self._numbers_of(hashes)
        pairs = np.sort(
            (pc.list_parent_indices(hashes).to_numpy() << 32 | slot_idx)[slot_idx >= 0]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs >> 32, pairs.astype(np.int32)

    def _numbers_of(self, hashes: pa.Array) -> np.ndarray:
        return self.numbers[pc.list_flatten(hashes).to_numpy() % len(self.numbers)]
