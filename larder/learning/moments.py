"""Compression of regression training data into pseudo-rows that produce the same model.

Least squares depends only on the total weight, mean and covariance of its rows. For rows that use
only common slots, these sufficient statistics fit in a Gram matrix of bounded size, aggregated in
a single pass. Two weighted pseudo-rows per principal axis then replace all such rows.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.learning.slots import Slots

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Smaller variances are indistinguishable from floating-point error in the sums.
_VARIANCE_EPSILON = 1e-10


@dataclass(frozen=True)
class StandIns:
    """Pseudo-rows at ``mean`` plus and minus each of the ``axes``, all with the same ``weight``.

    The columns are the common slots, the numeric features and the label.
    """

    mean: np.ndarray
    axes: np.ndarray
    weight: float

    @classmethod
    def of(cls, gram_matrix: np.ndarray) -> "StandIns | None":
        """Build pseudo-rows from a matrix returned by ``compute_gram_matrices``.

        Return None if the rows have no variance, or if a constant column cannot be recovered
        exactly: a solver that scales its columns would amplify the rounding error into a feature.
        """
        if not (total_weight := gram_matrix[-1, -1]):
            return None
        mean = gram_matrix[-1, :-1] / total_weight
        covariance = gram_matrix[:-1, :-1] / total_weight - np.outer(mean, mean)
        has_variance = covariance.diagonal() > _VARIANCE_EPSILON
        constants = mean[~has_variance] > 0.5
        if not has_variance.any() or not np.allclose(
            mean[~has_variance], constants, rtol=0
        ):
            return None
        mean[~has_variance] = constants

        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance[np.ix_(has_variance, has_variance)]
        )
        is_nonzero = eigenvalues > _VARIANCE_EPSILON
        axes = np.zeros((is_nonzero.sum(), len(mean)))
        axes[:, has_variance] = (
            eigenvectors[:, is_nonzero] * np.sqrt(eigenvalues[is_nonzero] * len(axes))
        ).T
        return cls(mean, axes, total_weight / (2 * len(axes)))

    def __len__(self) -> int:
        return 2 * len(self.axes)

    def points(self, indices: np.ndarray) -> np.ndarray:
        """Return the pseudo-rows at the given zero-based indices."""
        return self.mean + self.axes[indices // 2] * (1 - indices % 2 * 2)[:, None]


def compute_gram_matrices(
    df: DataFrame,
    hashes_col: str,
    common_slots: Slots,
    regressions: dict[str, Sequence[str]],
) -> dict[str, np.ndarray]:
    """Compute a weighted Gram matrix per regression in one pass over rows covered by ``common_slots``.

    ``regressions`` maps each regression's weight column to its numeric columns. Each matrix holds
    the weighted sums of pairwise products of the slots, those columns and a constant 1.
    """
    columns = sorted(
        {column for model_cols in regressions.values() for column in model_cols}
    )
    dim = common_slots.used + len(columns) + 1
    shape = len(regressions) + 1, dim, dim
    cells = df.select(hashes_col, *regressions, *columns).mapInArrow(
        partial(_compute_partial_gram_matrices, common_slots, shape),
        "cell long, total double",
    )
    cells = cells.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(shape)
    sums.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()

    matrices = {}
    for (name, model_cols), upper in zip(regressions.items(), sums):
        upper += sums[-1]
        indices = [
            *range(common_slots.used),
            *(common_slots.used + columns.index(c) for c in model_cols),
            -1,
        ]
        matrices[name] = (upper + np.triu(upper, 1).T)[np.ix_(indices, indices)]
    return matrices


def _compute_partial_gram_matrices(
    common_slots: Slots, shape: tuple[int, int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's contribution to the Gram matrices.

    Rows with weight 1 in every regression are accumulated only once, in the last matrix.
    """
    sums = np.zeros(shape)
    for batch in batches:
        hashes, *numeric_cols = batch.filter(common_slots.covers(batch[0])).columns
        weights, values = np.split(
            np.stack([*numeric_cols, np.ones(len(hashes))]), [len(sums) - 1]
        )
        is_shared = (weights == 1).all(axis=0)
        for upper, weight in zip(sums, np.vstack([weights * ~is_shared, is_shared])):
            mask = weight > 0
            _update_gram_matrix(
                upper, common_slots, hashes.filter(mask), values[:, mask], weight[mask]
            )
    cells = np.flatnonzero(sums)
    yield pa.record_batch({"cell": cells, "total": sums.flat[cells]})


def _update_gram_matrix(
    upper: np.ndarray,
    common_slots: Slots,
    hashes: pa.Array,
    values: np.ndarray,
    weight: np.ndarray,
) -> None:
    """Add a batch to a Gram matrix's upper triangle. ``values`` has one row per numeric column."""
    (row_idx, slot_idx), num_slots = common_slots.find(hashes), common_slots.used
    weighted = np.ascontiguousarray(values * weight)
    upper[num_slots:, num_slots:] += np.triu(weighted @ values.T)
    for col_idx, col_values in enumerate(weighted, num_slots):
        upper[:num_slots, col_idx] += np.bincount(
            slot_idx, col_values[row_idx], num_slots
        )
    left = right = np.arange(len(row_idx))
    has_next = np.diff(row_idx, append=-1) == 0
    while len(left):
        np.add.at(
            upper.reshape(-1),
            slot_idx[left] * len(upper) + slot_idx[right],
            weight[row_idx[left]],
        )
        can_advance = has_next[right]
        left = left[can_advance]
        right = right[can_advance] + 1
