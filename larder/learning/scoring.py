"""Scoring of Arrow batches with a fitted token classifier. Runs on the executors."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREDICTION_SCHEMA = "predicted string, confidence double, label_doubt double"


@dataclass(frozen=True)
class Evidence:
    """Model weights as a CSR matrix. Token ``t`` has the entries ``starts[t]:starts[t + 1]``."""

    tokens: pa.Array
    labels: pa.Array
    priors: np.ndarray
    starts: np.ndarray
    entry_labels: np.ndarray
    entry_weights: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "Evidence":
        """Build the matrix from a table of ``token``, ``candidate``, ``prior`` and ``weight``."""
        table = table.sort_by("token")
        tokens, starts = np.unique(table["token"].to_numpy(), return_index=True)
        labels, first_idx, entry_labels = np.unique(
            table["candidate"].to_numpy(), True, True
        )
        return cls(
            pa.array(tokens),
            pa.array(labels),
            table["prior"].to_numpy()[first_idx],
            np.append(starts, len(table)),
            entry_labels,
            table["weight"].to_numpy(),
        )

    def classify(
        self, token_lists: pa.Array, observed_labels: pa.Array
    ) -> pa.StructArray:
        """Return a ``PREDICTION_SCHEMA`` struct per row. Each row needs at least one known token."""
        row_idx, label_idx, scores = self._scores(token_lists)
        row_starts = np.flatnonzero(np.diff(row_idx, prepend=-1))
        priors = self.priors[label_idx]

        # Labels without an entry have an implicit score of 0. Use log space to avoid overflow.
        logits = np.log(priors) + scores
        unscored_prior = np.round(1 - np.add.reduceat(priors, row_starts), 12)
        log_unscored = np.log(
            unscored_prior,
            out=np.full(len(row_starts), -np.inf),
            where=unscored_prior > 0,
        )
        log_total = np.logaddexp(
            np.logaddexp.reduceat(logits, row_starts), log_unscored
        )
        max_logits = np.maximum.reduceat(logits, row_starts)
        top_labels = np.where(
            logits == max_logits[row_idx], label_idx, len(self.labels)
        )

        observed_idx = (
            pc.index_in(observed_labels, self.labels).fill_null(-1).to_numpy()
        )
        observed_scores = np.add.reduceat(
            scores * (label_idx == observed_idx[row_idx]), row_starts
        )
        columns = {
            "predicted": self.labels.take(np.minimum.reduceat(top_labels, row_starts)),
            "confidence": pa.array(np.exp(max_logits - log_total).round(6)),
            "label_doubt": pc.if_else(
                observed_labels.is_valid(), log_total - observed_scores, None
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _scores(
        self, token_lists: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum token weights by row and label, returning sorted COO arrays (row, label, score)."""
        matches = pc.index_in(pc.list_flatten(token_lists), self.tokens)
        token_idx = matches.drop_null().to_numpy()
        row_idx = (
            pc.list_parent_indices(token_lists).filter(matches.is_valid()).to_numpy()
        )
        sizes = np.diff(self.starts)[token_idx]
        entry_idx = np.arange(sizes.sum()) + np.repeat(
            self.starts[token_idx + 1] - sizes.cumsum(), sizes
        )
        keys = (
            np.repeat(row_idx, sizes) * len(self.labels) + self.entry_labels[entry_idx]
        )
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        scores = np.bincount(inverse, self.entry_weights[entry_idx])
        return *np.divmod(unique_keys, len(self.labels)), scores
