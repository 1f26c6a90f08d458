"""Build a sequence packing plan from a histogram of piece lengths.

A *pattern* is a tuple of lengths packed into the same sequence. The cost of planning depends on the
sequence capacity rather than the number of pieces. Based on Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021).
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import cycle, islice

import numpy as np

Pattern = tuple[int, ...]

# For larger capacities, lengths are rounded up into at most this many classes before fitting.
_MAX_LENGTH_CLASSES = 1024
# Convergence tolerance, well below the error later introduced by rounding.
_NEGLIGIBLE_PIECES = 0.01
_EPSILON = 1e-9
_PRICING_BATCH_SIZE = 8192
_DELAYED_UPDATES = 48


def plan_patterns(histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Return patterns and repeat counts that cover the length histogram exactly.

    Non-negative least squares gives the repeat counts for patterns of up to three lengths that fill
    a sequence. Counts are rounded down, since rounding up would consume pieces needed by other
    patterns. The remaining pieces are packed using best-fit decreasing.
    """
    class_width = -(-capacity // _MAX_LENGTH_CLASSES)
    n_classes = capacity // class_width
    remaining = Counter(histogram)
    lengths_by_class = defaultdict(list)
    for length in sorted(histogram):
        lengths_by_class[min(-(-length // class_width), n_classes)].append(length)
    counts = np.array(
        [
            sum(remaining[length] for length in lengths_by_class[c])
            for c in range(n_classes + 1)
        ]
    )

    candidates = enumerate_full_patterns(counts > 0)
    repeats = fit_repeats(candidates, counts, tolerance=_NEGLIGIBLE_PIECES)
    plan: Counter[Pattern] = Counter()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        n_pending = int(repeats[index] + _NEGLIGIBLE_PIECES)
        length_stacks = [lengths_by_class[c] for c in candidates[index] if c]
        while n_pending and all(length_stacks):
            length_counts = Counter(
                pattern := tuple(stack[-1] for stack in length_stacks)
            )
            if not (
                n_sequences := min(
                    n_pending,
                    *(remaining[length] // n for length, n in length_counts.items()),
                )
            ):
                break
            plan[pattern] += n_sequences
            n_pending -= n_sequences
            remaining.subtract(
                {length: n_sequences * n for length, n in length_counts.items()}
            )
            for stack in length_stacks:
                if stack and not remaining[stack[-1]]:
                    stack.pop()
    return best_fit_decreasing(+remaining, capacity, plan)


def enumerate_full_patterns(length_mask: np.ndarray) -> np.ndarray:
    """Return all patterns of up to three available lengths that fill a sequence exactly.

    The capacity is the last index of ``length_mask``. Each row is descending and zero-padded.
    """
    capacity = len(length_mask) - 1
    second, third = np.tril_indices(capacity // 2 + 1)
    patterns = np.column_stack([capacity - second - third, second, third])
    patterns = patterns[patterns[:, 0] >= second]
    return patterns[(length_mask[patterns] | (patterns == 0)).all(axis=1)]


def fit_repeats(
    patterns: np.ndarray, counts: np.ndarray, tolerance: float = 0.0
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram ``counts`` by non-negative least squares.

    Squared errors are weighted by length because longer leftover pieces waste more space. Uses the
    Lawson-Hanson active-set method, whose sparse solutions round well. Each iteration adds the best
    pattern from one batch of candidates, until no gain exceeds ``tolerance``.
    """
    weights = np.arange(len(counts)) / (len(counts) - 1)
    active_set = _ActiveSet(patterns, weights, counts)
    repeats = np.empty(0)
    stride = -(-len(patterns) // _PRICING_BATCH_SIZE)
    batches = [(offset, patterns[offset::stride].T.copy()) for offset in range(stride)]
    stalled_batches = 0
    for offset, lengths in islice(cycle(batches), 20 * len(counts)):
        if not stalled_batches:
            fitted_counts = np.bincount(
                patterns[active_set.chosen].ravel(), repeats.repeat(3), len(counts)
            )
        gains = (weights * (counts - fitted_counts))[lengths].sum(axis=0)
        improves_fit = gains.max() > tolerance + _EPSILON * counts.max()
        if not (improves_fit and active_set.add(offset + stride * int(gains.argmax()))):
            if (stalled_batches := stalled_batches + 1) == stride:
                break
            continue
        stalled_batches = 0
        repeats = np.append(repeats, 0)
        while (solution := active_set.solution).min(initial=1) <= 0:
            step_sizes = np.where(
                solution <= 0, repeats / np.maximum(repeats - solution, 1e-30), np.inf
            )
            repeats += step_sizes[leaving_index := int(step_sizes.argmin())] * (
                solution - repeats
            )
            repeats[leaving_index] = repeats[-1]
            repeats = repeats[:-1]
            active_set.remove(leaving_index)
        repeats = solution
    return np.bincount(active_set.chosen, repeats, len(patterns))


class _ActiveSet:
    """Linearly independent patterns and the least-squares ``solution`` for their repeat counts.

    Adding or removing a pattern is a rank-one update of the inverse Gram matrix. Updates are
    buffered and applied as a single matrix product, which is much faster.
    """

    def __init__(self, patterns: np.ndarray, weights: np.ndarray, counts: np.ndarray):
        self.chosen = np.empty(0, np.int64)
        self.solution = np.empty(0)
        self._patterns, self._weights = patterns, weights
        self._targets = (weights * counts)[patterns].sum(axis=1)
        self._inverse = np.zeros((len(weights), len(weights)))
        self._vectors = np.zeros((_DELAYED_UPDATES, len(weights)))
        self._factors = np.zeros(_DELAYED_UPDATES)

    def add(self, index: int) -> bool:
        """Add a pattern, or return False if it is linearly dependent on the active patterns."""
        pattern = self._patterns[index]
        column = np.bincount(pattern, minlength=len(self._weights)) * self._weights
        inner_products = column[self._patterns[self.chosen]].sum(axis=1)
        projection = self._times_inverse(inner_products)
        if (
            schur_complement := column[pattern].sum() - inner_products @ projection
        ) < _EPSILON:
            return False
        self.chosen, self.solution = np.append(self.chosen, index), np.append(
            self.solution, 0
        )
        self._update(np.append(projection, -1), 1 / schur_complement)
        return True

    def remove(self, position: int) -> None:
        """Remove the pattern at ``position``, replacing it with the last pattern."""
        last = len(self.chosen) - 1
        row = self._times_inverse(np.arange(last + 1) == position)
        self._update(row, -1 / row[position])
        for values in (
            self._inverse,
            self._inverse.T,
            self._vectors.T,
            self.chosen,
            self.solution,
        ):
            values[position] = values[last]
            values[last] = 0
        self.chosen, self.solution = self.chosen[:last], self.solution[:last]

    def _times_inverse(self, sparse_vector: np.ndarray) -> np.ndarray:
        rows = np.flatnonzero(sparse_vector)
        pending_update = (
            self._vectors[:, rows] @ sparse_vector[rows] * self._factors
        ) @ self._vectors
        return (sparse_vector[rows] @ self._inverse[rows] + pending_update)[
            : len(sparse_vector)
        ]

    def _update(self, vector: np.ndarray, factor: float) -> None:
        slot = np.count_nonzero(self._factors)
        size = len(vector)
        self._vectors[slot, :size], self._factors[slot] = vector, factor
        self.solution = (
            self.solution + factor * (vector @ self._targets[self.chosen]) * vector
        )
        if slot == _DELAYED_UPDATES - 1:
            vectors = self._vectors[:, :size]
            self._inverse[:size, :size] += (vectors.T * self._factors) @ vectors
            self._vectors[:], self._factors[:] = 0, 0


def best_fit_decreasing(
    histogram: dict[int, int], capacity: int, initial_plan: dict[Pattern, int]
) -> Counter[Pattern]:
    """Extend ``initial_plan`` using best-fit decreasing bin packing, adding sequences as needed.

    Sequences with the same pattern are filled in bulk, so large counts do not increase run time.
    """
    patterns_by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_sequences(pattern: Pattern, n_sequences: int) -> None:
        if n_sequences:
            if not patterns_by_free_space[free_space := capacity - sum(pattern)]:
                insort(free_spaces, free_space)
            patterns_by_free_space[free_space].append((pattern, n_sequences))

    for pattern, n_sequences in initial_plan.items():
        add_sequences(pattern, n_sequences)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            pattern, n_sequences, free_space = (), remaining, capacity
            if (index := bisect_left(free_spaces, length)) < len(free_spaces):
                pattern, n_sequences = patterns_by_free_space[
                    free_space := free_spaces[index]
                ].pop()
                if not patterns_by_free_space[free_space]:
                    del free_spaces[index]
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            add_sequences(pattern + (length,) * per_sequence, n_filled)
            add_sequences(pattern, n_sequences - n_filled if pattern else 0)
            remaining -= n_filled * per_sequence

    plan: Counter[Pattern] = Counter()
    for pattern, n_sequences in (
        entry for entries in patterns_by_free_space.values() for entry in entries
    ):
        plan[pattern] += n_sequences
    return plan
