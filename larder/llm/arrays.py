"""Vectorized building blocks that the operators use inside their tasks."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MIX_CONSTANTS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into evenly spread unsigned 64-bit values."""
    mixed = values.astype(np.uint64) + _HASH_MULTIPLIER
    mixed = (mixed ^ (mixed >> 30)) * _MIX_CONSTANTS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MIX_CONSTANTS[1]
    return mixed ^ (mixed >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit polynomial hash of every ``width`` consecutive unsigned 64-bit values."""
    if width == 1:
        return values
    half = width // 2
    halves = rolling_hashes(values, half)
    hashes = halves[:-half] * pow(_HASH_MULTIPLIER, half, 2**64) + halves[half:]
    return hashes[:-1] * _HASH_MULTIPLIER + values[width - 1 :] if width % 2 else hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of consecutive pieces of these lengths, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the ranges ``[start, start + length)``, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each bound and the next."""
    return np.diff(lengths_to_offsets(values)[bounds])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first one or differs from the one before it."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by where the last one ends."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the spans that overlap or touch. They must be sorted by their starts."""
    reach = np.maximum.accumulate(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def split_by_budget(bounds: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive pieces that span at most ``budget``; a larger piece stands alone."""
    first = 0
    while first < len(bounds) - 1:
        last = max(
            int(np.searchsorted(bounds, bounds[first] + budget, "right")) - 1, first + 1
        )
        yield first, last
        first = last
