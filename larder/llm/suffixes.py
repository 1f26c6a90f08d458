"""Suffix array construction, search and longest previous factors for a single shard."""

import numpy as np

from larder.llm.arrays import run_start_mask

_COMPARE_BATCH_SIZE = 1 << 20


class SuffixArray:
    """A suffix array over non-negative integers ending in a 0 sentinel that no pattern contains.

    Searches are vectorized over patterns, given as ``starts`` and ``lengths`` within one ``source``.
    """

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def longest_matches(
        self, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one position of each pattern's longest matching prefix."""
        rank = self._bisect(source, starts, lengths, after_matches=False)
        prev_pos, next_pos = (
            self.order.take(neighbor, mode="clip") for neighbor in (rank - 1, rank)
        )
        prev_lcp, next_lcp = (
            self._shared(pos, source, starts, lengths) for pos in (prev_pos, next_pos)
        )
        return np.maximum(prev_lcp, next_lcp), np.where(
            prev_lcp > next_lcp, prev_pos, next_pos
        )

    def occurrences(
        self, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first match index in ``order`` and its occurrence count."""
        lower_bound = self._bisect(source, starts, lengths, after_matches=False)
        return (
            lower_bound,
            self._bisect(source, starts, lengths, after_matches=True) - lower_bound,
        )

    def _bisect(
        self,
        source: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        after_matches: bool,
    ) -> np.ndarray:
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while (pending := np.flatnonzero(low < high)).size:
            middle = (low[pending] + high[pending]) // 2
            pos = self.order[middle]
            start = starts[pending]
            length = lengths[pending]
            lcp = self._shared(pos, source, start, length)
            is_less = self.tokens[pos + lcp] < source.take(start + lcp, mode="clip")
            search_right = np.where(lcp == length, after_matches, is_less)
            low[pending[search_right]] = middle[search_right] + 1
            high[pending[~search_right]] = middle[~search_right]
        return low

    def _shared(
        self,
        positions: np.ndarray,
        source: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return each pattern's longest common prefix (LCP) length with the suffix at its position."""
        first_token_matches = (lengths > 0) & (self.tokens[positions] == source[starts])
        lcp = first_token_matches.astype(np.int64)
        pending = np.flatnonzero(first_token_matches)
        stride = 1
        while pending.size:
            offsets = lcp[pending, None] + np.arange(stride)
            suffix_tokens = self.tokens.take(
                positions[pending, None] + offsets, mode="clip"
            )
            pattern_tokens = source.take(starts[pending, None] + offsets, mode="clip")
            is_equal = (suffix_tokens == pattern_tokens) & (
                offsets < lengths[pending, None]
            )
            all_equal = is_equal.all(axis=1)
            lcp[pending] += np.where(all_equal, stride, is_equal.argmin(axis=1))
            pending = pending[all_equal]
            stride = min(4 * stride, _COMPARE_BATCH_SIZE // (pending.size + 1) + 1)
        return lcp


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied on each pass."""
    size = len(tokens)
    order, tied = np.arange(size), np.arange(size)
    rank = np.append(tokens.astype(np.int64) + 1, 0)
    depth = 1
    while tied.size:
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + depth, size)]
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start) + 1
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        depth *= 2
    return order


def longest_previous_factors(
    suffixes: np.ndarray, lengths: np.ndarray, positions: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with any suffix at a smaller position.

    ``suffixes`` are zero-padded rows of bytes, and factors below ``min_length`` are reported as 0.
    The best earlier match is the nearest smaller position on either side in suffix order.
    """
    # The length breaks ties, so that padding sorts before real zero bytes.
    keys = np.hstack([suffixes, lengths.astype(">u2").view(np.uint8).reshape(-1, 2)])
    order = np.argsort(keys.view(f"S{keys.shape[1]}").ravel())
    keys = keys.take(order, axis=0)
    lengths = lengths[order]
    positions = positions[order]
    is_mismatch = keys[1:] != keys[:-1]
    is_mismatch[:, -1] = True
    adjacent_lcp = np.minimum(
        is_mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )

    prev_lcp = _lcp_with_previous_smaller(positions, adjacent_lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        positions[::-1], adjacent_lcp[::-1], min_length
    )[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(prev_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find each previous smaller position by pointer jumping and return the minimum LCP up to it."""
    nearest = np.arange(len(positions)) - 1
    lcp = np.concatenate(([0], adjacent_lcp))
    pending = np.flatnonzero(lcp >= min_length)
    while (pending := pending[positions[nearest[pending]] >= positions[pending]]).size:
        skipped = nearest[pending]
        lcp[pending] = np.minimum(lcp[pending], lcp[skipped])
        nearest[pending] = nearest[skipped]
        pending = pending[lcp[pending] >= min_length]
    return np.where(lcp >= min_length, lcp, 0)
