"""A Bloom filter built from native column expressions, for filtering rows before a shuffle."""

import functools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.workspace import create_local_df

# 32 MiB cap. A saturated filter has more false positives, but never false negatives.
_MAX_WORDS = 2**22
_BITS_PER_HASH = 4


class BloomFilter:
    """Blocked Bloom filter over one column of 64-bit hashes; each sets bits in one 64-bit word."""

    def __init__(self, hashes: DataFrame):
        self._size = min(max(hashes.count(), 1), _MAX_WORDS)
        hash_col = F.col(hashes.columns[0])
        word_masks = (
            hashes.groupBy(self._word(hash_col))
            .agg(F.bit_or(_bit_mask(hash_col)))
            .toArrow()
        )
        words = np.zeros(self._size, np.int64)
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        self._words = create_local_df(
            hashes.sparkSession, [(words,)], "words array<bigint>"
        )

    def might_contain(self, hash_col: Column) -> Column:
        """Test a hash for membership. False positives are possible; false negatives are not."""
        # Use a scalar subquery, since a literal would be printed in full in every query plan.
        word = F.get(self._words.scalar(), self._word(hash_col))
        return word.bitwiseAND(_bit_mask(hash_col)) == _bit_mask(hash_col)

    def _word(self, hash_col: Column) -> Column:
        return (F.shiftrightunsigned(hash_col, 32) % self._size).cast("int")


def _bit_mask(hash_col: Column) -> Column:
    one = F.lit(1).cast("bigint")
    offsets = (
        F.shiftright(hash_col, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_HASH)
    )
    bits = (F.call_function("shiftleft", one, offset) for offset in offsets)
    return functools.reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
