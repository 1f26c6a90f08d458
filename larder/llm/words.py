"""Helpers for representing texts as flat arrays of bytes and word ids."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.arrays import split_by_budget, lengths_to_segment_ids, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, keeping its name. Nulls become empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of ``text``, or a single row."""
    for batch in batches:
        for start, stop in split_by_budget(flatten_bytes(batch["text"])[1], max_bytes):
            yield batch.slice(start, stop - start)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts with each word encoded as an index into a shared vocabulary."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and offset in ``ids`` of each ``width``-word n-gram within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return lengths_to_segment_ids(window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )


def split_words(texts: pa.Array, separators: bytes, lower: bool) -> TokenizedTexts:
    """Split texts on the separator bytes, optionally lowercasing A-Z. Nulls are not supported."""
    data, text_offsets = flatten_bytes(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    word_offsets = np.concatenate(([0], np.cumsum(lengths)))
    buffers = [
        None,
        pa.py_buffer(word_offsets),
        pa.py_buffer(raw.translate(None, separators)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(encoded.indices.to_numpy(), bounds, encoded.dictionary)
