"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.batches import Columns, map_batches, rows_to_columns
from larder.llm.words import slice_text_batches

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLICE_BYTES = 4 * 1024 * 1024

# The regex a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Very long runs overflow tiktoken's stack, and the two libraries use different Unicode versions.
_LONG_RUN_PATTERN = r"[^ ]{500}|[\s\v]{500}"
_UNCOMMON_CHAR_PATTERN = r"[^\x00-\x{17F}]"


class Encoder:
    """Encode text as token ids using a ``tokenizers`` file, without adding special tokens.

    A plain byte-level BPE vocabulary is also loaded into tiktoken, which produces the same ids
    several times faster. Any text on which the two could differ falls back to ``tokenizers``.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        ranks = _get_mergeable_ranks(config)
        tiktoken_encoding = ranks and tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        # The broadcast size is bounded by the vocabulary, and each worker process loads it only once.
        self._libraries = spark.sparkContext.broadcast((tokenizer, tiktoken_encoding))
        added_token_patterns = (
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._delicate = "|".join([_LONG_RUN_PATTERN, *added_token_patterns])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids for each text. ``texts`` must not contain nulls."""
        tokenizer, tiktoken_encoding = self._libraries.value
        fallback_mask, uncommon_mask = (
            pc.match_substring_regex(texts, pattern).to_pylist()
            for pattern in (self._delicate, _UNCOMMON_CHAR_PATTERN)
        )
        for text, needs_fallback, has_uncommon in zip(
            texts.to_pylist(), fallback_mask, uncommon_mask
        ):
            if (
                not tiktoken_encoding
                or needs_fallback
                or (has_uncommon and _has_recent_characters(text))
            ):
                yield np.array(
                    tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
                )
            else:
                yield tiktoken_encoding.encode_to_numpy(text, disallowed_special=())


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, its
    ``length`` and its ``ids`` as little-endian uint32 values. The first piece holds the remainder
    and the others are full. The tokenizer file only needs to be readable on the driver.

    A null or empty text produces one piece containing only ``end_id``. Document ids are passed
    through, so null ids and duplicate rows get no special handling. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    encoder = Encoder(docs.sparkSession, tokenizer_path)
    text = F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    tokenize = partial(_cut, encoder=encoder, capacity=capacity, end_id=end_id)
    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), text), tokenize, _PIECE_SCHEMA
    )


def _cut(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int, end_id: int
) -> Iterator[Columns]:
    end_token = np.array([end_id], "<u4")
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        pieces = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids = np.concatenate([ids, end_token])
            end_offsets = reversed(range(len(ids), 0, -capacity))
            for piece_index, (start, stop) in enumerate(pairwise([0, *end_offsets])):
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        start,
                        stop - start,
                        ids[start:stop].tobytes(),
                    )
                )
        yield rows_to_columns(pieces)


def _has_recent_characters(text: str) -> bool:
    """Return whether any character was unassigned in Unicode 3.2 or has changed major category."""
    old_category = unicodedata.ucd_3_2_0.category
    new_category = unicodedata.category
    return any(
        old_category(c) == "Cn" or old_category(c)[0] != new_category(c)[0]
        for c in set(text)
    )


def _get_mergeable_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE that merges in id order; else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or not pre_tokenizer["use_regex"]
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(map(model.get, unsupported_options))
    ):
        return None
    # Printable bytes map to their own code points; the rest map to code points starting at 256.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = (byte for byte in range(256) if byte not in printable)
    byte_decoder = {byte: byte for byte in printable} | dict(
        enumerate(non_printable, 256)
    )
    merged = ["".join(pair) for pair in model["merges"]]
    ids = [model["vocab"].get(token) for token in (*map(chr, byte_decoder), *merged)]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    tokens = (
        token.translate(byte_decoder).encode("latin-1")
        for token in (*map(chr, byte_decoder), *merged)
    )
    return dict(zip(tokens, ids))
