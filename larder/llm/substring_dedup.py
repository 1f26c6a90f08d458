"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

A suffix array of the whole corpus does not fit in one task, so suffixes are sharded by content:

1. The *anchor* (minimizer) of a ``min_bytes`` window is the minimum hash of its shorter substrings.
   Equal windows have equal anchors, and adjacent windows usually share one, forming a *segment*.
2. Anchors are counted across the corpus. A segment whose anchor is in no other document can't match.
3. The remaining segments are shuffled to their anchor's shard, which sorts their suffixes and
   computes the LPF array. Hashes are only used for routing; matching compares the actual bytes.
4. The matches are sent back to the documents, and the bytes they cover are removed.

A hot anchor would overload its shard. To avoid this skew, each block first deduplicates hot segments
locally, then distributes the remaining windows across all shards by window hash.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from larder.llm import arrays
from larder.llm.batches import Columns, rows_to_columns
from larder.llm.blocks import (
    MESSAGE_SCHEMA,
    Block,
    Blocks,
    Frequencies,
    first_occurrence_mask,
    pack_messages,
    unpack_messages,
)
from larder.llm.suffixes import longest_previous_factors
from larder.llm.words import flatten_bytes

# If everything in a block is duplicated, its segments take about 20x the block size.
BLOCK_BYTES = 8 * 1024 * 1024

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_ANCHOR_BYTES = 28
_MAX_WINDOW_BYTES = 1000
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 10
_MAX_DOC_ID = np.iinfo(np.int64).max

# A match is a run of windows in a block that also occur earlier. A back-reference is a run that
# repeats the windows at ``source`` in the same document and so inherits their match result.
_MATCH_DTYPE = np.dtype([("place", "u4"), ("windows", "u4")])
_BACK_REFERENCE_DTYPE = np.dtype([("place", "u4"), ("windows", "u4"), ("source", "u4")])


def remove_repeated_strings(
    docs_df: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    hot_documents: int = 4096,
) -> DataFrame:
    """Remove every ``min_bytes`` substring that also occurs in a document with a smaller ID.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte
    offsets, and the ``kept`` bytes. A span can end inside a UTF-8 character. Matching uses the
    original input, and repeats within one document are kept. Anchors in more than ``hot_documents``
    documents are split across shards; neither that threshold nor ``block_bytes`` affects the result.

    Null text is treated as empty. A null ID sorts last, and rows with equal IDs are not deduplicated
    against each other. Texts are never truncated, and empty input returns no rows.
    """
    if not 0 < min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {_MAX_WINDOW_BYTES}")
    blocks = Blocks.of(docs_df, block_bytes)
    steps = _DedupSteps(min_bytes, blocks.count, hot_documents)
    segments_df = blocks.visit(
        blocks.repeated(steps.anchors), steps.route, MESSAGE_SCHEMA
    )
    return blocks.visit(
        blocks.answer(segments_df, steps.match), steps.cut, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _DedupSteps:
    """Task steps, in order. ``place`` is a byte offset into a block's concatenated original texts."""

    window: int
    shards: int
    hot_documents: int

    def anchors(self, block: Block) -> np.ndarray:
        """Return the distinct anchors of each text."""
        text_indices, _, _, anchors = self._segment(
            *flatten_bytes(block.originals["text"])
        )
        return anchors[first_occurrence_mask(text_indices, anchors)]

    def route(self, block: Block, anchor_counts: pa.Table) -> Columns:
        """Route candidate segments to their shards."""
        data, text_offsets = flatten_bytes(block.originals["text"])
        segment_columns = self._segment(data, text_offsets)
        doc_freqs = Frequencies(anchor_counts, self.shards).of(segment_columns[-1])
        text_indices, offsets, window_counts, anchors = (
            column[doc_freqs > 1] for column in segment_columns
        )
        is_hot = doc_freqs[doc_freqs > 1] > self.hot_documents
        doc_ids = block.originals["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        segments = self._records(data, doc_ids[text_indices], offsets, window_counts)
        segments["route"] = anchors

        content = np.ascontiguousarray(segments["content"])
        _, first_indices, inverse = np.unique(
            content.view(f"S{content.itemsize}"), return_index=True, return_inverse=True
        )
        source_offsets = offsets[first_indices[inverse]]
        is_back_ref = source_offsets != offsets
        back_refs = np.rec.fromarrays(
            [offsets, window_counts, source_offsets], dtype=_BACK_REFERENCE_DTYPE
        )[is_back_ref]

        matches, unmatched = self._resolve_locally(
            data, segments[is_hot & ~is_back_ref]
        )
        outgoing = np.concatenate([segments[~is_hot & ~is_back_ref], unmatched])
        block_id = block.number
        return rows_to_columns(
            pack_messages(
                "segment", block_id, outgoing["route"] % self.shards, outgoing
            )
            + pack_messages("match", block_id, np.full(len(matches), block_id), matches)
            + pack_messages(
                "echo", block_id, np.full(len(back_refs), block_id), back_refs
            )
        )

    def match(self, shard: int, messages: pa.Table) -> list[tuple]:
        """Report duplicate windows to their blocks and forward non-segment messages unchanged."""
        senders, segments = unpack_messages("segment", messages, self._dtype)
        block_ids, matches = _run_length_encode_windows(
            senders[segment_ids[is_duplicate]].astype(np.int64) << 32
            | offsets[is_duplicate]
            for segment_ids, offsets, is_duplicate in self._repeats(segments)
        )
        passthrough = messages.filter(messages["topic"].to_numpy() != "segment")
        return pack_messages("match", shard, block_ids, matches) + [
            (*row.values(),) for row in passthrough.to_pylist()
        ]

    def cut(self, block: Block, messages: pa.Table) -> Columns:
        """Remove the matched spans from the block's texts."""
        data, text_offsets = flatten_bytes(block.originals["text"])
        matches = unpack_messages("match", messages, _MATCH_DTYPE)[1]
        back_refs = unpack_messages("echo", messages, _BACK_REFERENCE_DTYPE)[1]
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[arrays.concat_ranges(matches["place"], matches["windows"])] = True
        is_source_duplicate = is_duplicate[
            arrays.concat_ranges(back_refs["source"], back_refs["windows"])
        ]
        is_duplicate[arrays.concat_ranges(back_refs["place"], back_refs["windows"])] = (
            is_source_duplicate
        )

        rows = []
        for doc_id, (start, end) in zip(
            block.originals["doc_id"].to_pylist(), pairwise(text_offsets)
        ):
            rows.append(
                (doc_id, *self._without(data[start:end], is_duplicate[start:end]))
            )
        for duplicate in block.copies.select(["doc_id", "text"]).to_pylist():
            size = len(duplicate["text"])
            result = (
                ([(0, size)], b"") if size >= self.window else ([], duplicate["text"])
            )
            rows.append((duplicate["doc_id"], size, *result))
        return rows_to_columns(rows)

    @property
    def _most_windows(self) -> int:
        """The maximum number of windows that can share one anchor occurrence."""
        return max(self.window - _ANCHOR_BYTES, 0) + 1

    @property
    def _width(self) -> int:
        return self.window + self._most_windows - 1

    @property
    def _dtype(self) -> np.dtype:
        content = [("doc_id", "i8"), ("windows", "u2"), ("bytes", "u1", (self._width,))]
        return np.dtype([("route", "u4"), ("place", "u4"), ("content", content)])

    def _segment(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, byte offset, window count and anchor of each segment."""
        limits = np.maximum(text_offsets[1:] - self.window + 1, text_offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[limits] = True
        starts = [np.empty(0, np.int64)]
        minimizers = [np.empty(0, np.uint64)]
        for batch_start in range(0, len(data) - self.window + 1, _HASH_BATCH_SIZE):
            batch = data[
                batch_start : batch_start + _HASH_BATCH_SIZE + self.window - 1
            ].astype(np.uint64)
            hashes = arrays.rolling_hashes(batch, min(self.window, _ANCHOR_BYTES))
            min_hashes = arrays.rolling_min(hashes, self._most_windows)
            run_starts = np.flatnonzero(
                arrays.run_start_mask(min_hashes)
                | is_boundary[batch_start : batch_start + len(min_hashes)]
            )
            starts.append(run_starts + batch_start)
            minimizers.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        minimizers = np.concatenate(minimizers)
        text_indices = arrays.lengths_to_segment_ids(
            np.diff(np.searchsorted(starts, text_offsets))
        )
        ends = np.minimum(np.append(starts, len(data))[1:], limits[text_indices])

        # Runs that span two texts produce no segment; long runs of periodic text produce several.
        segment_counts = -(-np.maximum(ends - starts, 0) // self._most_windows)
        run_ids = arrays.lengths_to_segment_ids(segment_counts)
        offsets = (
            starts[run_ids]
            + arrays.concat_ranges(0, segment_counts) * self._most_windows
        )
        window_counts = np.minimum(ends[run_ids] - offsets, self._most_windows)
        return (
            text_indices[run_ids],
            offsets,
            window_counts,
            arrays.mix64(minimizers[run_ids]),
        )

    def _records(
        self,
        data: np.ndarray,
        doc_ids: np.ndarray,
        offsets: np.ndarray,
        window_counts: np.ndarray,
    ) -> np.ndarray:
        records = np.zeros(len(offsets), self._dtype)
        records["place"] = offsets
        content = records["content"]
        content["doc_id"], content["windows"] = doc_ids, window_counts
        segment_bytes = sliding_window_view(
            np.pad(data, (0, self._width)), self._width
        )[offsets]
        content["bytes"] = segment_bytes * (
            np.arange(self._width) < window_counts[:, None] + self.window - 1
        )
        return records

    def _repeats(self, segments: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each window's segment index, offset and whether it occurs under a smaller doc ID.

        Suffixes are sorted a few routing keys at a time so that they fit in the CPU cache.
        """
        order = np.argsort(segments["route"])
        route_offsets = arrays.run_offsets(segments["route"][order])
        for start, end in arrays.split_by_budget(route_offsets, _SORT_BATCH_SIZE):
            batch_indices = order[route_offsets[start] : route_offsets[end]]
            content = segments["content"][batch_indices]
            window_counts = content["windows"].astype(np.int64)
            segment_ids = arrays.lengths_to_segment_ids(window_counts)
            shifts = arrays.concat_ranges(0, window_counts)
            padded = np.pad(content["bytes"], ((0, 0), (0, self._most_windows)))
            suffixes = sliding_window_view(padded, self._width, axis=1)[
                segment_ids, shifts
            ]
            lengths = window_counts[segment_ids] - shifts + self.window - 1
            doc_ids = content["doc_id"][segment_ids]
            factors = longest_previous_factors(suffixes, lengths, doc_ids, self.window)
            yield batch_indices[segment_ids], segments["place"][batch_indices][
                segment_ids
            ] + shifts, factors > 0

    def _resolve_locally(
        self, data: np.ndarray, hot_segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matches within a block, and its unmatched windows as single-window segments."""
        duplicate_offsets = []
        first_occurrences = [np.empty((2, 0), np.int64)]
        for segment_ids, offsets, is_duplicate in self._repeats(hot_segments):
            duplicate_offsets.append(offsets[is_duplicate])
            first_occurrences.append(
                [
                    hot_segments["content"]["doc_id"][segment_ids[~is_duplicate]],
                    offsets[~is_duplicate],
                ]
            )
        doc_ids, offsets = np.hstack(first_occurrences)
        unmatched = self._records(
            data, doc_ids, offsets, np.ones(len(offsets), np.int64)
        )
        weights = arrays.mix64(np.arange(self._width))
        unmatched["route"] = arrays.mix64(
            np.einsum("ij,j", unmatched["content"]["bytes"], weights)
        )
        return _run_length_encode_windows(duplicate_offsets)[1], unmatched

    def _without(
        self, text: np.ndarray, is_duplicate: np.ndarray
    ) -> tuple[int, list, bytes]:
        """Return a text's size, the spans covered by duplicate windows, and the remaining bytes."""
        raw = text.tobytes()
        offsets = np.flatnonzero(is_duplicate)
        if not offsets.size:
            return len(raw), [], raw
        starts, ends = (
            bounds.tolist()
            for bounds in arrays.merge_spans(offsets, offsets + self.window)
        )
        remaining_bytes = b"".join(
            raw[start:end] for start, end in zip([0, *ends], [*starts, len(raw)])
        )
        return len(raw), list(zip(starts, ends)), remaining_bytes


def _run_length_encode_windows(
    batches: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode windows packed as ``block << 32 | offset``; return block IDs and runs."""
    spans = [
        arrays.merge_spans(windows, windows + 1) for windows in map(np.sort, batches)
    ]
    starts, ends = arrays.merge_spans(
        *np.sort(np.hstack([np.empty((2, 0), np.int64), *spans]))
    )
    return starts >> 32, np.rec.fromarrays(
        [starts & 0xFFFFFFFF, ends - starts], dtype=_MATCH_DTYPE
    )
