import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm.packing import assemble_sequences, pack_documents, pack_pieces
from larder.llm.patterns import fit_repeats, enumerate_full_patterns, plan_patterns
from larder.llm.settings import get_tokenizer_path
from larder.llm.tokens import Encoder
from larder.workspace import create_local_df
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
histograms = st.dictionaries(st.integers(1, 40), st.integers(1, 10**6), min_size=1)


def assert_contiguous(rows, capacity: int) -> int:
    """Assert that pieces are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    edge_cases = [*" \t\n\r\v\x1c\x85\xa0᠎ 　'sStdl09²é中😀_\0", "  ", "'re"]
    texts = [
        "",
        "a <|endoftext|> b",
        " " * 50_000 + "x",
        "ab" * 50_000,
        generate_text(1, 2000),
    ]
    texts += ["".join(rng.choices(edge_cases, k=30)) for _ in range(2000)]
    texts += [
        f"a{chr(n)}'s {chr(n)}1"
        for n in range(1, 0x30000, 13)
        if not 0xD800 <= n < 0xE000
    ]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    for ids, encoding in zip(
        Encoder(spark, path).encode(pa.array(texts)), expected, strict=True
    ):
        assert ids.tolist() == encoding.ids


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(0, 20_000),
        *["same"] * 600,
    ]
    texts += [generate_text(seed, seed % 30) for seed in range(300)]
    packed = pack_documents(
        documents(spark, enumerate(texts)), get_tokenizer_path(), 64, end_id=2
    )
    pieces = sorted(packed.collect())
    sequences = dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
    assert (
        assert_contiguous(pieces, 64)
        <= 1.01 * sum(piece.length for piece in pieces) / 64
    )

    restored = [[] for _ in texts]
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id])
        assert piece.piece == 0 or piece.length == 64
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset :][
            : piece.length
        ]
        restored[piece.doc_id] += ids.tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert restored == [[*tokenizer.encode(text or "").ids, 2] for text in texts]
    assert [piece.length for piece in pieces[:7]] == [1, 1, 64, 1, 64, 64, 64]


def test_handles_null_and_duplicate_ids_empty_input_and_invalid_lengths(spark):
    def pack(rows):
        pieces = with_conflicting_columns(
            create_local_df(spark, rows, "doc_id bigint, piece int, n int")
        )
        pieces = pieces.withColumns({"length": pieces.n, "offset": pieces.n})
        return pack_pieces(pieces, 10).collect()

    assert (
        assert_contiguous(pack([(None, 0, 5), (None, 0, 5), (1, 0, 5), (1, 0, 5)]), 10)
        == 2
    )
    assert pack([]) == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack([(1, 0, 11), (2, 0, None)])


@deterministic_settings
@given(histograms, st.sampled_from([(1, 40), (1, 57), (73, 2999)]))
def test_plan_uses_each_piece_once_within_capacity(histogram, scale):
    factor, capacity = scale
    histogram = {length * factor: count for length, count in histogram.items()}
    used = Counter()
    for pattern, repeats in plan_patterns(histogram, capacity).items():
        assert 0 < sum(pattern) <= capacity and repeats > 0
        used.update({length: n * repeats for length, n in Counter(pattern).items()})
    assert used == histogram


@deterministic_settings
@given(histograms)
def test_fit_satisfies_nnls_optimality_conditions(histogram):
    counts = np.array([histogram.get(length, 0) for length in range(41)])
    patterns = enumerate_full_patterns(counts > 0)
    repeats = fit_repeats(patterns, counts)
    residuals = counts - np.bincount(patterns.ravel(), repeats.repeat(3), 41)
    neg_gradient = (residuals * np.arange(41) / 40)[patterns].sum(axis=1) / counts.max()
    assert (
        (repeats >= 0).all()
        and (neg_gradient < 1e-6).all()
        and (neg_gradient[repeats > 0] > -1e-6).all()
    )


def test_plan_finds_perfect_packing_missed_by_best_fit():
    plan = plan_patterns({45: 1000, 30: 1000, 25: 1000}, 100)
    assert plan == {(45, 30, 25): 1000}
