import random
from collections import Counter
from itertools import groupby

import pytest

from larder.llm.substring_dedup import remove_repeated_strings
from tests.llm.corpora import documents, replace_random_words, generate_text


def brute_force_dedup(rows: list[tuple], width: int) -> Counter:
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, raw in sorted(ranked_docs):
        for start in range(len(raw) - width + 1):
            min_rank_by_window.setdefault(raw[start : start + width], rank)
    results = Counter()
    for (doc_id, _), (rank, raw) in zip(rows, ranked_docs):
        removal_mask = bytearray(len(raw))
        for start in range(len(raw) - width + 1):
            if min_rank_by_window[raw[start : start + width]] < rank:
                removal_mask[start : start + width] = b"\x01" * width
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(raw)), removal_mask.__getitem__)
            if is_removed
        )
        retained = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        results[
            doc_id, len(raw), tuple((run[0], run[-1] + 1) for run in runs), retained
        ] += 1
    return results


def make_mixed_rows() -> list[tuple]:
    base_text = generate_text(1, 200)
    shared_line = generate_text(2, 8)
    digits = "0123456789" * 5
    texts = [
        *(replace_random_words(base_text, seed, seed % 12) for seed in range(20)),
        *(
            f"{generate_text(seed, 6, 4)} {shared_line} {generate_text(-seed, seed % 9, 4)}"
            for seed in range(40)
        ),
        *(generate_text(seed, 80, vocabulary=2) for seed in range(15)),
        *(digits, f"x{digits}", digits[1:], digits[1:], digits[:25], digits[25:]),
        *(
            "é" * 40,
            "è" + "é" * 30 + "ü",
            "\0" * 70,
            "\0" * 55 + "a",
            generate_text(7, 30) * 2,
        ),
        *(
            "-" * 100_000,
            "a" + "-" * 70_000,
            generate_text(8, 9000),
            replace_random_words(generate_text(8, 9000), 1, 40),
        ),
        *(None, "", ""),
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    dup_text = generate_text(9, 20)
    id_edge_cases = [
        (900, dup_text),
        (900, dup_text),
        (900, f"{dup_text}!"),
        (None, dup_text),
        (None, f"? {dup_text}"),
    ]
    return [
        *rows,
        *id_edge_cases,
        (None, generate_text(10, 20)),
        (None, generate_text(10, 20)),
    ]


@pytest.mark.parametrize(
    ("width", "sizes"),
    [(50, {}), (50, {"hot_documents": 1, "block_bytes": 60_000}), (9, {})],
)
def test_removed_bytes_match_brute_force(spark, width, sizes):
    rows = make_mixed_rows()
    deduped_rows = remove_repeated_strings(
        documents(spark, rows), width, **sizes
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), r.kept) for r in deduped_rows
    )
    assert actual == brute_force_dedup(rows, width)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).count() == 0


def test_all_three_passes_reuse_one_text_shuffle(spark):
    deduped_df = remove_repeated_strings(
        documents(spark, [(1, generate_text(1, 20)), (2, generate_text(1, 21))])
    )
    deduped_df.collect()
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        >= 2
    )
