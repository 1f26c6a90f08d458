import re

import pytest

from larder.llm.decontamination import SearchSizes, find_contamination, longest_matches
from larder.workspace import create_local_df
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

QUESTION = generate_text(1, 40)
ITEMS = [
    (10, QUESTION),
    (9, f"{generate_text(2, 5)} {QUESTION}"),
    (3, "Zebra-crossing, É 42!"),
    (4, "echo " * 30),
    (4, generate_text(3, 20)),
    (None, generate_text(4, 13)),
    (5, None),
    (6, "..."),
    (7, generate_text(5, 60, vocabulary=2)),
]
TEXTS = [
    QUESTION.upper().replace(" ", ";\n"),
    *(
        f"{' '.join(QUESTION.split()[:count])} {generate_text(6, 247)}"
        for count in (12, 13)
    ),
    f"{' '.join(QUESTION.split()[:13])} {generate_text(6, 248)}",
    *(" ".join(QUESTION.split()[part]) for part in (slice(7), slice(7, 14))),
    *(
        "a zebra crossing É 42 zebra crossing É 42",
        "zebra crossing é 42",
        "echo " * 50_000,
    ),
    *(f"{generate_text(3, 20)} and {generate_text(4, 13)}", None, "", "?!"),
    *(generate_text(seed, 900, vocabulary=2) for seed in range(20, 30)),
]


def benchmark(spark, items=ITEMS):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


def brute_force(text: str | None) -> tuple:
    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in ((key, tokenize(item_text)) for key, item_text in ITEMS):
        width = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) - width + 1):
            if width and tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(str(item_id or ""))
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "sizes", [SearchSizes(), SearchSizes(shard_bytes=3000, benchmark_bytes=600)]
)
def test_contamination_matches_brute_force(spark, sizes):
    report = find_contamination(
        documents(spark, enumerate(TEXTS)), benchmark(spark), sizes=sizes
    )
    actual = {
        r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated)
        for r in report.collect()
    }
    assert actual == dict(enumerate(map(brute_force, TEXTS)))
    assert [actual[doc_id][3] for doc_id in (1, 2, 3)] == [False, True, False]


def test_finds_longest_match_even_when_short(spark):
    docs = documents(spark, [(1, "so b c"), (2, "x x b c d x"), (3, "e f")])
    matches = longest_matches(
        docs, benchmark(spark, [(1, "a b c d e"), (2, "unseen")]), SearchSizes(8)
    )
    assert matches.collect() == [("1", 3, 1, 2, 2)]


def test_reports_most_contaminated_row_for_duplicate_ids(spark):
    rows = [(1, QUESTION), (1, QUESTION), (1, "clean"), (None, QUESTION)]
    report = find_contamination(documents(spark, rows), benchmark(spark))
    assert sorted(report.select("n_hit", "contaminated").collect()) == [(40, True)] * 2


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).count() == 0
    report = find_contamination(documents(spark, [(1, QUESTION)]), benchmark(spark, []))
    assert report.select("n_words", "n_hit", "contaminated").collect() == [
        (40, 0, False)
    ]
