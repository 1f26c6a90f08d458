import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from larder.llm import token_groups
from larder.llm.components import connected_components
from larder.llm.families import is_central
from larder.llm.jaccard import link_near_duplicates
from larder.workspace import create_local_df
from tests.llm.corpora import documents, replace_random_words, generate_text


def brute_force_clusters(texts: dict, width: int, percent: int) -> set[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    component, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            low, high = sorted((component[a], component[b]))
            component = {
                key: low if value == high else value for key, value in component.items()
            }
    return {
        (key, len(shingles[key]), component[key], link_counts[key]) for key in shingles
    }


def make_mixed_corpus() -> dict:
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 6000)
    sliding_words = generate_text(3, 400).split()
    texts = [
        *(replace_random_words(base_text, seed, seed % 5) for seed in range(90)),
        *(" ".join(sliding_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            f"{generate_text(4, 60)} {generate_text(seed, seed % 14)}"
            for seed in range(100, 130)
        ),
        *(generate_text(seed, seed % 40, vocabulary=2) for seed in range(200, 260)),
        *(
            f"{generate_text(5, 104)} {generate_text(seed, 20)}"
            for seed in range(300, 304)
        ),
        *(
            f"{generate_text(6, 104)} {generate_text(seed, 20 * (seed > 400))}"
            for seed in (400, 401, 402, 402)
        ),
        *(
            long_text,
            replace_random_words(long_text, 1, 30),
            "a b c d e f g h",
            "a b c d e f g h i",
        ),
        *("Few words", "few\t\nWORDS ", "few words more", "É", "é", "a b", "a b"),
        *(None, None, "", "", " \n", " \n"),
    ]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [(5, 80, {}), (5, 80, {"group_tokens": 600, "block_bytes": 40_000}), (2, 55, {})],
)
def test_links_match_brute_force(spark, width, percent, sizes):
    texts = make_mixed_corpus()
    linked = link_near_duplicates(
        documents(spark, texts.items()), width, percent, **sizes
    )
    assert sorted(map(tuple, linked.collect())) == sorted(
        brute_force_clusters(texts, width, percent)
    )


def test_components_unchanged_without_link_counts(spark):
    texts = make_mixed_corpus()
    docs = documents(spark, texts.items())
    linked = link_near_duplicates(docs, count_links=False, group_tokens=300)
    expected = [row[:3] for row in brute_force_clusters(texts, 5, 80)]
    assert sorted(map(tuple, linked.collect())) == sorted(expected)


@pytest.mark.parametrize(("count_links", "edits"), [(True, 2), (False, 4)])
def test_large_cluster_avoids_all_pairs_group_comparison(
    spark, monkeypatch, count_links, edits
):
    base_text = generate_text(7, 300)
    texts = {
        seed: replace_random_words(base_text, seed, 1 + seed % edits)
        for seed in range(400)
    }
    find_candidates = token_groups.candidate_groups
    row_counts = []

    def spy_candidate_groups(groups):
        candidates = find_candidates(groups)
        row_counts.extend([groups.count(), candidates.count()])
        return candidates

    monkeypatch.setattr(token_groups, "candidate_groups", spy_candidate_groups)
    docs = documents(spark, texts.items())
    linked = link_near_duplicates(docs, count_links=count_links, group_tokens=3000)
    expected = [
        row[: len(linked.columns)] for row in brute_force_clusters(texts, 5, 80)
    ]
    assert sorted(map(tuple, linked.collect())) == sorted(expected)
    num_groups, num_candidates = row_counts
    assert num_groups > 30 and num_candidates < 2 * num_groups


def test_candidate_pairs_are_unique_and_cross_cluster(spark):
    rows = [
        (1, 7, [1]),
        (2, 7, [1, 2]),
        (3, 5, [2]),
        (4, 5, [3]),
        (5, None, [1]),
        (0, None, [1]),
    ]
    groups = create_local_df(
        spark, rows, "group bigint, cluster bigint, probes array<bigint>"
    )
    pairs = [sorted(pair) for pair in token_groups.candidate_groups(groups).collect()]
    assert sorted(pairs) == [[0, 1], [0, 2], [0, 5], [1, 5], [2, 3], [2, 5]]


@given(
    st.lists(st.sets(st.integers(0, 50), max_size=6), min_size=2), st.integers(50, 100)
)
def test_central_sets_meet_pairwise_jaccard_threshold(changes, percent):
    centre = np.arange(40)
    token_sets = (set(range(40)) ^ change for change in changes)
    central_sets = [
        tokens
        for tokens in token_sets
        if is_central(np.array([*tokens]), len(tokens), centre, percent)
    ]
    assert all(
        100 * len(a & b) >= percent * len(a | b)
        for a, b in combinations(central_sets, 2)
    )


def test_handles_null_and_duplicate_ids(spark):
    text = generate_text(1, 50)
    rows = [
        (None, text),
        (None, "alone"),
        (4, text),
        (4, text),
        (5, "one"),
        (5, "two"),
        (6, "two"),
    ]
    linked = link_near_duplicates(documents(spark, rows)).collect()
    expected = [(None, 46, None, 0), (None, 1, None, 0), (4, 46, 4, 1), (4, 46, 4, 1)]
    expected += [(5, 1, 5, 0), (5, 1, 5, 1), (6, 1, 5, 1)]
    assert sorted(map(tuple, linked), key=repr) == sorted(expected, key=repr)


def test_empty_corpus_has_no_links(spark):
    assert link_near_duplicates(documents(spark, [])).count() == 0


def test_chain_and_star_components_use_min_node_as_root(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(100, 150)), (7000, 7000)]
    roots = connected_components(
        create_local_df(spark, edges, "node bigint, root bigint")
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 150), 999], 100
    )
    assert sorted(roots.collect()) == sorted(expected.items())
