"""Tests for search, pagination and spelling suggestions against brute-force references."""

import random
import re
from collections import Counter

import pytest

from larder.operators import search
from larder.operators.search import SearchParams
from larder.operators.spelling import suggest_corrections
from larder.operators.substrings import TermIndex
from larder.queries.search import unmatched_search_terms
from larder.sources.tables import read_table
from larder.workspace import create_local_df
from tests.comparison import assert_same_rows
from tests.tables import stored_recipes


def random_text(
    rng: random.Random, min_length: int, max_length: int, alphabet: str
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution = prev_costs[column] + (source_char != target_char)
            costs.append(min(substitution, prev_costs[column + 1] + 1, costs[-1] + 1))
    return costs[-1]


def find_closest_word(term: str, vocabulary: dict[str, int]) -> tuple:
    candidates = (word for word in vocabulary if abs(len(word) - len(term)) <= 2)
    scored = (
        (edit_distance(term, word), -vocabulary[word], word) for word in candidates
    )
    distance, _, word = min(scored, default=(3, 0, None))
    return (word, distance) if distance <= 2 else (None, None)


def test_parameters_are_normalized_and_clamped():
    assert SearchParams.parse() == SearchParams("", "", 1, 20)
    assert SearchParams.parse(" BOWL\t", "\xa0", "0", 0) == SearchParams(
        "bowl", "", 1, 1
    )
    assert SearchParams.parse(None, "Keto", " +3 ", "1000") == SearchParams(
        "", "keto", 3, 100
    )


@pytest.mark.parametrize("value", ["x", "", "2.0", 2.5, "1_0", "２", "9" * 16, True])
def test_pagination_parameters_must_be_integers(value):
    for name in ("page", "page_size"):
        with pytest.raises(ValueError, match=f"{name} is not an integer"):
            SearchParams.parse(**{name: value})


def test_pagination_handles_shallow_deep_and_out_of_range_pages(spark):
    rows = [
        ("keto", "50% Bowl" if n % 2 else "Bowl", "", 1.0, 1.0, 1.0)
        for n in range(2500)
    ]
    recipes_df = stored_recipes(spark, *rows)
    matching_ids = [f"keto-{n}" for n in range(1, 2500, 2)]
    for page in (1, 10, 11, 13, 14, 10**14):
        envelope = search.build_search_envelope(
            recipes_df, SearchParams.parse("%", None, page, 100)
        ).first()
        assert [document.id for document in envelope.data] == matching_ids[
            (page - 1) * 100 : page * 100
        ]
        assert envelope[1:] == (page, 100, 1250, 13)


def test_search_without_matches_returns_one_empty_page(spark):
    recipes_df = stored_recipes(spark, ("keto", None, "", 1.0, 1.0, 1.0))
    (row,) = search.explode_search_envelope(
        search.build_search_envelope(recipes_df, SearchParams.parse("a"))
    ).collect()
    assert (row.place, row.id, row.total_count, row.total_pages) == (0, None, 0, 1)


def test_term_index_matches_brute_force(either_spark):
    rng = random.Random(6)
    alphabet = "aab %é家\U0001f336"
    texts = [
        None,
        "",
        "ab" * 3000,
        *(random_text(rng, 1, 25, alphabet) for _ in range(300)),
    ]
    terms = {
        "ba" * 2000,
        "ab" * 3001,
        *(random_text(rng, 1, 6, alphabet) for _ in range(500)),
    }
    index = TermIndex(
        create_local_df(either_spark, zip([*terms, "", None, "a"]), "term string")
    )
    matches_df = index.matches(
        create_local_df(either_spark, enumerate(texts), "n int, text string"), "text"
    )
    expected = [
        (n, term)
        for n, text in enumerate(texts)
        for term in terms
        if term in (text or "")
    ]
    assert_same_rows(matches_df.select("n", "term").collect(), expected)


def test_suggestions_match_brute_force(either_spark):
    rng, alphabet = random.Random(7), "abcé家"
    vocabulary = {
        random_text(rng, 1, 26, alphabet): rng.randint(1, 3) for _ in range(200)
    }

    def misspell(word: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "a", "\U0001f336"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    terms = {misspell(word) for word in vocabulary for _ in range(3)} - {""}
    suggestions_df = suggest_corrections(
        create_local_df(either_spark, zip(terms), "term string"),
        create_local_df(either_spark, vocabulary.items(), "word string, count bigint"),
    )
    expected = [(term, *find_closest_word(term, vocabulary)) for term in terms]
    assert_same_rows(suggestions_df.collect(), [row for row in expected if row[1]])


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_unmatched_terms_query_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    recipes = read_table(spark, data_dir, "stored_recipes").collect()
    names = [recipe.recipe_name_lower or "" for recipe in recipes]
    searches = read_table(spark, data_dir, "search_requests").distinct().collect()
    term_counts = Counter((row.q or "").strip().lower() for row in searches)
    vocabulary = Counter(
        word for name in names for word in set(re.findall(r"[^\W\d_]+", name))
    )
    expected = [
        (term, count, *find_closest_word(term, vocabulary))
        for term, count in term_counts.items()
        if not any(term in name for name in names)
    ]
    assert any(suggestion for _, _, suggestion, _ in expected)
    assert_same_rows(unmatched_search_terms(spark, data_dir).collect(), expected)
