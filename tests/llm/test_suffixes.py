from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.suffixes import SuffixArray, longest_previous_factors
from larder.llm.words import WHITE_SPACE, split_words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(
    st.lists(st.integers(0, 3), max_size=60), st.lists(st.integers(1, 4), min_size=1)
)
def test_suffix_array_search_matches_brute_force(tokens, pattern):
    tokens = [*tokens, 0]
    index = SuffixArray(np.array(tokens))
    assert index.order.tolist() == sorted(
        range(len(tokens)), key=lambda pos: tokens[pos:]
    )

    query = (np.array(pattern), np.array([0]), np.array([len(pattern)]))
    prefix_lengths = [
        len(commonprefix([tokens[pos:], pattern])) for pos in range(len(tokens))
    ]
    (match_length,), (match_pos,) = index.longest_matches(*query)
    assert match_length == prefix_lengths[match_pos] == max(prefix_lengths)
    (start,), (count,) = index.occurrences(*query)
    expected = [
        pos for pos, length in enumerate(prefix_lengths) if length == len(pattern)
    ]
    assert sorted(index.order[start : start + count]) == expected


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 1), max_size=6), st.integers(0, 5)),
        min_size=1,
    )
)
def test_longest_previous_factors_match_brute_force(suffixes):
    padded = np.array([text + [0] * (6 - len(text)) for text, _ in suffixes], np.uint8)
    lengths, positions = np.array([(len(text), pos) for text, pos in suffixes]).T
    expected = [
        max(
            [
                0,
                *(
                    len(commonprefix([text, other]))
                    for other, other_pos in suffixes
                    if other_pos < pos
                ),
            ]
        )
        for text, pos in suffixes
    ]
    assert longest_previous_factors(padded, lengths, positions, 1).tolist() == expected


@deterministic_settings
@given(st.lists(st.text("aBé \t\n\v\x00\x1c ", max_size=12), min_size=1))
def test_split_words_respects_document_boundaries(texts):
    words = split_words(pa.array(texts)[1:], WHITE_SPACE, lower=True)
    tokens = words.vocabulary.take(words.ids).to_pylist()
    actual = [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
    assert actual == [text.encode().lower().split() for text in texts[1:]]
