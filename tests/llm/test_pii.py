"""PII replacement tests. All names, addresses, numbers and credentials are synthetic."""

import re
from collections import Counter

import pytest

from larder.llm.entities import (
    GIVEN_NAMES,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from larder.llm.pii import replace_personal_data
from tests.llm.corpora import documents, generate_text

KEY_BLOCK = "-----BEGIN PRIVATE KEY-----\n{}==\n-----END PRIVATE KEY-----"

# (input text, entity kind, entity value, regex that the rewritten text must match)
SAMPLES = [
    (
        "to jo.78@mail3.corp.test.",
        "email",
        "jo.78@mail3.corp.test",
        r"to \w\w\.\d\d@\w{5}\.\S+\.",
    ),
    ("ZOË@CORP.TEST!!", "email", "ZOË@CORP.TEST", r"[A-Z]{3}@EXAMPLE\.[A-Z]{3}!!"),
    (
        "+1 (555) 555-0142%%%",
        "phone",
        "(555) 555-0142",
        r"\+1 \(\d{3}\) \d{3}-\d{4}%%%",
    ),
    ("+49 30 5550 1234", "phone", "30 5550 1234", r"\+49 \d\d \d{4} \d{4}"),
    ("4111 1111 1111 1111", "card", "4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
    ("no. 4000000000000001", "card", "4000000000000001", r"no\. 4\d{15}"),
    ("at 192.0.2.17.", "ipv4", "192.0.2.17", r"at \d{3}\.\d\.\d\.\d\d\."),
    ("[fd00::12:34]", "ipv6", "fd00::12:34", r"\[2001:db8(:[0-9a-f]{1,4}){6}\]"),
    ("id 000-12-3456", "national_id", "000-12-3456", r"id \d{3}-\d\d-\d{4}"),
    (
        "GB82 WEST 1234 5698 7654 32",
        "iban",
        "GB82 WEST 1234 5698 7654 32",
        r"GB\d\d \D{4} .{17}",
    ),
    (f'token = "{"0a1b" * 10}"', "secret", "0a1b" * 10, 'token = "[0-9a-f]{40}"'),
    (
        "Bearer made0up1made2up3made4",
        "secret",
        "made0up1made2up3made4",
        r"Bearer \D{4}\d\w{16}",
    ),
    ("eyJmade.up0.token1", "secret", "made.up0.token1", r"eyJ\w{4}\.\w{3}\.\w{6}"),
    ("db://app:madeup@db.test/x", "secret", "madeup", r"db://app:[a-z]{6}@db\.test/x"),
    (
        KEY_BLOCK.format("MadeUp0\nKey1"),
        "secret",
        "MadeUp0\nKey1",
        KEY_BLOCK.format(r"\w{7}\n\w+"),
    ),
    (
        "at 21b Old Quill Road.",
        "street",
        "21b Old Quill Road",
        r"at [1-9]\d\w \w{3} \w{5} Road\.",
    ),
    (
        "in der Quillstraße 7",
        "street",
        "Quillstraße 7",
        r"in der [A-Z][a-z]{4}straße [1-9]",
    ),
    (
        "4, rue de la Quille",
        "street",
        "4, rue de la Quille",
        r"[1-9], rue de la [A-Z][a-z]{5}",
    ),
    (
        "en Calle Quilla, 15",
        "street",
        "Calle Quilla, 15",
        r"en Calle [A-Z][a-z]{5}, [1-9]\d",
    ),
]
PII_FREE_TEXTS = [
    "Wall Street fell 3 points, see https://news.test:8080/a. My name is not known. Bearer bonds.",
    "Version 2.0 of 2024-02-19 at 12:30:45 costs 1,250.99, or 3.1415926535897932 for 1.2.3.4.5.",
    "A password is needed. The token: something. General Public License. Ask Anna, or std::abs.",
    None,
    "",
]


def rewrite_texts(spark, texts, key=b"test"):
    rows = replace_personal_data(documents(spark, enumerate(texts)), key).collect()
    return sorted(rows, key=lambda row: row.doc_id)


@pytest.mark.parametrize(("text", "kind", "value"), [sample[:3] for sample in SAMPLES])
def test_detects_each_entity_kind(text, kind, value):
    assert [(m.kind, text[m.start : m.end]) for m in find_mentions(text)] == [
        (kind, value)
    ]


def test_surrogates_preserve_format_and_pii_free_text_is_unchanged(spark):
    rows = rewrite_texts(spark, [sample[0] for sample in SAMPLES] + PII_FREE_TEXTS)
    for row, (_, kind, value, pattern) in zip(rows, SAMPLES):
        assert value not in row.text and re.fullmatch(pattern, row.text)
        ((start, end, detected_kind),) = row.spans
        surrogate = row.text[start:end].replace(" ", "")
        assert detected_kind == kind
        assert kind != "card" or luhn_remainder(surrogate) == 0
        assert kind != "iban" or iban_remainder(surrogate) == 1
    assert [(row.text, row.spans) for row in rows[len(SAMPLES) :]] == [
        (t, []) for t in PII_FREE_TEXTS
    ]
    assert {(row["row"], row["new"], row["row_key"]) for row in rows} == {
        ("extra",) * 3
    }


def test_names_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Quillby met John Quillby , a Ms. Quillby is Anna",
        "Иван Зубров и Ольга Зуброва",
    ]
    latin, cyrillic = (row.text.split() for row in rewrite_texts(spark, texts))
    assert not {"Anna", "John", "Quillby", "Иван", "Ольга", "Зубров"} & {
        *latin,
        *cyrillic,
    }
    assert (
        latin[0] == latin[-1] and latin[1] == latin[4] == latin[8] and latin[7] == "Ms."
    )
    assert (
        latin[0] in GIVEN_NAMES["latin", "female"]
        and latin[3] in GIVEN_NAMES["latin", "male"]
    )
    assert cyrillic[3] in GIVEN_NAMES["cyrillic", "female"]
    assert (
        re.fullmatch("[А-Я][а-я]+ов", cyrillic[1]) and cyrillic[4] == cyrillic[1] + "а"
    )


def test_replaces_introduced_name_with_unlisted_given_name(spark):
    (row,) = rewrite_texts(spark, ["My name is Zorbek Quillby and Zorbek is rare"])
    assert re.fullmatch(
        r"My name is ([A-Z][a-z]{5}) [A-Z][a-z]{6} and \1 is rare", row.text
    )
    assert "Zorbek" not in row.text and "Quillby" not in row.text


def test_replaces_punctuation_only_secret(spark):
    (row,) = rewrite_texts(spark, ["password: " + "_" * 20])
    assert re.fullmatch(r"password: _{20}\d", row.text)


def test_surrogates_are_consistent_across_documents_and_depend_on_key(spark):
    texts = [
        "(555) 555-0142 a@b.test",
        f"555.555.0142 A@B.TEST {generate_text(1, 100_000)}",
    ]
    first, second = (row.text for row in rewrite_texts(spark, texts))
    assert re.sub(r"\W", "", second).lower().startswith(re.sub(r"\W", "", first))
    assert second.endswith(generate_text(1, 100_000))
    assert (
        rewrite_texts(spark, texts[:1])[0].text
        == first
        != rewrite_texts(spark, texts[:1], b"2")[0].text
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(spark):
    names = [f"Dr. {first}{second}" for first in "BCDFGHJKLMNP" for second in "aeiou"]
    surrogates = {row.text for row in rewrite_texts(spark, names)}
    assert len(surrogates) == len(names) and surrogates.isdisjoint(names)


def test_skewed_input_gives_same_result_without_broadcast(spark, spark_at_scale):
    names = [f"Dr. {first}{second}" for first in "BCDFGH" for second in "aeiou"]
    rows = [*enumerate(names), *[(None, ", ".join(names))] * 60]
    broadcast_counts, shuffle_counts = (
        Counter(
            (row.doc_id, row.text)
            for row in replace_personal_data(docs, b"k").collect()
        )
        for docs in (documents(spark, rows), documents(spark_at_scale, rows))
    )
    text_by_id = {doc_id: text for doc_id, text in broadcast_counts}
    assert (
        broadcast_counts == shuffle_counts
        and broadcast_counts[None, ", ".join(map(text_by_id.get, range(len(names))))]
        == 60
    )


def test_rewrites_texts_without_shuffle(spark, small_tables):
    docs = replace_personal_data(
        spark.read.parquet(f"{small_tables}/documents.parquet"), b"k"
    )
    assert (
        "Exchange hashpartitioning"
        not in docs._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_null_and_duplicate_ids_and_empty_input(spark):
    rows = [(None, "a@b.test"), (1, "a@b.test"), (1, "a@b.test"), (1, "c@d.test")]
    text_counts = Counter(
        r.text for r in replace_personal_data(documents(spark, rows), b"k").collect()
    )
    assert sorted(text_counts.values()) == [1, 3] and all(
        "@example." in text for text in text_counts
    )
    assert rewrite_texts(spark, []) == []
