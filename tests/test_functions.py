"""Tests for column functions against Python reference implementations."""

import csv
import math
import random
import statistics
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from larder.functions import csv_cells, draws, numbers, text, times
from larder.workspace import create_local_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_strip_and_lowercase_match_python(spark):
    samples = [f"{chr(code)}Aİ ΟΔΟΣ{chr(code)}" for code in (*range(0x3100), 0xFEFF)]
    stripped = [sample.strip() for sample in samples]
    assert evaluate(spark, text.strip, samples) == stripped
    assert evaluate(spark, text.fold, samples[:0x500]) == [
        s.lower() for s in stripped[:0x500]
    ]


def test_missing_value_tokens_require_exact_match(spark):
    cases = dict.fromkeys([*text.MISSING_TOKENS, None])
    cases |= {"NAN": "nan", " N/A ": "n/a", " ": "", "\t\xa0Keto\n": "keto"}
    assert_cases(spark, text.label, cases)


def test_tokenization_splits_on_non_letters(spark):
    cases = {
        "pie2go pie": ["pie", "go"],
        "cafe\u0301 борщ_x": ["cafe", "борщ", "x"],
        None: [],
    }
    assert_cases(spark, text.words, cases)


def test_display_formatting(spark):
    assert_cases(
        spark, text.capitalize, {"south EAST": "South east", "": "", None: None}
    )
    assert_cases(spark, numbers.grouped_digits, {7806: "7,806", 0: "0"}, "bigint")


def test_parse_decimal(spark):
    invalid = [
        "12g",
        "1d",
        "0x1p3",
        "1_000",
        "1,000",
        "NaN",
        "inf",
        "1e999",
        "４２",
        "1\x85",
        "\x011",
    ]
    cases = {
        "1e3": 1000.0,
        " 1.5\t\n": 1.5,
        "36.": 36.0,
        "-.5": -0.5,
        **dict.fromkeys(invalid),
    }
    assert_cases(spark, numbers.parse_decimal, cases)


def test_parse_decimal_matches_python_on_random_text(spark):
    def parse_float(cell):
        try:
            value = float(cell)
        except ValueError:
            return None
        return value if math.isfinite(value) and "_" not in cell else None

    rng = random.Random(0)
    cells = [
        "".join(rng.choices("0011999..eE+- xpd_", k=rng.randint(1, 6)))
        for _ in range(20_000)
    ]
    assert evaluate(spark, numbers.parse_decimal, cells) == [
        parse_float(cell) for cell in cells
    ]


def test_parse_integer(spark):
    cases = {
        " +02\xa0": 2,
        "9" * 15: 10**15 - 1,
        **dict.fromkeys(["9" * 16, "", "2.0", "２", None]),
    }
    assert_cases(spark, numbers.parse_integer, cases)


def test_half_even_rounding_matches_numpy(spark):
    values = [0.125, 1.015, 0.545, *(n / 1000 for n in range(-3000, 3000, 5))]
    rounded = evaluate(
        spark, lambda value: numbers.round_half_even(value, 2), values, "double"
    )
    assert rounded[:3] == [0.12, 1.01, 0.55]
    assert rounded == np.round(values, 2).tolist()


def test_display_rounding_uses_exact_binary_value(spark):
    rng = random.Random(1)
    values = [n / 100 for n in range(-2005, 2005, 5)]
    values += [
        float(np.nextafter(value, direction))
        for value in values
        for direction in (-99, 99)
    ]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-5, 20) for _ in range(3000)]
    expected = [
        float(Decimal(value).quantize(Decimal("0.1"), ROUND_HALF_UP))
        for value in values
    ]
    assert evaluate(spark, numbers.round_to_tenth, values, "double") == expected


def test_macro_ratio_handles_zero_denominator(spark):
    cases = {10.0: 3.0, 0.0: 3e10, -1e-9: None, None: None}
    assert_cases(
        spark, lambda value: numbers.macro_ratio(F.lit(30.0), value), cases, "double"
    )


def test_date_parsing(spark):
    cases = {" 02/29/2024\t": date(2024, 2, 29), "1900-01-01": date(1900, 1, 1)}
    cases |= dict.fromkeys(
        ["02/29/2023", "2/3/2024", "1899-12-31", "3000-01-01", "2024-03-01T1"]
    )
    assert_cases(spark, times.parse_day, cases)


def test_timestamps_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 12, 999_999)
    tz_aware_time = datetime(
        2024, 3, 10, 4, 30, 12, tzinfo=timezone(timedelta(hours=2))
    )
    for ts in map(times.time_literal, (dst_gap_time, tz_aware_time)):
        formatted = (
            spark.range(1)
            .select(times.format_iso_timestamp(ts), times.format_iso_hour(ts))
            .first()
        )
        assert tuple(formatted) == (
            "2024-03-10T02:30:12+00:00",
            "2024-03-10T02:00:00+00:00",
        )


def test_csv_parsing_matches_strict_csv_reader(spark):
    def parse_with_spark(line):
        return F.transform(csv_cells.split_cells(line), csv_cells.unquote)

    def parse_with_python(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    rng = random.Random(2)
    lines = [
        "".join(rng.choices('a ,,""\\é', k=rng.randint(1, 9))) for _ in range(4000)
    ]
    lines += ['"' + 'a""' * 30_000 + '",b', '"a",' * 30_000]
    assert evaluate(spark, parse_with_spark, lines) == [
        parse_with_python(line) for line in lines
    ]


def test_random_columns_are_independent_and_ignore_partitioning(spark):
    columns = *(
        draws.random_normal(1, name, "id") for name in "ab"
    ), draws.random_integer(1, "c", "id", 1, 6)
    rows = spark.range(0, 20_000, 1, 1).select(*columns).collect()
    assert rows == spark.range(0, 20_000, 1, 7).select(*columns).collect()
    normal_a, normal_b, integers = zip(*rows)
    assert (
        abs(statistics.mean(normal_a)) < 0.03
        and abs(statistics.stdev(normal_a) - 1) < 0.03
    )
    assert abs(statistics.correlation(normal_a, normal_b)) < 0.03
    assert set(integers) == {1, 2, 3, 4, 5, 6}
