"""End-to-end tests for the predefined queries and the corpus pipeline."""

import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import queries
from larder.llm.corpus import DOCUMENT_SCHEMA
from larder.llm.quality import METRIC_COLUMNS
from larder.workspace import create_local_df, materialize
from tests.llm import test_quality, test_substring_dedup
from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_contiguous


def column_by_id(folder: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(small_tables):
    return column_by_id(small_tables, "documents", "text")


@pytest.mark.parametrize(
    "name", ["near_duplicate_links", "archived_pages", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, medium_tables, name):
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "benchmark"):
            conn.read_parquet(f"{medium_tables}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(queries, f"{name.upper()}_SQL"))
        result_df = getattr(queries, name)(spark, medium_tables)
        assert result_df.columns == expected.columns
        assert sorted(result_df.collect()) == sorted(expected.fetchall())


def test_shards_contain_all_documents(spark, small_tables, texts):
    rows = queries.shuffled_shards(spark, small_tables).collect()
    expected = [
        (doc_id, len(t.encode()) + 8, zlib.crc32(t.encode()))
        for doc_id, t in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(24))


def test_repeated_strings_match_brute_force(spark, small_tables, texts):
    reference = test_substring_dedup.brute_force_dedup(list(texts.items()), 50)
    expected = [
        (doc_id, size, size - len(retained), len(spans))
        for doc_id, size, spans, retained in reference
    ]
    rows = queries.repeated_strings(spark, small_tables).collect()
    assert sorted(row[:4] for row in rows) == sorted(expected)


def test_quality_metrics_match_brute_force(spark, small_tables, texts):
    metrics_df = queries.host_quality(spark, small_tables).select(
        "doc_id", *METRIC_COLUMNS, "base_failed"
    )
    expected = [
        (doc_id, *test_quality.brute_force(text)) for doc_id, text in texts.items()
    ]
    assert sorted(metrics_df.collect()) == sorted(expected)


def test_replaces_all_pii_and_preserves_texts_without_pii(spark, medium_tables):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\d{16}|\d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|(?<=\")\w{40}"
    )
    original_texts = column_by_id(medium_tables, "documents", "text")
    for row in queries.surrogate_texts(spark, medium_tables).collect():
        pii_values = pii_pattern.findall(text := original_texts.pop(row.doc_id))
        assert not any(value in row.text for value in pii_values)
        assert row.n_replaced == len(pii_values) and (pii_values or row.text == text)
    assert not original_texts


def test_main_texts_match_article_content(spark, medium_tables):
    expected = {}
    for page_id, page in column_by_id(medium_tables, "pages", "html").items():
        blocks = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", page)[0])
        blocks = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page_id] = "\n\n".join(filter(None, blocks))
    result_df = queries.main_texts(spark, medium_tables).select("page_id", "text")
    assert dict(result_df.collect()) == expected


def test_detects_all_license_notices(spark, medium_tables):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0-only": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    expected = {
        doc_id: ",".join(
            license_id for license_id, notice in notices.items() if notice in text
        )
        for doc_id, text in column_by_id(medium_tables, "documents", "text").items()
    }
    result_df = queries.stated_licenses(spark, medium_tables).select(
        "doc_id", "licenses"
    )
    assert dict(result_df.collect()) == expected


def test_packed_sequence_count_is_near_optimal(spark, medium_tables):
    pieces = queries.packed_pieces(spark, medium_tables).collect()
    assert (
        assert_contiguous(pieces, 1024)
        <= 1.005 * sum(piece.length for piece in pieces) / 1024
    )


def test_each_pipeline_stage_produces_expected_output(spark, small_tables):
    benchmark_text = max(
        column_by_id(small_tables, "benchmark", "text").values(), key=len
    )
    # The email address is synthetic.
    texts = {
        1: generate_text(1, 200),
        2: replace_random_words(generate_text(1, 200), 1, 1),
        3: f"{generate_text(3, 50)} {benchmark_text}",
    }
    texts |= {
        4: f"{generate_text(4, 50)} jo@corp.test",
        5: "short",
        6: None,
        7: "",
        8: generate_text(8, 50_000),
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (None, generate_text(9, 50))]
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows + rows[:1], DOCUMENT_SCHEMA)
    )
    input_dtypes = docs_df.dtypes
    expected_ids_by_stage = [[1, 1, 2, 3, 4, 8], [1, 3, 4, 8], [1, 4, 8], [1, 4, 8]]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, small_tables))
        assert (
            docs_df.dtypes == input_dtypes
            and sorted(row.doc_id for row in docs_df.collect()) == expected
        )
    assert docs_df.filter(
        F.col("text").contains("corp.test") | F.isnull("n_chars")
    ).isEmpty()
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, small_tables).collect()
    assert assert_contiguous(pieces, 1024) and {piece.doc_id for piece in pieces} == {
        1,
        4,
        8,
    }


def test_pipeline_handles_empty_tables(spark, small_tables, tmp_path):
    for filename in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_table(f"{small_tables}/{filename}").slice(0, 0), tmp_path / filename
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
