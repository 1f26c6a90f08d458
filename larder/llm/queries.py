"""Queries that run each operator with production parameters on a directory of corpus tables.

The DuckDB SQL statements are reference implementations over the same tables, used by the tests.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import settings, warc
from larder.llm.corpus import read_benchmark, read_documents, read_pages
from larder.llm.decontamination import find_contamination
from larder.llm.jaccard import link_near_duplicates
from larder.llm.licenses import scan_licenses
from larder.llm.packing import pack_pieces
from larder.llm.pii import replace_personal_data
from larder.llm.quality import evaluate_documents
from larder.llm.sharding import write_shards
from larder.llm.substring_dedup import remove_repeated_strings
from larder.llm.tokens import tokenize_into_pieces
from larder.llm.words import encode_utf8
from larder.llm.wrappers import extract_main_text
from larder.workspace import new_scratch_path


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards balanced by row count and read back their positions."""
    output_dir = new_scratch_path(spark, "shards")
    sharded_df = write_shards(
        read_documents(spark, data_dir), output_dir, settings.NUM_SHARDS
    )
    return sharded_df.withColumn("text", encode_utf8("text")).select(
        "doc_id",
        (F.length("text") + 8).cast("bigint").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return link_near_duplicates(
        read_documents(spark, data_dir), shingle_words=5, percent=80
    )


_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_LINKS_SQL = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWER_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.s = b.s AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and return per-document statistics."""
    deduped_df = remove_repeated_strings(read_documents(spark, data_dir), min_bytes=50)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates and return each text with its replacement count and PII kinds."""
    docs_df = read_documents(spark, data_dir)
    return replace_personal_data(docs_df, settings.get_surrogate_secret(spark)).select(
        "doc_id",
        "text",
        F.size("spans").cast("bigint").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("spans.kind")), ",").alias("kinds"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back each page's record."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_chunks(read_pages(spark, data_dir), datetime.now(UTC)), output_dir
    )
    page_id, refers_to = (
        warc.extract_header_field(F.col(header), "WARC-Page-ID").cast("bigint")
        for header in ("warc_header", "original_header")
    )
    return warc.build_record_index(warc.read_archives(spark, output_dir)).select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
        "is_intact",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS first_id,
        payload_bytes >= 100 AND page_id > first_id AS is_revisit
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_id, NULL) AS refers_to, true AS is_intact
FROM payloads"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and the items it matches."""
    docs_df = read_documents(spark, data_dir)
    benchmark_df = read_benchmark(spark, data_dir)
    return find_contamination(docs_df, benchmark_df, window_words=13, percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = rf"regexp_extract_all(coalesce({_LOWER_SQL}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WINDOWS_SQL = """
    unnest(range(1, len(w) - width + 2)) AS start,
    unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)])
        AS run"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS w, least(len(w), 13) AS width
    FROM benchmark WHERE width > 0),
wanted AS (SELECT item_id, {_WINDOWS_SQL} FROM items),
runs AS (SELECT doc_id, width, {_WINDOWS_SQL} FROM docs, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT doc_id, item_id, unnest(range(runs.start, runs.start + width)) AS word
    FROM runs JOIN wanted USING (run))
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing its host's template boilerplate."""
    texts_df = extract_main_text(read_pages(spark, data_dir))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the checks."""
    return evaluate_documents(read_documents(spark, data_dir), origin="source")


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, comma-separated, and the most restrictive one."""
    licenses_df = scan_licenses(read_documents(spark, data_dir))
    return licenses_df.withColumn("licenses", F.array_join("licenses", ","))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return positions and token ID checksums."""
    docs_df = read_documents(spark, data_dir)
    capacity = settings.SEQUENCE_TOKENS
    pieces_df = tokenize_into_pieces(
        docs_df, settings.get_tokenizer_path(), capacity, settings.END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
