import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from larder.llm import warc
from tests.llm.corpora import pages, generate_text

CAPTURED_AT = datetime(2024, 6, 1, tzinfo=UTC)
LONG_TEXT = "é" + generate_text(1, 30_000)
# Synthetic payload that mimics a WARC record boundary.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
ROWS = [
    (7, "https://a.example/", LONG_TEXT),
    (3, "https://a.example/ é\r\nWARC-Type: forged", LONG_TEXT),
    (None, None, LONG_TEXT),
    *((page_id, "https://b.example/", "x" * 99) for page_id in (10, 11)),
    *((page_id, "https://b.example/", "x" * 100) for page_id in (12, 12, 13)),
    (14, None, None),
    (15, "", ""),
    (16, "https://c.example/", FAKE_WARC_HEADER),
]


def collect_index_rows(spark, folder, **options):
    index_df = warc.build_record_index(
        warc.read_archives(spark, str(folder), **options)
    )
    id_cols = (
        warc.extract_header_field(F.col(h), "WARC-Page-ID")
        for h in ("warc_header", "original_header")
    )
    metadata_cols = ("record_type", "payload_bytes", "payload_digest", "is_intact")
    return sorted(
        map(tuple, index_df.select(*id_cols, *metadata_cols).collect()), key=repr
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "crawl [1] 100%"
    chunks = warc.pages_to_chunks(pages(spark, ROWS), CAPTURED_AT, chunk_bytes=10_000)
    manifest = warc.write_archives(chunks, str(output_dir), archive_bytes=700).collect()
    assert (
        sum(row.n_records for row in manifest) == len(set(ROWS)) and len(manifest) > 3
    )
    return output_dir


def test_round_trip_preserves_payloads_and_revisit_records(spark, archives):
    original_ids = {7: "3", None: "3", 13: "12"}
    expected = []
    for page_id, _, html in set(ROWS):
        payload = (html or "").encode()
        original_id = original_ids.get(page_id)
        metadata = (
            "revisit" if original_id else "response",
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
        expected.append((page_id and str(page_id), original_id, *metadata, True))
    assert collect_index_rows(spark, archives) == sorted(expected, key=repr)


def test_oversized_payload_is_read_in_chunks_with_running_digests(spark, archives):
    chunks = warc.read_archives(spark, str(archives), chunk_bytes=4096)
    chunks = (
        chunks.filter(F.col("warc_header").contains("Page-ID: 3\r"))
        .sort("chunk_no")
        .collect()
    )
    payload = LONG_TEXT.encode()
    assert b"".join(chunk.data for chunk in chunks) == payload
    assert [chunk.is_last for chunk in chunks] == [False] * (len(payload) // 4096) + [
        True
    ]
    for chunk in chunks:
        assert len(chunk.data) <= 4096
        assert (
            chunk.sha256_so_far
            == hashlib.sha256(payload[: chunk.bytes_so_far]).hexdigest()
        )


def test_every_record_is_one_gzip_member(archives):
    member_count = 0
    for remaining in (path.read_bytes() for path in archives.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
            assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
            remaining = decompressor.unused_data
            member_count = member_count + 1
    assert member_count == len(set(ROWS))


def test_rewriting_chunks_preserves_records_and_rejects_overwrite(
    spark, archives, tmp_path
):
    chunks = warc.read_archives(spark, str(archives), chunk_bytes=999)
    warc.write_archives(chunks, str(tmp_path))
    assert collect_index_rows(spark, tmp_path) == collect_index_rows(spark, archives)
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, str(tmp_path))


def test_detects_corrupt_and_truncated_archives(spark, archives, tmp_path):
    # The archives are intentionally corrupted.
    uncompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archives.glob("*.warc.gz")
    )
    (tmp_path / "all.warc").write_bytes(
        uncompressed.replace(b"Length: 5\r", b"Length: 6\r")
    )
    assert [row[0] for row in collect_index_rows(spark, tmp_path) if not row[-1]] == [
        "16"
    ]
    (tmp_path / "all.warc").write_bytes(uncompressed[: len(uncompressed) // 2])
    with pytest.raises(PythonException, match="cut short"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_archives(
        warc.pages_to_chunks(pages(spark, []), CAPTURED_AT), str(tmp_path)
    )
    assert collect_index_rows(spark, tmp_path) == []
