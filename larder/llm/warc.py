"""Read and write WARC archives as a table of chunks, so no record has to fit in memory or in a row.

A record is one or more rows keyed by ``record_id`` and ``chunk_no``. Each row has the record's
``warc_header``, a chunk of its payload as ``data``, and ``is_last``; the first also has the
``http_header``, if any. Reading adds the cumulative payload size and SHA-256, so the last chunk
describes the whole payload and earlier chunks let a consumer verify a prefix.

Tasks stream the files through PyArrow's file systems: local paths, HDFS, S3, GCS and Azure.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import Columns, map_batches, rows_to_columns
from larder.llm.words import encode_utf8
from larder.operators.partitioning import salted_join
from larder.sources import files
from larder.workspace import materialize

CHUNK_BYTES = 1024 * 1024
ARCHIVE_BYTES = 1_000_000_000

_CHUNK_SCHEMA = (
    "record_id string, chunk_no int, is_last boolean, warc_header string, http_header binary, "
    "data binary, bytes_so_far bigint, sha256_so_far string"
)
_BATCH_BYTES = 4 * 1024 * 1024
_MAX_HEADER_BYTES = 16 * 1024 * 1024
_GZIP_WBITS = zlib.MAX_WBITS | 16
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORD_ID_PATTERN = re.compile(rb"(?im)^WARC-Record-ID:[ \t]*(\S+)")
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each page to a chunked WARC record whose payload is the UTF-8 encoded ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ``page_id`` becomes a response record, and the others become revisits of it with no payload.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort last.
    Rows with the same id, URL and html share one record id. Empty input returns no rows.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), "url", encode_utf8("html"))
    pages = pages.withColumns({"digest": F.sha2("html", 256), "size": F.length("html")})
    pages = pages.withColumn(
        "record_id", _make_record_id(F.to_json(F.struct("page_id", "url", "digest")))
    )
    revisits = _find_revisits(
        materialize(pages.filter(F.col("size") >= min_revisit_bytes).drop("html"))
    )
    records = pages.join(revisits, "record_id", "left")

    is_revisit = F.col("original").isNotNull()
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        "size",
    )
    stored_size = F.when(is_revisit, 0).otherwise(F.col("size"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(
            F.regexp_replace("url", r"\s", "%20"), F.lit("about:blank")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.col("original"),
        "WARC-Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_header") + stored_size,
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    records = records.withColumn("http_header", http_header.cast("binary")).select(
        "record_id",
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit("\r\n")).alias(
            "warc_header"
        ),
        "http_header",
        F.substring("html", 1, stored_size).alias("payload"),
        F.floor(F.greatest(stored_size - 1, F.lit(0)) / chunk_bytes)
        .cast("int")
        .alias("last"),
    )
    chunk_no = F.col("chunk_no")
    return records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), "last"))
    ).select(
        "record_id",
        "chunk_no",
        (chunk_no == F.col("last")).alias("is_last"),
        "warc_header",
        F.when(chunk_no == 0, F.col("http_header")).alias("http_header"),
        F.substring("payload", chunk_no * chunk_bytes + 1, chunk_bytes).alias("data"),
    )


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, level: int = 4
) -> DataFrame:
    """Stream whole records into ``.warc.gz`` files in a new folder, one gzip member per record.

    Returns each file's ``path``, ``n_records`` and ``n_bytes``, which are also saved in
    ``_manifest``. A file becomes visible only when complete, and task retries are idempotent: they
    write the same files under the same names.
    """
    spark = chunks.sparkSession
    if files.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    chunks = chunks.select(
        "record_id", "chunk_no", "is_last", "warc_header", "http_header", "data"
    )
    sorted_chunks = chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    output_uri = quote(files.qualify_path(spark, folder), safe="/:@")
    write = partial(
        _write_partition, folder=output_uri, archive_bytes=archive_bytes, level=level
    )
    manifest = map_batches(
        sorted_chunks, write, "path string, n_records bigint, n_bytes bigint"
    )
    manifest.write.parquet(f"{folder}/_manifest/files")
    return spark.read.schema(manifest.schema).parquet(
        files.escape_glob(f"{folder}/_manifest/files")
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a folder as chunks, failing on a corrupt file.

    An empty payload produces one empty chunk. Payloads are returned as stored, still HTTP-encoded.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    paths = reader.load(files.escape_glob(folder)).select("path")
    return map_batches(
        paths, partial(_read_partition, chunk_bytes=chunk_bytes), _CHUNK_SCHEMA
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Build an index with one row per record read, resolving revisits to their original records.

    Returns ``record_id``, ``record_type``, ``warc_header``, the ``original_header`` of a revisit,
    the full payload's ``payload_bytes`` and ``payload_digest``, and ``is_intact``: whether that
    digest matches the SHA-256 declared in the header. Values that cannot be determined are null.
    """
    header = F.col("warc_header")
    records = materialize(
        chunks.filter("is_last").select(
            "record_id",
            extract_header_field(header, "WARC-Type").alias("record_type"),
            extract_header_field(header, "WARC-Refers-To").alias("refers_to"),
            "warc_header",
            F.struct("bytes_so_far", "sha256_so_far").alias("payload"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit)
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to"),
        header.alias("original_header"),
        "payload",
    )
    revisits = records.filter(is_revisit).drop("payload")
    revisits = salted_join(revisits, originals, ["refers_to"], "left")
    expected_digest = F.regexp_substr(
        extract_header_field(header, "WARC-Payload-Digest"), F.lit(r"\b[0-9a-f]{64}$")
    )
    return revisits.unionByName(non_revisits, allowMissingColumns=True).select(
        "record_id",
        "record_type",
        "warc_header",
        "original_header",
        F.col("payload.bytes_so_far").alias("payload_bytes"),
        F.col("payload.sha256_so_far").alias("payload_digest"),
        (expected_digest == F.col("payload.sha256_so_far")).alias("is_intact"),
    )


def extract_header_field(header: Column, name: str) -> Column:
    """Extract a field's value from a WARC header, or null if it is missing or empty."""
    value = F.regexp_extract(header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def _make_record_id(name: Column) -> Column:
    """Build a deterministic record id as a name-based UUID."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return each ``record_id`` with a duplicate payload, and the id of its ``original`` record."""
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    originals = captures.groupBy("digest").agg(
        F.min(sort_key)["record_id"].alias("original")
    )
    joined = salted_join(captures.select("record_id", "digest"), originals, ["digest"])
    return materialize(
        joined.filter("record_id != original")
        .select("record_id", "original")
        .distinct()
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int, level: int
) -> Iterator[Columns]:
    fs, root = FileSystem.from_uri(folder)
    rows = (row for batch in batches for row in batch.to_pylist())
    records = groupby(rows, lambda row: row["record_id"])
    record = next(records, None)
    for file_index in count():
        if record is None:
            return
        name = f"part-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        n_records = 0
        with fs.open_output_stream(temp_path, buffer_size=_BATCH_BYTES) as archive:
            while record is not None and archive.tell() < archive_bytes:
                archive.writelines(_compress_record(*record, level))
                record, n_records = next(records, None), n_records + 1
            n_bytes = archive.tell()
        fs.move(temp_path, f"{root}/{name}")
        yield [f"{folder}/{name}"], [n_records], [n_bytes]


def _compress_record(
    record_id: str, chunks: Iterable[dict], level: int
) -> Iterator[bytes]:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    for expected_no, (chunk_no, rows) in enumerate(
        groupby(chunks, lambda row: row["chunk_no"])
    ):
        chunk = next(rows)
        if chunk_no != expected_no:
            break
        if chunk_no == 0:
            yield compressor.compress(
                chunk["warc_header"].encode() + (chunk["http_header"] or b"")
            )
        yield compressor.compress(chunk["data"])
        if chunk["is_last"]:
            yield compressor.compress(b"\r\n\r\n") + compressor.flush()
            return
    raise ValueError(f"Record {record_id} lacks a chunk")


def _read_partition(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[Columns]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = FileSystem.from_uri(quote(path, safe="/:@"))
        rows, buffered_bytes = [], 0
        try:
            with io.BufferedReader(fs.open_input_stream(fs_path), 1 << 16) as archive:
                for row in _read_chunks(archive, chunk_bytes):
                    rows.append(row)
                    if (
                        buffered_bytes := buffered_bytes + len(row[3]) + len(row[5])
                    ) >= _BATCH_BYTES:
                        yield rows_to_columns(rows)
                        rows, buffered_bytes = [], 0
        except (OSError, ValueError) as error:
            raise ValueError(f"Cannot read the archive {path}: {error}") from error
        yield rows_to_columns(rows)


def _read_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while header := _read_header(archive, _MAX_HEADER_BYTES):
        if not header.strip():
            continue
        id_match, length_match = _RECORD_ID_PATTERN.search(
            header
        ), _CONTENT_LENGTH_PATTERN.search(header)
        if not (header.startswith(b"WARC/") and id_match and length_match):
            raise ValueError(f"no record starts at {header[:40]!r}")
        size, http_header = int(length_match[1]), None
        if _HTTP_CONTENT_TYPE_PATTERN.search(header):
            http_header = _read_header(archive, min(size, _MAX_HEADER_BYTES))
            size -= len(http_header)

        record_id, warc_header = (
            raw.decode(errors="replace") for raw in (id_match[1], header)
        )
        digest, offset = hashlib.sha256(), 0
        for chunk_no in range(max(-(-size // chunk_bytes), 1)):
            data = archive.read(read_size := min(size - offset, chunk_bytes))
            if len(data) < read_size:
                raise ValueError(f"record {record_id} is cut short")
            digest.update(data)
            offset += read_size
            yield record_id, chunk_no, offset == size, warc_header, http_header, data, offset, digest.hexdigest()
            http_header = None


def _read_header(archive: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first empty line, but no more than ``limit`` bytes."""
    lines = []
    while line := archive.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)
