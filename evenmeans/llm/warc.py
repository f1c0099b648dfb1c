"""Read and write WARC archives as chunked DataFrames, so payloads need not fit in memory.

Each record is a sequence of rows keyed by record ID and chunk number. The reader streams archives
into these rows, each with the payload's cumulative length and digest. The writer streams chunk rows
into archives and deduplicates payloads, writing `revisit` records for the duplicate pages.

Tasks access archives through Arrow, which supports local or mounted directories, HDFS, S3 and GCS.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from gzip import BadGzipFile
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from evenmeans.llm.columns import let, text_or_empty
from evenmeans.llm.joins import lookup_join
from evenmeans.llm.texts import slice_by_bytes
from evenmeans.llm.warc_format import (
    RecordWriter,
    resolve_file_system,
    open_archive,
    iter_payload_chunks,
)
from evenmeans.sources.folders import checkpoint, qualify_path, list_names, make_folder

CHUNK_BYTES = 1 << 16

# WARC extension header that stores the record's page ID.
PAGE_HEADER = "X-Page-ID"
# Standard WARC profile for revisits identified by a matching payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]"

_BATCH_BYTES = 4 << 20
_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)


def _read_chunk_rows(path: str, chunk_bytes: int, with_data: bool) -> Iterator[dict]:
    chunk_no, length, digest = 0, 0, hashlib.sha1()
    try:
        with open_archive(path) as stream:
            for headers, chunk, is_last in iter_payload_chunks(stream, chunk_bytes):
                digest.update(chunk)
                length += len(chunk)
                yield {
                    "archive": path,
                    "record_id": headers.get("warc-record-id"),
                    "chunk_no": chunk_no,
                    "is_last": is_last,
                    "data": chunk if with_data else b"",
                    "bytes_so_far": length,
                    "digest_so_far": base64.b32encode(digest.digest()).decode(),
                    "headers": headers,
                }
                chunk_no += 1
                if is_last:
                    chunk_no, length, digest = 0, 0, hashlib.sha1()
    except (ValueError, EOFError, BadGzipFile, zlib.error) as error:
        raise ValueError(f"{path} is damaged: {error}") from error


def _read(
    chunk_bytes: int, with_data: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for row in _read_chunk_rows(path, chunk_bytes, with_data):
            rows.append(row)
            buffered_bytes += len(row["data"]) + sum(
                len(value) + 100 for value in row["headers"].values()
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def read_chunks(
    spark: SparkSession,
    path: str,
    chunk_bytes: int = CHUNK_BYTES,
    with_data: bool = True,
) -> DataFrame:
    """Read plain or gzipped archives at `path` into rows of at most `chunk_bytes` payload bytes.

    Output columns are `archive`, `record_id`, `chunk_no` (zero-based), `is_last`, `data` (if
    `with_data`), `bytes_so_far`, `digest_so_far` (base32 SHA-1 of the payload up to and including
    this chunk) and `headers` (keyed by lowercase name). A record with no payload yields one empty
    chunk. An empty directory yields no rows. A corrupt archive fails the job with an error that
    includes its path.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk needs at least one byte")
    # With the content column pruned, binaryFile only lists files and partitions them by size.
    files = spark.read.format("binaryFile").load(path).select("path")
    chunks = files.mapInArrow(
        partial(_read, chunk_bytes, with_data), from_arrow_schema(_CHUNK_SCHEMA)
    )
    return chunks if with_data else chunks.drop("data")


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, resolving revisits to the responses they reference.

    Output columns are `page_id`, `payload_bytes` and `payload_digest` (both computed from the
    stored payload), `record_type`, `refers_to` (the response's `page_id`), `record_id`, `url` and
    `is_intact` (whether the header's SHA-1 matches the computed digest). If a revisit's response
    is missing from `chunks`, the columns derived from that response are null.
    """
    headers = F.col("headers")
    records = checkpoint(
        chunks.where("is_last").select(
            "record_id",
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-refers-to"].alias("target"),
            headers["warc-payload-digest"].alias("stated"),
            headers[PAGE_HEADER.lower()].try_cast("bigint").alias("page_id"),
            F.struct("bytes_so_far", "digest_so_far").alias("payload"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    non_revisits = records.where(~is_revisit)
    targets = (
        non_revisits.select("record_id", "page_id", "payload")
        .toDF("target", "refers_to", "payload")
        .join(revisits.select("target").distinct(), "target", "left_semi")
    )
    resolved = lookup_join(
        revisits, checkpoint(targets.dropDuplicates(["target"])), "target"
    )

    digest = F.col("payload.digest_so_far")
    header_digest = F.when(
        F.col("stated").startswith("sha1:"), F.substring_index("stated", ":", -1)
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        F.col("payload.bytes_so_far").alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
        "record_id",
        "url",
        (header_digest == digest).alias("is_intact"),
    )


@dataclass(frozen=True)
class _ArchiveWriter:
    """Executor-side writer that saves a partition's chunk rows, ordered by record, to one file.

    Output goes to a temporary file that is renamed on completion. A retried task overwrites it.
    """

    folder: str
    date: str
    run: uuid.UUID

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows].to_pylist()
            for batch in batches
            for rows in slice_by_bytes(batch["data"])
        )
        chunks = chain.from_iterable(slices)
        if (first_chunk := next(chunks, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        n_records = 0
        file_system, folder = resolve_file_system(self.folder)
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, None, buffer_size=1 << 20
        ) as stream:
            writer = RecordWriter(stream)
            for chunk in chain([first_chunk], chunks):
                if chunk["chunk_no"] == 0:
                    remaining = self._begin(writer, chunk, f"{name}/{n_records}")
                    n_records += 1
                writer.write(chunk["data"])
                remaining -= len(chunk["data"])
                if not remaining:
                    writer.end()
        file_system.move(temp_path, f"{folder}/{name}")
        yield pa.record_batch(
            {"archive": [f"{self.folder}/{name}"], "n_records": [n_records]}
        )

    def _begin(self, writer: RecordWriter, chunk: dict, record_key: str) -> int:
        """Write a record's headers and return the number of payload bytes that must follow."""
        page = chunk["page"]
        content = chunk["content"]
        original = chunk["original"]
        response_id = self._record_id(content["identity"] or record_key)
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": self._record_id(record_key) if original else response_id,
            "WARC-Date": self.date,
            "WARC-Target-URI": _as_uri(page["url"]),
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(content['sha1']).decode()}",
            PAGE_HEADER: page["id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if original:
            headers["WARC-Profile"] = _REVISIT_PROFILE
            headers["WARC-Refers-To"] = response_id
            headers["WARC-Refers-To-Target-URI"] = _as_uri(original["url"])
            headers["WARC-Refers-To-Date"] = self.date
        http_headers = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {content['length']}\r\n\r\n"
        )
        payload_bytes = 0 if original else content["length"]
        writer.begin(headers, http_headers.encode(), payload_bytes)
        return payload_bytes

    def _record_id(self, name: str) -> str:
        return f"<{uuid.uuid5(self.run, name).urn}>"


def _as_uri(url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARACTERS) if url else "about:blank"


def _explode_chunks(payload: Column, chunk_bytes: int) -> Column:
    def split_into_chunks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(chunk_bytes)
        )
        return F.transform(
            starts, lambda start: F.substr(data, start, F.lit(chunk_bytes))
        )

    return F.posexplode(let(payload, split_into_chunks)).alias("chunk_no", "data")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    *,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to an empty directory and return `n_records` per `archive`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID becomes
    the response and the rest become revisits. Null IDs sort last, ties are broken by URL, and
    duplicate rows produce exactly one response. A null payload is treated as empty. A null or empty
    URL is written as `about:blank`, and characters that are invalid in a URI are percent-encoded.
    An empty DataFrame produces no archives.
    """
    spark = pages.sparkSession
    if chunk_bytes < 1:
        raise ValueError("a chunk needs at least one byte")
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)

    page_id = F.col(id_column).cast("bigint")
    payload = F.col("payload")
    page = F.struct(
        page_id.isNull().alias("is_null"),
        page_id.alias("id"),
        F.col(url_column).alias("url"),
    )
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    dedup_key = F.when(F.length(payload) >= min_revisit_bytes, F.sha2(payload, 256))
    content = F.struct(
        dedup_key.alias("identity"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.length(payload).alias("length"),
    )
    rows = pages.select(
        page.alias("page"), text_or_empty(html_column).cast("binary").alias("payload")
    )
    small_pages = rows.where(F.length(payload) < min_revisit_bytes).withColumn(
        "content", content
    )
    large_pages = rows.where(F.length(payload) >= min_revisit_bytes).withColumn(
        "content", content
    )

    first_page = F.min("page").alias("page")
    responses = large_pages.groupBy("content").agg(
        first_page, F.first(payload).alias("payload")
    )
    if min_revisit_bytes > 0:
        responses = responses.unionByName(small_pages)
    chunks = responses.select(
        "content", "page", _explode_chunks(payload, chunk_bytes)
    ).unionByName(
        _build_revisit_records(checkpoint(large_pages.select("content", "page"))),
        allowMissingColumns=True,
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _ArchiveWriter(qualify_path(spark, folder), date, uuid.uuid4())
    return checkpoint(
        chunks.mapInArrow(writer.write, "archive string, n_records bigint")
    )


def _build_revisit_records(pages: DataFrame) -> DataFrame:
    """Return an empty chunk referencing the `original` page for each duplicate of a payload."""
    counts = pages.groupBy("content").agg(
        F.min("page").alias("original"), F.count("*").alias("n")
    )
    originals = checkpoint(counts.where("n > 1").drop("n"))
    return (
        lookup_join(pages, originals, "content", "inner")
        .select("content", "page", "original")
        .exceptAll(
            originals.select("content", F.col("original").alias("page"), "original")
        )
        .withColumns({"chunk_no": F.lit(0), "data": F.lit(b"")})
    )
