import base64
import gzip
import hashlib
import io
import tracemalloc
import uuid
import zlib
from types import SimpleNamespace

import pyarrow as pa
import pytest

from evenmeans.llm import queries, warc
from evenmeans.llm.warc import describe_records, read_chunks, write_archives
from evenmeans.llm.warc_format import RecordWriter, iter_payload_chunks
from evenmeans.sources.small import small_frame
from tests.llm.corpus import sorted_rows, with_clashing_columns

LONG_HTML = "<p>é😀</p>\r\n\r\nWARC/1.1\r\n" * 9_000
# Synthetic test pages, some of which inject WARC headers or record delimiters.
PAGES = [
    (5, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (None, None, "only here"),
    (7, None, None),
    (8, "", ""),
    (9, "http://d.example/é x\r\nWARC-Type: revisit", LONG_HTML),
    (10, "http://e.example/", LONG_HTML),
    (-11, "http://f.example/", "\r\n\r\n\x00"),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(pages, min_bytes=0):
    responses = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        if payload in responses and len(payload) >= min_bytes:
            yield page_id, len(payload), digest(payload), "revisit", responses[payload]
        else:
            responses[payload] = page_id
            yield page_id, len(payload), digest(payload), "response", None


def frame(spark, pages):
    pages_df = small_frame(spark, pages, queries.SCHEMAS["pages"]).repartition(3)
    return with_clashing_columns(pages_df)


@pytest.mark.parametrize(("pages", "min_bytes"), [(PAGES, 0), (PAGES, 12), ([], 0)])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, pages, min_bytes
):
    output_dir = f"{tmp_path}/my archives"
    archives_df = write_archives(
        frame(spark, pages), output_dir, min_bytes, chunk_bytes=1000
    )
    records = describe_records(
        read_chunks(spark, output_dir, with_data=False)
    ).collect()
    assert sorted_rows(row[:5] for row in records) == sorted_rows(
        expected_records(pages, min_bytes)
    )
    assert all(row.is_intact for row in records)
    assert len({row.record_id for row in records}) == len(pages)
    assert sum(row.n_records for row in archives_df.collect()) == len(pages)


def test_chunks_reassemble_payloads_and_each_record_is_one_gzip_member(spark, tmp_path):
    write_archives(frame(spark, PAGES), str(tmp_path), chunk_bytes=777)
    payloads = {}
    for chunk in read_chunks(spark, str(tmp_path), 4096).orderBy("chunk_no").collect():
        payload_prefix = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) == 4096 or chunk.is_last and len(chunk.data) < 4096
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload_prefix),
            digest(payload_prefix),
        )
    assert set(payloads.values()) == {(page[2] or "").encode() for page in PAGES}

    remaining = b"".join(path.read_bytes() for path in tmp_path.glob("*.warc.gz"))
    num_members = 0
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        remaining = decompressor.unused_data
        num_members = num_members + 1
    assert num_members == len(PAGES)
    with pytest.raises(FileExistsError):
        write_archives(frame(spark, PAGES), str(tmp_path))


def test_task_retries_after_failure_are_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )
    content = {"identity": "same", "sha1": hashlib.sha1(b"x").digest(), "length": 1}
    row = {"page": {"id": 1, "url": "u"}, "content": content, "original": None}
    batch = pa.RecordBatch.from_pylist([{**row, "chunk_no": 0, "data": b"x"}])
    writer = warc._ArchiveWriter(
        f"file:{tmp_path}", "2024-01-01T00:00:00Z", uuid.uuid4()
    )

    def yield_batch_then_fail():
        yield batch
        raise OSError("made-up failure")

    with pytest.raises(OSError):
        list(writer.write(yield_batch_then_fail()))
    assert read_chunks(spark, str(tmp_path)).count() == 0
    assert list(writer.write([batch])) == list(writer.write([batch]))
    assert [chunk.data for chunk in read_chunks(spark, str(tmp_path)).collect()] == [
        b"x"
    ]


def test_large_record_round_trips_with_bounded_memory(tmp_path):
    path = tmp_path / "huge.warc.gz"
    chunk = b"x" * 65_536
    num_chunks = 1_600
    tracemalloc.start()
    with path.open("wb") as stream:
        writer = RecordWriter(stream)
        writer.begin({"WARC-Type": "resource"}, b"", len(chunk) * num_chunks)
        for _ in range(num_chunks):
            writer.write(chunk)
        writer.end()
    bytes_read = max(
        row["bytes_so_far"]
        for row in warc._read_chunk_rows(f"file:{path}", len(chunk), True)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == len(chunk) * num_chunks and peak_memory < bytes_read / 20


def test_parses_third_party_record_with_folded_headers_and_no_http_header():
    header = b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\nContent-Length: 5\r\n\r\n"
    first, last = iter_payload_chunks(io.BytesIO(header + b"ab\r\nc\r\n\r\n"), 3)
    assert first[0]["note"] == "one two"
    assert (first[1:], last[1:]) == ((b"ab\r", False), (b"\nc", True))


# Synthetic archives, intentionally corrupted for this test.
@pytest.mark.parametrize(
    "content",
    [
        b"not an archive\n",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort",
        b"WARC/1.1\r\nWARC-Type: response\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 0",
        gzip.compress(b"WARC/1.1\r\nContent-Length: 2\r\n\r\nab\r\n\r\n")[:-12],
    ],
    ids=["foreign", "short block", "no length", "open headers", "cut gzip"],
)
def test_corrupt_archive_error_includes_file_name(tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(ValueError, match="bad.warc is damaged"):
        list(warc._read_chunk_rows(f"file:{tmp_path}/bad.warc", 4, True))


def test_archived_pages_query_on_sample_table(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").collect()
    records = queries.archived_pages(spark, data_dir).collect()
    assert sorted_rows(row[:5] for row in records) == sorted_rows(
        expected_records(pages)
    )
