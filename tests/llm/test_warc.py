import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from termcast.llm import queries
from termcast.llm.warc import read_warc, write_warc
from termcast.llm.warc_records import WarcError, read_records, serialize_record
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_records, table

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic inputs: a payload with an embedded WARC record, and a URL that attempts header injection.
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
HEADER_INJECTION_URL = "https://example.org/\r\nWARC-Type: revisit"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_gzip_member(block: bytes, **headers: str) -> bytes:
    return serialize_record({"WARC-Type": "resource", **headers}, block)


def test_round_trip_deduplicates_payloads_as_revisits_of_max_page_id(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, RECORD_LIKE_PAYLOAD, *["<p>same</p>"] * 30, "one"]
    urls = [None, HEADER_INJECTION_URL, "https://example.org/é"]
    rows = [(index - 2, urls[index % 3], html) for index, html in enumerate(htmls)]
    pages_df = table(spark, rows, PAGES_SCHEMA).withColumns(
        {"payload": F.lit(1), "refers_to": F.lit("x")}
    )
    output_dir = str(tmp_path / "with space")
    archives = write_warc(pages_df, output_dir, archive_bytes=2000).collect()
    assert len(archives) > 3 and sum(archive.n_records for archive in archives) == len(
        rows
    )

    max_id_by_html = {html or "": page_id for page_id, _, html in rows}
    records = collect_records(read_warc(spark, output_dir), "page_id")
    for record, (page_id, url, html) in zip(records, rows, strict=True):
        is_response = max_id_by_html[html or ""] == page_id
        assert (record["payload_bytes"], record["payload_digest"]) == (
            len((html or "").encode()),
            digest(html),
        )
        assert record["record_type"] == ("response" if is_response else "revisit")
        assert record["refers_to"] == (
            None if is_response else max_id_by_html[html or ""]
        )
        assert record["payload"] == ((html or "").encode() if is_response else None)
        assert record["url"] == (url and url.replace("\r\n", "%0D%0A"))
    response_ids = {
        record["record_id"] for record in records if record["record_type"] == "response"
    }
    assert {
        dict(record["headers"]).get("warc-refers-to") for record in records
    } <= response_ids | {None}


def test_handles_null_ids_duplicate_rows_and_partial_file_from_failed_task(
    spark, tmp_path
):
    write_warc(
        table(
            spark,
            [(None, None, "a"), (1, None, "a"), (1, None, "a"), (2, None, "a")],
            PAGES_SCHEMA,
        ),
        str(tmp_path),
    )
    (tmp_path / "unfinished.warc.gz").write_bytes(make_gzip_member(b"left behind")[:-9])
    records = collect_records(read_warc(spark, str(tmp_path)), "page_id")
    assert [(record["page_id"], record["refers_to"]) for record in records] == [
        (1, 2),
        (1, 2),
        (2, None),
        (None, None),
    ]
    with pytest.raises(FileExistsError):
        write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_empty_table_returns_no_records(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, str(tmp_path)).collect() == []


def test_reads_third_party_archives(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody"
    header = f"WARC/1.0\r\nwarc-type:\r\n response\r\nWARC-Payload-Digest: sha256:{hashlib.sha256(b'body').hexdigest()}"
    header += (
        f"\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    (tmp_path / "crawl 1.warc.gz").write_bytes(
        gzip.compress(header.encode() + block + b"\r\n\r\n") + b"rubbish"
    )
    valid, corrupted = collect_records(
        read_warc(spark, str(tmp_path), strict=False), "offset"
    )
    assert (valid["record_type"], valid["payload"], valid["error"]) == (
        "response",
        b"body",
        None,
    )
    assert "gzip" in corrupted["error"]


def test_every_record_is_a_gzip_member_at_its_offset():
    blocks = [b"", random.Random(0).randbytes(100_000), bytes(3_000_000), b"last"]
    members = [make_gzip_member(block) for block in blocks]
    archive = b"".join(members)
    records = list(read_records(io.BytesIO(archive)))
    assert [record.payload for record in records] == blocks
    for record, member in zip(records, members):
        assert archive[record.offset :].startswith(member) and gzip.decompress(
            member
        ).startswith(b"WARC/1.1\r\n")


def make_corrupted_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(
        gzip.decompress(make_gzip_member(b"content")).replace(old, new)
    )


# Deliberately corrupted records, keyed by expected error message.
CORRUPTED_MEMBERS = {
    "block-digest does not match": make_corrupted_member(b"content", b"cOntent"),
    "payload-digest does not match": make_gzip_member(
        b"content", **{"WARC-Payload-Digest": f"sha1:{digest('other')}"}
    ),
    "does not end where": make_corrupted_member(
        b"Content-Length: 7", b"Content-Length: 6"
    ),
    "no WARC header": make_corrupted_member(b"WARC/1.1", b"HTTP/1.1"),
    "bad gzip data": make_gzip_member(b"content")[:-8] + bytes(8),
}


@pytest.mark.parametrize("error", CORRUPTED_MEMBERS)
def test_corruption_is_reported_and_non_strict_read_continues(error):
    archive = (
        make_gzip_member(b"before")
        + CORRUPTED_MEMBERS[error]
        + make_gzip_member(b"after")
    )
    with pytest.raises(WarcError, match=error):
        list(read_records(io.BytesIO(archive)))
    before, corrupted, after = read_records(io.BytesIO(archive), strict=False)
    assert (before.payload, after.payload) == (
        b"before",
        b"after",
    ) and error in corrupted.error


def test_truncated_archive_raises():
    with pytest.raises(WarcError, match="ends inside"):
        list(read_records(io.BytesIO(make_gzip_member(b"content")[:-3])))
