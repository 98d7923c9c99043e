"""A Spark source and sink for WARC archives. Tasks stream the files through Arrow's file systems."""

import io
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termcast.llm.batches import (
    CHUNK_BYTES,
    limit_arrow_batch_size,
    chunks,
    get_shuffle_partitions,
)
from termcast.llm.skew import with_join_hint, with_group_representative
from termcast.llm.warc_records import (
    Record,
    WarcError,
    read_records,
    serialize_record,
    sha1_base32,
)
from termcast.sources import files
from termcast.sources.scratch import materialize

MANIFEST = "manifest"
RECORD_SCHEMA = (
    "archive string, offset long, record_id string, record_type string, url string, date string, page_id long, "
    "refers_to long, payload binary, payload_bytes long, payload_digest string, headers map<string, string>, "
    "error string"
)

# The standard WARC profile URI for revisit records that reference an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 128 << 20,
) -> DataFrame:
    """Write one WARC record per row of `pages` (page_id, url, html) to a new folder, and return the archive manifest.

    The payload is the UTF-8 encoded html, or empty if it is null. Payloads of at least `min_revisit_bytes` bytes are
    deduplicated by digest alone: the page with the largest id is stored as a response and the others as revisits
    that reference it. Each task rolls over to a new archive after `archive_bytes`. Only archives listed in the
    manifest are read back, so orphaned files from failed or retried tasks are ignored.

    A null url is omitted from the headers, and a page with a null id is always a response. Duplicate rows produce
    duplicate records, empty input produces no archives, and other columns are ignored.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    folder_uri = _qualify_path(spark, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads_df = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))

    eligible_df = payloads_df.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    groups_df = with_group_representative(
        materialize(eligible_df.select("page_id", "content")),
        "content",
        "page_id",
        F.max,
    )
    checksum = F.xxhash64("content").alias("check")
    revisits_df = groups_df.where("page_id != leader").select(
        "page_id", checksum, F.col("leader").alias("refers_to")
    )
    records_df = payloads_df.select("*", checksum).join(
        with_join_hint(materialize(revisits_df.distinct())),
        ["page_id", "check"],
        "left",
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_rows = (
            page
            for batch in batches
            for chunk in chunks(batch)
            for page in chunk.to_pylist()
        )
        return _write_archives(
            (_serialize_page(page, captured_at) for page in page_rows),
            folder_uri,
            archive_bytes,
        )

    limit_arrow_batch_size(records_df)
    records_df.mapInArrow(
        write_partition, "name string, n_records long, n_bytes long"
    ).write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_warc(
    spark: SparkSession, folder: str, *, strict: bool = True, payloads: bool = True
) -> DataFrame:
    """Read one RECORD_SCHEMA row per record from the manifest's archives, or all `*.warc.gz` if there is no manifest.

    Archives are read in parallel, each one sequentially, and every digest is verified. A corrupt record fails the
    job. With `strict=False`, it yields a row with only `archive`, `offset` and `error` set, and reading continues.
    A revisit has no `payload`; its `payload_bytes` and `payload_digest` describe the original payload, and
    `refers_to` is the original page's id. With `payloads=False`, payloads are verified but not returned. The result
    is empty if there are no archives.
    """
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}")
        paths_df = manifest_df.select(
            F.concat(F.lit(f"{_qualify_path(spark, folder)}/"), "name").alias("path")
        )
    else:
        reader = spark.read.options(
            pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        paths_df = reader.load(folder, "binaryFile").select("path")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for rows in _read_archive(path, strict, payloads):
                yield pa.RecordBatch.from_pylist(rows, schema)

    n_partitions = max(min(paths_df.count(), 4 * get_shuffle_partitions(paths_df)), 1)
    return paths_df.repartition(n_partitions).mapInArrow(read_partition, RECORD_SCHEMA)


def _serialize_page(page: dict, captured_at: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page['url'] if page_id is None else page_id}/{page['content'].hex()}/{captured_at}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    original_id = page["refers_to"]
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": None if page["page_id"] is None else str(page["page_id"]),
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id is None:
        return serialize_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Refers-To": make_record_id(original_id),
        "Refers-To-Page-ID": str(original_id),
    }
    return serialize_record(
        {**headers, "WARC-Profile": _REVISIT_PROFILE, **revisit_headers}, http_header
    )


def _write_archives(
    members: Iterator[bytes], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    for first_member in members:
        name = f"{uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        file_system, path = _resolve_file_system(f"{folder}/{name}")
        with file_system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as archive:
            for member in chain([first_member], members):
                archive.write(member)
                n_records, n_bytes = n_records + 1, n_bytes + len(member)
                if n_bytes >= archive_bytes:
                    break
        yield pa.RecordBatch.from_pylist(
            [{"name": name, "n_records": n_records, "n_bytes": n_bytes}]
        )


def _read_archive(
    archive_uri: str, strict: bool, payloads: bool
) -> Iterator[list[dict]]:
    file_system, path = _resolve_file_system(archive_uri)
    rows, batch_bytes = [], 0
    with io.BufferedReader(file_system.open_input_file(path), 1 << 22) as stream:
        try:
            for record in read_records(stream, strict):
                rows.append(
                    {
                        "archive": archive_uri,
                        "offset": record.offset,
                        **_record_to_row(record, payloads),
                    }
                )
                batch_bytes += len(record.payload) + 1024
                if batch_bytes > CHUNK_BYTES:
                    yield rows
                    rows, batch_bytes = [], 0
        except WarcError as error:
            raise WarcError(f"{archive_uri}: {error}") from error
    yield rows


def _record_to_row(record: Record, payloads: bool) -> dict:
    if record.error:
        return {"error": record.error}
    headers = record.headers
    row = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": _try_parse_long(headers.get("page-id")),
        "refers_to": _try_parse_long(headers.get("refers-to-page-id")),
        "headers": headers,
    }
    if row["record_type"] == "revisit":
        digest = headers.get("warc-payload-digest", "").partition(":")[2].upper()
        return row | {
            "payload_bytes": _try_parse_long(record.http_headers.get("content-length")),
            "payload_digest": digest,
        }
    payload_metadata = {
        "payload_bytes": len(record.payload),
        "payload_digest": sha1_base32(record.payload),
    }
    return row | payload_metadata | {"payload": record.payload if payloads else None}


def _try_parse_long(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI as Spark resolves it, so that tasks use the same location."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path).toString()


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
