"""Read and write web pages as Zstandard WARC archives with deduplicated payloads.

Tasks stream the files through PyArrow, so the folder must be on a file system that both PyArrow and Spark can
access: a shared mount, HDFS, S3 or GCS. Each task buffers a few megabytes of records, regardless of archive size.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatlens.llm.arrays import slice_by_text_size
from chatlens.llm.warc_format import (
    BLANK_LINE,
    DamagedArchive,
    Record,
    check_digest,
    format_record,
    parse_fields,
    parse_record,
    read_frames,
    format_sha1_digest,
    write_frames,
)
from chatlens.operators.joins import broadcast_if_small
from chatlens.sources import files
from chatlens.workspace import Scratch

SUFFIX = ".warc.zst"
RECORD_SCHEMA = (
    "archive string, frame_offset bigint, frame_length bigint, record_type string, record_id string, url string,"
    " page_id bigint, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary,"
    " fields map<string, string>, error string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that are left unescaped in a URI.
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_BUFFER_BYTES = 4 * 1024 * 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, with one file per task.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among duplicate payloads of at least
    ``min_revisit_bytes``, the rows with the highest ID become response records and the rest become revisit records
    with no payload. Rows with a null ID are always responses, and a missing URL is written as ``about:blank``.
    Each file is moved to its final name only once complete, so a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists.")
    files.ensure_folder(spark, folder)
    folder_uri = files.to_uri(spark, folder)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_text_size(batch["payload"])
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        file_system, root = FileSystem.from_uri(folder_uri)
        name = f"part-{TaskContext.get().partitionId():05}{SUFFIX}"
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
            write_frames(
                file,
                (
                    format_record(_page_record(date, **row))
                    for row in chain([first_row], rows)
                ),
            )
        file_system.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"archive": [name]})

    with Scratch(spark, "revisits") as scratch:
        archives = _with_originals(pages, min_revisit_bytes, scratch).mapInArrow(
            write_archive, "archive string"
        )
        archives.write.text(f"{folder}/_archives")


def read_archives(
    spark: SparkSession, folder: str, strict: bool = True, payloads: bool = True
) -> DataFrame:
    """Recursively read the ``*.warc.zst`` files in a folder, returning one ``RECORD_SCHEMA`` row per record.

    The payload is the body for HTTP messages and the content block for other records. For a revisit,
    ``payload_bytes`` and ``payload_digest`` (unprefixed Base32) describe the referenced payload.
    Corrupt data fails the job, or yields a row with ``error`` set if ``strict`` is false. Reading continues after
    a corrupt record, but a corrupt frame skips the rest of its file. If ``payloads`` is false, payloads are
    validated but not returned.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in _read_archive_file(path)
        )
        for chunk in _batch_rows(rows):
            if strict and (
                corrupt_row := next((row for row in chunk if "error" in row), None)
            ):
                raise DamagedArchive(
                    f"{corrupt_row['archive']}: {corrupt_row['error']}"
                )
            yield pa.RecordBatch.from_pylist(
                chunk if payloads else [row | {"payload": None} for row in chunk],
                schema,
            )

    listing = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    return listing.select(F.col("_metadata.file_path").alias("path")).mapInArrow(
        read_archive, RECORD_SCHEMA
    )


def _with_originals(pages: DataFrame, min_bytes: int, scratch: Scratch) -> DataFrame:
    """Add the ``original`` that each duplicate page revisits. Grouping only digests keeps payloads off hot keys."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    eligible = scratch.store(
        rows.where(F.length("payload") >= min_bytes).select("digest", "page_id", "url")
    )
    latest = F.max(F.struct("page_id", "url")).alias("original")
    originals = scratch.store(
        eligible.groupBy("digest").agg(latest, F.count("*").alias("n")).where("n > 1")
    )
    revisits = eligible.join(originals, "digest").where("page_id < original.page_id")
    revisits = scratch.store(revisits.drop("url", "n").distinct())
    return rows.join(broadcast_if_small(revisits), ["page_id", "digest"], "left")


def _page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: dict | None,
) -> Record:
    def build_record_id(record_page_id: int | None, record_url: str | None) -> str:
        id_hash = hashlib.sha1(
            f"{record_page_id} {record_url} ".encode() + digest
        ).digest()
        return f"<{uuid.UUID(bytes=id_hash[:16], version=5).urn}>"

    def encode_target_uri(raw_url: str | None) -> str:
        return quote(raw_url or "about:blank", _URI_CHARACTERS)

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(url),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original["page_id"], original["url"]),
            "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": str(original["page_id"]),
        }
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    return Record(fields, header.encode() + BLANK_LINE + (b"" if original else payload))


def _read_archive_file(uri: str) -> Iterator[dict]:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_stream(path, None, _BUFFER_BYTES) as file:
        try:
            for frame in read_frames(file):
                location = {
                    "archive": uri,
                    "frame_offset": frame.offset,
                    "frame_length": frame.length,
                }
                try:
                    yield location | _record_to_row(parse_record(frame.content))
                except DamagedArchive as error:
                    yield location | {
                        "error": f"record at byte {frame.offset}: {error}"
                    }
        except DamagedArchive as error:
            yield {"archive": uri, "error": str(error)}


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = record.block.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        size = _parse_int_field(parse_fields(header), "content-length")
        digest = fields.get("warc-payload-digest")
        payload = None
    else:
        check_digest(fields, "warc-payload-digest", payload)
        size = len(payload)
        digest = fields.get("warc-payload-digest") or format_sha1_digest(payload)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int_field(fields, "page-id"),
        "refers_to": _parse_int_field(fields, "refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "payload": payload,
        "fields": fields,
    }


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    if (text := fields.get(name)) is None:
        return None
    if not (
        text.removeprefix("-").isdecimal()
        and len(text) <= 20
        and -(2**63) <= int(text) < 2**63
    ):
        raise DamagedArchive(f"{name} is not a 64-bit integer")
    return int(text)


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += 1024 + len(row.get("payload") or b"")
        if batch_bytes >= _BUFFER_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch
