import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from chatlens.llm import jobs, jobs_sql
from chatlens.llm.warc import read_archives, write_archives
from chatlens.llm.warc_format import (
    DamagedArchive,
    Record,
    format_record,
    parse_record,
    read_frames,
    write_frames,
)
from tests.llm.corpora import TextGenerator, documents
from tests.support import assert_same_rows, data_folder, to_sorted_rows, run_sql

PAGES_SCHEMA = "page_id bigint, url string, html string"
# These records, and all corruption applied to them below, are synthetic.
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
RECORDS = [
    format_record(Record(WARC_HEADERS, TextGenerator(n).prose(50 * n).encode()))
    for n in range(40)
]


def make_archive_bytes(contents):
    buffer = io.BytesIO()
    write_frames(buffer, contents)
    return buffer.getvalue()


def read_frame_contents(data):
    return [frame.content for frame in read_frames(io.BytesIO(data))]


@pytest.mark.parametrize("count", [1, 2, 40])
def test_writes_dictionary_then_one_compressed_frame_per_record(count):
    data = make_archive_bytes(RECORDS[:count])
    magic, size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    frames = [
        data[frame.offset :][: frame.length] for frame in read_frames(io.BytesIO(data))
    ]
    assert data[8 + size :] == b"".join(frames)
    assert (
        list(map(zstandard.ZstdDecompressor(dictionary).decompress, frames))
        == RECORDS[:count]
    )
    with pytest.raises(DamagedArchive, match="(?i)dictionary"):
        read_frame_contents(data[8 + size :])


def test_handles_uncompressed_or_absent_dictionary_and_extension_frames():
    data = make_archive_bytes(RECORDS)
    size = int.from_bytes(data[4:8], "little")
    raw_dict = zstandard.decompress(data[8 : 8 + size])
    extension = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    assert (
        read_frame_contents(
            data[:4]
            + struct.pack("<I", len(raw_dict))
            + raw_dict
            + extension
            + data[8 + size :]
        )
        == RECORDS
    )
    assert (
        read_frame_contents(extension.join(map(zstandard.compress, RECORDS))) == RECORDS
    )
    assert read_frame_contents(b"") == []


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"WARC/1.1", b"WARC/9.9", "version"),
        (b"WARC-Date", b"Some-Date", "no warc-date"),
        (b"Content-Length: ", b"Content-Length: 1", "content-length"),
        (b"Content-Length: ", b"Content-Length: -", "content-length"),
        (b"hello", b"hallo", "digest"),
        (b"hello\r\n\r\n", b"hello\r\n", "blank line"),
    ],
)
def test_rejects_corrupt_records(old, new, reason):
    valid_record = format_record(
        Record(WARC_HEADERS | {"Note": "folded\r\n line"}, b"hello")
    )
    assert (
        parse_record(valid_record).block,
        parse_record(valid_record).fields["note"],
    ) == (b"hello", "folded line")
    with pytest.raises(DamagedArchive, match=reason):
        parse_record(valid_record.replace(old, new))


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    (tmp_path / "cut off.warc.zst").write_bytes(make_archive_bytes(RECORDS[:3])[:-5])
    (tmp_path / "joined.warc.zst").write_bytes(
        make_archive_bytes([RECORDS[1] + RECORDS[2], RECORDS[3]])
    )
    (tmp_path / "trailing.warc.zst").write_bytes(
        make_archive_bytes(RECORDS[:1]) + b"junk"
    )
    with pytest.raises(PythonException, match="DamagedArchive"):
        read_archives(spark, str(tmp_path)).collect()
    rows = (
        read_archives(spark, str(tmp_path), strict=False).orderBy("archive").collect()
    )
    assert sum(row.record_type == "resource" for row in rows) == 4
    errors = [row.error for row in rows if row.error]
    assert [
        reason in error
        for reason, error in zip(["cut off", "content-length", "not a Zst"], errors)
    ] == [True] * 3


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_round_trips_edge_case_pages(spark, tmp_path, min_revisit_bytes):
    warc_like = "é\r\n\r\nWARC/1.1\r\n\r\n"
    long = TextGenerator(16).prose(700_000)
    url = "http://a.example/"
    pages = [
        (None, url, warc_like),
        (1, url, warc_like),
        (1, url, warc_like),
        (2, f"{url}ü\r\nX: y", warc_like),
        (3, None, None),
    ]
    pages += [(4, url, ""), (5, url, long)]
    write_archives(
        documents(spark, pages, PAGES_SCHEMA), f"{tmp_path}/a b", min_revisit_bytes
    )
    records_df = read_archives(spark, f"{tmp_path}/a b")
    size = len(warc_like.encode())
    assert to_sorted_rows(
        records_df.select(
            "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload"
        )
    ) == [
        (None, url, "response", None, size, warc_like.encode()),
        (1, url, "revisit", 2, size, None),
        (1, url, "revisit", 2, size, None),
        (2, f"{url}%C3%BC%0D%0AX:%20y", "response", None, size, warc_like.encode()),
        (
            3,
            "about:blank",
            *(
                ("response", None, 0, b"")
                if min_revisit_bytes
                else ("revisit", 4, 0, None)
            ),
        ),
        (4, url, "response", None, 0, b""),
        (5, url, "response", None, len(long.encode()), long.encode()),
    ]
    fields = dict(records_df.select("page_id", "fields").collect())
    assert fields[1]["warc-refers-to"] == fields[2]["warc-record-id"]


def test_handles_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    write_archives(documents(spark, [], PAGES_SCHEMA), f"{tmp_path}/new")
    assert read_archives(spark, f"{tmp_path}/new").isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(documents(spark, [], PAGES_SCHEMA), f"{tmp_path}/new")


def test_round_trip_job_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    assert_same_rows(
        jobs.web_archive_round_trip(spark, data_dir),
        run_sql(jobs_sql.WEB_ARCHIVE_RECORDS_SQL, data_dir),
    )
