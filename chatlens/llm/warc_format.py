"""WARC 1.1 records in a Zstandard file: a skippable frame with the dictionary, then one frame per record."""

import base64
import hashlib
import io
import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for the skippable dictionary frame, the start of the skippable frame range, and data frames.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_DATA_FRAME_MAGIC = 0xFD2FB528
_FRAME_HEADER_FORMAT = "<II"

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"

MAX_RECORD_BYTES = 1024**3
_MAX_DICTIONARY_BYTES = 16 * 1024 * 1024
_DICTIONARY_BYTES = 32 * 1024
_SAMPLE_BYTES = 1024 * 1024
_READ_BYTES = 4 * 1024


class DamagedArchive(ValueError):
    """Raised when a file or record is corrupt or malformed."""


class Record(NamedTuple):
    """A WARC record. Field names are lowercased on read."""

    fields: dict[str, str]
    block: bytes


class Frame(NamedTuple):
    """A frame's byte range in its file and its decompressed content."""

    offset: int
    length: int
    content: bytes


def format_sha1_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def format_record(record: Record) -> bytes:
    fields = record.fields | {
        "WARC-Block-Digest": format_sha1_digest(record.block),
        "Content-Length": len(record.block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), BLANK_LINE, record.block, BLANK_LINE])


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, unfolding continuation lines."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def parse_record(content: bytes) -> Record:
    """Parse exactly one record, validating its version, required fields, length and block digest."""
    header, _, rest = content.partition(BLANK_LINE)
    if header.partition(b"\r\n")[0] not in _VERSIONS:
        raise DamagedArchive("no WARC version line")
    fields = parse_fields(header)
    block = rest[: -len(BLANK_LINE)]
    if missing := [name for name in _REQUIRED_FIELDS if not fields.get(name)]:
        raise DamagedArchive(f"no {missing[0]} field")
    if not rest.endswith(BLANK_LINE):
        raise DamagedArchive("no blank line after the block")
    if not fields["content-length"].isdecimal() or int(fields["content-length"]) != len(
        block
    ):
        raise DamagedArchive(
            f"content-length is {fields['content-length']}, but the block has {len(block)} bytes"
        )
    check_digest(fields, "warc-block-digest", block)
    return Record(fields, block)


def check_digest(fields: dict[str, str], name: str, data: bytes) -> None:
    """Verify a Base32 or hex SHA-1 digest field. Missing fields and other algorithms are ignored."""
    expected = fields.get(name, "").lower()
    if expected.startswith("sha1:") and expected != format_sha1_digest(data).lower():
        if expected != f"sha1:{hashlib.sha1(data).hexdigest()}":
            raise DamagedArchive(f"wrong {name}")


def write_frames(file: BinaryIO, records: Iterable[bytes], level: int = 3) -> None:
    """Write a compression dictionary trained on the first records, followed by one frame per record."""
    records = iter(records)
    samples = []
    sampled_bytes = 0
    while sampled_bytes < _SAMPLE_BYTES and (record := next(records, None)) is not None:
        samples.append(record)
        sampled_bytes += len(record)
    if not samples:
        return
    # Training needs a few dozen samples, so repeat them if there are too few records.
    training_samples = [sample[:_DICTIONARY_BYTES] for sample in samples] * -(
        -32 // len(samples)
    )
    dictionary_size = min(max(sampled_bytes // 16, 1024), _DICTIONARY_BYTES)
    dictionary = zstandard.train_dictionary(
        dictionary_size, training_samples, k=256, d=8, f=16, level=level
    )
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    file.write(
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    for record in chain(samples, records):
        file.write(compressor.compress(record))


def read_frames(file: BinaryIO) -> Iterator[Frame]:
    """Stream a file's Zstandard data frames. The dictionary may be uncompressed, compressed or absent."""
    reader = _PushbackReader(file)
    decompressor = zstandard.ZstdDecompressor()
    while header := reader.read(8):
        offset = reader.offset - len(header)
        magic, size = struct.unpack(_FRAME_HEADER_FORMAT, header.ljust(8, b"\xff"))
        try:
            if magic == _DATA_FRAME_MAGIC:
                reader.unread(header)
                content = _decompress_frame(reader, decompressor, MAX_RECORD_BYTES)
                yield Frame(offset, reader.offset - offset, content)
            elif magic == _DICTIONARY_FRAME_MAGIC and offset == 0:
                decompressor = zstandard.ZstdDecompressor(
                    _read_dictionary(reader, size)
                )
            elif magic & ~0xF == _SKIPPABLE_FRAME_MAGIC:
                for start in range(0, size, _READ_BYTES):
                    reader.read_exactly(min(_READ_BYTES, size - start))
            else:
                raise DamagedArchive("not a Zstandard frame")
        except (DamagedArchive, zstandard.ZstdError) as error:
            raise DamagedArchive(f"frame at byte {offset}: {error}") from error


class _PushbackReader:
    """A stream reader that can push back bytes read past the end of a frame."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._returned = b""
        self.offset = 0

    def read(self, size: int) -> bytes:
        data, self._returned = self._returned[:size], self._returned[size:]
        if len(data) < size:
            data += self._file.read(size - len(data))
        self.offset += len(data)
        return data

    def read_exactly(self, size: int) -> bytes:
        if len(data := self.read(size)) < size:
            raise DamagedArchive("cut off")
        return data

    def unread(self, data: bytes) -> None:
        self._returned, self.offset = data + self._returned, self.offset - len(data)


def _decompress_frame(
    reader: _PushbackReader, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (data := reader.read(_READ_BYTES)):
            raise DamagedArchive("cut off")
        content += decoder.decompress(data)
        if len(content) > max_bytes:
            raise DamagedArchive(f"more than {max_bytes} bytes of content")
    reader.unread(decoder.unused_data)
    return bytes(content)


def _read_dictionary(
    reader: _PushbackReader, size: int
) -> zstandard.ZstdCompressionDict:
    if size > _MAX_DICTIONARY_BYTES:
        raise DamagedArchive(f"a dictionary of {size} bytes")
    data = reader.read_exactly(size)
    if int.from_bytes(data[:4], "little") == _DATA_FRAME_MAGIC:
        data = _decompress_frame(
            _PushbackReader(io.BytesIO(data)),
            zstandard.ZstdDecompressor(),
            _MAX_DICTIONARY_BYTES,
        )
    return zstandard.ZstdCompressionDict(data)
