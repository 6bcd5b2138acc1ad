"""Binary format of WARC 1.1 records, and of archives following the IIPC's "Zstandard Compression for WARC Files".

An archive starts with a skippable frame containing its dictionary. Each record is a separate frame, so reading it
requires only its offset and that dictionary.
"""

import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import zstandard

from riskframe.llm.binary_files import FILE_TERMINATOR

SKIPPABLE_FRAME_FORMAT = "<II"
EXTENSION_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
# Header of a skippable frame that wraps the terminator byte appended to every written file.
ARCHIVE_TRAILER = struct.pack(
    SKIPPABLE_FRAME_FORMAT, EXTENSION_MAGIC, len(FILE_TERMINATOR)
)
BLANK_LINE = b"\r\n\r\n"
READ_CHUNK_BYTES = 2**14


@dataclass(frozen=True)
class Record:
    """A WARC record: header ``fields`` keyed by lowercase name, and a content block."""

    fields: Mapping[str, str]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        header, _, body = data.partition(BLANK_LINE)
        version, *lines = header.decode(errors="replace").split("\r\n")
        fields = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        content_length = len(body) - len(BLANK_LINE)
        if not version.startswith("WARC/") or fields.get("content-length") != str(
            content_length
        ):
            raise ValueError("a frame does not hold exactly one WARC record")
        return cls(fields, body[:content_length])

    def payload(self) -> bytes:
        """Return the content block with its HTTP header, if any, removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def escape_header_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL for use in a header. Null becomes ``about:blank``."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def train_dictionary(records: Sequence[bytes], max_bytes: int, level: int) -> bytes:
    """Train a compression dictionary of at most ``max_bytes``. Return empty bytes if there are too few records."""
    try:
        # Fixed segment sizes skip the trainer's parameter search and make training deterministic.
        return zstandard.train_dictionary(
            max_bytes, list(records), k=200, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def build_dictionary_frame(dictionary: bytes) -> bytes:
    return (
        struct.pack(SKIPPABLE_FRAME_FORMAT, DICTIONARY_MAGIC, len(dictionary))
        + dictionary
        if dictionary
        else b""
    )


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level,
        zstd_dict,
        write_checksum=True,
        write_content_size=True,
        write_dict_id=True,
    )


def read_archive(content: memoryview) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(frame offset, frame length, record)`` for each record. Raise an error if the archive is corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(content):
        magic, length = struct.unpack_from(SKIPPABLE_FRAME_FORMAT, content, offset)
        if magic & ~0xF == EXTENSION_MAGIC:
            end = offset + struct.calcsize(SKIPPABLE_FRAME_FORMAT) + length
            if magic == DICTIONARY_MAGIC:
                dictionary = bytes(content[end - length : end])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary, _ = _read_frame(
                        zstandard.ZstdDecompressor(), memoryview(dictionary), 0
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
        else:
            data, end = _read_frame(decompressor, content, offset)
            yield offset, end - offset, Record.parse(data)
        offset = end


def _read_frame(
    decompressor: zstandard.ZstdDecompressor, content: memoryview, offset: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its data and end offset."""
    stream, parts = decompressor.decompressobj(), []
    while not stream.eof:
        chunk = content[offset : offset + READ_CHUNK_BYTES]
        if not chunk:
            raise ValueError("the archive ends inside a record")
        parts.append(stream.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(stream.unused_data)
