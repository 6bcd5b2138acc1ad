"""Tests for reading and writing WARC archives. All pages are synthetic."""

import io
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.sql.functions import col

from riskframe.llm.warc import ArchiveConfig, read_warc, resolve_revisits, write_warc
from riskframe.llm.warc_format import read_archive
from tests.llm.corpus import LONG_TEXT, random_text
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string, payload int, original int"
TEMPLATE = (
    f"<html><head><style>{random_text(0, 150)}</style></head><body>%s</body></html>"
)
REGULAR_PAGES = [
    (page_id, f"https://example.org/{page_id}", TEMPLATE % random_text(page_id, 20))
    for page_id in range(100, 500)
]
EDGE_CASE_PAGES = [
    (7, "https://example.org/first", "é" * 50),
    (8, "https://example.org/a b\r\nWARC-Type: forged", "é" * 50),
    (None, None, "é" * 50),
    *[(9, "https://example.org/small", "x" * 99)] * 2,
    (10, "", "x" * 99),
    (11, None, None),
    (12, "https://example.org/é", ""),
    (
        13,
        "https://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    *[(14, "https://example.org/long", LONG_TEXT)] * 2,
    (15, "https://example.org/long-again", LONG_TEXT),
]


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archives"
    pages_df = table(
        SCHEMA, [(*page, 0, 0) for page in REGULAR_PAGES + EDGE_CASE_PAGES]
    ).coalesce(1)
    config = ArchiveConfig(file_bytes=30_000, dictionary_bytes=8_000)
    write_warc(pages_df, str(path), config, datetime(2020, 2, 3, tzinfo=timezone.utc))
    return path


def test_all_payloads_round_trip(spark, folder):
    revisits = {8: 7, None: 7, 15: 14}
    expected = [
        (
            page_id,
            (html or "").encode(),
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id),
        )
        for page_id, _, html in REGULAR_PAGES + EDGE_CASE_PAGES
    ]
    assert_same_rows(
        resolve_revisits(read_warc(spark, str(folder)), col("payload")).collect(),
        expected,
    )


def test_revisit_has_no_payload_and_url_cannot_inject_headers(spark, folder):
    record = read_warc(spark, str(folder)).filter("page_id = 8").first()
    assert (record.payload, record.date) == (b"", "2020-02-03T00:00:00Z")
    assert record.url == "https://example.org/a%20b%0D%0AWARC-Type:%20forged"


def test_record_decompresses_independently_with_embedded_dictionary(spark, folder):
    assert len(list(folder.glob("*.warc.zst"))) > 1
    record = read_warc(spark, str(folder)).filter("page_id = 333").first()
    content = (folder / record.file.rpartition("/")[2]).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    frame = content[record.offset :][: record.length]
    decompressor = zstandard.ZstdDecompressor(dictionary)
    assert (
        magic == 0x184D2A5D
        and zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() > 0
    )

    decompressed = decompressor.decompress(frame)
    assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
        record.payload + b"\r\n\r\n"
    )
    assert len(frame) < len(zstandard.compress(decompressed)) / 2
    assert (
        decompressed
        in decompressor.stream_reader(
            io.BytesIO(content), read_across_frames=True
        ).read()
    )


def test_detects_corrupt_archive(folder):
    content = next(folder.glob("*.warc.zst")).read_bytes()
    # Deliberately corrupt the archive in two ways: truncation and a bit flip.
    for corrupted in (
        content[:-30],
        content[:-30] + bytes([content[-30] ^ 1]) + content[-29:],
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(read_archive(memoryview(corrupted)))


@pytest.mark.parametrize("n_pages", [0, 1])
def test_handles_too_few_pages_to_train_dictionary(spark, table, tmp_path, n_pages):
    write_warc(
        table(SCHEMA, [(*page, 0, 0) for page in REGULAR_PAGES[:n_pages]]),
        f"{tmp_path}/archives",
    )
    assert read_warc(spark, f"{tmp_path}/archives").count() == n_pages
