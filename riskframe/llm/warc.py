"""Write web pages to ``.warc.zst`` archives and read them back.

Records are compressed individually to allow random access. Small records compress poorly on their own, so a
Zstandard dictionary is trained on the records and embedded in every file.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskframe.llm import warc_format
from riskframe.llm.binary_files import read_files, write_files
from riskframe.llm.staging import stage, temporary_tables

WARC_SUFFIX = ".warc.zst"
BATCH_BYTES = 2**22
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """File size, deduplication and compression settings for WARC archives.

    Files roll over once they reach ``file_bytes``. Payloads smaller than ``min_revisit_bytes`` are never deduplicated.

    The dictionary is trained on at most ``sample_records`` complete records from pages up to ``sample_page_bytes``,
    since larger pages benefit little from it. The sample affects only the compression ratio.
    """

    min_revisit_bytes: int = 100
    file_bytes: int = 2**25
    dictionary_bytes: int = 112_640
    sample_records: int = 1024
    sample_page_bytes: int = 2**15
    level: int = 3


def write_warc(
    pages: DataFrame,
    output_dir: str,
    archiving: ArchiveConfig = ArchiveConfig(),
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    ``captured_at`` defaults to the current time. The payload is the full HTML in UTF-8, with null treated as empty.
    Payloads are deduplicated: the page with the lowest id is written as a ``response`` and the others as ``revisit``
    records that refer to it. Null ids sort last, and the URL breaks ties. Duplicate rows produce identical records.

    Empty input produces no archive. If there are too few records to train a dictionary, archives are written without
    one, as the format allows.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("string").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        sha2(payload, 256).alias("digest"),
        octet_length(payload).alias("n_bytes"),
        payload.alias("payload"),
    )
    dictionary = _train_dictionary(captures, archiving, date)

    page_key = struct(col("page_id").isNull().alias("no_id"), "page_id", "url")
    by_digest = captures.where(col("n_bytes") >= archiving.min_revisit_bytes).groupBy(
        "digest"
    )
    originals = (
        by_digest.agg(F.min(page_key).alias("original"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    pack_partition = partial(
        _pack_archives, dictionary=dictionary, archiving=archiving, date=date
    )
    with temporary_tables(pages.sparkSession):
        records = (
            captures.join(stage(originals, "warc-originals"), "digest", "left")
            .withColumn("original", when(col("original") != page_key, col("original")))
            .withColumn("payload", when(col("original").isNull(), col("payload")))
        )
        write_files(
            records.mapInArrow(pack_partition, "content binary"),
            output_dir,
            WARC_SUFFIX,
        )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of archives into a DataFrame with ``RECORD_SCHEMA``. A corrupt archive fails the job.

    ``offset`` and ``length`` locate the record's frame in its ``file``. A revisit has an empty ``payload``, and
    ``refers_to`` is the ``record_id`` of the response that stores the payload.
    """
    return read_files(spark, input_dir, WARC_SUFFIX).mapInArrow(
        _unpack_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: Column) -> DataFrame:
    """Resolve revisit records to their original responses, returning one row per response or revisit.

    Each row has ``page_id``, ``record_type`` and ``columns`` evaluated on the response that stores its payload. For
    a revisit, ``refers_to`` is that response's page id.

    Only the requested columns are joined, so selecting a digest instead of the payload keeps the shuffle small.
    """
    captures = records.where(col("record_type").isin("response", "revisit"))
    projected = captures.select(
        "record_id",
        "refers_to",
        "page_id",
        "record_type",
        struct(*columns).alias("derived"),
    )
    projected = stage(projected, "warc-records")
    responses = projected.where("record_type = 'response'")
    originals = responses.select(
        col("record_id").alias("refers_to"), col("page_id").alias("holder"), "derived"
    )
    originals = stage(originals.dropDuplicates(["refers_to"]), "warc-responses")
    revisits = (
        projected.where("record_type = 'revisit'")
        .drop("derived")
        .join(originals, "refers_to", "left")
    )
    resolved = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved.select(
        "page_id", "derived.*", "record_type", col("holder").alias("refers_to")
    )


def _train_dictionary(
    captures: DataFrame, archiving: ArchiveConfig, date: str
) -> bytes:
    sample_key = pmod(xxhash64("page_id", "url", "n_bytes"), lit(2**52))
    # Downsample first so that each task does not send a full-size sample of its own.
    candidates = captures.where(
        sample_key
        < 2**52 * min(2 * archiving.sample_records / max(captures.count(), 1), 1.0)
    )
    eligible = candidates.where(
        col("n_bytes") + zeroifnull(octet_length("url")) <= archiving.sample_page_bytes
    )
    sample = (
        eligible.distinct()
        .orderBy(sample_key, "digest")
        .limit(archiving.sample_records)
        .collect()
    )
    records = [_build_record(date, **page.asDict()) for page in sample]
    return warc_format.train_dictionary(
        records, archiving.dictionary_bytes, archiving.level
    )


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Derive a deterministic id from the page, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((page_id, url, digest))).urn}>"


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    n_bytes: int,
    payload: bytes | None,
    original: dict | None = None,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.escape_header_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _make_record_id(
            original["page_id"], original["url"], digest
        )
        fields["WARC-Refers-To-Target-URI"] = warc_format.escape_header_uri(
            original["url"]
        )
        fields["WARC-Refers-To-Date"] = date
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n"
    return warc_format.serialize_record(fields, http_header.encode() + (payload or b""))


def _pack_archives(
    batches: Iterable[pa.RecordBatch],
    dictionary: bytes,
    archiving: ArchiveConfig,
    date: str,
) -> Iterator[pa.RecordBatch]:
    compressor = warc_format.create_record_compressor(dictionary, archiving.level)
    frames = (
        compressor.compress(_build_record(date, **page))
        for batch in batches
        for page in batch.to_pylist()
    )
    for file_frames in _batch_by_size(
        ((len(frame), frame) for frame in frames), archiving.file_bytes
    ):
        content = b"".join(
            [
                warc_format.build_dictionary_frame(dictionary),
                *file_frames,
                warc_format.ARCHIVE_TRAILER,
            ]
        )
        yield pa.record_batch({"content": [content]})


def _unpack_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_sized_rows(path: str, content: memoryview) -> Iterator[tuple[int, dict]]:
        for offset, length, record in warc_format.read_archive(content):
            get_field = record.fields.get
            yield length + len(record.block), {
                "file": path,
                "offset": offset,
                "length": length,
                "record_id": get_field("warc-record-id"),
                "record_type": get_field("warc-type"),
                "refers_to": get_field("warc-refers-to"),
                "page_id": int(get_field("page-id")) if get_field("page-id") else None,
                "url": get_field("warc-target-uri"),
                "date": get_field("warc-date"),
                "payload_digest": get_field("warc-payload-digest"),
                "payload": record.payload(),
            }

    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for rows in _batch_by_size(
                iter_sized_rows(path, memoryview(content.as_buffer())), BATCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _batch_by_size(
    sized_items: Iterable[tuple[int, object]], n_bytes: int
) -> Iterator[list]:
    """Group consecutive items into batches, flushing each batch as soon as it reaches ``n_bytes``."""
    batch, batch_bytes = [], 0
    for size, item in sized_items:
        batch.append(item)
        batch_bytes += size
        if batch_bytes >= n_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
