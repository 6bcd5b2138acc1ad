"""Write and read a corpus as binary shards of token ids, ordered by document id.

Texts are range-partitioned by id in a single shuffle and tokenized once. That pass also counts tokens, which gives
their frequency ranks and each range's start offset. A second pass encodes the staged ids without a shuffle.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from riskframe.llm import token_format
from riskframe.llm.binary_files import read_files, write_files
from riskframe.llm.documents import select_keyed_texts
from riskframe.llm.staging import stage, temporary_tables
from riskframe.llm.tokenizing import TextEncoder
from riskframe.llm.words import (
    to_binary_array,
    split_batches,
    flatten_to_bytes,
    lengths_to_offsets,
    iter_chunk_slices,
)

SHARD_SUFFIX = ".tokens"
SHARD_BYTES = 2**24
# Each row is either a document with its offset in the range partition, or a token's count in that partition.
TOKENIZED_SCHEMA = "range int, doc_id long, offset long, ids binary, token long, n long"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new directory in ``doc_id`` order.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, which only needs to exist on the driver. A null text is treated
    as empty and produces only ``end_id``. Every row is written: duplicate rows are adjacent, rows with the same id
    are ordered by text hash, and null ids sort last. Token frequency ties are broken by token id. Empty input
    produces no shards. All intermediate files are cleaned up.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    n_ids = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_type = np.min_scalar_type(n_ids - 1)

    # Duplicate rows are interchangeable, so salt with the source partition id to spread a hot key over several ranges.
    texts = select_keyed_texts(docs).withColumn("origin", spark_partition_id())
    sorted_texts = (
        texts.repartitionByRange("key", "origin")
        .sortWithinPartitions("key")
        .select("key.doc_id", "text")
    )
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})
    tokenize = partial(
        _tokenize,
        shared=tokenizer_broadcast,
        end_id=end_id,
        n_ids=n_ids,
        id_type=id_type,
    )
    with temporary_tables(spark):
        _write_rank_encoded_shards(
            stage(sorted_texts.mapInArrow(tokenize, TOKENIZED_SCHEMA), "tokenized"),
            output_dir,
            id_type,
            shard_bytes,
        )


def _write_rank_encoded_shards(
    tokenized: DataFrame, output_dir: str, id_type: np.dtype, shard_bytes: int
) -> None:
    """Rank tokens by frequency and write the staged ids as rank-encoded shards."""
    counts = tokenized.filter(col("token").isNotNull())
    frequencies = counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    vocabulary = frequencies.sort_by([("n", "descending"), ("token", "ascending")])[
        "token"
    ].to_numpy()
    totals = counts.groupBy("range").agg(F.sum("n").alias("n")).toArrow()
    range_sizes = np.zeros(totals["range"].to_numpy().max(initial=0) + 1, np.int64)
    range_sizes[totals["range"].to_numpy()] = totals["n"].to_numpy()

    encode_blocks = partial(
        _encode_blocks,
        vocabulary=vocabulary,
        range_starts=lengths_to_offsets(range_sizes),
        id_type=id_type,
    )
    documents = tokenized.filter(col("offset").isNotNull()).select(
        "range", "doc_id", "offset", "ids"
    )
    shards = documents.mapInArrow(
        lambda batches: _pack_shards(encode_blocks(batches), vocabulary, shard_bytes),
        "content binary",
    )
    write_files(shards, output_dir, SHARD_SUFFIX)


def read_token_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens``, and ``ids`` as little-endian uint32."""

    def decode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (
            memoryview(content.as_buffer())
            for batch in batches
            for content in batch["content"]
        )
        for start, entries, ids in (
            block for shard in shards for block in token_format.read_blocks(shard)
        ):
            offsets = lengths_to_offsets(entries["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=entries["no_id"].copy()
                    ),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, 4 * offsets).cast(pa.binary()),
                }
            )

    contents = read_files(spark, input_dir, SHARD_SUFFIX).select("content")
    return contents.mapInArrow(
        decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch],
    shared: Broadcast,
    end_id: int,
    n_ids: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["definition"], id_type)
    column_types = {
        "doc_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
        "token": pa.int64(),
        "n": pa.int64(),
    }

    def build_batch(n_rows: int, **columns) -> pa.RecordBatch:
        all_columns = {
            name: columns.get(name, pa.nulls(n_rows, dtype))
            for name, dtype in column_types.items()
        }
        return pa.record_batch(
            {
                "range": np.full(n_rows, TaskContext.get().partitionId(), np.int32),
                **all_columns,
            }
        )

    counts, position = np.zeros(n_ids, np.int64), 0
    for batch in split_batches(batches):
        ids, offsets = shared.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        packed = to_binary_array(ids, ids.itemsize * offsets).cast(pa.binary())
        yield build_batch(
            len(batch),
            doc_id=batch["doc_id"],
            offset=position + offsets[:-1],
            ids=packed,
        )
        counts += np.bincount(ids, minlength=n_ids)
        position += len(ids)
    tokens = np.flatnonzero(counts)
    yield build_batch(len(tokens), token=tokens, n=counts[tokens])


def _encode_blocks(
    batches: Iterable[pa.RecordBatch],
    vocabulary: np.ndarray,
    range_starts: np.ndarray,
    id_type: np.dtype,
) -> Iterator[tuple[int, int, bytes]]:
    """Yield ``(start, end, block)`` for each serialized block of consecutive documents, with corpus token offsets."""
    token_to_rank = np.zeros(vocabulary.max(initial=0) + 1, np.uint32)
    token_to_rank[vocabulary] = np.arange(len(vocabulary))
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["ids"])
    ):
        data, offsets = flatten_to_bytes(chunk["ids"])
        ranks = token_to_rank.take(data.view(id_type))
        offsets = offsets // id_type.itemsize
        starts = range_starts[chunk["range"].to_numpy()] + chunk["offset"].to_numpy()
        ends = starts + np.diff(offsets)

        entries = np.zeros(len(chunk), token_format.ENTRY_DTYPE)
        entries["doc_id"], entries["no_id"] = (
            chunk["doc_id"].fill_null(0),
            chunk["doc_id"].is_null(),
        )
        entries["n_tokens"] = ends - starts
        gaps = 1 + np.flatnonzero(starts[1:] != ends[:-1])
        for start_row, end_row in pairwise([0, *gaps, len(chunk)]):
            block = token_format.serialize_block(
                entries[start_row:end_row], ranks[offsets[start_row] : offsets[end_row]]
            )
            yield int(starts[start_row]), int(ends[end_row - 1]), block


def _pack_shards(
    blocks: Iterator[tuple[int, int, bytes]], vocabulary: np.ndarray, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack blocks into shards, rolling over when ``shard_bytes`` is exceeded or the next block is not contiguous."""
    next_block = next(blocks, None)
    while next_block:
        start = end = next_block[0]
        shard_blocks, n_bytes = [], 0
        while next_block and next_block[0] == end and n_bytes <= shard_bytes:
            _, end, block = next_block
            shard_blocks.append(block)
            n_bytes += len(block)
            next_block = next(blocks, None)
        yield pa.record_batch(
            {"content": [token_format.serialize_shard(start, vocabulary, shard_blocks)]}
        )
