"""Binary format of a token shard: a self-contained file of consecutive documents from a tokenized corpus.

All integers are little-endian. The shard layout is:

    header      magic, corpus offset of the first token, vocabulary size, block count
    vocabulary  the token id for each frequency rank, as uint32
    blocks      each: document count, encoded size in bytes, CRC-32 of the body, then the body itself:
                the document entries and their Stream VByte-encoded token ranks

Frequent tokens have small ranks, so most take one data byte. A block holds whole documents and is decoded as a unit.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from riskframe.llm import stream_vbyte

MAGIC = b"TOKSVB01"
HEADER_FORMAT = "<8sQII"
BLOCK_HEADER_FORMAT = "<IQI"
ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])


def serialize_block(entries: np.ndarray, ranks: np.ndarray) -> bytes:
    encoded = stream_vbyte.encode(ranks)
    body = entries.tobytes() + encoded
    return (
        struct.pack(BLOCK_HEADER_FORMAT, len(entries), len(encoded), zlib.crc32(body))
        + body
    )


def serialize_shard(
    start: int, vocabulary: np.ndarray, blocks: Sequence[bytes]
) -> bytes:
    header = struct.pack(HEADER_FORMAT, MAGIC, start, len(vocabulary), len(blocks))
    return b"".join([header, vocabulary.astype("<u4").tobytes(), *blocks])


def read_blocks(shard: memoryview) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's starting token offset, document entries and token ids. Raise if the shard is corrupt."""
    magic, start, vocab_size, n_blocks = struct.unpack_from(HEADER_FORMAT, shard)
    if magic != MAGIC:
        raise ValueError("not a token shard")
    vocabulary = np.frombuffer(
        shard, "<u4", vocab_size, struct.calcsize(HEADER_FORMAT)
    ).copy()
    offset = struct.calcsize(HEADER_FORMAT) + vocabulary.nbytes
    for _ in range(n_blocks):
        n_documents, n_encoded_bytes, checksum = struct.unpack_from(
            BLOCK_HEADER_FORMAT, shard, offset
        )
        offset += struct.calcsize(BLOCK_HEADER_FORMAT)
        body = shard[
            offset : offset + n_documents * ENTRY_DTYPE.itemsize + n_encoded_bytes
        ]
        if zlib.crc32(body) != checksum:
            raise ValueError("a block of the token shard is damaged")
        entries = np.frombuffer(body, ENTRY_DTYPE, n_documents)
        n_tokens = int(entries["n_tokens"].sum())
        yield start, entries, vocabulary.take(
            stream_vbyte.decode(body[entries.nbytes :], n_tokens)
        )
        start = start + n_tokens
        offset = offset + len(body)
