import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm import stream_vbyte, token_format
from riskframe.llm.queries import TOKENIZER, token_round_trip
from riskframe.llm.token_shards import (
    read_token_shards,
    resolve_tokenizer_path,
    write_token_shards,
)
from riskframe.llm.tokenizing import TextEncoder
from riskframe.sources.tables import read_table
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85  　aZéЖ9.,!'<語😀",
    "  ",
    "\n\n",
    "'s",
    "word",
    "x" * 30,
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def reference_shard_layout(rows):
    token_ids = reference_token_ids(text for _, text in rows)
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def folder(awkward, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "shards"
    write_token_shards(awkward, str(path), resolve_tokenizer_path(TOKENIZER), end_id=0)
    return path


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trips_all_bit_widths(numbers):
    assert (
        stream_vbyte.decode(
            stream_vbyte.encode(np.array(numbers, np.uint32)), len(numbers)
        ).tolist()
        == numbers
    )


def test_control_bytes_precede_data_bytes():
    encoded = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert encoded == bytes([0b11100100, 0, *range(1, 12), 0, 0, 0])


def test_edge_case_rows_round_trip_in_order(spark, folder, awkward_in_order):
    assert_same_rows(
        read_token_shards(spark, str(folder)).collect(),
        reference_shard_layout(awkward_in_order),
    )


def test_tokens_are_ranked_by_corpus_frequency(folder, awkward_in_order):
    counts = Counter(
        token
        for ids in reference_token_ids(text for _, text in awkward_in_order)
        for token in ids
    )
    vocabulary = np.array(
        sorted(counts, key=lambda token: (-counts[token], token)), "<u4"
    )
    shards = [path.read_bytes() for path in folder.glob("*.tokens")]
    assert shards and all(vocabulary.tobytes() in shard for shard in shards)
    assert sum(map(len, shards)) < 1.5 * counts.total()


def test_detects_corrupt_shard(folder):
    shard = bytearray(next(folder.glob("*.tokens")).read_bytes())
    shard[-5] ^= 1  # Deliberately corrupted.
    with pytest.raises(ValueError, match="damaged"):
        list(token_format.read_blocks(memoryview(shard)))


def test_query_computes_offsets_across_range_partitions_and_shards(
    spark, medium_dir, many_partitions
):
    rows = (
        read_table(spark, medium_dir, "documents")
        .orderBy("doc_id")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in reference_shard_layout(rows)
    ]
    assert_same_rows(token_round_trip(spark, medium_dir).collect(), expected)


def test_handles_empty_input(spark, no_documents, tmp_path):
    write_token_shards(
        no_documents, f"{tmp_path}/shards", resolve_tokenizer_path(TOKENIZER), end_id=0
    )
    assert read_token_shards(spark, f"{tmp_path}/shards").count() == 0
