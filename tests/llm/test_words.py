import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm import words
from riskframe.llm.documents import (
    deduplicate_with_counts,
    wrap_rows_with_key,
    replicate_rows,
)
from riskframe.llm.words import RollingHash, Words
from tests.llm.corpus import EDGE_CASE_ROWS, words_of
from tests.support import assert_same_rows

TEXTS = st.lists(st.none() | st.text("ab é\n 😀", max_size=30), max_size=6)


@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    tokenized = Words.split(pa.array(["cut off", *texts], pa.string())[1:])
    assert tokenized.phrases(
        np.arange(len(tokenized)), tokenized.counts()
    ).to_pylist() == [" ".join(words_of(t)) for t in texts]


@given(TEXTS, st.integers(1, 3))
def test_window_hashes_match_iff_words_match(texts, window_size):
    tokenized = Words.split(pa.array(texts, pa.string()))
    hashes = (
        RollingHash(tokenized)
        .of(tokenized.window_starts(window_size), window_size)
        .tolist()
    )
    windows = [
        tuple(tokens[i : i + window_size])
        for tokens in map(words_of, texts)
        for i in range(len(tokens) - window_size + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_word_hash_depends_on_byte_values_and_positions_but_not_adjacent_words():
    variants = [
        f"{'a' * i}b{'a' * (size - i)}" for size in range(40) for i in range(size + 1)
    ]
    distinct_words = [
        *variants,
        *("\0" * size for size in range(1, 40)),
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    hashes = Words.split(pa.array(distinct_words)).hashes().tolist()
    assert len(set(hashes)) == len(distinct_words)
    assert (
        Words.split(pa.array([" ".join(reversed(distinct_words))])).hashes().tolist()
        == hashes[::-1]
    )


def test_chunking_does_not_split_texts(monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 4)
    texts = pa.array(["ab", None, "c", "long text", "", "d"])
    assert [texts[chunk].to_pylist() for chunk in words.iter_chunk_slices(texts)] == [
        ["ab", None, "c", "long text"],
        ["", "d"],
    ]


def test_deduplicated_rows_can_be_restored_from_counts(awkward):
    deduplicated_df = deduplicate_with_counts(wrap_rows_with_key(awkward))
    assert deduplicated_df.count() == len(set(EDGE_CASE_ROWS))
    assert_same_rows(
        replicate_rows(deduplicated_df, "n_rows").select("row.*").collect(),
        EDGE_CASE_ROWS,
    )


def test_replicate_rows_handles_zero_one_and_large_counts(table):
    counts_df = table(
        "name string, n long", [("never", 0), ("once", 1), ("often", 100_001)]
    )
    assert dict(replicate_rows(counts_df, "n").groupBy("name").count().collect()) == {
        "once": 1,
        "often": 100_001,
    }
