"""Vectorized word tokenization and n-gram hashing for batches of texts, with no per-word Python loop."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times the size of the text, so batches are processed in chunks that fit a CPU cache.
CHUNK_BYTES = 2**20

# Lookup tables marking which UTF-8 bytes belong to words. Both include all non-ASCII characters.
NON_SPACE_MASK = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
ALPHANUMERIC_MASK = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each spanning at most ``CHUNK_BYTES`` plus its last text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    chunk_starts = np.flatnonzero(run_start_mask(offsets[:-1] // CHUNK_BYTES)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of the ``text`` column."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            yield batch[chunk_slice]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the texts' offsets into them. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``text_offsets[t]`` and word
    ``word_offsets[t]``, and ends where the next text starts.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    word_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_byte_mask: np.ndarray = NON_SPACE_MASK
    ) -> "Words":
        data, text_offsets = flatten_to_bytes(texts)
        in_word = np.frombuffer(
            data.tobytes().translate(word_byte_mask.tobytes()), bool
        )
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[:-1] & in_word[1:]
        mid_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        return cls(
            data, text_offsets, np.searchsorted(starts, text_offsets), starts, ends
        )

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.word_offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.word_offsets) - 1), self.counts())

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return np.diff(lengths_to_offsets(word_values)[self.word_offsets])

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a binary array."""
        boundaries = np.zeros(2 * len(self) + 1, np.int64)
        boundaries[1::2], boundaries[2::2] = self.starts, self.ends
        return to_binary_array(self.data, boundaries).take(2 * indices + 1)

    def phrases(self, indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` into space-separated phrases, with word counts given by ``lengths``."""
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), self.take(indices)
        )
        return (
            pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
            .cast(pa.binary())
            .view(pa.string())
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word that is stable across batches.

        The hash is a sum over the word's 8-byte blocks, each mixed with its distance from the end of the word.
        """
        blocks = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            masked_blocks = blocks[starts] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return mix64(
                masked_blocks + remaining_bytes.view(np.uint64) * HASH_MULTIPLIER
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra)
        np.add.at(
            hashes,
            word_ids,
            hash_blocks(self.starts[word_ids] + offsets, lengths[word_ids] - offsets),
        )
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words that fits within a single text."""
        return concat_ranges(
            self.word_offsets[:-1], np.maximum(self.counts() - size + 1, 0)
        )

    def windows_or_whole(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's text index, start and length. A non-empty text under ``size`` words is one window."""
        counts = self.counts()
        n_windows = np.maximum(counts - size + 1, counts > 0)
        text_ids = np.repeat(np.arange(len(counts)), n_windows)
        return (
            text_ids,
            concat_ranges(self.word_offsets[:-1], n_windows),
            np.repeat(np.minimum(counts, size), n_windows),
        )

    def covered(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return a mask of the words covered by any of the windows beginning at ``starts``."""
        window_ends = np.zeros(len(self), np.int64)
        window_ends[starts] = starts + size
        return np.maximum.accumulate(window_ends) > np.arange(len(self))


class RollingHash:
    """Polynomial rolling hash modulo 2**64 that uses prefix sums to hash any word n-gram in constant time."""

    def __init__(self, words: Words):
        powers = np.cumprod(np.full(len(words), HASH_MULTIPLIER, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(words), pow(HASH_MULTIPLIER, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words.hashes() * powers, out=self._sums[1:])

    def of(self, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[starts + size] - self._sums[starts])
            * self._inverse_powers[starts]
        )
