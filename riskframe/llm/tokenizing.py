"""Batch text encoding with the ``tokenizers`` library, using a cache to avoid re-encoding repeated words."""

import codecs
import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskframe.llm.words import (
    NON_SPACE_MASK,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    mix64,
)

CACHE_SLOTS = 3 * 2**19
KEY_BYTES = 24
MAX_CACHED_IDS = 7
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
PUNCTUATION_BYTES = b".,;:!?"
ASCII_LETTER_MASK = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Latin, Greek and Cyrillic characters that are classified as letters in every Unicode version.
PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+\z"
# A byte-level vocabulary maps printable bytes to their Latin-1 characters, and the rest to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_LEVEL_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class TextEncoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A standard byte-level BPE starts a new pre-token at the last whitespace character before a word and at punctuation
    following a word, and no token spans two pre-tokens. Texts are split at these boundaries, and only uncached pieces
    are passed to the tokenizer. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, id_type: np.dtype = np.uint32):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._id_type = id_type
        self._cache = PieceCache(id_type)
        self._word_starts = _word_start_bytes(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Null texts are treated as empty."""
        data, offsets = flatten_to_bytes(texts)
        if self._word_starts is None:
            decoded_texts = (
                data[start:end].tobytes().decode(errors="replace")
                for start, end in pairwise(offsets)
            )
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in decoded_texts
            ]
            return np.fromiter(
                chain.from_iterable(ids), self._id_type
            ), lengths_to_offsets(list(map(len, ids)))

        boundaries = self._cuts(data, offsets)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        is_cached, cached_ids = self._cache.get(pieces.dictionary)
        cache_misses = pieces.dictionary.filter(~is_cached)
        new_ids = pa.array(self._tokenize(cache_misses), cached_ids.type)
        self._cache.put(cache_misses, new_ids)
        lookup_indices = (
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )
        ids = pa.concat_arrays([cached_ids, new_ids]).take(
            lookup_indices[pieces.indices.to_numpy()]
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        spaces = np.flatnonzero(data[:-1] <= ord(" "))
        spaces = spaces[
            ~NON_SPACE_MASK[data[spaces]]
            & self._word_starts[data[spaces + 1]]
            & ~is_boundary[spaces + 1]
        ]
        is_boundary[spaces] = True
        # Only a literal space attaches to the next word, so also split after any other whitespace.
        is_boundary[spaces[data[spaces] != ord(" ")] + 1] = True
        punctuation = 1 + np.flatnonzero(
            reduce(np.logical_or, (data[1:] == byte for byte in PUNCTUATION_BYTES))
        )
        is_boundary[punctuation[ASCII_LETTER_MASK[data[punctuation - 1]]]] = True
        return np.flatnonzero(is_boundary)

    def _tokenize(self, pieces: pa.Array) -> Iterator[list[int]]:
        data, offsets = flatten_to_bytes(pieces)
        raw = data.tobytes()
        tokenize = self._model.tokenize
        encode = self._tokenizer.encode
        byte_level_text = codecs.charmap_decode(raw, "strict", BYTE_LEVEL_ALPHABET)[0]
        plain_word_mask = pc.match_substring_regex(
            pieces.view(pa.large_string()), PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for (start, end), is_plain in zip(
            pairwise(offsets.tolist()), plain_word_mask.tolist(), strict=True
        ):
            # A plain word is already one pre-token, and calling the model is twice as fast as the full tokenizer.
            if is_plain:
                yield [token.id for token in tokenize(byte_level_text[start:end])]
            else:
                yield encode(
                    raw[start:end].decode(errors="replace"), add_special_tokens=False
                ).ids


class PieceCache:
    """Fixed-size, direct-mapped cache of token ids for short pieces. A slot collision evicts the existing entry."""

    def __init__(self, id_type: np.dtype):
        self._keys = np.zeros((CACHE_SLOTS, KEY_BYTES // 8), np.uint64)
        # Each row stores the token count followed by the token ids.
        self._values = np.zeros((CACHE_SLOTS, 1 + MAX_CACHED_IDS), id_type)

    def get(self, pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a cache-hit mask for ``pieces`` and the token ids of the hits."""
        keys, slots = self._address(pieces)
        is_cached = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        n_ids, ids = np.hsplit(self._values.take(slots[is_cached], axis=0), [1])
        return is_cached, pa.LargeListArray.from_arrays(
            lengths_to_offsets(n_ids), ids[np.arange(MAX_CACHED_IDS) < n_ids]
        )

    def put(self, pieces: pa.Array, ids: pa.Array) -> None:
        (keys, slots), offsets = self._address(pieces), ids.offsets.to_numpy()
        n_ids = np.diff(offsets)
        cacheable = np.flatnonzero(
            (pc.binary_length(pieces).to_numpy() < KEY_BYTES)
            & (n_ids <= MAX_CACHED_IDS)
        )
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        self._keys[slots] = keys[cacheable[first_indices]]
        values = np.column_stack(
            [n_ids, _pad_sequences(ids.values.to_numpy(), offsets, MAX_CACHED_IDS)]
        )
        self._values[slots] = values[cacheable[first_indices]]

    def _address(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache key (its bytes and length) and slot. Oversized pieces never match a stored key."""
        data, offsets = flatten_to_bytes(pieces)
        keys = _pad_sequences(data, offsets, KEY_BYTES)
        keys[:, -1] = np.minimum(np.diff(offsets), KEY_BYTES)
        hashes = reduce(
            lambda acc, word: mix64(acc + word), keys.view(np.uint64).T, np.uint64(0)
        )
        return keys.view(np.uint64), (hashes % len(self._keys)).view(np.int64)


def _pad_sequences(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return one row per sequence, truncated or zero-padded to ``width``."""
    rows = sliding_window_view(np.append(values, np.zeros(width, values.dtype)), width)[
        offsets[:-1]
    ]
    return rows * np.tri(width + 1, width, -1, values.dtype).take(
        np.diff(offsets), axis=0, mode="clip"
    )


def _word_start_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of the bytes guaranteed to start a word after whitespace, or None if splitting texts is unsafe."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_splittable = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            re.fullmatch(r"[<\[][\w|/]+[>\]]", token.content) for token in added_tokens
        )
    )
    if not is_splittable:
        return None
    is_word_start = np.arange(256) > ord(" ")
    is_word_start[
        [*SPACE_LEAD_BYTES, *(ord(token.content[0]) for token in added_tokens)]
    ] = False
    return is_word_start
