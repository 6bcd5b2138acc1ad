"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) with counters that saturate at two.

The sketch is too wide for one machine, so cells are indexed in row-major order and split into contiguous shards.
One partition fills few cells, so its sketch is stored sparsely as a sorted array of cell indices, each repeated once
per count. Adding sketches merges these arrays. Capping counts at two causes no false negatives in duplicate detection.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard

from riskframe.llm.words import HASH_MULTIPLIER, run_start_mask, mix64

BITMAP_BYTES_PER_CELL = 8


@dataclass(frozen=True)
class CountMinConfig:
    """Sketch dimensions and shard size. ``shard_cells`` must be at most 2**32."""

    depth: int
    width: int
    shard_cells: int

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """Build a sparse sketch from the given hashes."""
        return np.concatenate(
            [add([self._cells(hashes, row)]) for row in range(self.depth)]
        )

    def estimated_repeats(self, hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
        """Return the indices of likely duplicate hashes, given the :func:`fold` bitmap of the saturated cells."""
        candidate_indices = np.arange(len(hashes))
        for row in range(self.depth):
            byte_indices, bit_masks = _bitmap_addresses(
                self._cells(hashes[candidate_indices], row), bitmap
            )
            candidate_indices = candidate_indices[
                np.flatnonzero(bitmap.take(byte_indices) & bit_masks != 0)
            ]
        return candidate_indices

    def split(self, cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Split sorted cell indices by shard, yielding each shard ID with its shard-relative offsets."""
        shard_starts = np.arange(0, self.depth * self.width, self.shard_cells)
        for shard, (start, end) in enumerate(
            pairwise([*np.searchsorted(cells, shard_starts), len(cells)])
        ):
            if start < end:
                yield shard, (cells[start:end] - shard_starts[shard]).astype(np.uint32)

    def join(self, shards: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
        """Merge shards, given in any order, into sorted cell indices. The inverse of :meth:`split`."""
        cells = [
            offsets.astype(np.int64) + shard * self.shard_cells
            for shard, offsets in shards
        ]
        return np.sort(np.concatenate([np.zeros(0, np.int64), *cells]))

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        columns = mix64(hashes + row * HASH_MULTIPLIER % 2**64) % self.width
        return columns.view(np.int64) + row * self.width


def add(sketches: list[np.ndarray]) -> np.ndarray:
    """Sum sparse sketches, capping each count at two."""
    cells = np.sort(np.concatenate(sketches))
    return np.delete(cells, 2 + np.flatnonzero(cells[2:] == cells[:-2]))


def find_saturated_cells(sketch: np.ndarray) -> np.ndarray:
    """Return the cells whose count is two."""
    return sketch[~run_start_mask(sketch)]


def fold(cells: np.ndarray) -> np.ndarray:
    """Build a bitmap of the cells modulo its size, with no false negatives and at most 1 in 64 false positives."""
    bitmap = np.zeros(2 ** (BITMAP_BYTES_PER_CELL * len(cells)).bit_length(), np.uint8)
    np.bitwise_or.at(bitmap, *_bitmap_addresses(cells, bitmap))
    return bitmap


def _bitmap_addresses(
    cells: np.ndarray, bitmap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (cells >> 3) & (len(bitmap) - 1), 1 << (cells.astype(np.uint8) & 7)


def isin_sorted(cells: np.ndarray, sorted_cells: np.ndarray) -> np.ndarray:
    if not len(sorted_cells):
        return np.zeros(len(cells), bool)
    return sorted_cells.take(np.searchsorted(sorted_cells, cells), mode="clip") == cells


def pack(offsets: np.ndarray) -> bytes:
    """Delta-encode sorted 32-bit integers and compress each byte plane in a separate Zstandard block."""
    deltas = np.diff(offsets, prepend=np.uint32(0)).astype("<u4")
    compressor = zstandard.ZstdCompressor(level=1).compressobj(deltas.nbytes)
    planes = deltas.view(np.uint8).reshape(-1, 4).T
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4"), dtype=np.uint32)
