"""Substring deduplication with a count-min prefilter: keep only the first occurrence of each word sequence.

Grouping all windows would shuffle several times the corpus size, even though most windows are unique. Instead,
documents are partitioned once into blocks of bounded size and processed in three passes:

1. Each block counts its windows in a partial sketch. The sketches are merged per shard, and each block receives those
   of its cells that are saturated (count >= 2). The sketch scales with the corpus and is never held or broadcast whole.
2. Candidate duplicate windows are grouped by a 128-bit digest of their words. The sketch never underestimates, so there
   are no false negatives. Each block emits a window once, so even a hot key has only one row per block.
3. Each block removes the duplicate occurrences.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from riskframe.llm import count_min
from riskframe.llm.count_min import CountMinConfig
from riskframe.llm.documents import (
    KEY_FIELD_DDL,
    deduplicate_with_counts,
    select_keyed_texts,
    replicate_rows,
)
from riskframe.llm.words import (
    RollingHash,
    Words,
    to_binary_array,
    split_batches,
    run_start_mask,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# At about six bytes per word, each sketch row has 16 cells per window, for a false positive rate of 1 in 250 overall.
SKETCH_DEPTH, CELLS_PER_BYTE = 2, 2.5
# Every block writes to every shard. Above GROWTH_FROM_BYTES both sizes scale, up to a cap, to keep partial sketches large.
BLOCK_BYTES, SHARD_CELLS = 2**23, 2**27
GROWTH_FROM_BYTES, MAX_GROWTH = 2**38, 16
ROW_BYTES = 32

PARTIAL_SKETCH_SCHEMA = "shard long, block int, cells binary"
CANDIDATE_SCHEMA = (
    f"high long, low long, position int, block int, {KEY_FIELD_DDL}, copies binary"
)
REWRITTEN_SCHEMA = "doc_id long, n_words long, n_removed long, text string, n_rows long"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, keep_spacing: bool = True
) -> DataFrame:
    """Remove duplicate passages and return ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` per row.

    A word and its trailing whitespace are removed if the word is part of ``window`` consecutive words that also start
    earlier, either in a document with a lower id or in the same document. Duplicates are detected on the original
    input, before any removal. Words are split on ASCII whitespace and compared exactly. Texts are never truncated.

    Texts that are null, empty or shorter than a window are returned unchanged. Null ids sort last, and rows with the
    same id are ordered by text hash. Among identical rows, one counts as the first occurrence and the rest as
    duplicates. Empty input produces an empty result.

    If ``keep_spacing`` is false, the remaining words of every text are joined by single spaces.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    texts = deduplicate_with_counts(select_keyed_texts(docs))
    n_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES)).first()[0]
        or ROW_BYTES
    )
    n_blocks, sketch_config = _choose_dimensions(
        n_bytes, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    processor = _BlockProcessor(window, sketch_config, keep_spacing)

    def group_by_block(rows: DataFrame) -> GroupedData:
        return rows.repartitionById(n_blocks, "block").groupBy("block")

    blocks = group_by_block(
        texts.withColumn("block", pmod(xxhash64("key"), lit(n_blocks)).cast("int"))
    )
    partial_sketches = blocks.applyInArrow(
        lambda block: processor.count(block), PARTIAL_SKETCH_SCHEMA
    )
    saturated_cells = group_by_block(
        partial_sketches.groupBy("shard").applyInArrow(
            _merge_shard, PARTIAL_SKETCH_SCHEMA
        )
    )
    candidates = blocks.cogroup(saturated_cells).applyInArrow(
        lambda block, cells: processor.select(block, cells), CANDIDATE_SCHEMA
    )

    rank = row_number().over(Window.partitionBy("high", "low").orderBy("key"))
    later_occurrences = (
        candidates.withColumn("rank", rank)
        .filter("rank > 1 OR copies IS NOT NULL")
        .groupBy("block")
    )
    duplicates = group_by_block(
        later_occurrences.agg(
            collect_list("position").alias("positions"), F.max("copies").alias("copies")
        )
    )
    rewritten = blocks.cogroup(duplicates).applyInArrow(
        lambda block, starts: processor.cut(block, starts), REWRITTEN_SCHEMA
    )

    has_window = col("n_words") >= window
    first_row = struct("n_removed", "text", lit(1).cast("long").alias("n_rows"))
    duplicate_rows = struct(
        when(has_window, col("n_words")).otherwise(0).alias("n_removed"),
        when(has_window, "").otherwise(col("text")).alias("text"),
        (col("n_rows") - 1).alias("n_rows"),
    )
    return replicate_rows(
        rewritten.select("doc_id", "n_words", inline(array(first_row, duplicate_rows))),
        "n_rows",
    )


def _choose_dimensions(n_bytes: int, n_partitions: int) -> tuple[int, CountMinConfig]:
    """Return the block count and sketch dimensions. Neither affects the deduplication result."""
    growth = min(max(math.sqrt(n_bytes / GROWTH_FROM_BYTES), 1), MAX_GROWTH)
    width = math.ceil(n_bytes * CELLS_PER_BYTE)
    shard_cells = math.ceil(
        min(SHARD_CELLS * growth, SKETCH_DEPTH * width / n_partitions)
    )
    n_blocks = max(math.ceil(n_bytes / (BLOCK_BYTES * growth)), n_partitions)
    return n_blocks, CountMinConfig(SKETCH_DEPTH, width, shard_cells)


def _build_partial_sketches(rows: list[tuple[int, int, np.ndarray]]) -> pa.Table:
    schema = pa.schema({"shard": pa.int64(), "block": pa.int32(), "cells": pa.binary()})
    non_empty_rows = (row for row in rows if len(row[-1]))
    packed = [
        {"shard": shard, "block": block, "cells": count_min.pack(cells)}
        for shard, block, cells in non_empty_rows
    ]
    return pa.Table.from_pylist(packed, schema)


def _merge_shard(parts: pa.Table) -> pa.Table:
    """Merge one shard's partial sketches and return each block's cells that are saturated in the merged sketch."""
    shard = parts["shard"][0].as_py()
    sketches = [count_min.unpack(cells.as_py()) for cells in parts["cells"]]
    saturated_cells = count_min.find_saturated_cells(count_min.add(sketches))
    saturated_per_block = [
        cells[run_start_mask(cells) & count_min.isin_sorted(cells, saturated_cells)]
        for cells in sketches
    ]
    return _build_partial_sketches(
        [
            (shard, *entry)
            for entry in zip(
                parts["block"].to_pylist(), saturated_per_block, strict=True
            )
        ]
    )


@dataclass(frozen=True)
class _BlockProcessor:
    """The three per-block passes. All use the same word positions, numbered across documents in key order."""

    window: int
    sketch: CountMinConfig
    keep_spacing: bool

    def count(self, block: pa.Table) -> pa.Table:
        hashes = np.concatenate(
            [self._windows(words)[1] for _, words, _ in _iter_chunks(block)]
        )
        block_id = block["block"][0].as_py()
        return _build_partial_sketches(
            [
                (shard, block_id, cells)
                for shard, cells in self.sketch.split(self.sketch.count(hashes))
            ]
        )

    def select(self, block: pa.Table, parts: pa.Table) -> pa.Table:
        """Return each candidate duplicate window with its digest and first ``position`` in the block.

        Later occurrences within the block are always duplicates. Their positions are emitted as ``copies`` in a
        separate row to avoid skew, since the window may be a hot key.
        """
        unpacked = map(count_min.unpack, parts["cells"].to_pylist())
        saturated_cells = count_min.fold(
            self.sketch.join(zip(parts["shard"].to_pylist(), unpacked, strict=True))
        )
        digests, positions, keys = [], [], []
        for batch, words, word_offset in _iter_chunks(block):
            starts, hashes = self._windows(words)
            starts = starts[self.sketch.estimated_repeats(hashes, saturated_cells)]
            digests.append(self._digests(words, starts))
            positions.append(word_offset + starts)
            keys.append(batch["key"].take(words.owners()[starts]))

        (high, low), positions = np.concatenate(digests).T, np.concatenate(positions)
        order = np.lexsort((low, high))
        first_indices = np.sort(
            order[run_start_mask(high[order]) | run_start_mask(low[order])]
        )
        block_id = block["block"][0].as_py()
        packed_duplicates = count_min.pack(np.delete(positions, first_indices))
        windows = {
            "high": high[first_indices],
            "low": low[first_indices],
            "position": positions[first_indices].astype(np.int32),
            "block": np.full(len(first_indices), block_id, np.int32),
            "key": pa.concat_arrays(keys).take(first_indices),
        }
        duplicates_row = {
            "high": [block_id],
            "block": np.int32([block_id]),
            "copies": [packed_duplicates],
        }
        return pa.concat_tables(
            [pa.table(windows), pa.table(duplicates_row)], promote_options="default"
        )

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        local_duplicates = count_min.unpack(duplicates["copies"][0].as_py())
        positions = np.sort(
            np.concatenate(
                [pc.list_flatten(duplicates["positions"]).to_numpy(), local_duplicates],
                dtype=np.int64,
            )
        )
        results = []
        for batch, words, word_offset in _iter_chunks(block):
            starts = (
                positions[
                    slice(
                        *np.searchsorted(
                            positions, [word_offset, word_offset + len(words)]
                        )
                    )
                ]
                - word_offset
            )
            is_removed = words.covered(starts, self.window)
            if self.keep_spacing:
                remaining_text = _remove_words(words, is_removed)
            else:
                remaining_text = words.phrases(
                    np.flatnonzero(~is_removed), words.totals(~is_removed)
                )
            columns = {
                "doc_id": batch["key"].field("doc_id"),
                "n_words": words.counts(),
                "n_removed": words.totals(is_removed),
                "text": pc.if_else(batch["text"].is_valid(), remaining_text, None),
                "n_rows": batch["n_rows"],
            }
            results.append(pa.record_batch(columns))
        return pa.Table.from_batches(results)

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        starts = words.window_starts(self.window)
        return starts, RollingHash(words).of(starts, self.window)

    def _digests(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Hash each window's words, joined by single spaces, and return the digests as pairs of 64-bit halves."""
        in_window = words.covered(starts, self.window)
        joined_words = flatten_to_bytes(
            words.phrases(np.flatnonzero(in_window), [in_window.sum()])
        )[0].tobytes()
        offsets = lengths_to_offsets((words.ends - words.starts + 1) * in_window)
        spans = zip(
            offsets[starts].tolist(),
            (offsets[starts + self.window] - 1).tolist(),
            strict=True,
        )
        digests = b"".join(
            [xxhash.xxh3_128_digest(joined_words[start:end]) for start, end in spans]
        )
        return np.frombuffer(digests, "<i8").reshape(-1, 2)


def _iter_chunks(block: pa.Table) -> Iterator[tuple[pa.RecordBatch, Words, int]]:
    """Yield small batches of documents in key order, each with its words and its word offset in the block."""
    order = pc.sort_indices(block, [("key", "ascending")])
    word_offset = 0
    for batch in split_batches(block.take(order).to_batches()):
        words = Words.split(batch["text"])
        yield batch, words, word_offset
        word_offset += len(words)


def _remove_words(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Return the texts with the flagged words and their trailing whitespace removed."""
    next_starts = np.append(words.starts, len(words.data))[1:]
    ends = np.minimum(next_starts, words.text_offsets[words.owners() + 1])
    removed_byte_indices = concat_ranges(
        words.starts[is_removed], (ends - words.starts)[is_removed]
    )
    offsets = words.text_offsets - np.searchsorted(
        removed_byte_indices, words.text_offsets
    )
    return (
        to_binary_array(np.delete(words.data, removed_byte_indices), offsets)
        .cast(pa.binary())
        .view(pa.string())
    )
