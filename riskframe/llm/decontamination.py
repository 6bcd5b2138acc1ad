"""Benchmark decontamination using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of positional word shingles. A matching document span can miss at most
``slack`` of them, so it must contain one of any ``slack + 1``. Only the ``slack + 1`` rarest in the corpus are joined
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).

1. Scan the corpus to count each benchmark shingle, then rank each window's shingles by frequency.
2. Scan again to extract occurrences of the prefix shingles with their surrounding context.
3. Join the occurrences to the windows and prune candidate spans by length and position.
4. Verify containment on the actual words, so hash collisions cannot cause false matches.

Full texts are never shuffled. Only Bloom filters of bounded size are broadcast, so the benchmark can be any size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
)

from riskframe.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from riskframe.llm.documents import (
    KEY_FIELD_DDL,
    wrap_rows_with_key,
    select_keyed_texts,
    anti_join_keys,
)
from riskframe.llm.staging import stage, stage_with_cleanup
from riskframe.llm.words import (
    ALPHANUMERIC_MASK,
    RollingHash,
    Words,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
)

PROBE_SCHEMA = f"{KEY_FIELD_DDL}, n_words long, shingle long, position long, context_start long, context string"
PROBES_PER_BATCH = 2**16


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching benchmark text.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It matches a document span
    of equal length that contains at least a ``min_containment`` fraction of its shingles. A shingle's position can
    shift by up to the number of shingles allowed to be missing, so the default of 1 requires an exact word match.
    """

    window: int = 10
    shingle: int = 5
    min_containment: float = 1.0

    def __post_init__(self):
        if self.window < 1 or self.shingle < 1 or not 0 < self.min_containment <= 1:
            raise ValueError(
                "window and shingle must be positive, and min_containment above 0 and at most 1"
            )

    def slack(self, n_shingles: int) -> int:
        """Return the maximum number of a window's shingles that can be missing from a matching span."""
        return n_shingles - max(
            math.ceil(round(self.min_containment * n_shingles, 9)), 1
        )


@dataclass(frozen=True)
class ContaminationResult:
    """Benchmark matches found in a corpus.

    ``documents`` has the ``key`` and ``n_words`` of every row. ``spans`` has the ``key``, the ``start`` and ``length``
    in words, and the window's ``phrase`` for every match. ``items`` maps each ``phrase`` to its ``item_id`` values.
    """

    documents: DataFrame
    spans: DataFrame
    items: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` (words covered by matches) and sorted ``item_ids`` for each row."""
        end = col("start") + col("length")
        preceding_window = (
            Window.partitionBy("key")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        n_new_words = greatest(
            end - greatest("start", F.max(end).over(preceding_window)), lit(0)
        )
        hits_df = (
            self.spans.withColumn("new", n_new_words)
            .groupBy("key")
            .agg(F.sum("new").alias("n_hit"))
        )
        matched_items_df = (
            self.spans.select("key", "phrase").distinct().join(self.items, "phrase")
        )
        item_ids_df = matched_items_df.groupBy("key").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        return self.documents.join(
            stage(hits_df.join(item_ids_df, "key"), "benchmark-hits"), "key", "left"
        ).select(
            "key.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> ContaminationResult:
    """Find windows of ``benchmark`` (``item_id``, ``text``) in the full texts of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. Null and empty texts
    have no words and never match. Item IDs are cast to strings, with null treated as an empty string, and rows that
    share an item ID form one item. Duplicate documents get identical results, with or without an ID. An empty
    benchmark produces no matches. Frequency ties affect only which shingle is joined, never the result.
    """
    items_df = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        col("text").cast("string").alias("text"),
    )
    extract_windows = partial(_extract_windows, matching=matching)
    windows_df = items_df.mapInArrow(
        extract_windows,
        "item_id string, phrase string, length long, slack long, shingles array<long>",
    )
    windows_df = stage(windows_df.distinct(), "benchmark-windows")
    # Short items produce shorter shingles. There are at most ``matching.shingle`` distinct sizes to collect.
    sizes = [
        size
        for (size,) in windows_df.select(least("length", lit(matching.shingle)))
        .distinct()
        .collect()
    ]

    texts_df = select_keyed_texts(docs)
    prefixes_df = stage(
        _select_rarest_shingles(windows_df, texts_df, sizes), "benchmark-prefixes"
    )
    probe_documents = partial(
        _probe_documents,
        wanted=broadcast_bloom_filter(prefixes_df, "shingle"),
        sizes=sizes,
        matching=matching,
    )
    probes_df = stage(
        texts_df.mapInArrow(probe_documents, PROBE_SCHEMA), "benchmark-probes"
    )
    spans_df = _verify_candidate_spans(probes_df.join(prefixes_df, "shingle"), matching)
    return ContaminationResult(
        probes_df.filter(col("shingle").isNull()).select("key", "n_words"),
        stage(spans_df, "benchmark-spans"),
        windows_df.select("phrase", "item_id"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows matched by :func:`find_contamination`, preserving all input columns."""

    def find_contaminated_keys() -> DataFrame:
        return (
            find_contamination(docs, benchmark, matching).spans.select("key").distinct()
        )

    return anti_join_keys(
        wrap_rows_with_key(docs),
        stage_with_cleanup(find_contaminated_keys, "contaminated"),
    ).select("row.*")


def _select_rarest_shingles(
    windows_df: DataFrame, texts_df: DataFrame, sizes: list[int]
) -> DataFrame:
    """Select each window's ``slack + 1`` shingles with the lowest corpus frequency, and their ``offset`` in it."""
    window_cols = ["phrase", "length", "slack"]
    shingles_df = windows_df.select(
        *window_cols, posexplode("shingles").alias("offset", "shingle")
    )
    count_shingles = partial(
        _count_shingles,
        wanted=broadcast_bloom_filter(shingles_df, "shingle"),
        sizes=sizes,
    )
    partial_counts_df = texts_df.select("text").mapInArrow(
        count_shingles, "shingle long, n long"
    )
    counts_df = partial_counts_df.groupBy("shingle").agg(F.sum("n").alias("n"))
    frequencies_df = shingles_df.distinct().join(
        stage(counts_df, "shingle-counts"), "shingle", "left"
    )
    rank_window = Window.partitionBy("phrase").orderBy(
        col("n").asc_nulls_first(), "shingle", "offset"
    )
    return (
        frequencies_df.withColumn("rank", row_number().over(rank_window))
        .filter("rank <= slack + 1")
        .drop("rank", "n")
    )


def _verify_candidate_spans(
    candidates_df: DataFrame, matching: MatchConfig
) -> DataFrame:
    length = col("length")
    slack = col("slack")
    position = col("position")
    size = least(length, lit(matching.shingle))
    max_offset = length - size
    # A span must fit in the document and contain the joined shingle within ``slack`` positions of its window offset.
    min_start = greatest(
        position - col("offset") - slack, position - max_offset, lit(0)
    )
    max_start = least(
        position - col("offset") + slack, position, col("n_words") - length
    )
    pruned_df = candidates_df.filter(
        (col("n_words") >= length) & (min_start <= max_start)
    )
    spans_df = pruned_df.withColumn(
        "start", explode(sequence(min_start, max_start))
    ).withColumns(
        {
            "found": _slice_words(
                split("context", " "), col("start") - col("context_start"), length
            ),
            "sought": split("phrase", " "),
        }
    )

    def contains_shingle(offset: Column) -> Column:
        allowed_positions = sequence(
            greatest(offset - slack, lit(0)), least(offset + slack, max_offset)
        )
        return exists(
            allowed_positions,
            lambda pos: _slice_words(col("found"), pos, size)
            == _slice_words(col("sought"), offset, size),
        )

    n_matched = F.size(F.filter(sequence(lit(0), max_offset), contains_shingle))
    return (
        spans_df.filter(n_matched + slack > max_offset)
        .select("key", "start", "length", "phrase")
        .distinct()
    )


def _slice_words(words: Column, start: Column, length: Column) -> Column:
    return F.slice(words, (start + 1).cast("int"), length.cast("int"))


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), ALPHANUMERIC_MASK)


def _extract_windows(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    slack_lookup = np.array([matching.slack(n) for n in range(matching.window + 1)])
    for batch in split_batches(batches):
        words = _split_words(batch["text"])
        row_indices, starts, lengths = words.windows_or_whole(matching.window)
        sizes = np.minimum(lengths, matching.shingle)
        n_shingles = lengths - sizes + 1
        shingles = RollingHash(words).of(
            concat_ranges(starts, n_shingles), np.repeat(sizes, n_shingles)
        )
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(row_indices),
                "phrase": words.phrases(concat_ranges(starts, lengths), lengths),
                "length": lengths,
                "slack": slack_lookup[n_shingles],
                "shingles": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_shingles), shingles.view(np.int64)
                ),
            }
        )


def _filter_shingles(
    words: Words, wanted: Broadcast, sizes: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the size, start positions and hashes of shingles that pass the Bloom filter, in bounded batches."""
    rolling_hash = RollingHash(words)
    for size in sizes:
        starts = words.window_starts(size)
        hashes = rolling_hash.of(starts, size)
        candidate_indices = probe_bloom_filter(wanted.value, hashes)
        for batch_start in range(0, len(candidate_indices), PROBES_PER_BATCH):
            batch_indices = candidate_indices[
                batch_start : batch_start + PROBES_PER_BATCH
            ]
            yield size, starts[batch_indices], hashes[batch_indices].view(np.int64)


def _count_shingles(
    batches: Iterable[pa.RecordBatch], wanted: Broadcast, sizes: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for _, _, hashes in _filter_shingles(
            _split_words(batch["text"]), wanted, sizes
        ):
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "n"]
            )


def _probe_documents(
    batches: Iterable[pa.RecordBatch],
    wanted: Broadcast,
    sizes: list[int],
    matching: MatchConfig,
) -> Iterator[pa.RecordBatch]:
    """Emit one row with a null shingle per document, plus one row per candidate occurrence of a prefix shingle."""
    col_names = ["key", "n_words", "shingle", "position", "context_start", "context"]
    for batch in split_batches(batches):
        words = _split_words(batch["text"])
        null_columns = [
            pa.nulls(len(batch), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.int64(), pa.string())
        ]
        yield pa.record_batch([batch["key"], words.counts(), *null_columns], col_names)
        for size, starts, hashes in _filter_shingles(words, wanted, sizes):
            row_indices = np.searchsorted(words.word_offsets, starts, side="right") - 1
            doc_starts = words.word_offsets[row_indices]
            doc_ends = words.word_offsets[row_indices + 1]
            # A shingle shorter than the configured size covers a whole item, so it needs no surrounding context.
            margin = matching.window - size if size == matching.shingle else 0
            context_starts = np.maximum(starts - margin, doc_starts)
            context_lengths = (
                np.minimum(starts + size + margin, doc_ends) - context_starts
            )
            context = words.phrases(
                concat_ranges(context_starts, context_lengths), context_lengths
            )
            columns = [
                batch["key"].take(row_indices),
                doc_ends - doc_starts,
                hashes,
                starts - doc_starts,
                context_starts - doc_starts,
                context,
            ]
            yield pa.record_batch(columns, col_names)
