"""Quality filters that reject texts that are too short or dominated by duplicate lines and phrases.

The rules follow Rae et al., "Scaling Language Models" (2021), table A1. Each text is evaluated independently using
rolling hashes of its word n-grams, in a single pass with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from riskframe.llm.words import (
    RollingHash,
    Words,
    run_start_mask,
    lengths_to_offsets,
    mix64,
    iter_chunk_slices,
)

SYMBOL_BYTE_MASK = np.array([byte in b"#*$%&|<>" for byte in range(256)])
NON_NEWLINE_MASK = np.arange(256) != ord("\n")
REPEAT_WINDOW = 3

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, reason string, dup_line_share double, dup_ngram_shares array<double>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    Shares are fractions of a text's word characters, counting every occurrence of a line or n-gram after the first.
    Up to ``tolerated_chars`` duplicate characters never violate a share limit, so a short text can repeat its heading
    as a footer.
    """

    min_words: int = 50
    tolerated_chars: int = 120
    max_repeat_word_percent: int = 50
    max_dup_line_share: float = 0.2
    max_dup_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def build_quality_report(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id`` and the fields from :func:`assess_quality` for each row.

    IDs are passed through, so null IDs and duplicate rows need no special handling. Empty input gives an empty report.
    """
    assessed = docs.select(
        "doc_id", assess_quality(col("text"), rules).alias("quality")
    )
    return assessed.select("doc_id", "quality.*")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep rows whose ``text`` passes the rules, preserving all columns. Null and empty texts fail as too short."""
    return docs.filter(assess_quality(col("text"), rules)["kept"])


def assess_quality(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of quality metrics and the filter result for the untruncated text. Null is treated as empty.

    - ``n_words``, ``word_chars``: number of words (split on ASCII whitespace) and their total length in code points.
    - ``n_symbols``: number of characters typical of markup.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by any occurrence of a trigram that appears at least twice.
    - ``base_failed``: whether the text has too few words or too many words in repeated trigrams.
    - ``dup_line_share``, ``dup_ngram_shares``: duplicate character fractions, the latter ordered by ascending n.
    - ``kept``, ``reason``: whether all rules pass, and the first failed rule. A value equal to a threshold passes.
    """

    @arrow_udf(METRICS_SCHEMA)
    def assess_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_assess_chunk(texts[chunk], rules) for chunk in iter_chunk_slices(texts)]
        )

    return assess_texts(text.cast("string"))


def _assess_chunk(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = Words.split(texts)
    word_lengths = _count_code_points(words)
    n_words = words.counts()
    word_chars = words.totals(word_lengths)
    n_dup_lines, dup_line_chars = _count_duplicate_lines(
        Words.split(texts, NON_NEWLINE_MASK), words, word_lengths
    )
    ngram_sizes = sorted(rules.max_dup_ngram_shares)
    occurrence_starts, duplicate_starts = _find_duplicate_ngrams(
        words, {REPEAT_WINDOW, *ngram_sizes}
    )

    n_repeat_words = words.totals(
        words.covered(occurrence_starts[REPEAT_WINDOW], REPEAT_WINDOW)
    )
    dup_chars = {
        n: words.totals(word_lengths * words.covered(duplicate_starts[n], n))
        for n in ngram_sizes
    }

    def char_fraction(n_chars: np.ndarray) -> np.ndarray:
        return n_chars / np.maximum(word_chars, 1)

    def exceeds_limit(n_chars: np.ndarray, limit: float) -> np.ndarray:
        return (n_chars > rules.tolerated_chars) & (char_fraction(n_chars) > limit)

    violations = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_word_percent * n_words,
        "duplicate_lines": exceeds_limit(dup_line_chars, rules.max_dup_line_share),
        **{
            f"duplicate_{n}grams": exceeds_limit(
                dup_chars[n], rules.max_dup_ngram_shares[n]
            )
            for n in ngram_sizes
        },
    }
    violation_matrix = np.array(list(violations.values()))
    passed = ~violation_matrix.any(axis=0)
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(SYMBOL_BYTE_MASK[words.data]), words.text_offsets
            )
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": violations["too_short"] | violations["repeated_words"],
        "kept": passed,
        "reason": pa.array(list(violations)).take(
            pa.array(violation_matrix.argmax(axis=0), mask=passed)
        ),
        "dup_line_share": char_fraction(dup_line_chars),
        "dup_ngram_shares": pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(ngram_sizes),
            np.array(
                [char_fraction(dup_chars[n]) for n in ngram_sizes], float
            ).T.ravel(),
        ),
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_code_points(words: Words) -> np.ndarray:
    """Return each word's length in code points: its byte length minus its UTF-8 continuation bytes."""
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
    return (
        words.ends
        - words.starts
        - np.diff(np.searchsorted(continuation_offsets, words.ends), prepend=0)
    )


def _count_duplicate_lines(
    lines: Words, words: Words, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each text, count the non-blank lines that duplicate an earlier line, and the word characters in them."""
    first_words = np.searchsorted(words.starts, lines.starts)
    end_words = np.searchsorted(words.starts, lines.ends)
    _, is_duplicate = _flag_duplicates(lines.hashes(), lines.owners())
    line_chars = (
        lengths_to_offsets(word_lengths)[end_words]
        - lengths_to_offsets(word_lengths)[first_words]
    )
    return lines.totals(is_duplicate & (end_words > first_words)), lines.totals(
        is_duplicate * line_chars
    )


def _find_duplicate_ngrams(
    words: Words, sizes: set[int]
) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """Find the start positions of n-grams that occur more than once in the same text.

    Returns two dicts keyed by n: all occurrences, and occurrences after the first.
    """
    rolling_hash = RollingHash(words)
    text_indices = words.owners()
    occurrence_starts, duplicate_starts = {}, {}
    starts = np.arange(len(words))
    for n in sorted(sizes):
        # An n-gram can only repeat if its prefix does, so most positions are sorted only once.
        starts = starts[starts + n <= words.word_offsets[text_indices[starts] + 1]]
        is_non_unique, is_duplicate = _flag_duplicates(
            rolling_hash.of(starts, n), text_indices[starts]
        )
        duplicate_starts[n] = starts[is_duplicate]
        occurrence_starts[n] = starts = starts[is_non_unique]
    return occurrence_starts, duplicate_starts


def _flag_duplicates(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks for hashes that repeat within a text: all occurrences, and occurrences after the first."""
    keys = hashes ^ mix64(text_indices.astype(np.uint64))
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    first_indices = np.minimum.reduceat(order, run_starts)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[first_indices] = False
    is_non_unique = is_duplicate.copy()
    is_non_unique[first_indices] = np.diff(run_starts, append=len(keys)) > 1
    return is_non_unique, is_duplicate
