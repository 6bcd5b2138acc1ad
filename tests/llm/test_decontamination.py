import math
import re
from collections import defaultdict

import pytest

from riskframe.llm import bloom
from riskframe.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from riskframe.operators.joins import BROADCAST_SETTING
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_ROWS,
    PASSAGE,
    make_document,
    apply_random_edits,
    random_text,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string, phrase int"
ITEMS = [
    (9, PASSAGE, 0),
    (10, "... " + ", ".join(PASSAGE.split()[20:33]), 0),
    (10, "One!", 0),
    *[(11, "la " * 12, 0)] * 2,
    (12, "A line with SYMBOLS; a line, with", 0),
    (13, "too short to be found", 0),
    (14, None, 0),
    (15, "?!", 0),
    (None, "😀", 0),
]


def tokenize_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )
    )


def build_ngram_index(items):
    ngram_index = defaultdict(set)
    for item_id, text, _ in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(
                "" if item_id is None else str(item_id)
            )
    return ngram_index


def reference_report(rows, items):
    ngram_index = build_ngram_index(items)
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        matched_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        yield doc_id, len(words), len(matched_positions), sorted(item_ids)


def test_report_matches_reference_implementation(table, awkward):
    report_df = find_contamination(awkward, table(ITEM_SCHEMA, ITEMS)).report()
    assert_same_rows(report_df.collect(), reference_report(EDGE_CASE_ROWS, ITEMS))


def test_saturated_bloom_filter_and_shuffle_joins_do_not_affect_results(
    table, documents, configure, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_SETTING, "0")
    rows = EDGE_CASE_ROWS[:-1]
    clean_rows = [
        row
        for row, (_, _, n_matched, _) in zip(
            rows, reference_report(rows, ITEMS), strict=True
        )
        if not n_matched
    ]
    assert_same_rows(
        drop_contaminated(documents(rows), table(ITEM_SCHEMA, ITEMS)).collect(),
        clean_rows,
    )


def test_partial_containment_matches_brute_force_search(table, documents):
    item = random_text(0, 12)
    config = MatchConfig(window=12, shingle=2, min_containment=0.6)
    variants = [
        apply_random_edits(item, seed % 4, seed).replace(
            f"edit{seed}", "new " * (seed % 3)
        )
        for seed in range(36)
    ]
    rows = [
        make_document(
            i, f"{random_text(i + 1, i % 5)} {variant} {random_text(i + 99, i % 2)}"
        )
        for i, variant in enumerate(variants)
    ]
    min_matches = math.ceil(0.6 * 11)
    item_words = tokenize_words(item)

    def count_matching_shingles(span):
        search_ranges = [
            range(max(i - (11 - min_matches), 0), min(i + (11 - min_matches), 10) + 1)
            for i in range(11)
        ]
        return sum(
            any(span[j : j + 2] == item_words[i : i + 2] for j in positions)
            for i, positions in enumerate(search_ranges)
        )

    tokenized_docs = [tokenize_words(row[1]) for row in rows]
    spans = [
        (doc_id, start, words[start : start + 12])
        for doc_id, words in enumerate(tokenized_docs)
        for start in range(len(words) - 11)
    ]
    expected = [
        (doc_id, start)
        for doc_id, start, span in spans
        if count_matching_shingles(span) >= min_matches
    ]
    actual_df = find_contamination(
        documents(rows), table(ITEM_SCHEMA, [(1, item, 0)]), config
    ).spans
    assert 0 < len({doc_id for doc_id, _ in expected}) < len(rows)
    assert_same_rows(actual_df.select("key.doc_id", "start").collect(), expected)


def test_handles_empty_input(table, awkward, no_documents):
    assert (
        find_contamination(no_documents, table(ITEM_SCHEMA, ITEMS)).report().count()
        == 0
    )
    assert drop_contaminated(awkward, table(ITEM_SCHEMA, [])).count() == len(
        EDGE_CASE_ROWS
    )


def test_rejects_invalid_min_containment():
    with pytest.raises(ValueError, match="min_containment"):
        MatchConfig(min_containment=0)
