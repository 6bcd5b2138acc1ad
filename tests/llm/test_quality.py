from collections import Counter

from riskframe.llm.quality import QualityRules, drop_low_quality, build_quality_report
from riskframe.llm.queries import repetition_quality
from riskframe.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, random_text, words_of
from tests.support import assert_same_rows, get_physical_plan


def reference_quality_metrics(text, rules=QualityRules()):
    words = words_of(text)
    n_chars = sum(map(len, words))

    def find_dup_ngram_positions(n, include_first):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        seen = set()
        positions = set()
        for i, ngram in enumerate(ngrams):
            if ngram in seen or (include_first and counts[ngram] > 1):
                positions.update(range(i, i + n))
            seen.add(ngram)
        return positions

    line_counts = Counter(line for line in (text or "").split("\n") if words_of(line))
    dup_line_chars = sum(
        (n - 1) * len("".join(words_of(line))) for line, n in line_counts.items()
    )
    dup_ngram_chars = {
        n: sum(len(words[i]) for i in find_dup_ngram_positions(n, False))
        for n in rules.max_dup_ngram_shares
    }
    checks = [
        (dup_line_chars, rules.max_dup_line_share),
        *zip(dup_ngram_chars.values(), rules.max_dup_ngram_shares.values()),
    ]
    n_repeated_words = len(find_dup_ngram_positions(3, True))
    fails_word_rules = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    passes_all_rules = not fails_word_rules and all(
        chars <= max(rules.tolerated_chars, limit * n_chars) for chars, limit in checks
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_metrics = (
        len(words),
        n_chars,
        n_symbols,
        line_counts.total() - len(line_counts),
        n_repeated_words,
        fails_word_rules,
        passes_all_rules,
    )
    return (
        *base_metrics,
        dup_line_chars / (n_chars or 1),
        [chars / (n_chars or 1) for chars in dup_ngram_chars.values()],
    )


def test_metrics_match_reference_implementation(documents):
    rows = EDGE_CASE_ROWS + [
        make_document(100 + seed, random_text(seed, 400, letters="a" * seed + "b"))
        for seed in range(1, 30)
    ]
    actual = build_quality_report(documents(rows)).drop("reason").collect()
    assert_same_rows(
        actual, [(row[0], *reference_quality_metrics(row[1])) for row in rows]
    )


def test_reports_first_failed_rule(documents):
    repeated_text = random_text(0, 35)
    texts_by_reason = {
        "too_short": random_text(1, 49),
        "repeated_words": "to and fro " * 30,
        "duplicate_lines": f"{repeated_text}\n{random_text(2, 75)}\n{repeated_text}",
        "duplicate_5grams": f"{repeated_text} {random_text(2, 75)} {repeated_text}",
        None: f"{random_text(3, 10)}\n{random_text(2, 30)}\n{random_text(3, 10)}",
    }
    report_df = build_quality_report(
        documents(
            [make_document(i, text) for i, text in enumerate(texts_by_reason.values())]
        )
    )
    assert [row.reason for row in report_df.orderBy("doc_id").collect()] == list(
        texts_by_reason
    )


def test_filter_returns_passing_rows_unchanged_without_shuffle(awkward, no_documents):
    filtered_df = drop_low_quality(awkward)
    assert_same_rows(
        filtered_df.collect(),
        [row for row in EDGE_CASE_ROWS if reference_quality_metrics(row[1])[6]],
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert (
        drop_low_quality(no_documents).count()
        == build_quality_report(no_documents).count()
        == 0
    )


def test_high_quality_documents_pass_unless_too_short(spark, medium_dir):
    labeled_report = (
        repetition_quality(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert labeled_report.query("quality == 1 and n_words >= 50").kept.mean() > 0.99
    assert labeled_report.query("quality == 0").kept.mean() < 0.7
