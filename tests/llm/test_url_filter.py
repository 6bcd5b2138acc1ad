"""Tests for URL filtering. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from riskframe.llm.queries import URL_RULES, url_verdicts
from riskframe.llm.url_filter import (
    MINED_RULE_SCHEMA,
    RuleMiningConfig,
    classify_urls,
    create_listed_rules,
    mine_rules,
    url_tokens,
)
from riskframe.sources.tables import read_table
from tests.llm.corpus import random_text
from tests.support import assert_same_rows

LABELLED_SCHEMA = "page_id long, url string, unwanted boolean"
MINING = RuleMiningConfig(min_support=0.02, min_confidence=0.8, max_rule_tokens=2)


def make_labelled_urls(seed, n_rows):
    """Yield URLs labelled unwanted when they contain both "free" and "spins", flipping about 1 in 30 labels."""
    rng = random.Random(seed)
    for page_id in range(n_rows):
        host = rng.choice(["free", "news", "shop"])
        path = rng.choice(["spins", "recipes", "maps"])
        unwanted = ((host, path) == ("free", "spins")) != (rng.random() < 1 / 30)
        yield page_id, f"https://{host}.example/{path}/{page_id}?{rng.choice(['a', 'b'])}=1", unwanted


@pytest.fixture(scope="module")
def labelled(table):
    return table(
        LABELLED_SCHEMA,
        [
            *make_labelled_urls(0, 900),
            (None, "https://free.example/spins", None),
            (None, None, True),
        ],
    )


@pytest.fixture(scope="module")
def mined(labelled):
    return mine_rules(labelled, MINING)


def test_longest_matching_listed_rule_takes_precedence(spark, table):
    long_host = random_text(0, 100_000).replace(" ", ".") + ".net"
    cases = [
        (
            "http://A.Example.NET/en/1?x=/#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("://net/a\nb://c.org/fr/", "net", "/a\nb://c.org/fr/", "net/", "block"),
        (
            "ftp://É.example.com/de/#top",
            "É.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("https://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        *[("example.net/", "", "", None, "allow")] * 2,
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = table(
        "page_id long, url string, host int, verdict int",
        [(None, case[0], 0, 0) for case in cases],
    )
    classified_df = classify_urls(
        pages_df, create_listed_rules(spark, URL_RULES), table(MINED_RULE_SCHEMA, [])
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict").collect(),
        [case[1:] for case in cases],
    )


def test_ties_prefer_longer_host_then_block_verdict(table):
    rules = [
        ("a.bc", "/", "allow"),
        ("bc", "/xy", "block"),
        ("d", "", "allow"),
        ("D", "", "block"),
        ("d", None, None),
    ]
    pages_df = table(
        "page_id long, url string", [(1, "http://a.bc/xy"), (2, "http://d")]
    )
    classified_df = classify_urls(
        pages_df,
        table("host string, path string, verdict string", rules),
        table(MINED_RULE_SCHEMA, []),
    )
    assert_same_rows(
        classified_df.select("rule", "verdict").collect(),
        [("a.bc/", "allow"), ("d", "block")],
    )


def test_mined_rules_match_brute_force(labelled, mined):
    rows = (
        labelled.dropna(subset="unwanted")
        .select(url_tokens(col("url")), "unwanted")
        .collect()
    )
    matches = Counter(
        (tokens, "block" if unwanted else "allow")
        for row_tokens, unwanted in rows
        for size in (1, 2)
        for tokens in combinations(sorted(row_tokens), size)
    )
    confidences = {
        rule: n / (matches[rule[0], "allow"] + matches[rule[0], "block"])
        for rule, n in matches.items()
    }
    expected = [
        (list(tokens), verdict, matches[tokens, verdict] / len(rows), confidence)
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= MINING.min_confidence
        and matches[tokens, verdict] >= MINING.min_support * len(rows)
        if len(tokens) == 1
        or all(confidence > confidences[(token,), verdict] for token in tokens)
    ]
    assert_same_rows(mined.drop("rarest").collect(), expected)


def test_mined_rules_generalize_and_listed_rules_take_precedence(spark, table, mined):
    holdout_df = table(LABELLED_SCHEMA, list(make_labelled_urls(1, 300)))
    listed_rules_df = create_listed_rules(spark, {"free.example/spins/1": "allow"})
    result_pdf = (
        classify_urls(holdout_df, listed_rules_df, mined)
        .join(holdout_df, "page_id")
        .toPandas()
    )
    assert ((result_pdf.verdict == "block") == result_pdf.unwanted)[
        result_pdf.rule.isna()
    ].mean() > 0.93
    assert set(result_pdf.mined_rule[result_pdf.verdict == "block"]) == {
        "host:free & path:spins"
    }
    assert set(result_pdf.verdict[result_pdf.rule.notna()]) == {"allow"}


def test_frequent_url_with_many_tokens_is_mined_in_bounded_time_and_blocked(
    spark, table
):
    url = "http://spam.example/" + "/".join("w" * n for n in range(1, 60))
    rules_df = mine_rules(
        table(
            LABELLED_SCHEMA,
            [(1, url, True)] * 50 + [(2, "http://fine.example/", False)] * 100,
        )
    )
    assert rules_df.where("verdict = 'block' AND confidence = 1").count() == 60
    assert [row.tokens for row in rules_df.where("verdict = 'allow'").collect()] == [
        ["host:fine"]
    ]
    classified_df = classify_urls(
        table("page_id long, url string", [(1, url)]),
        create_listed_rules(spark, {}),
        rules_df,
    )
    assert classified_df.first().verdict == "block"


@pytest.mark.parametrize("max_rule_tokens", [3, 4])
def test_mined_rules_for_long_urls_match_brute_force(table, max_rule_tokens):
    rng = random.Random(0)
    config = RuleMiningConfig(max_rule_tokens=max_rule_tokens)
    rows = []
    matches = Counter()
    for page_id in range(300):
        words = set(rng.sample("abcdefghijklmn", rng.choice([3, 7, 12])))
        words |= {"x", "y"} if "a" in words else {"y"}
        unwanted = ({"a", "b", "c"} <= words) != (rng.random() < 0.1)
        rows.append((page_id, "file:///" + "/".join(sorted(words)), unwanted))
        for size in range(1, max_rule_tokens + 1):
            itemsets = combinations(sorted(f"path:{word}" for word in words), size)
            matches.update(
                (tokens, "block" if unwanted else "allow") for tokens in itemsets
            )
    confidences = {
        rule: n / (matches[rule[0], "allow"] + matches[rule[0], "block"])
        for rule, n in matches.items()
    }
    expected = {
        (tokens, verdict, matches[tokens, verdict] / len(rows), confidence)
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= config.min_confidence
        and matches[tokens, verdict] >= config.min_rows
        if all(
            confidence > confidences.get((subset, verdict), 0)
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }
    assert max(len(rule[0]) for rule in expected) == max_rule_tokens
    actual = mine_rules(table(LABELLED_SCHEMA, rows), config).drop("rarest").collect()
    assert sorted(
        (tuple(tokens), *other_fields) for tokens, *other_fields in actual
    ) == sorted(expected)


def test_handles_empty_input(spark, table):
    empty_df = table(LABELLED_SCHEMA, [])
    assert (
        classify_urls(
            empty_df, create_listed_rules(spark, {}), mine_rules(empty_df)
        ).count()
        == 0
    )


def test_query_classifies_every_page(spark, medium_dir):
    result_pdf = url_verdicts(spark, medium_dir).toPandas()
    assert (
        result_pdf.page_id.nunique()
        == len(result_pdf)
        == read_table(spark, medium_dir, "pages").count()
    )
    assert (result_pdf.rule.map(URL_RULES) == result_pdf.verdict)[
        result_pdf.rule.notna()
    ].all()
