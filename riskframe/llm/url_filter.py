"""URL filtering with an allowlist/blocklist, falling back to association rules for unmatched URLs.

FP-growth mines frequent itemsets of URL tokens associated with a label. Itemsets that meet the support and confidence
thresholds become rules, and a URL is classified by its highest-confidence matching rule (Liu, Hsu and Ma, "Integrating
Classification and Association Rule Mining", 1998). URLs are joined to both kinds of rule through a single inverted
index, which keys listed rules by host and mined rules by their rarest token.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from riskframe.llm.documents import replicate_rows
from riskframe.llm.staging import stage
from riskframe.operators.reshaping import create_literal_table

ALLOW, BLOCK = "allow", "block"
MINED_RULE_SCHEMA = "tokens array<string>, rarest string, verdict string, support double, confidence double"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
SITE_PREFIX = "site="
# Number of labelled rows containing an itemset, and how many of those are labelled unwanted.
COUNT_COLUMNS = ("n", "n_blocked")


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for mining rules from itemsets of at most ``max_rule_tokens`` tokens.

    A rule must correctly classify at least a ``min_support`` fraction of the labelled rows, at least ``min_rows``
    rows, and at least a ``min_confidence`` fraction of the rows it matches. Support and confidence are computed over
    all tokens of every URL.
    """

    min_support: float = 0.002
    min_rows: int = 10
    min_confidence: float = 0.7
    max_rule_tokens: int = 3


def create_listed_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a DataFrame of ``host``, ``path`` and ``verdict`` from entries like ``{"example.com/ads/": "block"}``."""
    if not set(verdicts.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a verdict must be {ALLOW} or {BLOCK}")
    parsed_rules = (
        (*rule.partition("/"), verdict) for rule, verdict in verdicts.items()
    )
    rows = [
        (host, slash + path, verdict) for host, slash, path, verdict in parsed_rules
    ]
    return create_literal_table(spark, rows, "host string, path string, verdict string")


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Tokenize a URL into distinct lowercase words prefixed by component, such as ``host:casino`` or ``path:en``."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine association rules (``MINED_RULE_SCHEMA``) from all rows of ``url`` and the boolean label ``unwanted``.

    Unlabelled rows are ignored, and duplicate rows each count. A rule is pruned if it extends a shorter rule with
    equal or higher confidence. The result is empty if there are too few labelled rows, or none.
    """
    spark = labelled_urls.sparkSession
    examples = labelled_urls.filter(col("unwanted").isNotNull()).groupBy(
        url_tokens(col("url")).alias("tokens")
    )
    examples = examples.agg(
        count("*").alias("n"), count_if("unwanted").alias("n_blocked")
    )
    examples = stage(
        examples.withColumn("url", md5(array_join("tokens", " "))), "url-examples"
    )
    total_rows = examples.agg(F.sum("n")).first()[0]
    if not total_rows or total_rows < config.min_rows:
        return create_literal_table(spark, [], MINED_RULE_SCHEMA)
    min_count = max(config.min_support * total_rows, config.min_rows)

    occurrences = examples.select("url", *COUNT_COLUMNS, explode("tokens"))
    frequent_tokens = stage(
        _filter_by_min_support(_sum_counts(occurrences, "col"), min_count), "url-tokens"
    )
    frequencies = frequent_tokens.select("col", col("n").alias("frequency"))
    sorted_tokens = expr("sort_array(collect_list((frequency, col)), false).col").alias(
        "branch"
    )
    transactions = (
        occurrences.join(frequencies, "col")
        .groupBy("url", *COUNT_COLUMNS)
        .agg(sorted_tokens)
    )
    itemsets = _mine_frequent_itemsets(
        transactions, frequent_tokens, min_count, config.max_rule_tokens
    )

    counts_by_verdict = create_map(
        lit(BLOCK), "n_blocked", lit(ALLOW), col("n") - col("n_blocked")
    )
    rules = (
        itemsets.select(
            "tokens", "n", explode(counts_by_verdict).alias("verdict", "n_right")
        )
        .withColumns(
            {
                "support": col("n_right") / total_rows,
                "confidence": col("n_right") / col("n"),
            }
        )
        .filter(
            (col("n_right") >= min_count) & (col("confidence") >= config.min_confidence)
        )
        .filter(size("tokens") <= config.max_rule_tokens)
        .select(
            sort_array("tokens").alias("tokens"), "verdict", "support", "confidence"
        )
    )
    return stage(_prune_and_index_rules(rules, frequencies), "url-rules")


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Return ``host``, ``path``, ``verdict`` and the matched rules for each row of ``pages`` (``page_id``, ``url``).

    A listed rule matches its host and all subdomains by path prefix. The longest match sets the verdict and is
    returned as ``rule``; ties go to the longer host, then to block. If none matches, the highest-confidence
    ``mined_rule`` applies, with ties going to higher support, then to block. Unmatched URLs get ``default``.

    A null URL, or one without ``://``, has an empty host and path and gets the default. URLs may be of any length.
    Null ids and duplicate rows are preserved. Listed rules containing a null are ignored.
    """
    host = _ascii_lower(col("host"))
    path = col("path")
    name = concat(host, path)
    listed_entry = struct(
        length(name), length(host), "verdict", name.alias("name"), "path"
    ).alias("listed")
    listed_rules = listed_rules.dropna(subset=["host", "path", "verdict"])
    index = listed_rules.select(
        concat(lit(SITE_PREFIX), host).alias("term"), listed_entry
    )
    mined_entry = struct("confidence", "support", "verdict", "tokens").alias("mined")
    index = index.unionByName(
        mined_rules.select(col("rarest").alias("term"), mined_entry),
        allowMissingColumns=True,
    )
    max_depth = listed_rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1

    url = col("url").cast("string")
    parsed_urls = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        url_tokens(url).alias("tokens"),
    )
    site_terms = (
        concat(lit(SITE_PREFIX), substring_index("host", ".", -n))
        for n in range(1, max_depth + 1)
    )
    # The empty term is a sentinel that never matches the index, so the left join emits it exactly once per input row.
    terms = parsed_urls.withColumn(
        "term", explode(concat(array(lit(""), *site_terms), "tokens"))
    )
    best_matches = (
        terms.join(stage(index, "url-index"), "term", "left")
        .filter("term = '' OR listed IS NOT NULL OR mined IS NOT NULL")
        .groupBy("page_id", "host", "path", xxhash64("tokens"))
        .agg(
            F.max(when(startswith("path", "listed.path"), col("listed"))).alias(
                "listed"
            ),
            F.max(
                when(size(array_except("mined.tokens", "tokens")) == 0, col("mined"))
            ).alias("mined"),
            count_if(col("term") == "").alias("n_rows"),
        )
    )
    classified_urls = best_matches.select(
        "page_id",
        "host",
        "path",
        col("listed.name").alias("rule"),
        coalesce("listed.verdict", "mined.verdict", lit(default)).alias("verdict"),
        array_join("mined.tokens", " & ").alias("mined_rule"),
        "mined.confidence",
        "n_rows",
    )
    return replicate_rows(classified_urls, "n_rows")


def _mine_frequent_itemsets(
    transactions: DataFrame, tokens: DataFrame, min_count: float, max_tokens: int
) -> DataFrame:
    """Return the frequent itemsets of up to ``max_tokens`` ``tokens``, with exact counts in ``COUNT_COLUMNS``.

    MLlib's FP-growth enumerates every subset of a frequent transaction, which is intractable for long URLs. Here the
    FP-trees are DataFrames and each pass extends all itemsets by one token, so mining can stop at any length. Each
    row is a node in an itemset's conditional tree, and ``branch`` holds its prefix path of more frequent tokens.

    An itemset is not extended with a token present in all its rows, since that cannot improve any rule's confidence.
    """
    itemsets = frontier = tokens.select(array("col").alias("tokens"), *COUNT_COLUMNS)
    branches = transactions.withColumn("tokens", array().cast("array<string>"))
    extended_tokens = array_append("tokens", col("col")).alias("tokens")
    for _ in range(1, max_tokens):
        exploded = branches.select(
            "tokens", "branch", *COUNT_COLUMNS, posexplode("branch")
        ).filter("pos > 0")
        nodes = exploded.select(
            extended_tokens,
            F.slice("branch", 1, col("pos")).alias("branch"),
            *COUNT_COLUMNS,
        )
        nodes = stage(_sum_counts(nodes, "tokens", "branch"), "url-trees")

        candidates = _filter_by_min_support(
            _sum_counts(
                nodes.select("tokens", *COUNT_COLUMNS, explode("branch")),
                "tokens",
                "col",
            ),
            min_count,
        )
        candidates = candidates.join(
            frontier.select("tokens", col("n").alias("n_without")), "tokens"
        )
        extensions = stage(candidates.filter("n < n_without"), "url-patterns")
        frontier = extensions.select(extended_tokens, *COUNT_COLUMNS)
        itemsets = itemsets.union(frontier)

        extension_tokens = extensions.groupBy("tokens").agg(
            collect_list("col").alias("usable")
        )
        branches = nodes.join(extension_tokens, "tokens").withColumn(
            "branch", array_intersect("branch", "usable")
        )
    return itemsets


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))


def _filter_by_min_support(counts: DataFrame, min_count: float) -> DataFrame:
    """Keep itemsets whose support count for either verdict is at least ``min_count``."""
    return counts.filter(
        greatest("n_blocked", col("n") - col("n_blocked")) >= min_count
    )


def _prune_and_index_rules(rules: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Keep rules in which every token improves confidence, and add each rule's rarest token as its index key."""
    parent_rules = rules.select(
        col("tokens").alias("rest"), "verdict", col("confidence").alias("without")
    )
    rule_tokens = rules.select("*", explode("tokens")).withColumn(
        "rest", array_remove("tokens", col("col"))
    )
    return (
        rule_tokens.join(frequencies, "col")
        .join(parent_rules, ["rest", "verdict"], "left")
        .groupBy(*rules.columns)
        .agg(
            F.min(struct("frequency", "col"))["col"].alias("rarest"),
            F.max("without").alias("without"),
        )
        .filter(col("without").isNull() | (col("confidence") > col("without")))
        .select("tokens", "rarest", "verdict", "support", "confidence")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
