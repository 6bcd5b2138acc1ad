"""License detection by canonical digest matching, using only built-in DataFrame functions.

Texts are normalized to remove differences that the SPDX matching guidelines ignore: case, whitespace, punctuation,
copyright lines and spelling variants. The digest of the normalized text is hash-joined to the digests of known license
texts. Matching the full text detects license files; matching whole paragraphs and lines detects embedded notices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from riskframe.llm.documents import select_keyed_texts, replicate_rows
from riskframe.llm.license_catalog import CATEGORIES
from riskframe.operators.joins import Lookup, join_lookups

# Matching "copyright" alone is too broad: a line in a wrapped license may start with "copyright holders".
COPYRIGHT_LINE_PATTERN = r"(?md)^[^\p{L}\p{N}\n]*?(?:copyright:?\h*(?:\(c\)|[©0-9<\[{])|\(c\)\h*[0-9]{4}|©).*?(?=all rights reserved|$)"
RIGHTS_RESERVED = "allrightsreserved"
# Maps spelling variants to their canonical form. Replacements are applied in order, after whitespace is removed.
SPELLING_VARIANTS = {
    "artefact": "artifact",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "labour": "labor",
    "practise": "practice",
    "programme": "program",
    "version": "v",
    "whilst": "while",
    "ence": "ense",
    "gement": "gment",
    "isation": "ization",
    "ise": "ize",
    "ll": "l",
    "ogue": "og",
    "yse": "yze",
}


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each row's ``text`` against the license ``catalog`` (``license_id``, ``category``, ``text``).

    Returns ``doc_id``, the canonical ``digest`` of the full text, the ``license_id`` matching the full text (or null),
    the document's sorted ``licenses`` and their most restrictive ``category`` (or null). If the full text matches a
    license, only that license is reported. Otherwise, all paragraph and line matches are reported.

    Null and empty texts get the digest of the empty string and no license. There is no text length limit. Null IDs and
    duplicate rows are preserved, and empty input gives an empty result. Catalog entries without text or an ID are
    ignored. If several entries share a digest, the lowest license ID is used.
    """
    normalized = select_keyed_texts(docs).select(
        "key", _normalize_text(col("text")).alias("text")
    )
    full_text = _remove_newlines(col("text"))
    lines = split("text", "\n")
    paragraphs = transform(split("text", "\n\n"), _remove_newlines)
    segments = normalized.select(
        "key", posexplode(array_distinct(concat(array(full_text), paragraphs, lines)))
    )
    digests = segments.select(
        "key",
        (col("pos") == 0).alias("entire"),
        _canonical_digest(col("col")).alias("digest"),
    )

    match = struct("strictness", "category", "license_id")
    doc_matches = (
        join_lookups(
            digests, Lookup.measured(_build_digest_lookup(catalog), ["digest"])
        )
        .filter(col("entire") | col("license_id").isNotNull())
        .withColumn("match", when(col("license_id").isNotNull(), match))
        .groupBy("key")
        .agg(
            F.max(when(col("entire"), struct("digest", "match"))).alias("entire"),
            collect_set("match").alias("parts"),
            count_if("entire").alias("n_rows"),
        )
    )
    matches = when(col("entire.match").isNull(), col("parts")).otherwise(
        array("entire.match")
    )
    results = doc_matches.select(
        "key.doc_id",
        "entire.digest",
        "entire.match.license_id",
        sort_array(array_distinct(matches["license_id"])).alias("licenses"),
        array_max(matches)["category"].alias("category"),
        "n_rows",
    )
    return replicate_rows(results, "n_rows")


def _build_digest_lookup(catalog: DataFrame) -> DataFrame:
    category = when(col("category").isin(*CATEGORIES), col("category")).otherwise(
        "unclassified"
    )
    strictness = array_position(lit(list(CATEGORIES)), category)
    entry = struct(
        "license_id", category.alias("category"), strictness.alias("strictness")
    )
    normalized = catalog.select(
        _remove_newlines(_normalize_text(col("text"))).alias("text"),
        entry.alias("entry"),
    )
    valid_entries = normalized.filter("text != '' AND entry.license_id IS NOT NULL")
    deduplicated = valid_entries.groupBy(
        _canonical_digest(col("text")).alias("digest")
    ).agg(F.min("entry").alias("entry"))
    return deduplicated.select("digest", "entry.*")


def _normalize_text(text: Column) -> Column:
    """Lowercase the text, blank out copyright lines, expand ``&`` and keep only letters, digits and newlines."""
    without_copyright = regexp_replace(
        lower(coalesce(text, lit(""))), COPYRIGHT_LINE_PATTERN, ""
    )
    return regexp_replace(
        replace(without_copyright, lit("&"), lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )


def _remove_newlines(squeezed: Column) -> Column:
    return replace(squeezed, lit("\n"))


def _canonical_digest(segment: Column) -> Column:
    # "All rights reserved" is a notice on its own. Next to a license it is part of the copyright line, so strip it.
    canonical = when(segment == RIGHTS_RESERVED, segment).otherwise(
        replace(segment, lit(RIGHTS_RESERVED))
    )
    for variant, replacement in SPELLING_VARIANTS.items():
        canonical = replace(canonical, lit(variant), lit(replacement))
    return sha2(canonical, 256)
