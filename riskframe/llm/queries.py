"""Queries that run each corpus operator on its full input table with production settings.

The data directory contains ``documents``, ``benchmark``, ``pages`` and ``labels`` as ``<name>.parquet``. Queries write
their files to a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL,
``sql/<query>.sql`` provides the DuckDB equivalent, which the tests validate the query against.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
)

from riskframe.llm.decontamination import find_contamination
from riskframe.llm.language import fit_language_model, identify_languages
from riskframe.llm.license_catalog import load_builtin_licenses
from riskframe.llm.licenses import scan_licenses
from riskframe.llm.mixing import plan_mix, assign_round_robin_weights
from riskframe.llm.near_duplicates import find_near_duplicates
from riskframe.llm.quality import build_quality_report
from riskframe.llm.substrings import remove_repeated_passages
from riskframe.llm.token_shards import (
    read_token_shards,
    resolve_tokenizer_path,
    write_token_shards,
)
from riskframe.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    create_listed_rules,
    mine_rules,
)
from riskframe.llm.warc import read_warc, resolve_revisits, write_warc
from riskframe.sources.tables import read_table
from riskframe.storage import new_scratch_path

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER, END_ID = "byte_bpe_50k.json", 0


def get_equivalent_sql(query_name: str) -> str:
    """Return the DuckDB SQL that produces the same rows as the named query."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    report = find_contamination(docs, benchmark).report()
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to rules mined from the labels.

    Pages are joined to labels by id. A page is unwanted if it is labelled low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_unwanted = (col("quality") == 0) | (col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").select(
        col("doc_id").alias("page_id"), is_unwanted.alias("unwanted")
    )
    return classify_urls(
        pages,
        create_listed_rules(spark, URL_RULES),
        mine_rules(pages.join(labels, "page_id")),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repetition metrics and quality verdict for each document."""
    report = build_quality_report(read_table(spark, data_dir, "documents"))
    return report.withColumn("dup_ngram_share", array_max("dup_ngram_shares")).drop(
        "dup_ngram_shares"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with round-robin ``SOURCE_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's retained document."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% of documents marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matched or referenced licences, comma-separated, and the most restrictive category."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), load_builtin_licenses(spark)
    )
    return scanned.withColumn("licenses", array_join("licenses", ","))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each record with its payload size and digest."""
    output_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    size = octet_length("payload").cast("long")
    digest = sha2("payload", 256)
    return resolve_revisits(
        read_warc(spark, output_dir),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, read them back, and return their offsets, token counts and checksums."""
    return tokenize_and_verify(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "token-shards"),
    )


def tokenize_and_verify(docs: DataFrame, output_dir: str) -> DataFrame:
    """Run the same round trip as :func:`token_round_trip` on ``docs``, writing to a new directory ``output_dir``."""
    write_token_shards(docs, output_dir, resolve_tokenizer_path(TOKENIZER), END_ID)
    stored_docs = read_token_shards(docs.sparkSession, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's removed word count and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), keep_spacing=False
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
