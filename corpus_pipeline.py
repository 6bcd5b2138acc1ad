"""From raw documents to token shards: quality rules, near-deduplication, decontamination, mixing and tokenizing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return rows of ``docs`` with the input schema unchanged, regardless of column names. Every stage accepts empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED --conf spark.riskframe.shards.dir=NEW corpus_pipeline.py DATA
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.decontamination import drop_contaminated
from riskframe.llm.mixing import mix_documents, assign_round_robin_weights
from riskframe.llm.near_duplicates import drop_near_duplicates
from riskframe.llm.quality import drop_low_quality
from riskframe.llm.queries import SOURCE_WEIGHTS, tokenize_and_verify
from riskframe.llm.staging import stage
from riskframe.reporting import log
from riskframe.session import build_session
from riskframe.sources.tables import read_table
from riskframe.storage import new_scratch_path

# New output directory for the shards. If unset, they go to the shared scratch directory, like the staged tables.
SHARD_DIR_CONF_KEY = "spark.riskframe.shards.dir"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents. Null and empty texts count as short."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster and one copy of duplicate rows. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target, preserving ids. Texts with no words are dropped."""
    return mix_documents(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, as token ids, and return each row's shard position and checksum."""
    shard_dir = spark.conf.get(SHARD_DIR_CONF_KEY, None) or new_scratch_path(
        spark, "token-shards"
    )
    log.info("Writing token shards to %s", shard_dir)
    return tokenize_and_verify(docs, shard_dir)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("token_shards", token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
        log.info("After %s: %d rows", name, docs.count())
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    data_dir = parser.parse_args().data
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session("riskframe-corpus"), data_dir)
