"""Document keys for joining results computed on narrow tables back to the full rows.

A document's ``key`` combines its ID and a hash of its text, so rows with a null or reused ID still get separate
results. Keys sort by ID, with nulls last. Rows with the same ID and text are *duplicate rows*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count,
    explode,
    first,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from riskframe.llm.staging import stage
from riskframe.operators.joins import broadcast_limit

KEY_FIELD_DDL = "key struct<no_id: boolean, doc_id: long, text_hash: long>"
# Estimated size of one key in a broadcast hash table.
KEY_BYTES = 128


def document_key() -> Column:
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    key_fields = (
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64(text).alias("text_hash"),
    )
    return struct(*key_fields).cast(KEY_FIELD_DDL.removeprefix("key ")).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the ``key`` and ``text`` of each document."""
    return docs.select(document_key(), col("text").cast("string").alias("text"))


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Add ``key`` and nest the input columns in ``row`` to avoid name collisions; ``select("row.*")`` restores them."""
    return docs.select(document_key(), struct("*").alias("row"))


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is in the materialized ``keys_df``. Shuffles only if it is too large to broadcast."""
    can_broadcast = keys_df.count() * KEY_BYTES <= broadcast_limit(df.sparkSession)
    return df.join(broadcast(keys_df) if can_broadcast else keys_df, "key", "anti")


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    other_cols = [name for name in df.columns if name != count_col]
    # Explode in two steps, so a row repeated a billion times never needs a billion-element array.
    chunk_size = 2**15
    chunks_df = df.filter(col(count_col) > 0).select(
        *other_cols,
        explode(sequence(col(count_col), lit(1), lit(-chunk_size))).alias(count_col)
    )
    copies = explode(
        array_repeat(lit(0), least(col(count_col), lit(chunk_size)).cast("int"))
    )
    return chunks_df.select(*other_cols, copies.alias(count_col)).drop(count_col)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate by ``key`` and add the count as ``n_rows``. Only keys are shuffled unless there are duplicates."""
    duplicate_keys_df = stage(
        df.groupBy("key").count().filter("count > 1").select("key"), "repeated-keys"
    )
    counted_df = df.withColumn("n_rows", lit(1).cast("long"))
    if duplicate_keys_df.isEmpty():
        return counted_df
    agg_exprs = [first(name).alias(name) for name in df.columns if name != "key"]
    deduped_df = (
        counted_df.join(duplicate_keys_df, "key", "semi")
        .groupBy("key")
        .agg(*agg_exprs, count("*").alias("n_rows"))
    )
    return counted_df.join(duplicate_keys_df, "key", "anti").unionByName(deduped_df)
