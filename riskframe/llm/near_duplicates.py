"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets collapse into one *node*. Nodes whose sketches match in a band share a *bucket*.
The result is equivalent to comparing the full sets of every pair of nodes in a bucket, without enumerating the pairs:

1. Compare each node with the two anchors of each of its buckets. This is linear and connects most of any large cluster.
2. In buckets that still contain multiple components, prune nodes whose component shares too few shingles with other
   components to reach the threshold. This eliminates buckets of unrelated texts that only share boilerplate.
3. Merge buckets with the same lowest node ID into a *pool*, since they mostly contain the same nodes. Split each pool's
   remaining nodes into bounded-size blocks. Each task compares two blocks that could produce a new edge and returns a
   spanning forest.

Shingles are compared as 64-bit hashes. Full sets are only materialized for nodes that share a bucket.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from riskframe.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from riskframe.llm.components import connected_components, relabel
from riskframe.llm.documents import (
    KEY_FIELD_DDL,
    deduplicate_with_counts,
    wrap_rows_with_key,
    select_keyed_texts,
    anti_join_keys,
)
from riskframe.llm.similarity import (
    SimilarityConfig,
    label_components,
    pairwise_intersection_sizes,
    compute_shingle_sets,
)
from riskframe.llm.staging import stage, stage_with_cleanup
from riskframe.llm.words import split_batches
from riskframe.operators.ordering import running_totals

# Maximum nodes and shingles per block. The shingle limit excludes the block's last node.
BLOCK_NODES = 2**10
SHINGLES_PER_BLOCK = 2**19


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ID in the component) and ``kept`` for each row.

    Texts are split on ASCII whitespace and are never truncated. Texts that are null or have no words match nothing.
    Matching uses only the text, so rows with the same ID may belong to different components. Each component keeps the
    document with the lowest ID; null IDs sort last, and a hash of the text breaks ties. Duplicate rows get identical
    results. Empty input gives an empty result.
    """
    return stage_with_cleanup(
        lambda: _cluster_documents(docs, similarity), "groups"
    ).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        (col("key") == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, preserving all columns and removing exact duplicates."""
    duplicate_keys = stage_with_cleanup(
        lambda: _cluster_documents(docs, similarity)
        .filter("key != leader")
        .select("key"),
        "near-duplicates",
    )
    return anti_join_keys(
        deduplicate_with_counts(wrap_rows_with_key(docs)), duplicate_keys
    ).select("row.*")


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and the key of its component's representative (``leader``)."""
    texts = select_keyed_texts(docs)
    sketch_batches = partial(_compute_sketches, similarity=similarity)
    sketches = texts.mapInArrow(
        sketch_batches, f"{KEY_FIELD_DDL}, size long, digest binary, bands array<long>"
    )
    sketches = stage(sketches, "sketches")
    unique_sketches = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min(struct("key", "size", "bands")).alias("first"))
    )
    nodes = stage(
        unique_sketches.select(
            monotonically_increasing_id().alias("node"), "digest", "first.*"
        ),
        "nodes",
    )

    members = _find_bucket_members(nodes)
    shingle_sets = _load_shingle_sets(
        texts, nodes.join(members.select("node").distinct(), "node"), similarity
    )
    anchor_components = connected_components(
        _find_anchor_edges(members, shingle_sets, similarity)
    )
    unresolved = _find_unresolved_nodes(
        relabel(members.withColumn("component", col("node")), anchor_components),
        shingle_sets,
        similarity,
    )
    block_components = connected_components(
        _find_block_edges(unresolved, shingle_sets, similarity)
    )

    labelled = nodes.select("digest", "key", col("node").alias("component"))
    labelled = stage(
        relabel(relabel(labelled, anchor_components), block_components), "components"
    )
    representatives = stage(
        labelled.groupBy("component").agg(F.min("key").alias("leader")), "leaders"
    )
    clustered = sketches.join(
        labelled.drop("key").join(representatives, "component"), "digest", "left"
    )
    return clustered.select("key", "size", coalesce("leader", "key").alias("leader"))


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket, along with the bucket's ``n_members`` and ``anchors``.

    One anchor is arbitrary, so it is likely to be typical of the bucket. The other has the smallest shingle set: if a
    text made of shared boilerplate plus unique words matches any member, it also matches this anchor.
    """
    node_buckets = nodes.select("node", "size", explode("bands").alias("bucket"))
    # Break size ties with a hash-based fraction so that buckets with the same members choose the same anchor.
    size_sort_key = col("size") + pmod(xxhash64("node"), lit(2**16)) / 2**16
    anchors = array(F.min("node"), min_by("node", size_sort_key))
    buckets = node_buckets.groupBy("bucket").agg(
        count("*").alias("n_members"), anchors.alias("anchors")
    )
    shared_buckets = stage(buckets.filter("n_members > 1"), "buckets")
    return stage(node_buckets.join(shared_buckets, "bucket"), "bucket-members")


def _load_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` for the given nodes, using a Bloom filter to drop most other texts before the join."""
    nodes = stage(nodes.select("node", "key"), "candidates")
    bloom_filter = broadcast_bloom_filter(nodes, "key.text_hash")

    def prefilter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["key"].field("text_hash").to_numpy().view(np.uint64)
            yield batch.take(probe_bloom_filter(bloom_filter.value, hashes))

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(batch["text"], similarity.shingle)
            ]
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
                }
            )

    # Use a sort-merge join: a broadcast join would run both Arrow steps in one task, requiring two Python workers.
    candidates = (
        deduplicate_with_counts(texts)
        .drop("n_rows")
        .mapInArrow(prefilter, texts.schema)
        .join(nodes.hint("merge"), "key")
    )
    return stage(
        candidates.select("node", "text").mapInArrow(
            compute_shingles, "node long, shingles array<long>"
        ),
        "sets",
    )


def _find_anchor_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between anchors ``a`` and members ``b``. Anchor join keys are salted in proportion to bucket size."""
    candidate_pairs = members.select(
        explode("anchors").alias("a"), col("node").alias("b"), "n_members"
    ).filter("a != b")
    salt = pmod(xxhash64("b"), ceil(F.max("n_members") / BLOCK_NODES)).alias("salt")
    salted_pairs = stage(candidate_pairs.groupBy("a", "b").agg(salt), "anchor-pairs")
    anchors = (
        salted_pairs.select("a", "salt")
        .distinct()
        .join(shingle_sets.toDF("a", "set_a"), "a")
    )
    pairs_with_sets = salted_pairs.join(anchors, ["a", "salt"]).join(
        shingle_sets.toDF("b", "set_b"), "b"
    )
    sizes = (
        F.size(column).cast("long")
        for column in (array_intersect("set_a", "set_b"), "set_a", "set_b")
    )
    return pairs_with_sets.filter(similarity.links(*sizes)).select("a", "b")


def _find_unresolved_nodes(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes in each ``pool`` that could match another component, with an upper bound on shared shingles."""
    # Two-member buckets are already resolved because one of the members is an anchor.
    pooled_members = members.filter("n_members > 2").withColumn(
        "pool", col("anchors")[0]
    )
    members = stage(
        pooled_members.select("bucket", "pool", "node", "size", "component"),
        "labelled-members",
    )
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    members = stage(
        members.join(stage(mixed_buckets, "mixed-buckets"), "bucket", "semi")
        .drop("bucket")
        .distinct(),
        "pools",
    )

    member_sets = (
        members.select("node", "component").distinct().join(shingle_sets, "node")
    )
    component_shingles = member_sets.select(
        "component", explode("shingles").alias("shingle")
    ).distinct()
    exclusive_shingles = (
        component_shingles.groupBy("shingle")
        .agg(F.min("component").alias("component"), count("*").alias("n"))
        .filter("n = 1")
    )
    count_deltas = component_shingles.select("component", lit(1).alias("n")).union(
        exclusive_shingles.select("component", lit(-1))
    )
    shared_counts = stage(
        count_deltas.groupBy("component").agg(F.sum("n").alias("shared")),
        "shared-shingles",
    )

    overlap_bounds = members.join(shared_counts, "component").withColumn(
        "shared", least("shared", "size")
    )
    return overlap_bounds.filter(
        similarity.links(col("shared"), col("size"), col("shared"))
    )


def _find_block_edges(
    unresolved: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components by comparing pairs of blocks within each pool."""
    weighted_nodes = unresolved.withColumn(
        "load", greatest("size", lit(SHINGLES_PER_BLOCK // BLOCK_NODES))
    )
    cumulative = running_totals(
        stage(weighted_nodes, "unsettled"), ["pool"], ["component", "node"], ["load"]
    )
    block = expr(f"(running_load - load) div {SHINGLES_PER_BLOCK}").alias("block")
    block_members = stage(
        cumulative.select("pool", block, "node", "component", "size", "shared"),
        "blocks",
    )

    tile_blocks = _candidate_block_pairs(block_members, similarity).withColumn(
        "block", explode("tile")
    )
    tile_members = (
        tile_blocks.join(block_members, ["pool", "block"])
        .join(shingle_sets, "node")
        .select("pool", "tile", "component", "shingles")
    )

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        overlap_rows = zip(
            pairwise_intersection_sizes(shingles.flatten().to_numpy(), sizes),
            sizes,
            strict=True,
        )
        adjacency = np.array(
            [similarity.links(overlaps, size, sizes) for overlaps, size in overlap_rows]
        )
        root_components = components[label_components(adjacency)]
        return pa.table({"a": components, "b": root_components}).filter(
            components != root_components
        )

    return tile_members.groupBy("pool", "tile").applyInArrow(
        find_spanning_edges, "a long, b long"
    )


def _candidate_block_pairs(
    block_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each pool's block pairs, including self-pairs, whose components and set sizes allow a new edge."""
    blocks = block_members.groupBy("pool", "block").agg(
        F.min("component").alias("first"),
        F.max("component").alias("last"),
        F.min("size").alias("least_size"),
        F.max(similarity.largest_partner(col("shared"), col("size"))).alias(
            "largest_partner"
        ),
    )
    blocks = stage(blocks, "block-summaries")
    range_keys = ["pool", "first", "last"]
    # Blocks are ordered by component. Blocks containing only the same single component have the same component range,
    # so joining through the distinct ranges avoids pairing them with each other.
    return (
        blocks.select("pool", struct("*").alias("earlier"))
        .join(blocks.select(range_keys).distinct(), "pool")
        .filter("earlier.first <= first AND earlier.first < last")
        .join(blocks, range_keys)
        .filter("earlier.block <= block")
        .filter(
            "earlier.least_size <= largest_partner AND least_size <= earlier.largest_partner"
        )
        .select("pool", array_distinct(array("earlier.block", "block")).alias("tile"))
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    pa.binary(),
                ),
                "bands": pa.array(
                    [similarity.band_keys(shingles) for shingles in shingle_sets],
                    pa.list_(pa.int64()),
                ),
            }
        )
