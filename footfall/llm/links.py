"""Verify MinHash LSH candidates on their full n-gram sets without materializing pairs.

Each candidate is assigned to a group (``home``) keyed by the smallest label in any of its buckets,
which co-locates similar nodes. Large groups are split into *blocks* of bounded size. A *tile* is a
pair of blocks whose groups share a bucket. Each tile compares all its sets and returns only link
counts and a spanning forest. Any two nodes are compared in at most one tile, so a bucket of any
size is distributed across tasks without being truncated.

Tile comparison is quadratic in the size of a skewed bucket, so two exact optimizations first
eliminate most of that work:

* Texts that share only boilerplate have too many unique n-grams to reach the threshold with any
  other candidate, so they are pruned from their buckets.
* Near duplicates are close to their group's centroid (``centre``), the n-grams present in most of
  its nodes. By the triangle inequality for Jaccard distance, the nodes within half the allowed
  distance of the centroid (the ``core``) are all linked to each other.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.minhash import jaccard_matrix, label_components
from footfall.llm.ragged import Ragged
from footfall.operators.joins import join_lookup
from footfall.sources.scratch import stage

_ROUNDING = 1e-9


@dataclass(frozen=True)
class WorkloadLimits:
    """Size limits that control the work per task.

    ``crowd`` is the minimum number of nodes for a group to be searched for a dense core.
    ``block_nodes`` and ``block_ngrams`` limit the size of a block, and therefore of a task.
    """

    crowd: int = 64
    block_nodes: int = 256
    block_ngrams: int = 500_000


def find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node, bucket, leader`` for each of a node's ``buckets`` shared with another node."""
    bucket_entries = nodes.select("node", "label", F.explode("buckets").alias("bucket"))
    bucket_stats = bucket_entries.groupBy("bucket").agg(
        F.min("label").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = stage(bucket_stats.filter("n > 1"))
    return stage(
        join_lookup(
            bucket_entries.drop("label"), shared_buckets, ["bucket"], weight="n"
        )
    )


def verify_candidates(
    bucket_entries: DataFrame,
    candidate_sets: DataFrame,
    threshold: float,
    workload: WorkloadLimits,
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return ``node, root, n_links`` rows.

    A node may have several rows: their ``n_links`` sum to its link count, and the ``(node, root)``
    edges span its cluster. ``bucket_entries`` is the output of :func:`find_shared_buckets`, and
    ``candidate_sets`` has the ``label``, ``n_copies``, ``ngrams`` and ``n_ngrams`` of those nodes.
    """
    bucket_entries = _prune_low_overlap_nodes(bucket_entries, candidate_sets, threshold)
    assignments = _assign_blocks(bucket_entries, candidate_sets, threshold, workload)
    core_links = assignments.filter("in_core").selectExpr(
        "node", "root", "n_in_home - n_copies"
    )
    return stage(
        _compare(
            _replicate_to_tiles(bucket_entries, candidate_sets, assignments), threshold
        ).union(core_links)
    )


def _prune_low_overlap_nodes(
    bucket_entries: DataFrame, candidate_sets: DataFrame, threshold: float
) -> DataFrame:
    """Drop nodes that share too few n-grams with all other candidates combined to reach the threshold."""
    unique_ngram_counts = (
        candidate_sets.select("node", F.explode("ngrams").alias("ngram"))
        .groupBy("ngram")
        .agg(F.min("node").alias("node"), F.count("*").alias("n"))
        .filter("n = 1")
        .groupBy("node")
        .count()
    )
    shared_fraction = (F.col("n_ngrams") - F.col("count")) / F.col("n_ngrams")
    low_overlap_nodes = unique_ngram_counts.join(candidate_sets, "node").filter(
        shared_fraction < threshold
    )
    return stage(bucket_entries.join(low_overlap_nodes, "node", "left_anti"))


def _assign_blocks(
    bucket_entries: DataFrame,
    candidate_sets: DataFrame,
    threshold: float,
    workload: WorkloadLimits,
) -> DataFrame:
    """Assign each candidate a group (``home``) and a ``block``, and attach the group's size.

    Each dense core becomes a separate group.
    """
    node_groups = bucket_entries.groupBy("node").agg(F.min("leader").alias("home"))
    node_groups = stage(node_groups.join(candidate_sets.drop("ngrams"), "node"))
    core_columns = {"home": F.coalesce("core", "home"), "in_core": F.isnotnull("core")}
    cores = _find_dense_cores(node_groups, candidate_sets, threshold, workload.crowd)
    assignments = stage(
        node_groups.join(cores, "node", "left").withColumns(core_columns)
    )
    blocks_needed = (
        F.count("*") / workload.block_nodes,
        F.sum("n_ngrams") / workload.block_ngrams,
    )
    group_stats = assignments.groupBy("home").agg(
        F.ceil(F.greatest(*blocks_needed)).alias("n_blocks"),
        F.min("node").alias("root"),
        F.sum("n_copies").alias("n_in_home"),
    )
    block_id = F.xxhash64("home", F.pmod("label", "n_blocks"))
    return stage(
        join_lookup(assignments, stage(group_stats), ["home"]).withColumn(
            "block", block_id
        )
    )


def _find_dense_cores(
    node_groups: DataFrame, candidate_sets: DataFrame, threshold: float, min_nodes: int
) -> DataFrame:
    """Return the nodes close to the centroid of a large group, each with its ``core`` ID.

    The resulting links do not depend on the choice of centroid, so it is computed by majority vote
    over a sample of about ``min_nodes`` nodes.
    """

    def compute_centroid(sample: pa.Table) -> pa.Table:
        ngrams, counts = np.unique(
            sample["ngrams"].combine_chunks().flatten(), return_counts=True
        )
        return pa.table(
            {"home": sample["home"][:1], "centre": [ngrams[2 * counts > len(sample)]]}
        )

    large_groups = stage(
        node_groups.groupBy("home").count().filter(F.col("count") >= min_nodes)
    )
    members = stage(
        join_lookup(node_groups.select("node", "home"), large_groups, ["home"])
    )
    member_sets = join_lookup(candidate_sets, members, ["node"])
    centroids = stage(
        member_sets.filter(F.pmod("label", "count") < min_nodes)
        .groupBy("home")
        .applyInArrow(compute_centroid, "home BIGINT, centre ARRAY<BIGINT>")
    )
    similarity = F.expr(
        "size(array_intersect(ngrams, centre)) / size(array_union(ngrams, centre))"
    )
    core_nodes = join_lookup(member_sets, centroids, ["home"]).filter(
        similarity > (1 + threshold) / 2 + _ROUNDING
    )
    return core_nodes.select("node", F.xxhash64("home").alias("core"))


def _replicate_to_tiles(
    bucket_entries: DataFrame, candidate_sets: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Replicate each candidate's n-gram set to every tile ``(low, high)`` that it belongs to."""
    members = bucket_entries.join(assignments, "node")
    bucket_groups = members.select(
        "bucket", F.col("home").alias("other"), "n_blocks"
    ).distinct()
    other_block = F.xxhash64("other", "part")
    return (
        join_lookup(members.drop("n_blocks"), stage(bucket_groups), ["bucket"])
        .filter("NOT in_core OR other <> home")
        .select("node", "block", "other", "n_blocks")
        .distinct()
        .join(candidate_sets, "node")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {
                "low": F.least("block", other_block),
                "high": F.greatest("block", other_block),
            }
        )
        .select("low", "high", "block", "node", "n_copies", "ngrams")
    )


def _compare(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each linked node's link count and the smallest node in its component, per tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        node_ids, block_ids, n_copies = (
            tile[name].to_numpy() for name in ("node", "block", "n_copies")
        )
        adjacency = (
            jaccard_matrix(Ragged.from_lists(tile["ngrams"].combine_chunks()))
            >= threshold
        )
        np.fill_diagonal(adjacency, False)
        if tile["low"][0] != tile["high"][0]:
            adjacency &= block_ids[:, None] != block_ids
        result = {
            "node": node_ids,
            "root": node_ids[label_components(adjacency)],
            "n_links": adjacency @ n_copies,
        }
        return pa.table(result).filter(adjacency.any(axis=1))

    schema = "node BIGINT, root BIGINT, n_links BIGINT"
    return tiles.groupBy("low", "high").applyInArrow(compare_tile, schema)
