"""Near-duplicate detection: a self-join on word n-gram Jaccard similarity, using MinHash LSH.

1. Documents with identical n-gram sets collapse into one *node*, so exact duplicates add no work.
2. Nodes are shuffled by band hash. Nodes that share a *bucket* are candidates.
3. :mod:`footfall.llm.links` verifies candidates on their full sets without materializing pairs.
4. The connected components of the resulting links are the duplicate clusters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import pack_columns, text_key, unpack_columns
from footfall.llm.components import connected_components
from footfall.llm.links import WorkloadLimits, find_shared_buckets, verify_candidates
from footfall.llm.minhash import Banding
from footfall.llm.tasks import map_texts, to_struct_array
from footfall.llm.words import ngram_sets, word_hashes
from footfall.operators.joins import join_lookup
from footfall.sources.scratch import stage

_ROW_KEY = ["doc_id", "text_key"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Parameters for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their lowercased word ``n``-gram sets is at
    least ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and
    more similar pairs with higher probability. Pairs below the threshold are never linked.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    workload: WorkloadLimits = WorkloadLimits()

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document: ``doc_id, class_id, class_size, n_links``.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact
    duplicates. A cluster contains all transitively linked documents, and its ``class_id`` is their
    smallest non-null ``doc_id``.

    A text of fewer than ``n`` words is a single n-gram, so null, empty and blank texts are
    duplicates of each other, as are repeated rows. Other columns are ignored, and an empty input
    produces an empty result.
    """
    sketches = _compute_sketches(docs, config)
    clusters = _find_duplicate_clusters(docs, sketches, config).select(
        "set_key", F.col("keeper.doc_id").alias("class_id"), "class_size", "n_links"
    )
    return join_lookup(
        sketches.select("doc_id", "set_key"), clusters, ["set_key"], "left"
    ).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`jaccard_join` cluster, preserving all columns.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by the text hash, and
    any remaining ties arbitrarily.
    """
    sketches = _compute_sketches(docs, config)
    representatives = _find_duplicate_clusters(docs, sketches, config).select(
        "set_key", "keeper"
    )
    is_representative = F.expr(
        "doc_id <=> keeper.doc_id AND text_key = keeper.text_key"
    )
    duplicate_keys = stage(
        join_lookup(sketches.select(*_ROW_KEY, "set_key"), representatives, ["set_key"])
        .groupBy(*_ROW_KEY, is_representative.alias("one_stays"))
        .count()
        .filter("NOT one_stays OR count > 1")
        .drop("count")
    )
    packed = pack_columns(docs, doc_id=F.col("doc_id"), text_key=text_key())
    deduplicated = join_lookup(packed, duplicate_keys, _ROW_KEY, "left").filter(
        F.col("one_stays").isNull()
    )
    tied_keys = duplicate_keys.filter("one_stays")
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_lookup(packed, tied_keys, _ROW_KEY).dropDuplicates(_ROW_KEY)
        )
    return unpack_columns(deduplicated)


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key with the 128-bit digest, size and band hashes of its n-gram set."""
    n, banding = config.n, config.banding

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = ngram_sets(word_hashes(texts), n)
        return to_struct_array(
            set_key=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            n_ngrams=sets.lengths,
            buckets=banding.band_hashes(sets).to_lists(),
        )

    sketch_col = map_texts(
        "text", sketch_batch, "set_key BINARY, n_ngrams BIGINT, buckets ARRAY<BIGINT>"
    )
    sketches = docs.select(
        "doc_id", text_key().alias("text_key"), sketch_col.alias("sketch")
    )
    return stage(sketches.select(*_ROW_KEY, "sketch.*"))


def _find_duplicate_clusters(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``set_key, n_links, keeper, class_size`` for each n-gram set in a multi-document cluster."""
    nulls_last_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *_ROW_KEY)
    nodes = stage(
        sketches.groupBy("set_key")
        .agg(
            F.count("*").alias("n_copies"),
            F.min(nulls_last_key).alias("first"),
            F.first("n_ngrams").alias("n_ngrams"),
            F.first("buckets").alias("buckets"),
        )
        .withColumns(
            {"node": F.monotonically_increasing_id(), "label": F.xxhash64("set_key")}
        )
    )
    bucket_entries = find_shared_buckets(nodes)
    candidate_sets = _recompute_candidate_sets(docs, nodes, bucket_entries, config.n)
    verified = verify_candidates(
        bucket_entries, candidate_sets, config.threshold, config.workload
    )
    link_counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = stage(
        nodes.join(link_counts, "node", "left")
        .join(connected_components(verified.select("node", "root")), "node", "left")
        .select(
            "set_key",
            "first",
            "n_copies",
            (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
        .filter("n_links > 0")
    )
    clusters = members.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("n_copies").alias("class_size")
    )
    return stage(
        join_lookup(members.drop("first", "n_copies"), stage(clusters), ["component"])
    )


def _recompute_candidate_sets(
    docs: DataFrame, nodes: DataFrame, bucket_entries: DataFrame, n: int
) -> DataFrame:
    """Recompute the candidates' n-gram sets, which is cheaper than storing them for all documents."""

    def compute_ngrams(texts: pa.Array) -> pa.Array:
        sets = ngram_sets(word_hashes(texts), n)
        return sets.with_values(sets.values.view(np.int64)).to_lists()

    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    node_columns = ["node", "label", "n_copies", "n_ngrams"]
    candidates = nodes.join(bucket_entries.select("node").distinct(), "node")
    candidate_lookup = candidates.select(
        "first.doc_id", "first.text_key", *node_columns
    )
    return stage(
        join_lookup(texts, stage(candidate_lookup), _ROW_KEY)
        .dropDuplicates(["node"])
        .select(
            *node_columns,
            map_texts("text", compute_ngrams, "ARRAY<BIGINT>").alias("ngrams")
        )
    )
