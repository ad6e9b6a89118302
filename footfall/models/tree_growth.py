"""Distributed training of many regression trees at once, with exact splits at every node size.

Spark ML bins its thresholds, which hides the spikes that a load forecast needs to predict, and runs
a separate series of jobs per model, which rules it out for leave-one-out validation. Here all trees
grow together, and only along the paths taken by some query (a row to predict). A query can carry
the weight of its own training row; that row is then subtracted from the statistics before each
split is chosen, so one traversal is equivalent to fitting a separate tree without each row.

Roots and large nodes are split using exact ``(node, feature, value)`` totals aggregated by Spark,
with each feature scored independently. A small node's subtree is grown in one task with the same
split criterion, so the limits here affect where the work runs but never the result.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from footfall.models.tree_splits import (
    LEAF,
    Bins,
    Rows,
    find_best_splits,
    traverse_tree,
)
from footfall.models.vectors import as_matrix
from footfall.operators.joins import join_lookup
from footfall.operators.spread import spread
from footfall.sources.scratch import checkpoint, stage

# Per-task limits: the weight of a node grown locally, and the number of queries scored per feature.
MAX_NODE_WEIGHT = 4096
QUESTIONS_PER_TASK = 65_536

_ROW = ("features", "label", "weight")
_STEP = ("tree", "position", "id", "feature", "threshold", "prediction")
_STEP_FIELDS = "tree INT, position LONG, id LONG, feature LONG, threshold DOUBLE, prediction DOUBLE"
_SPLIT_FIELDS = (
    "node STRING, asker LONG, feature LONG, threshold DOUBLE, prediction DOUBLE, gain DOUBLE, "
    "left_weight DOUBLE, right_weight DOUBLE"
)

# Sentinel key for all of a node's queries that hold out no row, since they share the same split.
_ANYONE = -1


def grow_trees(train_df: DataFrame, query_df: DataFrame) -> DataFrame:
    """Grow one tree per ``tree`` value and return the nodes that the queries visit.

    Both inputs have ``tree`` (a numeric ID), ``features``, ``label`` and an integer-valued
    ``weight``. Queries also have a non-negative ``id`` and the tree's maximum ``depth``. A query's
    weight is 0, or the weight of its own row in the tree's training data.

    A leaf has ``feature = LEAF`` and yields one row per query, with its ``id`` and ``prediction``.
    An internal node has a ``feature`` and ``threshold``. The root's ``position`` is 1, and the
    children of position ``p`` are ``2p`` and, for values above the threshold, ``2p + 1``.
    """
    root = F.col("tree").cast("string").alias("node")
    train_df = train_df.select(root, *_ROW)
    query_df = query_df.select(
        root, "tree", "depth", F.expr("1L AS position"), "id", *_ROW
    )
    node_dfs = []
    is_large = F.col("size") > MAX_NODE_WEIGHT
    while True:
        splits_df = stage(_choose_best_splits(train_df, query_df))
        node_dfs.append(splits_df.select(*_STEP))
        train_df, query_df = _partition_into_children(
            train_df, splits_df.where(F.col("feature") != LEAF)
        )
        if query_df.where(is_large).isEmpty():
            return reduce(
                DataFrame.unionByName,
                node_dfs,
                _grow_subtrees_locally(train_df, query_df),
            )
        train_df = stage(train_df)
        node_dfs.append(
            _grow_subtrees_locally(train_df.where(~is_large), query_df.where(~is_large))
        )
        train_df, query_df = (
            df.where(is_large).drop("size") for df in (train_df, query_df)
        )


def cogroup(left: DataFrame, right: DataFrame, *keys: str) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``keys``, repartitioned across all cores."""
    # Both sides may derive from the same DataFrame, and cogroup needs unambiguous column references.
    left, right = (spread(df.toDF(*df.columns), *keys) for df in (left, right))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def _choose_best_splits(train_df: DataFrame, query_df: DataFrame) -> DataFrame:
    """Join each query to its node's best split, found per feature and then across features."""
    holdout_key = F.when(F.col("weight") > 0, F.col("id")).otherwise(_ANYONE)
    query_df = query_df.withColumn("asker", holdout_key)
    deduped_df = query_df.dropDuplicates(["node", "asker"]).withColumn(
        "chunk", F.floor(F.col("asker") / QUESTIONS_PER_TASK)
    )
    feature_values = F.posexplode("features").alias("feature", "value")
    totals_df = (
        train_df.select("node", "label", "weight", feature_values)
        .groupBy("node", "feature", "value")
        .agg(
            F.sum("weight").alias("weight"),
            F.expr("sum(weight * label)").alias("total"),
        )
        .join(deduped_df.select("node", "chunk").distinct(), "node")
    )

    def score_feature(queries: pa.Table, totals: pa.Table) -> pa.Table:
        if not (queries.num_rows and totals.num_rows):
            return pa.table({})
        totals = totals.sort_by("value")
        bins = Bins(
            np.zeros(len(totals), int),
            *(totals[c].to_numpy() for c in Bins._fields[1:]),
        )
        x, y, weight = (
            queries[name].to_numpy() for name in ("value", "label", "weight")
        )
        splits = find_best_splits(
            bins, Rows(x[:, None], y, weight), queries["depth"][0].as_py()
        )
        feature = np.where(splits.feature == LEAF, LEAF, queries["feature"][0].as_py())
        split_fields = splits._replace(feature=feature)._asdict()
        return pa.table(
            {"node": queries["node"], "asker": queries["asker"]} | split_fields
        )

    exploded_df = deduped_df.select(
        "node", "chunk", "asker", "depth", "label", "weight", feature_values
    )
    scored_df = cogroup(
        exploded_df, totals_df, "node", "feature", "chunk"
    ).applyInArrow(score_feature, _SPLIT_FIELDS)
    split = F.struct(
        "feature", "threshold", "prediction", "left_weight", "right_weight"
    )
    best_split = F.min_by(split, F.struct(-F.col("gain"), "feature")).alias("split")
    best_df = (
        scored_df.groupBy("node", "asker")
        .agg(best_split)
        .select("node", "asker", "split.*")
    )
    return query_df.join(best_df, ["node", "asker"])


def _partition_into_children(
    train_df: DataFrame, choices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Route training rows and queries to the child nodes that queries reach, adding their size."""
    goes_left = F.get("features", F.col("feature").cast("int")) <= F.col("threshold")
    branch_keys = ("node", "feature", "threshold", "left")
    child_id = F.concat_ws("/", *branch_keys).alias("node")
    size = F.when(goes_left, F.col("left_weight")).otherwise(F.col("right_weight"))
    choices = choices.withColumns({"left": goes_left, "size": size})
    branches_df = checkpoint(choices.select(*branch_keys, "size").distinct())
    routed_df = join_lookup(train_df, branches_df, ["node"]).where(
        goes_left == F.col("left")
    )
    child_cols = (
        F.expr("depth - 1 AS depth"),
        F.expr("2 * position + int(NOT left) AS position"),
    )
    return (
        routed_df.select(child_id, "size", *_ROW),
        choices.select(child_id, "size", "tree", *child_cols, "id", *_ROW),
    )


def _grow_subtrees_locally(train_df: DataFrame, query_df: DataFrame) -> DataFrame:
    """Grow each small node's subtree in a single task."""

    def grow_subtree(train: pa.Table, queries: pa.Table) -> pa.Table:
        tree, depth, position = (
            queries[name][0].as_py() for name in ("tree", "depth", "position")
        )
        visits = traverse_tree(
            _table_to_rows(train), _table_to_rows(queries), depth, position
        )._asdict()
        ids = queries["id"].take(visits.pop("question"))
        return pa.table({"tree": np.full(len(ids), tree, np.int32), "id": ids} | visits)

    return cogroup(train_df, query_df, "node").applyInArrow(grow_subtree, _STEP_FIELDS)


def _table_to_rows(table: pa.Table) -> Rows:
    return Rows(
        as_matrix(table["features"]),
        table["label"].to_numpy(),
        table["weight"].to_numpy(),
    )
