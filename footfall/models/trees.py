"""Regression trees and forests of the load features, for forecasting and validation alike."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.models.tree_growth import QUESTIONS_PER_TASK, cogroup, grow_trees
from footfall.models.tree_splits import LEAF
from footfall.models.vectors import as_matrix, as_vector
from footfall.operators.buckets import BUCKET_SECONDS
from footfall.operators.load import TARGET, feature_names
from footfall.operators.spread import spread

# Default hyperparameters for the tree and the forest.
TREE_DEPTH = 4
FOREST_TREES = 10
FOREST_DEPTH = 30
FOREST_SEED = 0

# Bootstrap samples to try per required tree, plus a fixed margin. Each omits 37 percent of the rows,
# so the probability that a given row is out-of-bag in too few of them is below 1e-17.
_SAMPLES_PER_TREE = 6
_EXTRA_SAMPLES = 90

# Cap on a row's draw count. The probability of exceeding it in a sample is below one in a billion.
_MAX_DRAWS = 12

# Sample ID for the full dataset, in which every row appears exactly once.
_FULL_SAMPLE_ID = 0


@dataclass(frozen=True)
class Trees:
    """A single tree fitted on all rows or, with ``n_samples``, an average of bagged trees."""

    depth: int = TREE_DEPTH
    n_samples: int = 0
    seed: int = FOREST_SEED

    @classmethod
    def forest(cls, n_trees: int = FOREST_TREES, seed: int = FOREST_SEED) -> "Trees":
        """Configure a forest of fully grown trees that consider all features at each split."""
        if n_trees < 1:
            raise ValueError(f"A forest needs at least one tree, not {n_trees}.")
        return cls(FOREST_DEPTH, n_trees, seed)

    @property
    def members(self) -> list[tuple[int, int, int]]:
        """The depth, seed and sample ID of each tree."""
        sample_ids = range(1, self.n_samples + 1) or [_FULL_SAMPLE_ID]
        return [(self.depth, self.seed, sample_id) for sample_id in sample_ids]


def predict_by_folds(
    train_df: DataFrame, query_df: DataFrame, models: Mapping[str, Trees], window: int
) -> DataFrame:
    """Add one prediction column per model to ``query_df``, fitted per ``fold`` on ``train_df``.

    Trees shared by several models are grown only once.
    """
    members = sorted({member for model in models.values() for member in model.members})
    leaves_df = _fit_trees(train_df, query_df, members, window).filter(
        F.col("feature") == LEAF
    )
    member_idx = F.col("tree") % len(members)
    predictions_df = leaves_df.groupBy(
        F.floor(F.col("tree") / len(members)).alias("fold"),
        F.col("id").alias("bucket_no"),
    ).agg(
        *(
            _mean_predicted_load(
                member_idx.isin([members.index(m) for m in model.members])
            ).alias(name)
            for name, model in models.items()
        )
    )
    return query_df.join(predictions_df, ["fold", "bucket_no"]).select(
        *query_df.columns, *models
    )


def predict_leave_one_out(
    train_df: DataFrame, depth: int, forest: Trees, window: int
) -> DataFrame:
    """Return each row's leave-one-out predictions as ``bucket_no, tree, forest``.

    The single tree subtracts each row from shared statistics. A bootstrap sample that omits a row
    is a bootstrap sample of the other rows, so each row's forest consists of the first trees in a
    shared sequence for which it is out-of-bag (OOB).
    """
    input_df = _prepare_tree_input(train_df, window)
    tree_id = F.col("tree")
    sample_pool = F.sequence(
        F.lit(1), F.lit(forest.n_samples * _SAMPLES_PER_TREE + _EXTRA_SAMPLES)
    )
    oob_samples = F.filter(
        sample_pool,
        lambda sample_id: bootstrap_weight(sample_id, F.lit(forest.seed)) == 0,
    )
    oob_samples = F.slice(oob_samples, 1, forest.n_samples)
    max_sample_id = input_df.agg(F.max(F.array_max(oob_samples))).first()[0]

    def explode_samples(sample_ids: Column) -> DataFrame:
        weight = _sample_weight(tree_id, F.lit(forest.seed))
        return input_df.withColumn("tree", F.explode(sample_ids)).withColumn(
            "weight", weight
        )

    sampled_df = explode_samples(
        F.sequence(F.lit(_FULL_SAMPLE_ID), F.lit(max_sample_id))
    ).filter("weight > 0")
    query_df = explode_samples(F.array_prepend(oob_samples, _FULL_SAMPLE_ID))
    query_df = query_df.withColumn(
        "depth", F.when(tree_id == _FULL_SAMPLE_ID, depth).otherwise(forest.depth)
    )
    leaves_df = grow_trees(sampled_df, query_df).filter(F.col("feature") == LEAF)
    return leaves_df.groupBy(F.col("id").alias("bucket_no")).agg(
        _mean_predicted_load(tree_id == _FULL_SAMPLE_ID).alias("tree"),
        _mean_predicted_load(tree_id != _FULL_SAMPLE_ID).alias("forest"),
    )


def fit_node_table(train_df: DataFrame, model: Trees, window: int) -> DataFrame:
    """Fit a model and return its nodes as a table for :func:`predict_from_nodes`."""
    single_fold_df = train_df.withColumn("fold", F.lit(0))
    return (
        _fit_trees(single_fold_df, single_fold_df, model.members, window)
        .drop("id")
        .distinct()
    )


def predict_from_nodes(
    nodes_df: DataFrame, features_df: DataFrame, window: int
) -> DataFrame:
    """Add a ``prediction`` column from a node table. Each task scores a chunk against one tree."""
    chunk = F.floor(F.col("id") / QUESTIONS_PER_TASK)
    tree_ids = F.sequence(F.lit(0), F.lit(nodes_df.agg(F.max("tree")).first()[0] or 0))
    query_df = _prepare_tree_input(features_df, window).withColumns(
        {"chunk": chunk, "tree": F.explode(tree_ids)}
    )

    def predict_chunk(tree: pa.Table, queries: pa.Table) -> pa.Table:
        if not (tree.num_rows and queries.num_rows):
            return pa.table({})
        tree = tree.sort_by("position").select(
            ["position", "feature", "threshold", "prediction"]
        )
        position, feature, threshold, prediction = (
            column.to_numpy() for column in tree.columns
        )
        x = as_matrix(queries["features"])
        node_idx = np.zeros(queries.num_rows, int)
        while len(active := np.flatnonzero(feature[node_idx] != LEAF)):
            node = node_idx[active]
            child = 2 * position[node] + (x[active, feature[node]] > threshold[node])
            node_idx[active] = np.searchsorted(position, child)
        return pa.table(
            {"bucket_no": queries["id"], "prediction": prediction[node_idx]}
        )

    replicated_nodes_df = nodes_df.join(
        query_df.select("tree", "chunk").distinct(), "tree"
    )
    cogrouped = cogroup(replicated_nodes_df, query_df, "tree", "chunk")
    leaves_df = cogrouped.applyInArrow(
        predict_chunk, "bucket_no LONG, prediction DOUBLE"
    )
    predictions_df = leaves_df.groupBy("bucket_no").agg(
        _mean_predicted_load(F.lit(True)).alias("prediction")
    )
    return features_df.join(predictions_df, "bucket_no")


def bootstrap_weight(sample_id: Column, seed: Column) -> Column:
    """Return row ``id``'s draw count in a bootstrap sample: Poisson(1), derived from a hash."""
    uniform = F.xxhash64(seed, sample_id, "id") / 2.0**64 + 0.5
    cdf = accumulate(
        math.exp(-1) / math.factorial(draws) for draws in range(_MAX_DRAWS)
    )
    cases = (
        F.when(uniform <= cum_prob, float(draws)) for draws, cum_prob in enumerate(cdf)
    )
    return F.coalesce(*cases, F.lit(float(_MAX_DRAWS)))


def _sample_weight(sample_id: Column, seed: Column) -> Column:
    return F.when(sample_id == _FULL_SAMPLE_ID, 1.0).otherwise(
        bootstrap_weight(sample_id, seed)
    )


def _fit_trees(
    train_df: DataFrame,
    query_df: DataFrame,
    members: Sequence[tuple[int, int, int]],
    window: int,
) -> DataFrame:
    """Grow each ensemble member for each fold, with tree ID ``fold * len(members) + member``."""
    structs = ", ".join(f"struct{(i, *member)}" for i, member in enumerate(members))
    member_cols = F.inline(F.expr(f"array({structs})")).alias(
        "member", "depth", "seed", "sample"
    )
    tree_id = (F.col("fold") * len(members) + F.col("member")).cast("int")
    train_df, query_df = (
        _prepare_tree_input(df, window, keep=["fold"])
        .select("*", member_cols)
        .withColumn("tree", tree_id)
        for df in (train_df, query_df)
    )
    train_df = train_df.withColumn(
        "weight", _sample_weight(F.col("sample"), F.col("seed"))
    )
    return grow_trees(
        train_df.filter("weight > 0"), query_df.withColumn("weight", F.lit(0.0))
    )


def _prepare_tree_input(
    features_df: DataFrame, window: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Build input rows for the trees. Labels are whole request counts, so their sums are exact."""
    return spread(features_df, "bucket_no").select(
        F.col("bucket_no").cast("long").alias("id"),
        as_vector(feature_names(window)).alias("features"),
        F.zeroifnull(F.rint(F.col(TARGET) * BUCKET_SECONDS)).alias("label"),
        *keep,
    )


def _mean_predicted_load(is_member: Column) -> Column:
    return F.avg(F.when(is_member, F.col("prediction"))) / BUCKET_SECONDS
