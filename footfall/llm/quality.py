"""A document quality classifier: boosted trees that use only text statistics as features."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.boosting import BoostingParams, TreeEnsemble, fit_ensemble
from footfall.llm.tasks import map_texts
from footfall.llm.text_statistics import STATISTICS, text_statistics
from footfall.sources.scratch import stage

# Maximum number of labelled documents used for training. Their features take about 10 MB.
MAX_EXAMPLES = 50_000

MIN_SCORE = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting_params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train a classifier on ``labels.quality`` (1 good, 0 poor), joined to ``docs`` on ``doc_id``.

    At most ``max_examples`` documents are sampled by a hash of the id, which bounds both the
    broadcast and the data collected to the driver. Labels with a null id, a value other than 0 or
    1, or no matching document are ignored, and multiple labels for one id are averaged. With no
    usable labels, every text scores 0.5.
    """
    sampled_labels = stage(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))

    features_df = stage(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            map_texts("text", extract_features, "ARRAY<DOUBLE>").alias("statistics"),
        )
    )
    # Deduplicate, then limit again so that ids with several texts cannot exceed max_examples.
    sort_key = F.xxhash64("doc_id", "statistics")
    examples = features_df.distinct().orderBy(sort_key).limit(max_examples).toArrow()
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_ensemble(features, examples["label"].to_numpy(), boosting_params)


def quality_score(model: TreeEnsemble, text: Column | str = "text") -> Column:
    """Return the probability that a whole text is good. Null is scored as an empty string."""
    return map_texts(
        text,
        lambda texts: pa.array(model.probability(text_statistics(texts))),
        "DOUBLE",
    )


def drop_low_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving duplicates and all columns."""
    return docs.filter(quality_score(model) >= min_score)
