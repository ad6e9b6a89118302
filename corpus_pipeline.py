"""Corpus pipeline: filter, deduplicate, decontaminate, mask PII and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory with the labels and the benchmark. Every stage returns documents
except the last, which returns token IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import drop_contaminated
from footfall.llm.jaccard_join import drop_near_duplicates
from footfall.llm.pii import mask_personal_data
from footfall.llm.quality import drop_low_quality
from footfall.llm.queries import encode_documents, train_quality_model
from footfall.llm.tables import read_table
from footfall.sources.formats import write_table
from footfall.sources.scratch import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each group of near duplicates, duplicate rows or texts with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row. Null and empty texts produce no tokens."""
    return encode_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", remove_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = create_scratch_folder(spark)
    for stage_name, stage_fn in STAGES:
        # Clean up each stage's temporary tables as soon as its output is written.
        with scratch_scope():
            docs = write_table(
                stage_fn(spark, docs, sf_dir), f"{output_dir}/{stage_name}"
            )
    return docs
