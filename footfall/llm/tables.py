"""Readers for the corpus tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with the schema declared for it in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
