"""Ingest a new release of the geolocation database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.geo import get_accepted_ranges, validate_release
from footfall.sources.formats import read_release_csv, write_table
from footfall.sources.scratch import checkpoint


def load_release(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Validate a release's CSV files and return every record with its ``verdict``.

    Writes accepted ranges to ``<output>/geo_ranges`` and all other records to
    ``<output>/quarantine``.
    """
    validated = checkpoint(validate_release(read_release_csv(spark, csv_path)))
    write_table(get_accepted_ranges(validated), f"{output}/geo_ranges")
    write_table(
        validated.filter(F.col("verdict") != "accepted"), f"{output}/quarantine"
    )
    return validated
