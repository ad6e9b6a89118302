"""Readers and writers for log files, geolocation data and plain Parquet tables.

Writers never delete data: each either fails if its output path exists or preserves the old data.
"""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.operators.geo import require_disjoint
from footfall.sources import schemas
from footfall.sources.folders import Folder

# RFC 4180 quoting, preserving whitespace and line breaks inside fields.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads both missing fields and fields equal to ``nullValue`` (the empty string by default) as
# null. Using a sentinel that never occurs in a release preserves a quoted "" as an empty string.
_UNUSED_NULL_MARKER = "\x00missing\x00"


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or compressed log files under ``path`` as one ``value`` row per line."""
    return spark.read.text(path).select("value")


def write_log_text(lines: DataFrame, path: str) -> None:
    """Write each ``value`` as one line of a text file."""
    lines.select("value").write.text(path)


def read_release_csv(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read a geolocation release CSV. Missing fields are null and a quoted ``""`` stays empty."""
    reader = spark.read.schema(schemas.GEO_RELEASE_SCHEMA).options(**_CSV_OPTIONS)
    return reader.csv(path, nullValue=_UNUSED_NULL_MARKER, lineSep=line_sep)


def write_release_csv(release: DataFrame, path: str) -> None:
    """Write a geolocation release in the format that :func:`read_release_csv` reads."""
    release.select(*schemas.columns(schemas.GEO_RELEASE_SCHEMA)).write.options(
        **_CSV_OPTIONS
    ).csv(path)


def read_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Read geolocation IP ranges from Parquet. Raises ``ValueError`` if any ranges overlap."""
    return require_disjoint(spark.read.schema(schemas.GEO_RANGES_SCHEMA).parquet(path))


def read_probes(spark: SparkSession, path: str) -> DataFrame:
    """Read the IP addresses to generate predictions for from Parquet."""
    return spark.read.schema(schemas.PROBES_SCHEMA).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back with the same schema."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace an existing directory with a new Parquet table.

    The table is written to a sibling staging directory first, so a failed job leaves the old one
    intact. The old directory is kept as a backup at ``<path>.replaced-<id>``.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    run_id = uuid.uuid4().hex[:8]
    df.write.parquet(f"{path}.draft-{run_id}")
    Folder(spark, path).move_to(f"{path}.replaced-{run_id}")
    Folder(spark, f"{path}.draft-{run_id}").move_to(path)


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame as a local relation the optimizer can inspect."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
