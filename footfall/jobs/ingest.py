"""Ingest log files into the request table and quarantine lines that cannot be parsed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.times import floor_to_multiple
from footfall.operators.cumulative import add_running_totals
from footfall.operators.joins import join_lookup
from footfall.operators.parsing import LINE_KEY, classify_lines, add_log_date
from footfall.sources import schemas
from footfall.sources.formats import read_log_text, write_table
from footfall.sources.scratch import checkpoint, stage
from footfall.sources.store import Append, CommitLabel, TableStore

REQUESTS = "requests"
QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"

# Loaded lines are tracked in fixed-size pages so that a huge file never forms one skewed group.
_LINES_PER_PAGE = 4096


def ingest_log(spark: SparkSession, log_path: str, output: str) -> DataFrame:
    """Parse the text files under ``log_path`` and return the stored requests.

    Requests are written to ``<output>/requests``, partitioned by ``log_date``. Invalid lines are
    written unchanged to ``<output>/quarantine`` as text, partitioned by rejection reason, so they
    can be fixed and reprocessed.
    """
    requests, rejects = parse_log(spark, log_path)
    rejects.write.partitionBy("reason").text(f"{output}/{QUARANTINE}")
    return write_table(requests, f"{output}/{REQUESTS}", partition_by="log_date")


def parse_log(spark: SparkSession, log_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse log files in a single pass into requests (with ``log_date``) and rejected lines."""
    return _split_requests_and_rejects(
        stage(classify_lines(read_log_text(spark, log_path)))
    )


def read_log_lines(spark: SparkSession, log_path: str) -> DataFrame:
    """Read log files as lines, each with its file ID, line number and file modification time.

    The file ID is ``<path>#<hash of the first line>``. A file keeps its ID when appended to, while
    a file with the same name in another directory, or its replacement after log rotation, gets a
    new one. Large files are still read in splits, with line numbers continuing across splits.
    """
    lines = stage(
        spark.read.text(log_path).selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS split",
            "_metadata.file_modification_time AS delivered_at",
            "monotonically_increasing_id() AS position",
            "1 AS lines",
            "value",
        )
    )
    split_offset = F.col("split")
    first_line_hash = F.hex(F.min_by(F.xxhash64("value"), "position"))
    file_id = F.concat_ws("#", "file_path", first_line_hash).alias("log_file")
    file_ids = checkpoint(
        lines.filter(split_offset == 0).groupBy("file_path").agg(file_id)
    )
    numbered_lines = add_running_totals(
        lines, ["lines"], order=["position"], block=split_offset, by=["file_path"]
    )
    return join_lookup(numbered_lines, file_ids, ["file_path"]).select(
        "log_file", F.col("cum_lines").alias("line_no"), "delivered_at", "value"
    )


def import_requests(store: TableStore, requests: DataFrame, label: str) -> None:
    """Append already parsed requests to the request table, with null file and line number."""
    if store.has_commit(label):
        return
    lineage_cols = {
        "log_file": F.lit(None).cast("string"),
        "line_no": F.lit(None).cast("long"),
    }
    store.commit(
        label,
        {
            REQUESTS: Append(
                add_log_date(requests).withColumns(lineage_cols), "log_date"
            )
        },
    )


def ingest_batch(store: TableStore, lines: DataFrame, label: CommitLabel) -> None:
    """Append lines that have not been loaded yet to the store's request or quarantine table.

    ``loaded_files`` tracks each file's loaded lines as ranges of line numbers, usually in one or a
    few rows. A redelivered file is therefore skipped without scanning the request table, and a file
    split across batches is still loaded in full. All three tables are updated in one commit, and
    date partitions without new lines are not touched.
    """
    new_lines = stage(
        classify_lines(filter_new_lines(store, lines.select(*LINE_KEY, "value")))
    )
    requests, rejects = _split_requests_and_rejects(new_lines, keep=LINE_KEY)
    changes = {
        REQUESTS: Append(requests, "log_date"),
        QUARANTINE: Append(rejects),
        LOADED_FILES: Append(compute_line_ranges(new_lines)),
    }
    store.commit(label, changes)


def filter_new_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """Deduplicate lines and drop those already recorded in the store's ``loaded_files``."""
    if LOADED_FILES not in store:
        return lines.distinct()
    loaded_ranges = store.read(LOADED_FILES).withColumnRenamed(
        "log_file", "loaded_file"
    )
    join_conditions = [
        F.col("log_file") == F.col("loaded_file"),
        floor_to_multiple("line_no", _LINES_PER_PAGE)
        == floor_to_multiple("first_line", _LINES_PER_PAGE),
        F.col("line_no").between(F.col("first_line"), F.col("last_line")),
    ]
    return lines.distinct().join(loaded_ranges, join_conditions, "left_anti")


def compute_line_ranges(lines: DataFrame) -> DataFrame:
    """Collapse distinct lines into contiguous line-number ranges for ``loaded_files``."""
    row_number = F.row_number().over(
        Window.partitionBy("log_file", "page").orderBy("line_no")
    )
    return (
        lines.withColumn("page", floor_to_multiple("line_no", _LINES_PER_PAGE))
        .withColumn("run", F.col("line_no") - row_number)
        .groupBy("log_file", "page", "run")
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .drop("page", "run")
    )


def _split_requests_and_rejects(
    classified_lines: DataFrame, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    is_valid = F.col("reason").isNull()
    requests = add_log_date(classified_lines.filter(is_valid))
    return (
        requests.select(*schemas.columns(schemas.DATED_REQUESTS_SCHEMA), *keep),
        classified_lines.filter(~is_valid).select(*keep, "value", "reason"),
    )
