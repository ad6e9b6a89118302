"""Read and write indexed WARC archives.

The writer produces ``part-*.warc.gz`` files and a Parquet index of each record's ``file``,
``offset``, ``length``, ``url`` and ``payload_digest``. To read, select index rows with any filter
or join. They are sorted by position, and nearby records are coalesced into one byte-range read.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.columns import null_to_empty
from footfall.llm.files import (
    INDEX,
    NewFile,
    fetch_ranges,
    partition_by_file_offset,
    read_index,
    require_empty_folder,
)
from footfall.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Page,
    build_record,
    parse_record,
    payload_digest,
)
from footfall.operators.joins import join_lookup
from footfall.sources.folders import Folder
from footfall.sources.formats import write_table
from footfall.sources.scratch import stage

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_PAYLOAD_BYTES_PER_BATCH = 2**23


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new ``folder`` and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest ``page_id``
    becomes a response record and the others become revisit records. All rows with that id,
    including duplicates, are responses, and a null id is never referenced.

    Null html is written as an empty payload. The index stores each url unchanged, while the record
    stores it percent-encoded, or ``about:blank`` if it is missing. Other columns are ignored.
    Empty input produces an empty index and no archive files.
    """
    folder_uri = require_empty_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary").alias("payload")
    df = pages.select(F.col("page_id").cast("long"), "url", payload)
    df = df.withColumn("sha1", F.unhex(F.sha1("payload")))

    page_ref = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    originals = stage(
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min(page_ref).alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            yield from _write_file(chain([first_batch], batches), folder_uri, date)

    index = (
        join_lookup(df, originals.drop("n"), ["sha1"], "left")
        .select("page_id", "url", "payload", refers_to.alias("original"))
        .mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA).add("file", "string")
        )
    )
    return write_table(index, f"{folder}/{INDEX}")


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the record for each index row, with the fields of :class:`warc_records.Record`.

    Payloads are verified against their digests, and a corrupt record fails the job.
    """
    folder_uri = Folder(index_df.sparkSession, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for record in map(parse_record, _read_gzip_members(batches, folder_uri)):
            records.append(record)
            n_bytes += record.payload_bytes + len(record.target_uri)
            if n_bytes >= _PAYLOAD_BYTES_PER_BATCH:
                yield _to_record_batch(records, _RECORD_SCHEMA)
                records, n_bytes = [], 0
        if records:
            yield _to_record_batch(records, _RECORD_SCHEMA)

    ranges = partition_by_file_offset(index_df.select("file", "offset", "length"))
    return ranges.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_responses(index_df: DataFrame, folder: str) -> DataFrame:
    """Resolve index rows, including revisits, to the response rows that hold their payloads."""
    responses = read_index(index_df.sparkSession, folder).where(
        F.col("record_type") == RESPONSE
    )
    digests = index_df.select("payload_digest").distinct()
    return responses.join(digests, "payload_digest", "left_semi")


def _write_file(
    batches: Iterable[pa.RecordBatch], folder_uri: str, date: str
) -> list[pa.RecordBatch]:
    """Write a partition's pages to one archive file and return its index rows."""
    index_batches = []
    with NewFile(
        folder_uri, f"part-{TaskContext.get().partitionId():08d}", ".warc.gz"
    ) as file:
        for batch in batches:
            pages = map(Page, batch["page_id"].to_pylist(), batch["url"].to_pylist())
            originals = (
                fields and Page(**fields) for fields in batch["original"].to_pylist()
            )
            payloads = (payload.as_py() for payload in batch["payload"])
            entries = []
            for page, original, payload in zip(pages, originals, payloads):
                digest = payload_digest(payload)
                member = build_record(page, payload, digest, date, original)
                record_type = REVISIT if original else RESPONSE
                entries.append((*page, record_type, digest, file.size, len(member)))
                file.write(member)
            index_batches.append(_to_record_batch(entries, _INDEX_SCHEMA))
    return [
        rows.append_column("file", pa.repeat(file.name, len(rows)))
        for rows in index_batches
    ]


def _read_gzip_members(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[bytes]:
    for batch in batches:
        for rows, first_offset, data in fetch_ranges(folder_uri, batch):
            starts = rows["offset"].to_numpy() - first_offset
            for start, length in zip(starts.tolist(), rows["length"].to_pylist()):
                yield data[start : start + length]


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
