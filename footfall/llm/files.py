"""Write binary files to a shared folder from Spark tasks and read them back by byte range.

Each folder has a Parquet ``index``, which Spark commits after all tasks have finished. Readers only
access files listed in the index, so they never see the output of a failed task attempt.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.folders import Folder

INDEX = "index"

# Reading through a gap of up to MAX_GAP_BYTES is cheaper than issuing another request.
# Merged reads are capped at MAX_READ_BYTES.
MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 2**21

_BYTES_PER_TASK = 2**26


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the full URI of an output folder, or raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is in use. Choose another folder.")
    return folder.uri


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Parquet index of a folder of archives or token files."""
    return spark.read.parquet(f"{folder}/{INDEX}")


class NewFile:
    """Atomically write a content-addressed file named ``<stem>-<content hash><suffix>``.

    Writes are idempotent: a retried task reuses its existing file and can never modify one that
    another attempt has reported. ``name`` is only final after the ``with`` block exits.
    """

    def __init__(self, folder_uri: str, stem: str, suffix: str):
        self._files, self._folder = fs.FileSystem.from_uri(folder_uri)
        self._stem, self._suffix = stem, suffix
        self._draft = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self._hash = xxhash.xxh3_64()
        self.size = 0

    @property
    def name(self) -> str:
        return f"{self._stem}-{self._hash.hexdigest()}{self._suffix}"

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._hash.update(data)
        self.size += len(data)

    def __enter__(self) -> "NewFile":
        self._files.create_dir(self._folder)
        self._stream = self._files.open_output_stream(
            self._draft, None, buffer_size=2**20
        )
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        self._stream.close()
        target_path = f"{self._folder}/{self.name}"
        if exc_type or self._files.get_file_info(target_path).is_file:
            self._files.delete_file(self._draft)
        else:
            self._files.move(self._draft, target_path)


class RangeRead(NamedTuple):
    """A single read of bytes ``start`` to ``end`` of a file, covering consecutive index rows."""

    file: str
    start: int
    end: int
    first_row: int
    n_rows: int


def partition_by_file_offset(ranges: DataFrame) -> DataFrame:
    """Range-partition and sort rows by ``file`` and ``offset``.

    The partition count is derived from the total ``length``, because Spark cannot infer the number
    of bytes to be read from the size of the index.
    """
    n_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    parallelism = ranges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_bytes / _BYTES_PER_TASK))
    sort_keys = ["file", "offset"]
    return ranges.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def coalesce(
    files: Sequence[str], offsets: Sequence[int], lengths: Sequence[int]
) -> list[RangeRead]:
    """Merge nearby byte ranges into single reads. The ranges must be sorted."""
    reads: list[RangeRead] = []
    for row, (file, start, length) in enumerate(zip(files, offsets, lengths)):
        end = start + length
        prev = reads[-1] if reads else None
        is_within_gap = (
            prev
            and prev.file == file
            and prev.start <= start <= prev.end + MAX_GAP_BYTES
        )
        if is_within_gap and end - prev.start <= MAX_READ_BYTES:
            reads[-1] = RangeRead(
                file, prev.start, max(end, prev.end), prev.first_row, prev.n_rows + 1
            )
        else:
            reads.append(RangeRead(file, start, end, row, 1))
    return reads


def fetch_ranges(
    folder_uri: str, ranges: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, int, bytes]]:
    """Read sorted byte ranges, yielding the index rows, start offset and bytes of each coalesced read."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    reads = coalesce(
        *(ranges[column].to_pylist() for column in ("file", "offset", "length"))
    )
    for file_name, file_reads in groupby(reads, lambda read: read.file):
        with filesystem.open_input_file(f"{folder}/{file_name}") as file:
            for read in file_reads:
                data = file.read_at(read.end - read.start, read.start)
                if len(data) < read.end - read.start:
                    raise OSError(f"{file_name} is shorter than its index says.")
                yield ranges.slice(read.first_row, read.n_rows), read.start, data
