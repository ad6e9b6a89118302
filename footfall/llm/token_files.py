"""Read and write a tokenized corpus as bit-packed files, with an index for random access.

Sorted by name, the ``part-*.tokens`` files contain the token ids of all documents in ascending
``doc_id`` order, at the minimum bit width for the vocabulary (see :mod:`bit_packing`). The Parquet
index has one row per document:

``doc_id, start, n_tokens``
    The document id, its token offset in the whole corpus, and its token count.
``file, offset, skip, bits``
    The file name, the byte offset of the document's first block, the number of ids to skip in that
    block, and the bit width of each id.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.bit_packing import (
    BLOCK_LENGTH,
    min_bit_width,
    block_bytes,
    pack_blocks,
    unpack_blocks,
)
from footfall.llm.columns import text_key
from footfall.llm.files import (
    INDEX,
    NewFile,
    fetch_ranges,
    partition_by_file_offset,
    require_empty_folder,
)
from footfall.llm.pieces import ID_TYPE, PieceEncoder
from footfall.llm.ragged import Ragged, lengths_to_offsets
from footfall.llm.tasks import broadcast_with_worker_cache, iter_text_blocks
from footfall.operators.cumulative import add_running_totals
from footfall.operators.joins import join_lookup
from footfall.sources.folders import Folder
from footfall.sources.formats import write_table
from footfall.sources.scratch import checkpoint, stage

_FILE_INDEX_SCHEMA = (
    "doc_id BIGINT, position BIGINT, n_tokens BIGINT, part INT, file STRING"
)
_PARTS_PER_BLOCK = 4096
_PIECE_CACHE_SIZE = 700_000


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write to a new ``folder`` and return its index.

    ``tokenizer_path`` is a ``tokenizers`` library file, applied without adding special tokens,
    truncation or padding. A null or empty text is written as ``end_id`` alone. Null ids sort last,
    rows with the same id are ordered by text hash, and duplicate rows are preserved. Other columns
    are ignored. Empty input produces an empty index and no token files.
    """
    spark = docs.sparkSession
    folder_uri = require_empty_folder(spark, folder)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    bit_width = min_bit_width(
        max(end_id, *tokenizers.Tokenizer.from_str(definition).get_vocab().values())
    )
    get_encoder = broadcast_with_worker_cache(spark, _build_piece_encoder, definition)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            index = _write_file(
                chain([first_batch], batches),
                folder_uri,
                get_encoder(),
                end_id,
                bit_width,
            )
            yield from index.to_batches()

    sort_keys = [F.asc_nulls_last("doc_id"), "text_key"]
    file_index = stage(
        docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _FILE_INDEX_SCHEMA)
    )
    index = join_lookup(file_index, _compute_part_offsets(file_index), ["part"]).select(
        "doc_id",
        (F.col("part_start") + F.col("position")).alias("start"),
        "n_tokens",
        "file",
        (_count_full_blocks(F.col("position")) * block_bytes(bit_width)).alias(
            "offset"
        ),
        (F.col("position") % BLOCK_LENGTH).alias("skip"),
        F.lit(bit_width).alias("bits"),
    )
    return write_table(index, f"{folder}/{INDEX}")


def slice_token_index(index: DataFrame, start: int, stop: int) -> DataFrame:
    """Restrict an index to corpus token offsets ``[start, stop)``, trimming documents as needed."""
    slice_start = F.greatest("start", F.lit(start))
    slice_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    skip = F.col("skip") + slice_start - F.col("start")
    updated_columns = {
        "start": slice_start,
        "n_tokens": slice_end - slice_start,
        "offset": F.col("offset")
        + _count_full_blocks(skip) * block_bytes(F.col("bits")),
        "skip": skip % BLOCK_LENGTH,
    }
    return index.filter(
        (F.col("start") < stop) & (slice_start < slice_end)
    ).withColumns(updated_columns)


def read_tokens(index: DataFrame, folder: str, as_bytes: bool = False) -> DataFrame:
    """Read ``doc_id, start, ids`` for any subset of a folder's index, unpacking only its blocks.

    With ``as_bytes``, the ids are returned as one binary value of little-endian 32-bit integers.
    """
    folder_uri = Folder(index.sparkSession, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index_rows, offset, data in fetch_ranges(folder_uri, batch):
                ids = _extract_token_ids(index_rows, offset, data)
                ids_column = ids.to_binary() if as_bytes else ids.to_lists()
                yield index_rows.select(["doc_id", "start"]).append_column(
                    "ids", ids_column
                )

    n_blocks = _count_full_blocks(F.col("skip") + F.col("n_tokens") + BLOCK_LENGTH - 1)
    byte_ranges = index.withColumn(
        "length", n_blocks * block_bytes(F.col("bits"))
    ).select("doc_id", "start", "n_tokens", "file", "offset", "length", "skip", "bits")
    ids_type = "BINARY" if as_bytes else "ARRAY<INT>"
    schema = f"doc_id BIGINT, start BIGINT, ids {ids_type}"
    return partition_by_file_offset(byte_ranges).mapInArrow(read_partition, schema)


def _build_piece_encoder(definition: str) -> PieceEncoder:
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> Ragged:
        # Encode one text per call: the batch API starts threads, and Spark already runs a task per core.
        id_lists = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        return Ragged(ids, lengths_to_offsets(list(map(len, id_lists))))

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return PieceEncoder(
        encode, [token.content for token in added_tokens], _PIECE_CACHE_SIZE
    )


def _write_file(
    batches: Iterable[pa.RecordBatch],
    folder_uri: str,
    encoder: PieceEncoder,
    end_id: int,
    bit_width: int,
) -> pa.Table:
    """Write a partition's documents to one file and return each document's position in it."""
    partition_id = TaskContext.get().partitionId()
    doc_ids = []
    lengths = []
    pending = np.empty(0, ID_TYPE)
    with NewFile(folder_uri, f"part-{partition_id:08d}", ".tokens") as file:
        for batch in batches:
            doc_ids += batch["doc_id"].to_pylist()
            for ids in map(encoder, iter_text_blocks(batch["text"])):
                lengths.append(ids.lengths + 1)
                pending = np.concatenate(
                    [pending, np.insert(ids.values, ids.offsets[1:], end_id)]
                )
                full_blocks, pending = np.split(
                    pending, [len(pending) // BLOCK_LENGTH * BLOCK_LENGTH]
                )
                file.write(pack_blocks(full_blocks, bit_width))
        file.write(pack_blocks(pending, bit_width))

    n_tokens = np.concatenate(lengths)
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "position": lengths_to_offsets(n_tokens)[:-1],
        "n_tokens": n_tokens,
        "part": np.full(len(n_tokens), partition_id, np.int32),
        "file": pa.repeat(file.name, len(n_tokens)),
    }
    return pa.table(columns)


def _compute_part_offsets(file_index: DataFrame) -> DataFrame:
    """Return each part file's starting token offset: the total token count of all earlier parts."""
    part_sizes = checkpoint(
        file_index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    )
    running_totals = add_running_totals(
        part_sizes,
        ["n"],
        order=["part"],
        block=F.floor(F.col("part") / _PARTS_PER_BLOCK),
    )
    return checkpoint(
        running_totals.select("part", (F.col("cum_n") - F.col("n")).alias("part_start"))
    )


def _count_full_blocks(n_ids: Column) -> Column:
    return F.floor(n_ids / BLOCK_LENGTH)


def _extract_token_ids(index_rows: pa.RecordBatch, offset: int, data: bytes) -> Ragged:
    """Unpack the token ids for ``index_rows`` from the blocks read at byte ``offset`` of their file."""
    bit_width = index_rows["bits"][0].as_py()
    n_tokens = index_rows["n_tokens"].to_numpy()
    block_indices = (index_rows["offset"].to_numpy() - offset) // block_bytes(bit_width)
    starts = block_indices * BLOCK_LENGTH + index_rows["skip"].to_numpy()
    ids = unpack_blocks(data, bit_width)
    ids_per_row = [ids[start : start + n] for start, n in zip(starts, n_tokens)]
    return Ragged(np.concatenate(ids_per_row), lengths_to_offsets(n_tokens))
