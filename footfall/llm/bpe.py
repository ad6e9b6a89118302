"""Byte-pair encoding and decoding with a vocabulary in the JSON format of the tokenizers library.

Token ids match that library's output with ``add_special_tokens=False`` and no truncation or
padding. Its normalizer and pre-tokenizer split text into words, so both implementations use the
same Unicode tables. Merges are applied here, using a pair occurrence index over the uncached words
in each block of a partition. No shuffle is required.
"""

import json
import re
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.columns import pack_columns, unpack_columns
from footfall.llm.pair_index import MergeTable, apply_merges
from footfall.llm.pieces import ID_TYPE, PieceEncoder
from footfall.llm.ragged import Ragged, lengths_to_offsets
from footfall.llm.tasks import (
    block_slices,
    map_texts,
    broadcast_with_worker_cache,
    to_struct_array,
)

# Unsupported tokenizer options that would change the token ids.
_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_PIECE_CACHE_SIZE = 200_000


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row's full ``text`` into an ``ids`` column. Null or empty text yields no ids.

    Special tokens that appear in the text map to their own ids. Rows are encoded independently,
    so duplicates are preserved and other columns do not affect the result.
    """
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_path)
    ids = map_texts(
        "text", lambda texts: get_codec().encode(texts).to_lists(), "ARRAY<INT>"
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, including special tokens.

    Null and unknown ids are skipped, and a null or empty array decodes to an empty string.
    """
    get_codec = _broadcast_codec(df.sparkSession, tokenizer_path)

    @F.arrow_udf("STRING")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in block_slices(batch.value_lengths().fill_null(0).to_numpy()):
                yield get_codec().decode(Ragged.from_lists(batch[block]))

    return df.withColumn("decoded", decode_udf(F.array_compact("ids")))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, adding ``id_bytes`` and ``decoded``.

    ``id_bytes`` holds the ids as little-endian 32-bit integers, the format a data loader expects.
    """
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return to_struct_array(
            id_bytes=ids.to_binary(), decoded=get_codec().decode(ids)
        )

    packed_df = pack_columns(
        docs,
        trip=map_texts("text", encode_and_decode, "id_bytes BINARY, decoded STRING"),
    )
    return unpack_columns(
        packed_df, id_bytes=F.col("trip.id_bytes"), decoded=F.col("trip.decoded")
    )


class BpeCodec:
    """Encodes and decodes blocks of texts within a task, using a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str):
        spec = _validate_tokenizer_spec(json.loads(tokenizer_json))
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(np.array(merges))
        self._inner_ids = _ids_by_code_point(vocabulary, "")
        self._final_ids = _ids_by_code_point(
            vocabulary, model.get("end_of_word_suffix") or ""
        )

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        json_without_merges = json.dumps(spec | {"model": model | {"merges": []}})
        tokenizer = tokenizers.Tokenizer.from_str(json_without_merges)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        self._byte_level = spec["decoder"] is not None
        self._spellings = _spellings(vocabulary | self._added, self._byte_level)
        self._pieces = PieceEncoder(self._encode_all, self._added, _PIECE_CACHE_SIZE)

    def encode(self, texts: pa.LargeStringArray) -> Ragged:
        """Return the token ids of each text."""
        return self._pieces(texts)

    def decode(self, ids: Ragged) -> pa.StringArray:
        """Decode each row of ids. If the tokenizer has no decoder, join tokens with spaces."""
        is_known_id = np.append(
            self._spellings.is_valid().to_numpy(zero_copy_only=False), False
        )
        ids = ids.keep(is_known_id[np.clip(ids.values, -1, len(self._spellings))])
        offsets = pa.array(ids.offsets, pa.int32())
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids.values))
        if not self._byte_level:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_all(self, texts: list[str]) -> Ragged:
        words, text_offsets, added_ids = [], [0], {}
        for text in texts:
            for part in self._added_pattern.split(text):
                if part in self._added:
                    # Use a single-character word as a placeholder for the added token.
                    added_ids[len(words)] = self._added[part]
                    words.append(" ")
                elif part:
                    words += self._words(part)
            text_offsets.append(len(words))

        word_offsets = lengths_to_offsets(list(map(len, words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ids = self._inner_ids[code_points]
        last_char_idx = word_offsets[1:] - 1
        ids[last_char_idx] = self._final_ids[code_points[last_char_idx]]
        ids[word_offsets[list(added_ids)]] = list(added_ids.values())
        unmerged_ids = Ragged(ids, word_offsets).keep(ids >= 0)
        return apply_merges(unmerged_ids, self._merges).join_rows(
            np.array(text_offsets)
        )

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text] if text else []
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]


def _broadcast_codec(spark: SparkSession, path: str) -> Callable[[], BpeCodec]:
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    _validate_tokenizer_spec(json.loads(tokenizer_json))
    return broadcast_with_worker_cache(spark, BpeCodec, tokenizer_json)


def _validate_tokenizer_spec(spec: dict) -> dict:
    """Return ``spec`` unchanged, or raise ``ValueError`` if it needs features beyond plain BPE."""
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    unsupported = [option for option in _MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _ADDED_TOKEN_OPTIONS
        if any(t.get(option) for t in added_tokens)
    ]
    if model.get("type", "BPE") != "BPE":
        unsupported.append(f"a {model['type']} model")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"a {spec['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(f"Tokenizers with {', '.join(unsupported)} are not supported.")
    return spec


def _ids_by_code_point(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of that character followed by ``suffix``, or -1 if absent."""
    ids = np.full(sys.maxunicode + 1, -1, ID_TYPE)
    for token, token_id in vocabulary.items():
        if token and token[1:] == suffix:
            ids[ord(token[0])] = token_id
    return ids


def _spellings(vocabulary: dict[str, int], byte_level: bool) -> pa.BinaryArray:
    """Return each token's bytes indexed by token id, with null for unassigned ids."""
    # Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }

    token_bytes = [None] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        is_byte_encoded = byte_level and char_to_byte.keys() >= set(token)
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    return pa.array(token_bytes, pa.binary())
