"""Detect benchmark items in a corpus, even if reordered or fragmented, by greedy string tiling.

A *seed* is the 64-bit hash of ``min_match`` consecutive words. A single pass over the corpus keeps
only the seeds that pass a Bloom filter of the benchmark; no other seed can be part of a tile. The
filter has a bounded size and no false negatives, so the benchmark may be of any size.

The remaining seeds are joined to the items' seeds, and tiling runs on each text-item pair that
shares enough of them. An item is compared only with the *excerpt* of the text covered by its own
seeds, so a document containing a whole benchmark is neither scanned once per item nor processed by
a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import pack_columns, text_key, unpack_columns
from footfall.llm.ragged import Ragged
from footfall.llm.tasks import map_texts, to_struct_array
from footfall.llm.tiling import Tile, greedy_string_tiling
from footfall.llm.words import window_hashes, word_hashes
from footfall.operators.joins import join_lookup
from footfall.sources.scratch import stage

# The Bloom filter has up to 2**21 64-bit words (16 MiB). A seed's lowest bits select its word, and
# the six bits at each of these shifts select a bit to set in that word.
_MAX_BLOOM_WORDS = 2**21
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)

# A seed that occurs more often than this in the benchmark is treated as part of a question template.
_TEMPLATE_SEED_THRESHOLD = 8

# Sentinel for the words omitted between two segments of an excerpt.
_GAP = 0


@dataclass(frozen=True)
class TilingConfig:
    """Matching parameters for greedy string tiling.

    A text matches an item if tiles of at least ``min_match`` words cover at least the ``threshold``
    fraction of the item. Words are lowercased runs of letters and digits.
    """

    min_match: int = 5
    threshold: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A tile needs a word at least, and the threshold must be in (0, 1]."
            )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id, item_id, coverage, tiles`` for each matching document-item pair.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Tile positions are word offsets. Texts
    that are null, empty or shorter than ``min_match`` words never match. Duplicate items are counted
    once, duplicate documents are each reported, and IDs are passed through unchanged, even if null.
    """
    doc_seeds, overlaps = _compute_overlaps(docs, benchmark, config)
    matches = join_lookup(
        doc_seeds.select("doc_id", "text_key"), stage(overlaps), ["text_key"]
    )
    return matches.drop("text_key")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return one row per document: ``doc_id, contaminated, n_items, item_id, coverage``.

    ``item_id`` and ``coverage`` describe the highest-coverage match from
    :func:`find_benchmark_overlaps`, with ties broken by the smallest ID. They are null and 0 for a
    clean document. If the benchmark is empty, every document is clean.
    """
    doc_seeds, overlaps = _compute_overlaps(docs, benchmark, config)
    best_matches = overlaps.groupBy("text_key").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    return (
        join_lookup(
            doc_seeds.select("doc_id", "text_key"),
            stage(best_matches),
            ["text_key"],
            "left",
        )
        .withColumn("contaminated", F.col("n_items").isNotNull())
        .fillna({"n_items": 0, "coverage": 0.0})
        .select("doc_id", "contaminated", "n_items", "item_id", "coverage")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the rows with no match in :func:`find_benchmark_overlaps`, preserving all columns."""
    _, overlaps = _compute_overlaps(docs, benchmark, config)
    contaminated = stage(overlaps.groupBy("text_key").count())
    joined = join_lookup(
        pack_columns(docs, text_key=text_key()), contaminated, ["text_key"], "left"
    )
    return unpack_columns(joined.filter(F.col("count").isNull()))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's keys and prefiltered seeds, and the overlaps of each distinct text."""
    items = _prepare_benchmark_items(benchmark, config.min_match)
    doc_seeds = _prefilter_seeds(docs, _build_bloom_filter(items), config.min_match)
    candidate_texts = (
        doc_seeds.drop("doc_id").filter("size(seeds) > 0").dropDuplicates(["text_key"])
    )
    hits = stage(
        candidate_texts.select(
            "text_key", F.inline(F.arrays_zip("seeds", "places")).alias("seed", "at")
        )
        .groupBy("text_key", "seed")
        .agg(F.collect_list("at").alias("places"))
    )
    candidate_pairs = _find_candidate_pairs(hits, items, config)
    shared_seeds = stage(
        join_lookup(candidate_pairs, items.select("item_key", "seeds"), ["item_key"])
        .select(
            "text_key", "item_key", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        .join(hits, ["text_key", "seed"])
        .withColumn("place", F.explode("places"))
        .groupBy("text_key", "item_key")
        .agg(F.collect_list(F.struct("seed", "place")).alias("shared"))
    )
    n_covered = F.aggregate("tiles", F.lit(0), lambda acc, tile: acc + tile["length"])
    overlaps = (
        join_lookup(shared_seeds, items, ["item_key"])
        .withColumn("tiles", _compute_tiles(config.min_match))
        .select(
            "text_key",
            "item_id",
            (n_covered / F.size("item_words")).alias("coverage"),
            "tiles",
        )
        .filter(F.col("coverage") >= config.threshold)
    )
    return doc_seeds, overlaps


def _find_candidate_pairs(
    hits: DataFrame, items: DataFrame, config: TilingConfig
) -> DataFrame:
    """Return the text-item pairs whose shared seeds could reach the coverage threshold."""
    max_covered = F.col("n_unindexed") + F.col("count") * config.min_match
    return stage(
        join_lookup(hits.drop("places"), _build_seed_index(items, config), ["seed"])
        .groupBy("text_key", "item_key", "n_words", "n_unindexed")
        .count()
        .filter(max_covered / F.col("n_words") >= config.threshold)
        .select("text_key", "item_key")
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Deduplicate the benchmark items and compute their word hashes and seeds."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = word_hashes(texts, drop_punctuation=True)
        seeds, is_full_window = window_hashes(words, min_match)
        return to_struct_array(
            item_words=_to_signed_lists(words),
            seeds=_to_signed_lists(seeds.keep(is_full_window)),
        )

    tokenized = map_texts(
        "text", tokenize, "item_words ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
    )
    items = (
        benchmark.select("item_id", "text").distinct().withColumn("parts", tokenized)
    )
    item_key = F.xxhash64("item_id", "text").alias("item_key")
    return stage(items.select(item_key, "item_id", "parts.*"))


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of all seeds, aggregating each 64-bit word in Spark."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    n_words = min(2 ** (4 * seeds.count()).bit_length(), _MAX_BLOOM_WORDS)
    bit_masks = (
        F.expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")
        for shift in _BLOOM_HASH_SHIFTS
    )
    nonzero_words = (
        seeds.groupBy(F.col("seed").bitwiseAND(n_words - 1).alias("word"))
        .agg(
            F.bit_or(reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)).alias(
                "bits"
            )
        )
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    seeds = seeds.view(np.int64)
    words = bloom_filter[seeds & (len(bloom_filter) - 1)]
    indices = np.flatnonzero(words)
    for shift in _BLOOM_HASH_SHIFTS:
        indices = indices[(words[indices] >> (seeds[indices] >> shift & 63)) & 1 == 1]
    return indices


def _prefilter_seeds(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return each row's ``seeds`` that pass the Bloom filter, with their word offsets in ``places``."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_seeds(texts: pa.Array) -> pa.Array:
        seeds, is_full_window = window_hashes(
            word_hashes(texts, drop_punctuation=True), min_match
        )
        is_hit = np.zeros_like(is_full_window)
        is_hit[_probe_bloom_filter(seeds.values, broadcast_filter.value)] = True
        is_hit &= is_full_window
        hits = seeds.keep(is_hit)
        positions = np.flatnonzero(is_hit) - np.repeat(seeds.offsets[:-1], hits.lengths)
        return to_struct_array(
            seeds=_to_signed_lists(hits), places=hits.with_values(positions).to_lists()
        )

    seed_hits = map_texts(
        "text", filter_seeds, "seeds ARRAY<BIGINT>, places ARRAY<BIGINT>"
    ).alias("found")
    doc_seeds = docs.select("doc_id", text_key().alias("text_key"), seed_hits)
    return stage(doc_seeds.select("doc_id", "text_key", "found.*"))


def _build_seed_index(items: DataFrame, config: TilingConfig) -> DataFrame:
    """Build the inverted index for candidate generation, with one row per indexed seed occurrence.

    Template seeds would pair every text containing the phrase with every item containing it. They
    are excluded when the ``n_unindexed`` words they cover stay below the threshold, because any
    text that matches such an item must also share one of its other seeds.
    """
    seeds = items.select(
        "item_key",
        F.size("item_words").alias("n_words"),
        F.posexplode("seeds").alias("at", "seed"),
    )
    template_seeds = stage(
        seeds.groupBy("seed").count().filter(F.col("count") > _TEMPLATE_SEED_THRESHOLD)
    )
    is_template = F.col("count").isNotNull()
    template_positions = F.when(
        is_template, F.sequence("at", F.col("at") + config.min_match - 1)
    )
    needs_all_seeds = F.col("n_template") / F.col("n_words") >= config.threshold
    return stage(
        join_lookup(seeds, template_seeds, ["seed"], "left")
        .groupBy("item_key", "n_words")
        .agg(
            F.size(
                F.array_distinct(F.flatten(F.collect_list(template_positions)))
            ).alias("n_template"),
            F.collect_list("seed").alias("every"),
            F.collect_list(F.when(~is_template, F.col("seed"))).alias("own"),
        )
        .select(
            "item_key",
            "n_words",
            F.when(needs_all_seeds, 0)
            .otherwise(F.col("n_template"))
            .alias("n_unindexed"),
            F.explode(
                F.when(needs_all_seeds, F.col("every")).otherwise(F.col("own"))
            ).alias("seed"),
        )
    )


def _compute_tiles(min_match: int) -> Column:
    """Compute the tiles of each text-item pair from the text positions of its ``shared`` seeds."""
    tiles_type = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))

    def tile_row(*row: np.ndarray) -> list[tuple]:
        item_words, item_seeds, shared_seeds, positions = (
            column.tolist() for column in row
        )
        words_by_seed = {
            seed: item_words[start : start + min_match]
            for start, seed in enumerate(item_seeds)
        }
        excerpt = {pos + min_match: _GAP for pos in positions}
        for seed, pos in zip(shared_seeds, positions):
            excerpt.update(enumerate(words_by_seed[seed], pos))
        sorted_positions = sorted(excerpt)
        tiles = greedy_string_tiling(
            item_words, [excerpt[pos] for pos in sorted_positions], min_match
        )
        return sorted(
            (tile.item_start, sorted_positions[tile.text_start], tile.length)
            for tile in tiles
        )

    @F.arrow_udf("ARRAY<STRUCT<item_start: INT, text_start: INT, length: INT>>")
    def tiles_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield pa.array(
                list(map(tile_row, *map(Ragged.from_lists, columns))), tiles_type
            )

    return tiles_udf.asNondeterministic()(
        "item_words", "seeds", "shared.seed", "shared.place"
    )


def _to_signed_lists(hashes: Ragged) -> pa.ListArray:
    return hashes.with_values(hashes.values.view(np.int64)).to_lists()
