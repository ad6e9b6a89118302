"""Assign requests to load buckets aligned to request times rather than to the clock.

A bucket covers ``width`` seconds from the earliest request that no earlier bucket covers. Buckets
are never empty and skip idle time, so each start depends on the previous one. This sequential
dependency is resolved with a parallel scan over the distinct request seconds only:

1. Split time into clock-aligned *slots* of ``width`` seconds, and group the slots into *blocks*.
   At most one bucket opens per slot.
2. Fold each block once per candidate entry point. Earlier data affects a block only by determining
   which second of its first slot opens a bucket.
3. Propagate the state from block to block. This serial step reads four rows per day of logs.
4. Scan each block again from its resolved entry state.

The scan state holds the latest bucket's ``start`` and the number of buckets ``opened``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import MINUTE, floor_to_multiple
from footfall.operators.joins import join_lookup, join_null_safe
from footfall.operators.spread import spread
from footfall.sources.scratch import checkpoint

BUCKET_SECONDS = MINUTE
SLOTS_PER_BLOCK = 360

# Key columns that identify a bucket.
BUCKET = ("bucket_no", "bucket_start")

_StateTransition = Callable[[Column, Column], Column]


def assign_buckets(
    requests: DataFrame, by: Sequence[str] = (), width: int = BUCKET_SECONDS
) -> DataFrame:
    """Add ``bucket_start`` and a zero-based ``bucket_no`` to every request.

    Each ``by`` group is bucketed independently.
    """
    if width < 1:
        raise ValueError(f"A bucket must be at least one second wide, not {width}.")
    slotted_requests = requests.withColumn("slot", floor_to_multiple("ts_sec", width))
    slot_bucket_map = checkpoint(_build_slot_bucket_map(requests, by, width))
    in_latest_bucket = F.col("ts_sec") >= F.col("latest_start")
    return join_lookup(
        slotted_requests, slot_bucket_map, [*by, "slot"], weight="n_rows"
    ).select(
        *requests.columns,
        F.when(in_latest_bucket, F.col("latest_start"))
        .otherwise(F.col("carried_start"))
        .alias("bucket_start"),
        (F.col("opened") - F.when(in_latest_bucket, 1).otherwise(2)).alias("bucket_no"),
    )


def _build_slot_bucket_map(
    requests: DataFrame, by: Sequence[str], width: int
) -> DataFrame:
    """Map each non-empty slot to the bucket carried into it and the latest bucket at its end."""

    def apply_slot(state: Column, slot: Column) -> Column:
        first_uncovered_offset = F.greatest(
            state["start"] + width - slot["start"], F.lit(0)
        )
        next_start = F.get(slot["upcoming"], first_uncovered_offset.cast("int"))
        return F.when(next_start.isNull(), state).otherwise(
            _state(next_start, state["opened"] + 1)
        )

    blocks = _group_slots_into_blocks(requests, by, width)
    blocks_with_entry = join_null_safe(
        blocks,
        _resolve_block_entry_states(blocks, by, width, apply_slot),
        [*by, "block"],
    )
    scanned_blocks = blocks_with_entry.withColumn(
        "states", _scan(F.col("slots"), F.col("entry"), apply_slot)
    )

    def build_slot_record(slot: Column, index: Column) -> Column:
        state_before = F.get("states", index)
        state_after = F.get("states", index + 1)
        return F.struct(
            slot["start"].alias("slot"),
            slot["n_rows"].alias("n_rows"),
            state_before["start"].alias("carried_start"),
            state_after["start"].alias("latest_start"),
            state_after["opened"].alias("opened"),
        )

    return scanned_blocks.select(*by, F.inline(F.transform("slots", build_slot_record)))


def _group_slots_into_blocks(
    requests: DataFrame, by: Sequence[str], width: int
) -> DataFrame:
    """Return one row per block with a sorted array of its slots.

    A slot's ``upcoming[i]`` is the time of its first request at least ``i`` seconds after its start.
    """

    def backfill_gap(second: Column, index: Column) -> Column:
        previous_second = F.coalesce(F.get("seconds", index - 1), F.col("start") - 1)
        return F.array_repeat(second, (second - previous_second).cast("int"))

    next_request_times = F.flatten(F.transform("seconds", backfill_gap)).alias(
        "upcoming"
    )
    return (
        requests.groupBy(*by, "ts_sec")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("block", floor_to_multiple("ts_sec", width * SLOTS_PER_BLOCK))
        .transform(spread, *by, "block")
        .groupBy(*by, "block", floor_to_multiple("ts_sec", width).alias("start"))
        .agg(
            F.sort_array(F.collect_list("ts_sec")).alias("seconds"),
            F.sum("n_rows").alias("n_rows"),
        )
        .groupBy(*by, "block")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "n_rows", next_request_times))
            ).alias("slots")
        )
    )


def _resolve_block_entry_states(
    blocks: DataFrame, by: Sequence[str], width: int, apply_slot: _StateTransition
) -> DataFrame:
    """Compute the scan state at the start of each block."""

    def fold_block_from(first_uncovered_sec: Column) -> Column:
        end_state = F.aggregate(
            "slots", _state(first_uncovered_sec - width, F.lit(0)), apply_slot
        )
        return F.struct(first_uncovered_sec.alias("free"), end_state.alias("end"))

    def apply_block(state: Column, block: Column) -> Column:
        valid_candidates = F.filter(
            block["walks"],
            lambda candidate: candidate["free"] >= state["start"] + width,
        )
        end_state = valid_candidates[0]["end"]
        return F.when(end_state["opened"] == 0, state).otherwise(
            _state(end_state["start"], state["opened"] + end_state["opened"])
        )

    first_slot = F.col("slots")[0]
    candidate_starts = F.array_append(
        F.array_distinct(first_slot["upcoming"]), first_slot["start"] + width
    )
    block_transitions = (
        blocks.select(
            *by, "block", F.transform(candidate_starts, fold_block_from).alias("walks")
        )
        .groupBy(*by)
        .agg(
            F.sort_array(F.collect_list(F.struct("block", "walks"))).alias("chain"),
            F.min("block").alias("origin"),
        )
    )
    states = _scan(
        F.col("chain"), _state(F.col("origin") - width, F.lit(0)), apply_block
    )
    entry_states = F.zip_with(
        "chain",
        F.slice(states, 1, F.size("chain")),
        lambda block, state: F.struct(
            block["block"].alias("block"), state.alias("entry")
        ),
    )
    return block_transitions.select(*by, F.inline(entry_states))


def _state(start: Column, n_opened: Column) -> Column:
    return F.struct(start.alias("start"), n_opened.cast("long").alias("opened"))


def _scan(items: Column, initial: Column, step: _StateTransition) -> Column:
    """Fold an array, returning the state before each item followed by the final state."""
    return F.aggregate(
        items,
        F.array(initial),
        lambda states, item: F.concat(
            states, F.array(step(F.element_at(states, -1), item))
        ),
    )
