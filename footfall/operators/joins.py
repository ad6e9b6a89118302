"""Skew-resistant joins between a large table and a lookup table.

The lookup is read twice, once to estimate its size and once to join, so stage or checkpoint it.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from footfall.sources.scratch import checkpoint

# Session config keys and their defaults: the maximum estimated size of a broadcast table, and the
# number of rows per key that one task handles before the key is salted.
MAX_BROADCAST_BYTES = ("spark.footfall.maxBroadcastBytes", str(32 * 2**20))
ROWS_PER_SALT = ("spark.footfall.rowsPerSalt", "100000")

# Keys outside the 100,000 most frequent hold too small a share of the rows to need salting.
_MAX_SALTED_KEYS = 100_000

# More salts than this per shuffle partition would not reduce skew any further.
_SALTS_PER_PARTITION = 8

# Maximum size of the Bloom filter in 64-bit words (one per row), regardless of the key count.
_BLOOM_FILTER_WORDS = 2**18


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null join keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in on}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    *,
    weight: str | None = None,
) -> DataFrame:
    """Null-safe join ``df`` to a lookup table, distributing each hot key across tasks.

    The lookup is broadcast if its estimated size is small enough. Otherwise hot keys are salted in
    proportion to their row counts, and only their lookup rows are replicated. Salting requires
    counting the rows of ``df`` per key, unless the lookup covers every key and supplies the counts
    in a ``weight`` column, which is dropped from the result.
    """
    lookup_values = lookup.drop(weight) if weight else lookup
    if _fits_broadcast(lookup_values):
        return join_null_safe(df, F.broadcast(lookup_values), on, how)

    key_hash = F.xxhash64(*on)
    key_counts = (
        lookup.withColumn("count", F.col(weight)) if weight else df.groupBy(*on).count()
    )
    hot_keys = F.broadcast(find_hot_keys(key_counts, key_hash))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(hot_keys, key_hash == F.col("_hot_key"), "left")
        return joined_df.select(*side_df.columns, salt.alias("_salt"))

    # Assign salts round-robin by input partition ID. This reads no extra columns, can separate
    # exact duplicates and, unlike a random salt, is deterministic when a failed task is retried.
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt(df, F.pmod(F.spark_partition_id(), n_salts))
    replicated_lookup = add_salt(
        lookup_values, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_null_safe(salted_df, replicated_lookup, [*on, "_salt"], how).drop(
        "_salt"
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Each key sets one bit of a broadcast Bloom filter. The key columns must have the same types in
    both DataFrames.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BLOOM_FILTER_WORDS))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    join_condition = [word_index == F.col("_word"), F.bit_get("_bits", bit_index) == 1]
    return df.join(F.broadcast(bloom_filter), join_condition, "left_semi")


def find_hot_keys(key_counts: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash (``_hot_key``) and salt count (``_salts``) of keys with a high ``count``.

    The result is at most a few MB.
    """
    conf = key_counts.sparkSession.conf
    rows_per_salt = int(conf.get(*ROWS_PER_SALT))
    max_salts = _SALTS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        key_counts.filter(F.col("count") > rows_per_salt)
        .groupBy(key_hash.alias("_hot_key"))
        .agg(F.max("count").alias("count"))
        .orderBy(F.desc("count"))
        .limit(_MAX_SALTED_KEYS)
    )
    n_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(max_salts))
    return checkpoint(hot_keys.select("_hot_key", n_salts.alias("_salts")))


def _fits_broadcast(df: DataFrame) -> bool:
    row_bytes = sum(
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    total_bytes = df.agg(F.sum(F.lit(8) + row_bytes)).first()[0] or 0
    return total_bytes <= int(df.sparkSession.conf.get(*MAX_BROADCAST_BYTES))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in bytes in Spark's internal row format."""
    match data_type:
        case StringType() | BinaryType():
            return 16 + F.coalesce(F.octet_length(value), F.lit(0))
        case StructType():
            return 16 + sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType():
            element_bytes = F.aggregate(
                value,
                F.lit(0).cast("long"),
                lambda acc, item: acc
                + _estimate_value_bytes(item, data_type.elementType),
            )
            return 24 + F.coalesce(element_bytes, F.lit(0))
        case MapType():
            raise TypeError(
                f"The size of a lookup with {data_type.simpleString()} is not measured."
            )
    return 8
