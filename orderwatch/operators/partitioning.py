"""Helpers that preserve parallelism when keys are skewed or the input has too few partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.storage.scratch import materialize

# Approximate size of a row with a few numeric columns in a broadcast hash table.
_ROW_OVERHEAD_BYTES = 96
_MAX_BROADCAST_BYTES = 64 * 2**20
_BLOOM_FILTER_WORDS = 2**20


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. A side just aggregated by the join keys breaks the first
    condition, and a downstream aggregate breaks the second. Adding a hash of the keys to the join keys
    restores both and provides a cheap leading sort key. Small sides are still broadcast automatically.
    """
    key_hash = F.xxhash64(*keys)
    hashed_left = left.withColumn("_key_hash", key_hash)
    hashed_right = right.withColumn("_key_hash", key_hash)
    return hashed_left.join(hashed_right, ["_key_hash", *keys], how).drop("_key_hash")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = _MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its measured size is within ``max_bytes``.

    Spark can't predict filter selectivity. By the time AQE finds that a filtered side is small, the
    large side has already been shuffled.
    """
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def fits_broadcast(df: DataFrame, max_bytes: int = _MAX_BROADCAST_BYTES) -> bool:
    string_cols = [F.col(name) for name, dtype in df.dtypes if dtype == "string"]
    # Including element offsets, an array takes about twice the size of its JSON representation.
    string_cols += 2 * [
        F.to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    ]
    byte_lengths = [
        F.coalesce(F.octet_length(column), F.lit(0)) for column in string_cols
    ]
    (size_bytes,) = df.agg(F.sum(sum(byte_lengths, F.lit(_ROW_OVERHEAD_BYTES)))).first()
    return (size_bytes or 0) <= max_bytes


class KeyBloomFilter:
    """A Bloom filter that sets one bit per key and stays small enough to broadcast for any number of keys.

    It drops most non-matching rows before a join shuffles them, with no false negatives.
    """

    def __init__(self, keys: DataFrame) -> None:
        key_hash = F.xxhash64(*keys.columns)
        self._word = F.pmod(F.shiftright(key_hash, 6), _BLOOM_FILTER_WORDS)
        self._bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
        )
        self._words = materialize(
            keys.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._bit).alias("_bits")
            )
        )

    def sift(self, df: DataFrame) -> DataFrame:
        is_bit_set = (self._word == F.col("_word")) & (
            self._bit.bitwiseAND(F.col("_bits")) != 0
        )
        return df.join(F.broadcast(self._words), is_bit_set, "left_semi")


def repartition_if_few_splits(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a newly read DataFrame if it has so few file splits that most cores would be idle.

    Large inputs already have enough splits and are returned unchanged, without a shuffle. Repartitioning
    by ``keys`` only applies to inputs of one or two splits, where even a hot key can't make a task much larger.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_splits = min(2, num_cores // 2) if keys else num_cores // 2
    if df.isStreaming or df.rdd.getNumPartitions() > max_splits:
        return df
    return df.repartition(num_cores, *keys)
