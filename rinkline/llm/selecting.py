"""Sampling and filtering helpers that avoid a full shuffle of a large table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BLOOM_FILTER_WORDS = 1 << 21


def deterministic_sample(
    df: DataFrame, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` rows by hashing `key`, so the result does not depend on partitioning."""
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(max(df.count(), 1)))
    return (
        df.filter(hash_bucket < 2 * sample_size + 32)
        .orderBy(hash_bucket, key)
        .limit(sample_size)
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be in `lookup_df` and rows whose keys definitely are not.

    The Bloom filter has at most `MAX_BLOOM_FILTER_WORDS` 64-bit words regardless of the size of `lookup_df`, so it is
    safe to broadcast. Only the candidate rows then need an exact join. Keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(MAX_BLOOM_FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (32, 40, 48)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = F.broadcast(
        lookup_df.groupBy(word_index.alias("word")).agg(F.bit_or(bitmask).alias("bits"))
    )
    might_contain = (bloom_df["word"] == word_index) & (
        bloom_df["bits"].bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def bloom_anti_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Perform an exact anti join, using a Bloom filter to shuffle only the rows that may match `lookup_df`."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, [join_key])
    return unmatched_df.unionByName(
        candidates_df.join(lookup_df.select(join_key), join_key, "left_anti")
    )
