"""Bloom filter pre-filtering to avoid shuffling wide rows when only some keys need a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from civiclake.functions.sql import aliased_exprs

# Maximum number of 64-bit words to broadcast, regardless of key count.
BLOOM_FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches and non-matches for ``keys_df``, without shuffling it.

    The Bloom filter has no false negatives, even for null keys. Candidates may include false
    positives, at a rate that grows as the filter saturates, so callers must follow up with an exact
    match. ``key`` must have the same type in both DataFrames.
    """
    key_hash = f"xxhash64({key})"
    word_index = f"pmod({key_hash}, {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_df = keys_df.groupBy(*aliased_exprs(_sieve_word=word_index)).agg(
        *aliased_exprs(_sieve_bits=f"bit_or({bitmask})")
    )
    might_contain = expr(
        f"{word_index} = _sieve_word AND (({bitmask}) & ~_sieve_bits) = 0"
    )
    bloom_df = broadcast(bloom_df)
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )
