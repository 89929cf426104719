"""A bounded-size Bloom filter that prunes most non-matching rows before a join."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import quoted

_BITS_PER_KEY = 3


class BloomFilterSplit(NamedTuple):
    """Rows that may have a match (`possible`) and rows that definitely do not (`cleared`)."""

    possible: DataFrame
    cleared: DataFrame


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: str, word_index_bits: int = 20
) -> BloomFilterSplit:
    """Split `probe_df`, without shuffling it, by whether each `key` might exist in `build_df`.

    The broadcast filter has at most 2 ** `word_index_bits` 64-bit words, regardless of the size of
    `build_df`. By default it prunes 90% of non-matching rows for up to ten million keys; more keys
    only raise the false positive rate. Null keys never match.
    """
    hash_sql = f"xxhash64({quoted(key)})"
    word_index = F.expr(f"shiftrightunsigned({hash_sql}, {64 - word_index_bits})")
    bit_positions = (
        f"int(shiftright({hash_sql}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter_df = build_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bitmask).alias("held")
    )
    hashed_df = probe_df.select(
        F.when(F.isnotnull(quoted(key)), word_index), bitmask, F.struct("*")
    )
    joined_df = hashed_df.toDF("word", "bits", "row").join(
        F.broadcast(bloom_filter_df), "word", "left"
    )
    might_match = F.expr("(held & bits) <=> bits")
    return BloomFilterSplit(
        *(
            joined_df.filter(condition).select("row.*")
            for condition in (might_match, ~might_match)
        )
    )
