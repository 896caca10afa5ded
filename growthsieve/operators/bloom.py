"""A Bloom filter built from native column expressions, to prefilter a large table before a shuffle join.

The filter is *blocked* (Putze, Sanders and Singler, 2007): a key's hash selects one block of eight 64-bit words, and a
second hash selects one bit in each. Each block is a row aggregated with ``bit_or``, and probing is a broadcast join on
the block index. The block count is capped, which limits the broadcast to 64 MB of bits regardless of the key count.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Gives a false positive rate of about 0.1%. The rate increases beyond 33 million keys.
BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 20
_WORDS, _WORD_BITS = 8, 64


def apply_bloom_filter(df: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on all its columns, plus a few false positives.

    ``count`` is the number of rows in ``keys``. ``df`` is not shuffled. Follow this with an exact join.
    """
    num_blocks = min(
        max(math.ceil(count * BITS_PER_KEY / (_WORDS * _WORD_BITS)), 1), MAX_BLOCKS
    )
    # Cast to a common type, since equal values of different types can hash differently.
    key_columns = [
        col(field.name).cast(field.dataType)
        for field in df.select(*keys.columns).union(keys).schema
    ]
    block_index = pmod(xxhash64(*key_columns), lit(num_blocks))
    masks = _bit_masks(xxhash64(*key_columns, lit(1)))
    word_names = [f"_bloom_word_{i}" for i in range(_WORDS)]
    word_aggregates = [
        bit_or(mask).alias(word) for mask, word in zip(masks, word_names)
    ]
    bloom_df = keys.groupBy(block_index.alias("_bloom_block")).agg(*word_aggregates)
    all_bits_set = reduce(
        operator.and_,
        (col(word).bitwiseAND(mask) != 0 for mask, word in zip(masks, word_names)),
    )
    return df.join(
        broadcast(bloom_df),
        (block_index == col("_bloom_block")) & all_bits_set,
        "left_semi",
    )


def _bit_masks(key_hash: Column) -> list[Column]:
    """Return a single-bit mask for each word, each derived from a different six bits of the hash."""
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(_WORD_BITS - 1) for i in range(_WORDS)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
        for position in bit_positions
    ]
