"""A blocked Bloom filter made of built-in functions, which spares most rows the shuffle of a selective join."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.llm.documents import unique_column_name

# A block is one cache line: eight words, in each of which a value sets one bit. The filter takes at most 64 MB.
_BLOCK_WORDS = 8
MAX_BLOCKS = 1 << 20

# Lets about one in a thousand other values through.
_BITS_PER_VALUE = 16


def with_might_contain(
    rows: DataFrame,
    value: Column,
    members: DataFrame,
    output: str,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add whether the value may be in the only column of the stored table ``members``. False is never wrong.

    Every task gets the filter. With more members than ``max_blocks`` serve, more values are taken for possible hits.
    """
    blocks = min(
        max(math.ceil(members.count() * _BITS_PER_VALUE / (64 * _BLOCK_WORDS)), 1),
        max_blocks,
    )
    member = members[0]
    entry = unique_column_name(rows, "entry")
    words = F.array(*(F.bit_or(bit) for bit in _bit_masks(member)))
    bloom = members.groupBy(_block_index(member, blocks).alias("block")).agg(
        words.alias("words")
    )
    own_block = _block_index(value, blocks) == F.col(entry)["block"]
    looked_up = rows.join(
        F.broadcast(bloom.select(F.struct("*").alias(entry))), own_block, "left"
    )
    is_set = (
        F.col(entry)["words"][word].bitwiseAND(bit) != 0
        for word, bit in enumerate(_bit_masks(value))
    )
    return looked_up.withColumn(
        output, reduce(and_, is_set, value.isNotNull()).eqNullSafe(True)
    ).drop(entry)


def _block_index(value: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(blocks))


def _bit_masks(value: Column) -> list[Column]:
    """For each word of the value's block, a mask of one bit, chosen by six bits of a second hash."""
    choices = (
        F.shiftright(F.xxhash64(F.lit(1), value), 6 * word).bitwiseAND(63)
        for word in range(_BLOCK_WORDS)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), choice.cast("int"))
        for choice in choices
    ]
