"""A blocked Bloom filter built and probed using only DataFrame operations."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.steps import stored

MAX_BLOCKS = 2**22
_KEYS_PER_BLOCK = 4
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter in which each key sets three bits in one of `blocks` 64-bit words.

    `words` holds the non-zero words. It has at most `max_blocks` rows of two numbers regardless of input size, so
    it is safe to broadcast. The false positive rate is about 1% and rises if the filter holds more keys than it
    was sized for. There are no false negatives.
    """

    blocks: int
    words: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, key: str, times: int = 1, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter of the keys that occur at least `times` times by keeping only the bits set that often."""
        num_blocks = min(df.count() // _KEYS_PER_BLOCK + 1, max_blocks)
        block, bits = _hash_to_block_bits(F.col(key), num_blocks)
        counts = (
            df.select(block.alias("block"), F.explode(F.array(*bits)).alias("bit"))
            .groupBy("block", "bit")
            .count()
        )
        words = (
            counts.filter(F.col("count") >= times)
            .groupBy("block")
            .agg(F.bit_or("bit").alias("word"))
        )
        return cls(num_blocks, stored(words, "bloom-filter"))

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches on `key`, without a shuffle."""
        block, bits = _hash_to_block_bits(F.col(key), self.blocks)
        hashed = df.select(
            F.struct("*").alias("row"),
            block.alias("block"),
            _combine_bit_masks(bits).alias("mask"),
        )
        probed = hashed.join(F.broadcast(self.words), "block", "left")
        might_contain = (
            F.col("word").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
        )
        return probed.filter(might_contain).select("row.*"), probed.filter(
            ~might_contain
        ).select("row.*")


def _hash_to_block_bits(key: Column, num_blocks: int) -> tuple[Column, list[Column]]:
    digest = F.xxhash64(key)
    one = F.lit(1).cast("long")
    shifts = [
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    block = F.pmod(F.shiftright(digest, 6 * _BITS_PER_KEY), F.lit(num_blocks))
    return block, [F.call_function("shiftleft", one, shift) for shift in shifts]


def _combine_bit_masks(bits: list[Column]) -> Column:
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
