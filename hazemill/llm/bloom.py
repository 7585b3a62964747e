"""Blocked Bloom filters implemented with built-in DataFrame functions only.

A key's hash selects one 64-bit word and sets four bits in it, one in each of four interleaved
lanes. A filter is stored as a table of its non-zero words. It is broadcast and capped at
`MAX_WORDS` rows: more keys only raise the false positive rate, and the exact check downstream
removes those false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_sum,
    when,
    xxhash64,
)

from hazemill.sources.scratch import materialize

MAX_WORDS = 1 << 21
KEYS_PER_WORD = 4
SATURATED_KEYS_PER_WORD = 32
LANES = 4
SLOTS = 15
LANE_MASK = int("1" * SLOTS, 16)
MAX_COUNT = (1 << LANES) - 1


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as `bloom_word` and `bloom_bits` rows. `n_words` is a power of two."""

    words: DataFrame
    n_words: int

    def flag(self, rows: DataFrame, key: Sequence[str], name: str) -> DataFrame:
        """Add column `name`, false only if the key is definitely absent. `rows` is not shuffled."""
        key_hash = xxhash64(*key)
        join_condition = _word_index(key_hash, self.n_words) == col("bloom_word")
        mask = _interleave_lanes(_lane_bits(key_hash))
        might_contain = col("bloom_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined_df = rows.join(broadcast(self.words), join_condition, "left")
        return joined_df.select(*rows.columns, might_contain.alias(name))


def build_duplicate_key_filter(
    rows: DataFrame, key: Sequence[str], max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a Bloom filter containing every key that occurs in more than one row.

    First builds a distributed counting Bloom filter with one word per row. Summing a lane's bits
    updates all 15 of its counters at once, which allows partial aggregation before the shuffle.
    Counters that reach two are then folded into a filter small enough to broadcast.
    """
    key_hash = xxhash64(*key)
    n_counting_words = _next_power_of_two(rows.count())
    n_words = min(n_counting_words, _next_power_of_two(max_words))
    lane_cols = [f"lane_{lane}" for lane in range(LANES)]
    bits_df = rows.select(
        _word_index(key_hash, n_counting_words), *_lane_bits(key_hash)
    ).toDF("word", *lane_cols)

    def aggregate_duplicate_bits(lane_col: str) -> Column:
        above_one = _or_masks(
            [shiftright(try_sum(lane_col), bit) for bit in range(1, LANES)]
        )
        duplicate_bits = when(count("*") <= MAX_COUNT, above_one.bitwiseAND(LANE_MASK))
        return duplicate_bits.otherwise(bit_or(lane_col)).alias(lane_col)

    duplicates_df = (
        bits_df.groupBy("word")
        .agg(*map(aggregate_duplicate_bits, lane_cols))
        .filter(least(*lane_cols) > 0)
    )
    words_df = _words(
        duplicates_df, _word_index(col("word"), n_words), _interleave_lanes(lane_cols)
    )
    return BloomFilter(materialize(words_df), n_words)


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for the materialized `table`.

    Only the possible matches need to be shuffled for a join. If `table` is large enough to
    saturate the filter, no filter is built and every row is returned as a possible match.
    """
    n_keys = table.count()
    if n_keys > SATURATED_KEYS_PER_WORD * MAX_WORDS:
        return rows, rows.limit(0)
    key_hash = xxhash64(*key)
    n_words = min(_next_power_of_two(n_keys // KEYS_PER_WORD), MAX_WORDS)
    words_df = _words(
        table, _word_index(key_hash, n_words), _interleave_lanes(_lane_bits(key_hash))
    )
    flagged_df = BloomFilter(words_df, n_words).flag(rows, key, "present")
    return flagged_df.filter("present").drop("present"), flagged_df.filter(
        "NOT present"
    ).drop("present")


def bloom_filter_join(
    rows: DataFrame, table: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Prefilter an inner or semi join. Use when few `rows` match the materialized `table`."""
    return split_by_bloom_filter(rows, table, key)[0].join(table, key, how)


def _next_power_of_two(n: int) -> int:
    return 1 << max(n - 1, 0).bit_length()


def _word_index(key_hash: Column, n_words: int) -> Column:
    return key_hash.bitwiseAND(n_words - 1)


def _lane_bits(key_hash: Column) -> list[Column]:
    lane_hashes = [
        shiftrightunsigned(xxhash64(key_hash), 16 * lane) for lane in range(LANES)
    ]
    slots = [
        (lane_hash.bitwiseAND(0xFFFF) % SLOTS).cast("int") for lane_hash in lane_hashes
    ]
    return [
        call_function("shiftleft", lit(1).cast("long"), slot * LANES) for slot in slots
    ]


def _or_masks(masks: Sequence[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _interleave_lanes(lanes: Sequence[Column | str]) -> Column:
    return _or_masks([shiftleft(bits, lane) for lane, bits in enumerate(lanes)])


def _words(rows: DataFrame, word_index: Column, bits: Column) -> DataFrame:
    return rows.groupBy(word_index.alias("bloom_word")).agg(
        bit_or(bits).alias("bloom_bits")
    )
