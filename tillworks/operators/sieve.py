"""Bloom filter pre-filtering that avoids shuffling most of a large table in a selective join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, struct

from tillworks.scratch import SizedDataFrame, materialize, measure

# Allocate one 64-bit word per this many keys, up to a fixed size. Further keys only raise the false positive rate.
KEYS_PER_WORD = 4
MAX_WORDS = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over one or more key columns. Null is treated as a regular value."""

    types: dict[str, str]
    size: int
    words: DataFrame

    @classmethod
    def of(cls, keys: SizedDataFrame, directory: str | None = None) -> BloomFilter:
        """Build a filter from a DataFrame containing only the key columns."""
        key_types = dict(keys.rows.dtypes)
        num_words = min(MAX_WORDS, keys.row_count // KEYS_PER_WORD + 1)
        word_index, mask = _bloom_word_and_mask(key_types, num_words)
        words = keys.rows.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(mask).alias("sieve_bits")
        )
        return cls(
            key_types,
            num_words,
            materialize(words, directory) if keys.row_count else words.limit(0),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        word_index, mask = _bloom_word_and_mask(self.types, self.size)
        probed = df.join(broadcast(self.words), word_index == col("sieve_word"), "left")
        might_match = col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(might_match).drop(*self.words.columns), probed.filter(
            ~might_match
        ).drop(*self.words.columns)


def anti_join_keys(
    df: DataFrame, keys: DataFrame, directory: str | None = None
) -> DataFrame:
    """Run a null-safe anti join on the columns of ``keys``, shuffling only the rows that pass a Bloom filter."""
    sized_keys = measure(keys, directory)
    candidates, unmatched = BloomFilter.of(sized_keys, directory).split(df)
    key = struct(*(col(name).cast(dtype).alias(name) for name, dtype in keys.dtypes))
    return unmatched.union(
        candidates.join(
            sized_keys.rows.select(key.alias("unwanted")),
            key == col("unwanted"),
            "left_anti",
        )
    )


def _bloom_word_and_mask(
    key_types: dict[str, str], num_words: int
) -> tuple[Column, Column]:
    """Return the word index and three-bit mask for a row's key."""
    hash_sql = f"xxhash64({', '.join(f'CAST(`{name}` AS {dtype})' for name, dtype in key_types.items())})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    return expr(f"pmod({hash_sql}, {num_words})"), expr(mask_sql)
