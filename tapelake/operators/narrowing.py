"""Semi-joins and anti-joins that filter a large table while avoiding a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.execution import checkpoint_lookup, checkpoint_lookup_with_broadcast_flag
from tapelake.operators.hot_keys import unique_column_name

# Maximum number of 64-bit words in the Bloom filter, which caps its broadcast size at 64 MB.
_MAX_BLOOM_WORDS = 2**22
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose non-null ``keys`` occur in ``lookup``.

    The keys are broadcast if their measured size allows it. Otherwise a Bloom filter drops nearly
    all non-matching rows before the shuffle, unless there are enough keys to saturate it.
    """
    columns, (lookup, is_broadcast) = df.columns, checkpoint_lookup_with_broadcast_flag(
        lookup.select(*keys).distinct()
    )
    if (
        not is_broadcast
        and (key_count := lookup.count()) <= _MAX_BLOOM_WORDS * _MOST_KEYS_PER_WORD
    ):
        df = _apply_bloom_filter(
            df, lookup, keys, min(key_count // _KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)
        )
    # Use an inner join because Catalyst would push a semi-join below the Bloom filter.
    return df.join(lookup, list(keys)).select(*columns)


def anti_join(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Left anti join ``df`` on all columns of ``exclusions``. Nulls never match."""
    unmatched = df.join(
        checkpoint_lookup(exclusions.distinct()), exclusions.columns, "left_anti"
    )
    return unmatched.select(*df.columns)


def _apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], num_words: int
) -> DataFrame:
    """Prefilter ``df`` with a blocked Bloom filter. Each lookup key sets three bits in one word."""
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    key_hash = F.xxhash64(*keys)

    def hash_to_bit(offset: int) -> Column:
        bit_index = F.shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    word_index = F.shiftrightunsigned(key_hash, 18) % num_words
    key_mask = hash_to_bit(0).bitwiseOR(hash_to_bit(6)).bitwiseOR(hash_to_bit(12))
    bloom_filter = lookup.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col(word_col))
    return joined.filter(F.col(bits_col).bitwiseAND(key_mask) == key_mask).drop(
        word_col, bits_col
    )
