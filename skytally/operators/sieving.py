"""Pre-filter the large side of a join with a Bloom filter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from skytally.sources.scratch import materialize_lookup_table

# A blocked Bloom filter stored as 64-bit words. Each key sets three bits in one word.
_KEYS_PER_WORD = 4
_MAX_WORDS = 1_000_000


def sieve(
    df: DataFrame, lookup_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `lookup_keys` and the rest.

    The first DataFrame has every match plus some false positives, so an exact join must follow.
    The Bloom filter is capped at 8 MB, so its false positive rate rises beyond four million keys.
    """
    num_words = min(lookup_keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = lookup_keys.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bitmask).alias("sieve_bits")
    )
    joined = df.join(
        materialize_lookup_table(bloom_filter, "sieve"),
        word_index == col("sieve_word"),
        "left",
    )
    may_match = col("sieve_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidates = joined.filter(may_match)
    unmatched = joined.filter(~may_match)
    return candidates.select(*df.columns), unmatched.select(*df.columns)
