"""A keyed permutation of mixed-radix numbers, as a column expression (Bellare et al., SAC 2009)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirlake.llm.corpus import bind_once

FEISTEL_PASSES = 10


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection over arrays of integers in which each element is less than its radix.

    Symbols at even and odd indices form the two halves of a Feistel network. Each round adds offsets to one half,
    modulo the radices. The offsets are derived from the SHA-256 digest of the key and the other half.
    """
    rounds = (
        F.sequence(F.lit(FEISTEL_PASSES), F.lit(1))
        if inverse
        else F.sequence(F.lit(1), F.lit(FEISTEL_PASSES))
    )

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_fixed(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def shift_state(digest: Column) -> Column:
            def shift_symbol(symbol: Column, index: Column) -> Column:
                shift = F.when(is_fixed(index), 0).otherwise(
                    F.pmod(F.xxhash64(digest, index), radices[index])
                )
                return F.pmod(
                    symbol - shift if inverse else symbol + shift, radices[index]
                ).cast("int")

            return F.transform(state, shift_symbol)

        fixed_half = F.filter(state, lambda _, index: is_fixed(index))
        message = F.concat_ws(
            ":",
            F.sha2(key, 256),
            round_number,
            radices.cast("string"),
            fixed_half.cast("string"),
        )
        return bind_once(F.sha2(message, 256), shift_state)

    return F.aggregate(rounds, symbols.cast("array<int>"), apply_round)
