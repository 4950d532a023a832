"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

Uses an alternating Feistel network with digit-wise addition (Bellare, Ristenpart, Rogaway and Stegers,
"Format-preserving encryption", 2009). The two halves are the digits at even and odd indices. Each round adds
a keyed SHA-256 of one half to the other, modulo each digit's radix, so the result is always in range.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Map an array of digits one-to-one to another with the same ``radices``; ``inverse`` reverses the mapping."""
    rounds = (
        sequence(lit(ROUNDS - 1), lit(0))
        if inverse
        else sequence(lit(0), lit(ROUNDS - 1))
    )

    def apply_round(state: Column, round_no: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: (index + round_no) % 2 == 1)
        seed = sha2(
            concat_ws(":", key, round_no, fixed_half.cast("array<string>")), 256
        )

        def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
            shift = conv(
                substring(sha2(concat_ws(":", key, seed, index), 256), 1, 15), 16, 10
            ).cast("long")
            shifted = pmod(
                digit - shift if inverse else digit + shift, radices[index]
            ).cast("int")
            return when((index + round_no) % 2 == 0, shifted).otherwise(digit)

        return let(
            seed,
            lambda seed: transform(
                state, lambda digit, index: shift_digit(seed, digit, index)
            ),
        )

    return aggregate(rounds, digits.cast("array<int>"), apply_round)
