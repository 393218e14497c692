"""A keyed permutation of mixed-radix numbers, implemented as a Spark column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of digits, where each digit is less than its radix.

    Uses an alternating Feistel network: each round adds an offset to the digits at even (or odd) positions, modulo
    their radices. Offsets are derived with SHA-256 from the key, the round number and the remaining digits. ``inverse``
    subtracts them in reverse round order. Every result lies in the domain, so no cycle walking is needed.
    """

    def apply_round(state: Column, round_num: Column, radices: Column) -> Column:
        fixed_digits = F.filter(state, lambda _, pos: pos % 2 != round_num % 2)
        seed = sha2(
            concat_ws(
                "|",
                key,
                *(part.cast("string") for part in (radices, round_num, fixed_digits)),
            ),
            256,
        )

        def shift_digit(digit: Column, pos: Column, seed: Column) -> Column:
            offset = conv(
                substring(sha2(concat(seed, pos.cast("string")), 256), 1, 15), 16, 10
            ).cast("bigint")
            shifted = pmod(
                digit - offset if inverse else digit + offset, radices[pos]
            ).cast("int")
            return when(pos % 2 == round_num % 2, shifted).otherwise(digit)

        return let(
            seed,
            lambda seed: transform(
                state, lambda digit, pos: shift_digit(digit, pos, seed)
            ),
        )

    rounds = lit(sorted(range(ROUNDS), reverse=inverse))
    initial_state = digits.cast("array<int>")
    return let(
        radices,
        lambda radices: aggregate(
            rounds, initial_state, lambda state, n: apply_round(state, n, radices)
        ),
    )
