"""A keyed permutation of mixed-radix numbers, as Spark SQL expressions.

This is an alternating Feistel network (Bellare et al., "Format-Preserving Encryption", 2009). Its
two halves are the digits at even and odd positions. Each round adds to one half a SHA-256
keystream derived from the key and the other half, so the mapping is invertible and collision-free.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat_ws,
    conv,
    decode,
    floor,
    left,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from swellcast.llm.columns import let

ROUNDS = 10

# First and last character of each alphabet. Characters are substituted within their own alphabet.
ALPHABETS = ("09", "az", "AZ", "àö", "ÀÖ", "øþ", "ØÞ", "ая", "АЯ")


class FeistelCipher:
    """A cipher keyed by a secret. Each ``tweak`` selects an independent permutation."""

    def __init__(self, secret: str) -> None:
        if not secret:
            raise ValueError("The secret must not be empty.")
        self._key = hashlib.sha256(secret.encode()).hexdigest()

    def permute(self, digits: Column, radices: Column, tweak: str) -> Column:
        """Encrypt an array of ``digits``, each less than the matching entry of ``radices``."""

        def apply_rounds(bases: Column) -> Column:
            return aggregate(
                sequence(lit(0), lit(ROUNDS - 1)),
                digits.cast("array<long>"),
                lambda state, round_index: self._round(
                    state, round_index, bases, tweak
                ),
            )

        return let(radices, apply_rounds)

    def permute_number(
        self, value: Column, factors: Sequence[int], tweak: str
    ) -> Column:
        """Encrypt an integer within ``[0, n)``, where ``n`` is the product of two ``factors``."""
        _, base = factors
        halves = array(floor(value / base), value % base)
        permuted = self.permute(halves, lit(list(factors)), tweak)
        return let(permuted, lambda parts: parts[0] * base + parts[1])

    def permute_text(self, text: Column, tweak: str) -> Column:
        """Encrypt the letters and digits of a text, each within its alphabet.

        Other characters stay in place. Neither they nor letter case affect the permutation, so a
        value maps consistently regardless of punctuation or capitalisation.
        """
        symbol_pattern = f"[{''.join(f'{first}-{last}' for first, last in ALPHABETS)}]"

        def encrypt_symbols(symbols: Column) -> Column:
            permuted = self.permute(symbols["digit"], symbols["radix"], tweak)
            return zip_with(
                symbols["first"],
                permuted,
                lambda first, offset: _code_point_to_char(first + offset),
            )

        symbols = transform(
            regexp_extract_all(text, lit(symbol_pattern), 0), _alphabet_position
        )
        return interleave(split(text, symbol_pattern), let(symbols, encrypt_symbols))

    def _round(
        self, state: Column, round_index: Column, radices: Column, tweak: str
    ) -> Column:
        def in_active_half(position: Column) -> Column:
            return position % 2 == round_index % 2

        def apply_keystream(seed: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                keystream = sha2(concat_ws("|", seed, position), 256)
                offset = conv(left(keystream, lit(15)), 16, 10).cast("long")
                return when(
                    in_active_half(position), (digit + offset) % radices[position]
                ).otherwise(digit)

            return transform(state, shift_digit)

        other_half = F.filter(
            state, lambda _, position: ~in_active_half(position)
        ).cast("array<string>")
        radix_strings = radices.cast("array<string>")
        seed = concat_ws(
            "|", lit(f"{self._key}|{tweak}"), round_index, radix_strings, other_half
        )
        return let(seed, apply_keystream)


def interleave(separators: Column, tokens: Column) -> Column:
    """Concatenate ``separators`` and ``tokens`` alternately. Expects one extra separator."""
    pairs = zip_with(
        separators, tokens, lambda separator, token: concat_ws("", separator, token)
    )
    return array_join(pairs, "")


def _alphabet_position(character: Column) -> Column:
    code_point = F.ascii(character)
    return coalesce(
        *(
            when(
                code_point.between(ord(first), ord(last)),
                struct(
                    lit(ord(first)).alias("first"),
                    lit(ord(last) - ord(first) + 1).alias("radix"),
                    (code_point - ord(first)).alias("digit"),
                ),
            )
            for first, last in ALPHABETS
        )
    )


def _code_point_to_char(code_point: Column) -> Column:
    return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")
