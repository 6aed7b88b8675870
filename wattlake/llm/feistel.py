"""Column expressions for format-preserving pseudonymisation: keyed number permutations and string scrambling."""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.llm.columns import split_chars, let, int_div

_ROUNDS = 10
MAX_DIGITS = 18


class FeistelCipher:
    """Generates deterministic pseudonyms from a secret, with a separate permutation for each ``domain``.

    A key derived from the secret appears in the query plan with the prefix ``pseudonym-key:``. Redact it from logs
    with ``spark.sql.redaction.string.regex``.
    """

    def __init__(self, secret: str):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = f"pseudonym-key:{hashlib.sha256(secret.encode()).hexdigest()}"

    def permute(
        self,
        number: Column,
        high_radix: Column | int,
        low_radix: Column | int,
        domain: str,
    ) -> Column:
        """Apply a keyed permutation of the integers in ``[0, high_radix * low_radix)``.

        Uses a Feistel network over the two factors (Bellare, Ristenpart, Rogaway and Stegers, 2009), so the output
        stays in range without cycle walking.
        """
        high_radix, low_radix = F.lit(high_radix), F.lit(low_radix)

        def apply_round(value: Column, round_number: Column) -> Column:
            digest = self._digest(
                domain, high_radix, low_radix, round_number, value % low_radix
            )
            round_hash = F.conv(F.left(digest, F.lit(15)), 16, 10).cast("long")
            return (
                high_radix * (value % low_radix)
                + (int_div(value, low_radix) + round_hash) % high_radix
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_ROUNDS)), number.cast("long"), apply_round
        )

    def permute_digits(self, digits: Column, domain: str) -> Column:
        """Map a string of 2 to ``MAX_DIGITS`` digits to one of the same length, using a keyed permutation."""

        def encrypt(value: Column) -> Column:
            length = F.length(value)
            high_radix, low_radix = (
                F.pow(F.lit(10), round_fn(length / 2)).cast("long")
                for round_fn in (F.ceil, F.floor)
            )
            return F.lpad(
                self.permute(value, high_radix, low_radix, domain).cast("string"),
                length,
                "0",
            )

        return let(digits, encrypt)

    def scramble(self, text: Column, domain: str) -> Column:
        """Replace each letter and digit with one of the same character class, seeded by a keyed hash of the text."""

        def replace_chars(seed: Column) -> Column:
            def replace_char(character: Column, position: Column) -> Column:
                def pick_char(alphabet: str) -> Column:
                    return F.substr(
                        F.lit(alphabet),
                        F.pmod(F.hash(seed, position), len(alphabet)) + 1,
                        F.lit(1),
                    )

                return (
                    F.when(character.rlike(r"\p{N}"), pick_char(string.digits))
                    .when(character.rlike(r"\p{Lu}"), pick_char(string.ascii_uppercase))
                    .when(character.rlike(r"\p{L}"), pick_char(string.ascii_lowercase))
                    .otherwise(character)
                )

            return F.array_join(F.transform(split_chars(text), replace_char), "")

        return let(self._digest(domain, text), replace_chars)

    def _digest(self, domain: str, *parts: Column) -> Column:
        return F.sha2(
            F.concat_ws(
                "|",
                F.lit(self._key),
                F.lit(domain),
                *(part.cast("string") for part in parts),
            ),
            256,
        )
