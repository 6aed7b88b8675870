"""Format-preserving pseudonymisation of personally identifiable information (PII).

Numbers and dates are validated, ranked among the valid values of their type, permuted by a keyed Feistel network, and
written back with their original separators. As a result, pseudonyms are themselves valid, distinct values never
collide, and equal values map consistently across documents and formats, with no lookup table and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import (
    ascii_lower,
    split_chars,
    make_struct,
    let,
    null_to_empty,
    int_div,
    words,
)
from wattlake.llm.feistel import MAX_DIGITS, FeistelCipher
from wattlake.llm.rows import with_struct_fields

# The years 1800 to 2199 span one Gregorian calendar cycle of 146,097 days, which factors as 773 * 189.
_MIN_DATE = date(1800, 1, 1)
_DAY_FACTORS = (773, 189)
# A credential starts with either a well-known API key prefix or an assignment to a name such as "password".
_API_KEY_PREFIX_PATTERN = r"(?:AKIA|ASIA|gh[pousr]_|sk-|sk_live_|xox[abp]-)"
_SECRET_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api[_-]?key)["']?(?: ?= ?["']?|: ?["']|: ?(?=[^\s\d]{0,64}\d))"""


@dataclass(frozen=True)
class PiiType:
    """A type of PII: a regex ``pattern`` to detect it and a ``pseudonym`` function that gives null for invalid values."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _replace_last_digits(value: Column, replacement: Column) -> Column:
    """Replace the trailing digits of a value, leaving all other characters in place."""

    def substitute(suffix: Column) -> Column:
        digits = F.concat(
            F.left(
                _extract_digits(value),
                F.length(_extract_digits(value)) - F.length(suffix),
            ),
            suffix,
        )
        return _interleave(F.split(value, r"\d"), split_chars(digits))

    return let(replacement, substitute)


def _interleave(segments: Column, items: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments,
            items,
            lambda segment, item: F.concat(segment, null_to_empty(item)),
        ),
        "",
    )


def _luhn_check_digit(payload: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (2 - position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    total = F.aggregate(
        F.transform(split_chars(F.reverse(payload)), apply_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.pmod(-total, 10).cast("string")


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""
    digits = _extract_digits(value)
    payload = F.left(digits, F.length(digits) - 1)
    new_payload = F.concat(
        F.left(payload, F.lit(1)),
        cipher.permute_digits(F.substr(payload, F.lit(2)), "card"),
    )
    new_digits = let(new_payload, lambda x: F.concat(x, _luhn_check_digit(x)))
    return F.when(
        digits.endswith(_luhn_check_digit(payload)),
        _replace_last_digits(value, new_digits),
    )


def _iban_check_digits(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(
        F.replace(F.substr(iban, F.lit(5)), F.lit(" ")),
        F.left(iban, F.lit(2)),
        F.lit("00"),
    )
    return F.format_string(
        "%02d", 98 - F.aggregate(split_chars(rotated), F.lit(0), update_remainder)
    )


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    account = F.right(_extract_digits(F.substr(value, F.lit(5))), F.lit(MAX_DIGITS))
    permuted = _replace_last_digits(value, cipher.permute_digits(account, "iban"))
    is_valid = (F.substring(value, 3, 2) == _iban_check_digits(value)) & (
        F.length(account) > 1
    )
    return F.when(
        is_valid,
        let(permuted, lambda iban: F.overlay(iban, _iban_check_digits(iban), 3, 2)),
    )


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the valid range: 898 areas (001 to 899 except 666), each with 99 groups of 9,999 serials."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    ssns_per_area = 99 * 9999
    rank = (
        (area - F.when(area > 666, 2).otherwise(1)) * ssns_per_area
        + (group - 1) * 9999
        + serial
        - 1
    )

    def format_ssn(new_rank: Column) -> Column:
        new_area = int_div(new_rank, ssns_per_area) + F.when(
            new_rank >= 665 * ssns_per_area, 2
        ).otherwise(1)
        return F.format_string(
            "%03d-%02d-%04d",
            new_area,
            int_div(new_rank % ssns_per_area, 9999) + 1,
            new_rank % 9999 + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(cipher.permute(rank, 898 * 99, 9999, "ssn"), format_ssn)
    )


def _pseudonymise_north_american_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a North American phone number, keeping the area code and exchange within 200 to 999."""
    number = F.right(_extract_digits(value), F.lit(10)).cast("long")
    area = int_div(number, 10_000_000) - 200
    local = number % 10_000_000 - 2_000_000
    permuted = cipher.permute(
        area * 8_000_000 + local, 80_000, 80_000, "north american phone"
    )
    new_number = let(
        permuted,
        lambda rank: (int_div(rank, 8_000_000) + 200) * 10_000_000
        + rank % 8_000_000
        + 2_000_000,
    )
    return F.when(
        (area >= 0) & (local >= 0),
        _replace_last_digits(value, new_number.cast("string")),
    )


def _pseudonymise_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an international phone number, preserving the first two digits, which identify the region."""
    permuted = cipher.permute_digits(
        F.substr(_extract_digits(value), F.lit(3)), "international phone"
    )
    return F.when(
        F.length(_extract_digits(value)).between(8, 15),
        _replace_last_digits(value, permuted),
    )


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    octets = F.split(value, r"\.").cast("array<bigint>")
    number = F.aggregate(
        octets, F.lit(0).cast("long"), lambda acc, octet: acc * 256 + octet
    )

    def format_ip(address: Column) -> Column:
        return F.format_string(
            "%d.%d.%d.%d",
            *(F.shiftright(address, bits) % 256 for bits in (24, 16, 8, 0)),
        )

    return F.when(
        F.array_max(octets) < 256,
        let(cipher.permute(number, 1 << 16, 1 << 16, "ip"), format_ip),
    )


def _pseudonymise_date(value: Column, cipher: FeistelCipher, order: str) -> Column:
    """Permute a date whose fields are in ``order``, such as ``"ymd"``. A date maps to the same date in every format."""
    parts = words(value, r"\d+").cast("array<int>")
    parsed_date = F.format_string(
        "%04d-%02d-%02d", *(parts[order.index(unit)] for unit in "ymd")
    ).try_cast("date")
    rank = F.datediff(parsed_date, F.lit(_MIN_DATE))

    def format_digits(date_col: Column) -> Column:
        units = {
            "y": ("%04d", F.year(date_col)),
            "m": ("%02d", F.month(date_col)),
            "d": ("%02d", F.day(date_col)),
        }
        return F.concat(*(F.format_string(*units[unit]) for unit in order))

    new_date = F.date_add(
        F.lit(_MIN_DATE), cipher.permute(rank, *_DAY_FACTORS, "date").cast("int")
    )
    is_valid = rank.between(0, _DAY_FACTORS[0] * _DAY_FACTORS[1] - 1)
    return F.when(is_valid, _replace_last_digits(value, let(new_date, format_digits)))


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Scramble an email address, ignoring ASCII case and preserving only the top-level domain."""
    address = ascii_lower(value)
    tld = F.regexp_extract(address, r"\.[a-z]+$", 0)
    return F.concat(
        cipher.scramble(F.left(address, F.length(address) - F.length(tld)), "email"),
        tld,
    )


def _pseudonymise_credential(value: Column, cipher: FeistelCipher) -> Column:
    prefix = F.regexp_extract(
        value, f"^(?:{_API_KEY_PREFIX_PATTERN}|{_SECRET_ASSIGNMENT_PATTERN})", 0
    )
    return F.concat(
        prefix, cipher.scramble(F.substr(value, F.length(prefix) + 1), "credential")
    )


PII_TYPES = (
    PiiType(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    PiiType(
        "credential",
        rf"""{_API_KEY_PREFIX_PATTERN}[\w-]{{16,}}|{_SECRET_ASSIGNMENT_PATTERN}[^\s"']{{6,}}""",
        _pseudonymise_credential,
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiType(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiType(
        "phone",
        r"\+1 ?\d{10}|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymise_north_american_phone,
    ),
    PiiType(
        "phone", r"\+[1-9](?:[ ()-]{0,2}\d){7,14}", _pseudonymise_international_phone
    ),
    PiiType(
        "ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymise_ip_address
    ),
    PiiType(
        "date",
        r"\d{4}-\d\d-\d\dT?|\d{4}/\d\d/\d\d",
        partial(_pseudonymise_date, order="ymd"),
    ),
    PiiType("date", r"\d\d\.\d\d\.\d{4}", partial(_pseudonymise_date, order="dmy")),
    PiiType("date", r"\d\d/\d\d/\d{4}", partial(_pseudonymise_date, order="mdy")),
)


def pseudonymise(
    docs: DataFrame, secret: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Replace the PII in ``text`` and list the ``kind`` and ``pseudonym`` of each replacement in ``findings``.

    Card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses and dates are permuted. Matches that
    fail checksum, range or calendar validation are left unchanged. Email addresses and credentials have no range to
    permute, so they are scrambled character by character using a keyed hash. Names and postal addresses are not
    detected.

    Texts are never truncated. A null text stays null and has no findings. Rows are processed independently, so ids may
    be null or duplicated. An existing ``findings`` column is overwritten. Empty input produces empty output.
    """
    cipher = FeistelCipher(secret)
    text = F.col("text")
    # A match must not be part of a longer word or number, except that a date may be followed by a time.
    combined_pattern = rf"(?<![A-Za-z\d])(?:{'|'.join(pii_type.pattern for pii_type in pii_types)})(?:(?![A-Za-z\d])|(?<=-\d\dT))"

    def classify(value: Column) -> Column:
        def try_match(pii_type: PiiType) -> Column:
            def build_finding(pseudonym: Column) -> Column:
                return F.when(
                    pseudonym.isNotNull(),
                    make_struct(kind=F.lit(pii_type.name), pseudonym=pseudonym),
                )

            return F.when(
                value.rlike(f"^(?:{pii_type.pattern})$"),
                let(pii_type.pseudonym(value, cipher), build_finding),
            )

        return make_struct(value=value, finding=F.coalesce(*map(try_match, pii_types)))

    def replace_matches(candidates: Column) -> Column:
        replacements = F.transform(
            candidates,
            lambda candidate: F.coalesce(candidate.finding.pseudonym, candidate.value),
        )
        new_text = F.when(F.size(candidates) == 0, text).otherwise(
            _interleave(F.split(text, combined_pattern), replacements)
        )
        return make_struct(text=new_text, findings=F.array_compact(candidates.finding))

    return with_struct_fields(
        docs,
        let(
            F.transform(words(null_to_empty(text), combined_pattern), classify),
            replace_matches,
        ),
    )
