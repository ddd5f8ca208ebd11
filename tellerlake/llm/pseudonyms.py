"""Format-preserving pseudonymization of PII.

A regex finds a candidate, a checksum, date or similar check validates it, and a keyed permutation
maps it to another valid value of the same length and format. The mapping is one-to-one and
consistent across documents, and needs no lookup table or shuffle.
Anyone with the key can reverse it, so this is pseudonymization, not anonymization.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.batches import chunked_udf, make_struct_array
from tellerlake.llm.corpus import with_struct_fields
from tellerlake.llm.feistel import FeistelCipher

# Letters in an email address are permuted within their alphabet: ASCII, accented or Cyrillic.
_LETTERS = (
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüýÿ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
_EMAIL_ALPHABETS = (digits, *_LETTERS, *map(str.upper, _LETTERS))
# Permute a-f separately so that hexadecimal credentials stay hexadecimal.
_CREDENTIAL_ALPHABETS = (
    digits,
    "abcdef",
    ascii_lowercase[6:],
    "ABCDEF",
    ascii_uppercase[6:],
)

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a US social security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _format_like(template: str, number: str) -> str:
    """Format ``number`` with the separators of ``template``, which has the same digit count."""
    digit_iter = iter(number)
    return re.sub("[0-9]", lambda _: next(digit_iter), template)


def luhn_remainder(number: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a card number with a valid check digit."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number)))
    return sum(sum(divmod(product, 10)) for product in weighted) % 10


def iban_check_digits(country: str, account: str) -> str:
    numeric = "".join(
        str(int(char, 36)) for char in f"{account}{country}00" if char != " "
    )
    return f"{98 - int(numeric) % 97:02}"


def _permute_card(value: str, cipher: FeistelCipher) -> str:
    number = _extract_digits(value)
    remainder = luhn_remainder(number)
    # An invalid 16-digit number may be a mistyped card, so permute it and keep its Luhn remainder.
    if remainder and len(number) != 16:
        raise ValueError("Not a card number")
    body = number[0] + cipher.characters(
        number[1:-1], [digits], f"card {number[0]} {remainder}"
    )
    return _format_like(value, f"{body}{(remainder - luhn_remainder(body + '0')) % 10}")


def _permute_iban(value: str, cipher: FeistelCipher) -> str:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if check_digits != iban_check_digits(country, account):
        raise ValueError("Not an account number")
    account = cipher.characters(account, [digits, ascii_uppercase], f"iban {country}")
    return country + iban_check_digits(country, account) + account


def _permute_ssn(value: str, cipher: FeistelCipher) -> str:
    parts = [int(part) for part in value.split("-")]
    return "{:03}-{:02}-{:04}".format(*cipher.choices(parts, _SSN_PARTS, "ssn"))


def _permute_phone(value: str, cipher: FeistelCipher) -> str:
    # Permute only the last ten digits, which are the same with or without a country code.
    number = _extract_digits(value)
    return _format_like(
        value, number[:-10] + cipher.characters(number[-10:], [digits], "phone")
    )


def _permute_ip_address(value: str, cipher: FeistelCipher) -> str:
    octets = value.split(".")
    domains = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    return ".".join(
        map(str, cipher.choices([int(octet) for octet in octets], domains, "ip"))
    )


def _permute_date(value: str, cipher: FeistelCipher) -> str:
    def permute(day: date) -> date:
        return date.fromordinal(
            *cipher.choices([day.toordinal()], [_DATE_ORDINALS], "date")
        )

    first, second, third = map(int, re.split("[-/.]", value))
    if value[:4].isdigit():
        return _format_like(value, f"{permute(date(first, second, third)):%Y%m%d}")
    if second <= 12:
        return _format_like(value, f"{permute(date(third, second, first)):%d%m%Y}")
    # Month-first dates are only recognized by a day > 12, so cycle-walk until the result has one.
    permuted = permute(date(third, first, second))
    while permuted.day <= 12:
        permuted = permute(permuted)
    return _format_like(value, f"{permuted:%m%d%Y}")


def _permute_email(value: str, cipher: FeistelCipher) -> str:
    prefix, _, tld = value.rpartition(".")
    return f"{cipher.characters(prefix, _EMAIL_ALPHABETS, 'email')}.{tld}"


def _permute_credential(value: str, cipher: FeistelCipher) -> str:
    if not _extract_digits(value):
        raise ValueError("An ordinary word")
    return cipher.characters(value, _CREDENTIAL_ALPHABETS, "credential")


class PiiFormat(NamedTuple):
    """A regex and its required context. ``permute`` raises ValueError on a false positive."""

    pattern: str
    permute: Callable[[str, FeistelCipher], str]
    before: str = r"(?<![0-9])(?<![0-9]\.)"
    after: str = r"(?!\.?[0-9])"


# If several formats match at the same position, the first one listed takes precedence.
PII_FORMATS = {
    "email": PiiFormat(
        r"[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,63}",
        _permute_email,
        r"(?<![\w.+-])",
        "",
    ),
    "credential": PiiFormat(
        r"[A-Za-z0-9_/+-]{8,512}",
        _permute_credential,
        r"""(?:(?i:token|password|secret|api_key)["']? ?[=:] ?["']?|\bAKIA|\bghp_)""",
        "",
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        _permute_iban,
        r"\b",
        r"\b",
    ),
    "card": PiiFormat(
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
        _permute_card,
    ),
    "ssn": PiiFormat(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _permute_ssn),
    "date": PiiFormat(
        r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}|[0-9]{2}[-/.][0-9]{2}[-/.][0-9]{4}",
        _permute_date,
    ),
    "ip_address": PiiFormat(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _permute_ip_address),
    "phone": PiiFormat(
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|\+[0-9](?:[ -]?[0-9]){7,13}(?![/-][0-9])",
        _permute_phone,
    ),
}

_PII_PATTERN = re.compile(
    "|".join(
        f"{fmt.before}(?P<{kind}>{fmt.pattern}){fmt.after}"
        for kind, fmt in PII_FORMATS.items()
    )
)
# Every PII value contains a digit or "@" and fits on one line, so most lines skip the full regex.
_PREFILTER_PATTERN = re.compile("[0-9@]")


def _longest_valid_match(
    match: re.Match[str] | None, cipher: FeistelCipher
) -> tuple[re.Match[str], str] | None:
    """Return the longest prefix match that passes validation and its pseudonym, or None."""
    while match:
        try:
            return match, PII_FORMATS[match.lastgroup].permute(
                match[match.lastgroup], cipher
            )
        except ValueError:
            # Retry without the last word, which may be unrelated, e.g. "EUR" after an IBAN.
            end = match.start() + len(match[0].rpartition(" ")[0])
            match = _PII_PATTERN.match(match.string, match.start(), end)
    return None


def rewrite(text: str, cipher: FeistelCipher) -> tuple[str, Counter[str]]:
    """Return the text with all validated PII permuted, and the match count for each PII type."""
    counts: Counter[str] = Counter()

    def rewrite_line(line: str) -> Iterator[str]:
        copy_pos = search_pos = 0
        while candidate := _PII_PATTERN.search(line, search_pos):
            # A valid value may start inside a false positive.
            search_pos = candidate.start() + 1
            if validated := _longest_valid_match(candidate, cipher):
                match, pseudonym = validated
                counts[match.lastgroup] += 1
                yield line[copy_pos : match.start(match.lastgroup)] + pseudonym
                copy_pos = search_pos = match.end()
        yield line[copy_pos:]

    lines = [
        "".join(rewrite_line(line)) if _PREFILTER_PATTERN.search(line) else line
        for line in text.split("\n")
    ]
    return "\n".join(lines), counts


def _pseudonymize_batch(cipher: FeistelCipher, texts: pa.Array) -> pa.StructArray:
    results = [
        rewrite(text, cipher) if text else (text, Counter())
        for text in texts.to_pylist()
    ]
    count_arrays = {
        f"n_{kind}": pa.array([counts[kind] for _, counts in results], pa.int64())
        for kind in PII_FORMATS
    }
    return make_struct_array(
        text=pa.array([text for text, _ in results], pa.string()), **count_arrays
    )


def pseudonymize(docs: DataFrame, key: bytes, reverse: bool = False) -> DataFrame:
    """Pseudonymize PII in ``text`` and add an ``n_<kind>`` count for each of the ``PII_FORMATS``.

    With ``reverse``, the same key restores the original values, unless a pseudonym and an adjacent
    word happen to form a valid account number. Names and street addresses are not detected, and
    only dates from 1900 to 2099 are covered.

    Null and empty texts are unchanged, with counts of 0. Text length is preserved and unlimited.
    Rows are processed independently, regardless of ids or duplicates.
    Existing columns with these names are overwritten, and empty input gives empty output.
    """
    schema = ", ".join(["text string", *(f"n_{kind} long" for kind in PII_FORMATS)])
    pseudonymize_udf = chunked_udf(
        partial(_pseudonymize_batch, FeistelCipher(key, reverse)), schema
    )
    return with_struct_fields(docs, pseudonymize_udf(F.make_valid_utf8("text")))
