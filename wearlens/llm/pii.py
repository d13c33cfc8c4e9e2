"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each value is matched by a regex, validated, and ranked among all valid values of its format. A keyed Feistel
permutation maps that rank to another, which is rendered in the same format. Card numbers therefore still pass their
checksum and dates remain valid. Equal values get equal pseudonyms across documents without a lookup table, and the
mapping is reversible with the key.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wearlens.llm import feistel
from wearlens.llm.frames import with_computed_fields, records

MIN_KEY_BYTES = 16
FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

Exchange = Callable[[int, int], int]
"""Maps a value's rank and the domain size of its format to the rank of its pseudonym."""


class PiiSpan(NamedTuple):
    kind: str
    start: int
    end: int


def _substitute_fields(
    values: Sequence, domains: Sequence[Sequence], exchange: Exchange
) -> list:
    """Permute several fields as one mixed-radix number. Raise ``ValueError`` if a field is outside its domain."""
    rank = 0
    for value, domain in zip(values, domains):
        rank = rank * len(domain) + domain.index(value)
    rank = exchange(rank, math.prod(map(len, domains)))
    fields = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        fields.append(domain[index])
    return fields[::-1]


def _substitute_digits(digits: str, exchange: Exchange) -> str:
    return str(exchange(int(digits), 10 ** len(digits))).zfill(len(digits))


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _with_digits(template: str, digits: str) -> str:
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), template)


def _luhn_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _pseudonymise_card(value: str, exchange: Exchange) -> str:
    """Pseudonymise a card number, preserving the first digit (the major industry identifier)."""
    digits = _extract_digits(value)
    if _luhn_digit(digits[:-1]) != digits[-1]:
        raise ValueError("wrong check digit")
    payload = digits[0] + _substitute_digits(digits[1:-1], exchange)
    return _with_digits(value, payload + _luhn_digit(payload))


def _iban_check_digits(value: str) -> str:
    compact = value.replace(" ", "")
    return f"{98 - int(''.join(str(int(char, 36)) for char in compact[4:] + compact[:2] + '00')) % 97:02}"


def _pseudonymise_iban(value: str, exchange: Exchange) -> str:
    """Pseudonymise an IBAN, preserving the country code and any other letters."""
    if _iban_check_digits(value) != value[2:4]:
        raise ValueError("wrong check digits")
    account = _with_digits(
        value[4:], _substitute_digits(_extract_digits(value[4:]), exchange)
    )
    return value[:2] + _iban_check_digits(value[:4] + account) + account


def _pseudonymise_ssn(value: str, exchange: Exchange) -> str:
    areas = [*range(1, 666), *range(667, 900)]
    fields = _substitute_fields(
        list(map(int, value.split("-"))),
        [areas, range(1, 100), range(1, 10_000)],
        exchange,
    )
    return "{:03}-{:02}-{:04}".format(*fields)


def _pseudonymise_north_american_phone(value: str, exchange: Exchange) -> str:
    """Pseudonymise a North American phone number. Area codes cannot start with 0 or 1."""
    digits = _extract_digits(value)
    fields = _substitute_fields(
        [int(digits[-10:-7]), int(digits[-7:])],
        [range(200, 1000), range(10**7)],
        exchange,
    )
    return _with_digits(value, digits[:-10] + "{}{:07}".format(*fields))


def _pseudonymise_international_phone(value: str, exchange: Exchange) -> str:
    """Pseudonymise an international phone number, preserving the first two digits (the region).

    Any number with a leading plus sign and a valid length is accepted.
    """
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        raise ValueError("wrong length")
    return _with_digits(value, digits[:2] + _substitute_digits(digits[2:], exchange))


def _pseudonymise_ipv4(value: str, exchange: Exchange) -> str:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = value.split(".")
    by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    fields = _substitute_fields(
        list(map(int, octets)), [by_width[len(octet)] for octet in octets], exchange
    )
    return ".".join(map(str, fields))


def _make_date_pseudonymiser(field_order: str) -> Callable[[str, Exchange], str]:
    """Build a date pseudonymiser for the given field order. Equal dates map to the same date in every format."""

    def pseudonymise_date(value: str, exchange: Exchange) -> str:
        parts = dict(zip(field_order, map(int, re.findall("[0-9]+", value))))
        days = range(FIRST_DATE.toordinal(), LAST_DATE.toordinal() + 1)
        [day] = _substitute_fields(
            [date(parts["Y"], parts["m"], parts["d"]).toordinal()], [days], exchange
        )
        return _with_digits(
            value,
            date.fromordinal(day).strftime("".join(f"%{part}" for part in field_order)),
        )

    return pseudonymise_date


def _pseudonymise_email(value: str, exchange: Exchange) -> str:
    """Pseudonymise an email address, mapping ASCII letters to letters and digits to digits.

    Case, all other characters and the top-level domain are preserved.
    """
    chars = list(value)
    positions = [
        pos
        for pos in range(value.rindex("."))
        if chars[pos].isascii() and chars[pos].isalnum()
    ]
    domains = [
        string.digits if chars[pos].isdigit() else string.ascii_lowercase
        for pos in positions
    ]
    for pos, char in zip(
        positions,
        _substitute_fields(
            [chars[pos].lower() for pos in positions], domains, exchange
        ),
    ):
        chars[pos] = char.upper() if chars[pos].isupper() else char
    return "".join(chars)


def _compile_with_end_boundary(pattern: str) -> re.Pattern:
    """Compile a pattern so that it cannot match a prefix of a longer word or number."""
    return re.compile(rf"(?:{pattern})(?![0-9A-Za-z]|[.-][0-9])")


# Supported PII formats as (kind, pattern, pseudonymiser). At each position, the first valid match is used.
_FORMATS = (
    (
        "email",
        re.compile(r"[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"),
        _pseudonymise_email,
    ),
    (
        "iban",
        _compile_with_end_boundary(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}"),
        _pseudonymise_iban,
    ),
    (
        "iban",
        _compile_with_end_boundary(
            r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?"
        ),
        _pseudonymise_iban,
    ),
    (
        "card",
        _compile_with_end_boundary(r"[0-9]{16}|[2-6][0-9]{12,18}"),
        _pseudonymise_card,
    ),
    (
        "card",
        _compile_with_end_boundary(
            r"[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})"
        ),
        _pseudonymise_card,
    ),
    (
        "ssn",
        _compile_with_end_boundary(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _pseudonymise_ssn,
    ),
    (
        "phone",
        _compile_with_end_boundary(
            r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\+1[0-9]{10}"
        ),
        _pseudonymise_north_american_phone,
    ),
    (
        "phone",
        _compile_with_end_boundary(r"\+[1-9](?:[ .-]?\(?[0-9]\)?){6,13}[0-9]"),
        _pseudonymise_international_phone,
    ),
    (
        "ipv4",
        _compile_with_end_boundary(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
        _pseudonymise_ipv4,
    ),
    (
        "date",
        re.compile(r"[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}(?![0-9]|-[0-9])"),
        _make_date_pseudonymiser("Ymd"),
    ),
    (
        "date",
        _compile_with_end_boundary(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}"),
        _make_date_pseudonymiser("dmY"),
    ),
    (
        "date",
        _compile_with_end_boundary(r"[0-9]{2}/[0-9]{2}/[0-9]{4}"),
        _make_date_pseudonymiser("mdY"),
    ),
)
# Every PII value has one of these characters in its first word and never starts inside a word or number.
_PII_HINT_PATTERN = "[0-9@]"
_MAX_LOOKBACK_CHARS = 64
_VALUE_START = re.compile(r"(?<![0-9A-Za-z])(?<![0-9][.-])[0-9A-Za-z+(]")


def _pseudonym_at(
    text: str, start: int, key: bytes, step: int
) -> tuple[str, str] | None:
    """Return the kind and pseudonym of the valid PII value at ``start``, or None if there is none."""
    for kind, pattern, handler in _FORMATS:
        if match := pattern.match(text, start):
            try:
                return kind, handler(
                    match[0],
                    lambda value, size: feistel.successor(value, size, key, kind, step),
                )
            except ValueError:
                continue
    return None


def pseudonymise_text(
    text: str, key: bytes, undo: bool = False
) -> tuple[str, list[PiiSpan]]:
    """Return the pseudonymised text, unchanged in length, and the replaced spans as zero-based character offsets."""
    parts, spans, cursor, scan_pos = [], [], 0, 0
    for hint in re.finditer(f"{_PII_HINT_PATTERN}+", text):
        for candidate in _VALUE_START.finditer(
            text, max(scan_pos, hint.start() - _MAX_LOOKBACK_CHARS), hint.end()
        ):
            start = candidate.start()
            if start >= cursor and (
                replacement := _pseudonym_at(text, start, key, -1 if undo else 1)
            ):
                kind, pseudonym = replacement
                parts += text[cursor:start], pseudonym
                cursor = start + len(pseudonym)
                spans.append(PiiSpan(kind, start, cursor))
        scan_pos = hint.end()
    return "".join(parts) + text[cursor:], spans


def pseudonymise(
    documents: DataFrame, key: bytes, text: str = "text", undo: bool = False
) -> DataFrame:
    """Add ``pseudonymised_text`` and ``pii_spans`` (the kind, start and end of each replaced value).

    Covers card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses, numeric dates from 1900
    to 2099, and email addresses. Values that fail validation are left unchanged. Set ``undo`` and use the same key
    to restore the original values. Null and empty texts pass through with no spans. Rows are processed
    independently, and existing columns with the output names are overwritten.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"The key must have at least {MIN_KEY_BYTES} bytes")
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )

    def pseudonymise_batch(values: pa.Array) -> pa.Array:
        texts = [
            None if value is None else value.decode(errors="replace")
            for value in values.to_pylist()
        ]
        spans = [[] for _ in texts]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(values, _PII_HINT_PATTERN)
        ).to_pylist():
            texts[row], spans[row] = pseudonymise_text(texts[row], key, undo)
        return records(
            pseudonymised_text=pa.array(texts, pa.string()),
            pii_spans=pa.array(spans, spans_type),
        )

    schema = "pseudonymised_text string, pii_spans array<struct<kind: string, start: int, end: int>>"
    return with_computed_fields(
        documents, col(text).cast("string").cast("binary"), pseudonymise_batch, schema
    )
