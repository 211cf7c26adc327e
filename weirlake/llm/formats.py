"""PII formats: detection patterns, validation, and conversion to and from mixed-radix numbers."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirlake.llm.corpus import bind_once

_MIN_DATE = date(1900, 1, 1)
_DAY_RADIX = 270


@dataclass(frozen=True)
class PiiFormat:
    """Detection pattern and format-preserving codec for one kind of PII.

    `read` returns the replaceable symbols with their radices, or null if the value is invalid. `write` substitutes
    new symbols and always produces a valid value of the same length as the original.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _symbol(value: Column, radix: Column | int) -> Column:
    return F.struct(
        value.cast("int").alias("value"), F.lit(radix).cast("int").alias("radix")
    )


def _to_decimal_symbols(digits: Column) -> Column:
    return F.transform(digits, lambda digit: _symbol(digit, 10))


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _numbers(value: Column) -> Column:
    return F.split(value, r"\D").cast("array<int>")


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` with the corresponding element of `replacements`."""
    return F.array_join(
        F.zip_with(
            F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
        ),
        "",
    )


def _luhn_residue(digits: Column) -> Column:
    weighted_digits = F.transform(
        F.reverse(digits), lambda d, i: d + i % 2 * (d + (d >= 5).cast("int"))
    )
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, d: (acc + d) % 10)


def _read_card(value: Column) -> Column:
    return F.when(_luhn_residue(_extract_digits(value)) == 0, _read_account(value))


def _read_account(value: Column) -> Column:
    return _to_decimal_symbols(_extract_digits(F.left(value, F.length(value) - 1)))


def _write_with_luhn_residue(value: Column, digits: Column) -> Column:
    check_digit = F.pmod(
        _luhn_residue(_extract_digits(value))
        - _luhn_residue(F.array_append(digits, 0)),
        F.lit(10),
    )
    return replace_matches(value, r"\d", F.array_append(digits, check_digit))


def _iban_residue(value: Column) -> Column:
    characters = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))), F.lit(r"\w"), 0
    )
    numbers = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _read_iban(value: Column) -> Column:
    is_valid = (_iban_residue(value) == 1) & F.substring(value, 3, 2).between(
        "02", "98"
    )
    return F.when(
        is_valid, _to_decimal_symbols(_extract_digits(F.substr(value, F.lit(5))))
    )


def _write_iban(value: Column, digits: Column) -> Column:
    with_zero_checksum = replace_matches(value, r"\d", F.concat(F.lit([0, 0]), digits))
    return bind_once(
        with_zero_checksum,
        lambda iban: F.overlay(
            iban, F.lpad((98 - _iban_residue(iban)).cast("string"), 2, "0"), 3
        ),
    )


def _read_ssn(value: Column) -> Column:
    """Parse an SSN into symbols, rejecting all-zero parts and the unissued area numbers 666 and 900-999."""
    area, group, serial = (_numbers(value)[i] for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_rank = area - 1 - (area > 666).cast("int")
    return F.when(
        is_valid,
        F.array(
            _symbol(area_rank, 898), _symbol(serial - 1, 9999), _symbol(group - 1, 99)
        ),
    )


def _write_ssn(_: Column, symbols: Column) -> Column:
    area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, symbols[2] + 1, symbols[1] + 1)


def _octet_lower_bound(octet: Column) -> Column:
    return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


def _read_ipv4(value: Column) -> Column:
    """Parse an IPv4 address into symbols whose ranges preserve each octet's digit count."""

    def to_symbol(octet: Column) -> Column:
        return _symbol(
            octet - _octet_lower_bound(octet),
            F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )

    return F.when(
        F.array_max(_numbers(value)) <= 255, F.transform(_numbers(value), to_symbol)
    )


def _write_ipv4(value: Column, symbols: Column) -> Column:
    def format_octet(original: Column, symbol: Column) -> Column:
        return F.lpad(
            (_octet_lower_bound(original.cast("int")) + symbol).cast("string"),
            F.length(original),
            F.lit("0"),
        )

    return F.array_join(F.zip_with(F.split(value, r"\."), symbols, format_octet), ".")


def _select_by_date_format(
    value: Column, iso: Column, dotted: Column, slashed: Column
) -> Column:
    return (
        F.when(value.contains("-"), iso)
        .when(value.contains("."), dotted)
        .otherwise(slashed)
    )


def _read_date(value: Column) -> Column:
    """Parse a date between 1900 and mid-2099 into a day offset, encoded as two base-270 digits."""
    iso_candidates = [
        F.regexp_replace(value, r"(\d+).(\d+).(\d+)", replacement)
        for replacement in ("$3-$2-$1", "$3-$1-$2")
    ]
    day_offset = F.datediff(
        _select_by_date_format(value, value, *iso_candidates).try_cast("date"),
        F.lit(_MIN_DATE),
    )

    def to_symbols(day: Column) -> Column:
        digits = F.array(
            _symbol(F.floor(day / _DAY_RADIX), _DAY_RADIX),
            _symbol(day % _DAY_RADIX, _DAY_RADIX),
        )
        return F.when(day.between(0, _DAY_RADIX**2 - 1), digits)

    return bind_once(day_offset, to_symbols)


def _write_date(value: Column, symbols: Column) -> Column:
    iso = F.date_add(F.lit(_MIN_DATE), symbols[0] * _DAY_RADIX + symbols[1]).cast(
        "string"
    )
    reformatted = [
        F.regexp_replace(iso, r"(\d+)-(\d+)-(\d+)", replacement)
        for replacement in ("$3.$2.$1", "$2/$3/$1")
    ]
    return _select_by_date_format(value, iso, *reformatted)


def _dialling_prefix(value: Column) -> Column:
    """Extract the country code if a separator follows it, or otherwise just its first digit."""
    return F.regexp_extract(value, r"^\+(\d{1,3}(?=\D)|\d)", 0)


def _read_phone(value: Column) -> Column:
    national_number = F.substr(value, F.length(_dialling_prefix(value)) + 1)
    return F.when(
        F.size(_extract_digits(value)).between(8, 15),
        _to_decimal_symbols(_extract_digits(national_number)),
    )


def _write_phone(value: Column, digits: Column) -> Column:
    return replace_matches(
        value, r"\d", F.concat(_extract_digits(_dialling_prefix(value)), digits)
    )


_EMAIL_CHARACTER_PATTERN = r"[A-Za-z0-9](?=[^.]*+\.)"


def _extract_email_char_codes(value: Column) -> Column:
    """Return the character codes of the ASCII letters and digits before the top-level domain."""
    return F.transform(
        F.regexp_extract_all(value, F.lit(_EMAIL_CHARACTER_PATTERN), 0),
        lambda character: F.ascii(character),
    )


def _alphabet_start(code: Column) -> Column:
    return (
        F.when(code >= ord("a"), ord("a"))
        .when(code >= ord("A"), ord("A"))
        .otherwise(ord("0"))
    )


def _read_email(value: Column) -> Column:
    def to_symbol(code: Column) -> Column:
        return _symbol(
            code - _alphabet_start(code), F.when(code >= ord("A"), 26).otherwise(10)
        )

    return F.transform(_extract_email_char_codes(value), to_symbol)


def _write_email(value: Column, symbols: Column) -> Column:
    characters = F.zip_with(
        _extract_email_char_codes(value),
        symbols,
        lambda code, symbol: F.char(_alphabet_start(code) + symbol),
    )
    return replace_matches(value, _EMAIL_CHARACTER_PATTERN, characters)


_EMAIL_PATTERN = (
    r"[\p{L}\d][\p{L}\d._+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}"
)
# Print-format IBANs end in a short group, except in these countries. Values count the full groups after the first.
_IBAN_GROUP_COUNTS = {
    "BE": 3,
    "AT|BA|EE|KZ|LT|LU": 4,
    "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN": 5,
    "AL|AZ|BY|CY|HU|LB|PL": 6,
}
_IBAN_PATTERN = "|".join(
    [
        *(
            rf"(?:{countries})\d{{2}}(?: [A-Z\d]{{4}}){{{groups}}}"
            for countries, groups in _IBAN_GROUP_COUNTS.items()
        ),
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
    ]
)
_SIXTEEN_DIGIT_PATTERN = r"\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{16}"
_US_PHONE_PATTERN = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
_INTERNATIONAL_PHONE_PATTERN = (
    r"\+\d{8,15}|\+\d{1,3}[ .-](?:\(\d{1,4}\)|\d{1,5})(?:[ .-]\d{2,8}){1,4}"
)

PII_FORMATS = (
    PiiFormat("email", _EMAIL_PATTERN, _read_email, _write_email),
    PiiFormat("iban", _IBAN_PATTERN, _read_iban, _write_iban),
    PiiFormat(
        "card",
        _SIXTEEN_DIGIT_PATTERN + r"|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19}",
        _read_card,
        _write_with_luhn_residue,
    ),
    PiiFormat(
        "account", _SIXTEEN_DIGIT_PATTERN, _read_account, _write_with_luhn_residue
    ),
    PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", _read_ssn, _write_ssn),
    PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _read_ipv4, _write_ipv4),
    PiiFormat(
        "date",
        r"\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4}",
        _read_date,
        _write_date,
    ),
    PiiFormat(
        "phone",
        f"{_US_PHONE_PATTERN}|{_INTERNATIONAL_PHONE_PATTERN}",
        _read_phone,
        _write_phone,
    ),
)
