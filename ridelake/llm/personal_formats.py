"""PII formats: detection patterns, validation, and conversion to and from mixed-radix numbers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    day,
    decode,
    element_at,
    expr,
    floor,
    format_string,
    get,
    length,
    lit,
    lpad,
    month,
    pmod,
    reverse,
    size,
    split,
    transform,
    unhex,
    when,
    year,
    zip_with,
)

from ridelake.llm.feistel import let

_MONTHS = "January February March April May June July August September October November December".split()
_MIN_DATE = date(1900, 1, 1)
# The product of these radices is the number of days from 1900 through 2099.
_DAY_RADICES = [17, 4297]

# Characters are replaced within their own code point range. Covers digits and letters of the most common scripts.
_ALPHABET_RANGES = (
    "09",
    "az",
    "AZ",
    "àö",
    "ÀÖ",
    "øþ",
    "ØÞ",
    "Āž",
    "αω",
    "ая",
    "АЯ",
    "ぁゖ",
    "ァヺ",
    "一龥",
    "가힣",
)
_HEX_RANGES = ("09", "af", "AF")


@dataclass(frozen=True)
class PiiFormat:
    """Base format for PII values matching ``pattern``. Only the substrings matching ``field`` are replaced.

    Each method takes the array of extracted fields. The default implementations assume single decimal digits.
    """

    kind: str
    pattern: str
    field: str = "[0-9]"

    def is_valid(self, fields: Column) -> Column:
        return lit(True)

    def digits(self, fields: Column) -> Column:
        return fields.cast("array<int>")

    def radices(self, fields: Column) -> Column:
        return array_repeat(lit(10), size(self.digits(fields)))

    def rewritten(self, fields: Column, digits: Column) -> Column:
        """Convert ``digits`` back to fields, preserving the format of the original ``fields``."""
        return digits.cast("array<string>")


class CardNumber(PiiFormat):
    """A card number that passes the Luhn check, or has the usual 16 digits and may be mistyped.

    The check digit is adjusted to preserve the Luhn checksum, so valid numbers stay valid and invalid ones invalid.
    """

    def is_valid(self, fields: Column) -> Column:
        checksum = self._luhn_sum(self.digits(fields)) + element_at(fields, -1).cast(
            "int"
        )
        return (checksum % 10 == 0) | (size(fields) == 16)

    def digits(self, fields: Column) -> Column:
        return F.slice(fields, 1, size(fields) - 1).cast("array<int>")

    def rewritten(self, fields: Column, digits: Column) -> Column:
        delta = self._luhn_sum(self.digits(fields)) - self._luhn_sum(digits)
        return array_append(
            digits, pmod(element_at(fields, -1).cast("int") + delta, 10)
        ).cast("array<string>")

    @staticmethod
    def _luhn_sum(digits: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = transform(
            reverse(digits),
            lambda digit, i: when(i % 2 == 0, doubled[digit]).otherwise(digit),
        )
        return aggregate(terms, lit(0), lambda acc, term: acc + term)


class IpAddress(PiiFormat):
    """An IPv4 address. Replacement preserves the number of digits in each octet."""

    def digits(self, fields: Column) -> Column:
        return transform(fields, lambda octet: octet.cast("int") - self._least(octet))

    def radices(self, fields: Column) -> Column:
        return transform(fields, lambda octet: lit([10, 90, 156])[length(octet) - 1])

    def rewritten(self, fields: Column, digits: Column) -> Column:
        return zip_with(
            fields,
            digits,
            lambda octet, digit: (digit + self._least(octet)).cast("string"),
        )

    @staticmethod
    def _least(octet: Column) -> Column:
        return lit([0, 10, 100])[length(octet) - 1]


class SocialSecurityNumber(PiiFormat):
    """A US SSN with an area number from 001 to 899 (excluding 666) and nonzero group and serial numbers."""

    def digits(self, fields: Column) -> Column:
        area, group, serial = (fields[i].cast("int") for i in range(3))
        return array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, fields: Column) -> Column:
        return lit([898, 99, 9999])

    def rewritten(self, fields: Column, digits: Column) -> Column:
        numbers = array(
            digits[0] + 1 + (digits[0] >= 665).cast("int"), digits[1] + 1, digits[2] + 1
        )
        return zip_with(
            fields,
            numbers,
            lambda old, new: lpad(new.cast("string"), length(old), lit("0")),
        )


@dataclass(frozen=True)
class CalendarDate(PiiFormat):
    """A valid date from 1900 through 2099, replaced by another date in that range.

    ``layout`` lists the date format pattern of each field, in order.
    """

    field: str = "[0-9]+|[A-Za-z]+"
    layout: tuple[str, str, str] = ("yyyy", "MM", "dd")

    def is_valid(self, fields: Column) -> Column:
        return self._day(fields).isNotNull()

    def digits(self, fields: Column) -> Column:
        day_offset = datediff(self._day(fields), lit(_MIN_DATE))
        return array(floor(day_offset / _DAY_RADICES[1]), day_offset % _DAY_RADICES[1])

    def radices(self, fields: Column) -> Column:
        return lit(_DAY_RADICES)

    def rewritten(self, fields: Column, digits: Column) -> Column:
        new_date = date_add(lit(_MIN_DATE), digits[0] * _DAY_RADICES[1] + digits[1])
        formatted_parts = {
            "yyyy": year(new_date).cast("string"),
            "MMMM": lit(_MONTHS)[month(new_date) - 1],
            "MM": format_string("%02d", month(new_date)),
            "dd": format_string("%02d", day(new_date)),
            "d": day(new_date).cast("string"),
        }
        return array(*(formatted_parts[part] for part in self.layout))

    def _day(self, fields: Column) -> Column:
        date_parts = {
            part[0]: (
                array_position(lit(_MONTHS), fields[i]) if part == "MMMM" else fields[i]
            ).cast("int")
            for i, part in enumerate(self.layout)
        }
        return concat_ws(
            "-", *(date_parts[part].cast("string") for part in "yMd")
        ).try_cast("date")


@dataclass(frozen=True)
class CharacterFormat(PiiFormat):
    """A format that replaces each character within its range in ``alphabets``, leaving other characters unchanged."""

    alphabets: tuple[str, ...] = _ALPHABET_RANGES

    def digits(self, fields: Column) -> Column:
        return transform(fields, lambda char: F.ascii(char) - self._alphabet(char)[0])

    def radices(self, fields: Column) -> Column:
        return transform(fields, lambda char: self._alphabet(char)[1])

    def rewritten(self, fields: Column, digits: Column) -> Column:
        codes = zip_with(
            fields, digits, lambda char, digit: self._alphabet(char)[0] + digit
        )
        return transform(
            codes, lambda code: decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32")
        )

    def _alphabet(self, char: Column) -> Column:
        """Return the first code point and the size of the range containing ``char``."""
        code = F.ascii(char)
        ranges_sql = ", ".join(
            f"array({ord(first)}, {ord(last) - ord(first) + 1})"
            for first, last in self.alphabets
        )
        matches = F.filter(
            expr(f"array({ranges_sql})"),
            lambda span: code.between(span[0], span[0] + span[1] - 1),
        )
        return coalesce(get(matches, 0), array(code, lit(1)))


class Iban(CharacterFormat):
    """An IBAN with valid check digits. Replacement preserves the country code and recomputes the check digits."""

    def is_valid(self, fields: Column) -> Column:
        return concat(fields[2], fields[3]) == self._check_digits(
            fields, self._account(fields)
        )

    def digits(self, fields: Column) -> Column:
        return super().digits(self._account(fields))

    def radices(self, fields: Column) -> Column:
        return super().radices(self._account(fields))

    def rewritten(self, fields: Column, digits: Column) -> Column:
        def build_iban(account: Column) -> Column:
            return concat(
                F.slice(fields, 1, 2),
                split(self._check_digits(fields, account), ""),
                account,
            )

        return let(super().rewritten(self._account(fields), digits), build_iban)

    @staticmethod
    def _account(fields: Column) -> Column:
        return F.slice(fields, 5, size(fields))

    @staticmethod
    def _check_digits(fields: Column, account: Column) -> Column:
        values = transform(
            concat(account, F.slice(fields, 1, 2)),
            lambda char: conv(char, 36, 10).cast("int"),
        )
        remainder = aggregate(
            values,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return format_string("%02d", 98 - remainder * 100 % 97)


_YEAR = r"(?:19|20)\d\d"
_MONTH_NAME = f"(?:{'|'.join(_MONTHS)})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_END_BOUNDARY = "(?![0-9A-Za-z])"

# Formats are tried in this order. A match cannot start immediately after an ASCII letter or digit.
PII_FORMATS = (
    CharacterFormat(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@(?:[\p{{L}}\p{{N}}-]++\.){{1,8}}\p{{L}}{{2,}}+",
        field=r"[\p{L}\p{N}](?!\p{L}{0,63}+$)",
    ),
    CalendarDate("date", rf"{_YEAR}(?:-\d\d-|/\d\d/)\d\d(?!\d)"),
    CalendarDate(
        "date", rf"\d\d\.\d\d\.{_YEAR}{_END_BOUNDARY}", layout=("dd", "MM", "yyyy")
    ),
    CalendarDate(
        "date", rf"\d\d/\d\d/{_YEAR}{_END_BOUNDARY}", layout=("MM", "dd", "yyyy")
    ),
    CalendarDate(
        "date",
        rf"[1-9]\d? {_MONTH_NAME} {_YEAR}{_END_BOUNDARY}",
        layout=("d", "MMMM", "yyyy"),
    ),
    CalendarDate(
        "date",
        rf"{_MONTH_NAME} [1-9]\d?, {_YEAR}{_END_BOUNDARY}",
        layout=("MMMM", "d", "yyyy"),
    ),
    SocialSecurityNumber(
        "ssn",
        rf"(?!000|666|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}}{_END_BOUNDARY}",
        field="[0-9]+",
    ),
    IpAddress(
        "ip_address",
        rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}{_END_BOUNDARY}(?!\.\d)",
        field="[0-9]+",
    ),
    CardNumber(
        "card",
        rf"(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}){_END_BOUNDARY}",
    ),
    # Replace only the last ten digits so a number maps consistently with or without its country code.
    PiiFormat(
        "phone",
        rf"(?:(?:\+1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}|\+\d(?:[ .()-]{{0,2}}\d){{7,14}}){_END_BOUNDARY}",
        field=r"\d(?=(?:\D*\d){0,9}$)",
    ),
    Iban(
        "iban",
        rf"[A-Z]{{2}}\d\d(?:[A-Z0-9]{{11,30}}|(?: [A-Z0-9]{{4}})(?: (?=[A-Z]{{0,3}}\d)[A-Z0-9]{{1,4}}){{2,7}}){_END_BOUNDARY}",
        field="[A-Z0-9]",
    ),
    CharacterFormat(
        "secret",
        rf"(?=[A-Fa-f]{{0,127}}+\d)[0-9A-Fa-f]{{32,128}}+{_END_BOUNDARY}",
        field=".",
        alphabets=_HEX_RANGES,
    ),
)
