"""Replaces personal numbers, addresses and dates by keyed pseudonyms of the same format.

A pseudonym is a keyed permutation of the value within all values of its format, so
equal values stay equal across documents, different ones stay different, and no value
stands for itself. Who holds the key can turn pseudonyms back with ``permute(undo=True)``.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "card", "phone", "ip", "date", "national_id", "iban")
EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", re.ASCII)
#: Bank accounts have a fixed length in each country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = re.compile(r"(?<!\w)(?=[A-Z]{2}\d\d)(?:" + "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in _IBAN_LENGTHS.items()
) + r")(?!\w)", re.ASCII)
#: Found values are blanked by this sign, so that no other kind reads them again.
_TAKEN = "\0"
# a value may be joined to a neighbouring number by a hyphen, but not to a word
_START, _END = r"(?:(?<![\w.-])|(?<=[\d\0]-))", r"(?!\w|-(?![\d\0]))"
#: Country codes of phone numbers, and how many digits follow those that have a fixed number.
_COUNTRY = re.compile(r"7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
_PHONE_LENGTHS = {8: "45|47|65|852", 9: "27|33|34|41|48|61|351|380|420|966|971", 10: "7|44|52|57|63|90|91|92"}
_PHONE_DIGIT = r"(?:[ ./-]?\(?\d\)?)"
_PHONE_ABROAD = r"\+(?:" + "".join(
    rf"(?:{codes})(?: ?\(0\))?{_PHONE_DIGIT}{{{length}}}{_END}|" for length, codes in _PHONE_LENGTHS.items()
) + rf"[2-9]\d{{0,2}}(?: ?\(0\))?{_PHONE_DIGIT}{{6,12}})"
#: Stretches of text that can hold values made of numbers.
STRETCH = re.compile(r"(?<!\w)[+(]?\d[\d\0 ()./+-]{5,}\d", re.ASCII)
_ANY_GROUPING = r"\d(?:[ -]?\d){12,18}"
#: Kinds with a form of their own come before digits in any grouping, which can be a card
#: number only if no other value is among them.
NUMBERS = [
    (kind, re.compile(_START + form + _END, re.ASCII)) for kind, form in (
        ("date", r"(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})"),
        ("ip", r"(?:\d{1,3}\.){3}\d{1,3}(?!\.\w)"),
        ("phone", _PHONE_ABROAD),
        ("card", r"[3-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}"),
        ("card", r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}(?:\1\d{1,3})?|\d{6}\1\d{4,5})"),
        ("card", r"\d{13,19}"),
        ("national_id", r"\d{3}-\d\d-\d{4}"),
        ("phone", r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
        ("card", _ANY_GROUPING),
        ("phone", r"(?:\+?1[ .-]?)?[2-9]\d\d[2-9]\d{6}"),
    )
]
_FIRST_DAY = datetime.date(1900, 1, 1)
_DAYS = (datetime.date(2100, 1, 1) - _FIRST_DAY).days
_ROUNDS = 8
_LOWER, _DIGIT = "abcdefghijklmnopqrstuvwxyz", "0123456789"


def _feistel(value: int, bits: int, key: bytes, kind: str, rounds: range) -> int:
    """A balanced network over two halves of ``bits`` bits each."""
    left, right, mask = value >> bits, value & ((1 << bits) - 1), (1 << bits) - 1
    forward = rounds.step > 0
    for number in rounds:
        source = right if forward else left
        stated = f"{kind}:{bits}:{number}:{source:x}".encode()
        wide = hashlib.shake_256(key + b"\0" + stated).digest(bits // 8 + 1)
        drawn = int.from_bytes(wide, "big") & mask
        left, right = (right, left ^ drawn) if forward else (right ^ drawn, left)
    return left << bits | right


def permute(value: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """A keyed permutation of the numbers below ``size`` that leaves none in place.

    Results outside the range are permuted again until they lie in it. The step by one
    between two opposite passes is what moves every value.
    """
    if size < 2:
        return value
    bits = max(1, ((size - 1).bit_length() + 1) // 2)

    def walk(number: int, rounds: range) -> int:
        number = _feistel(number, bits, key, kind, rounds)
        while number >= size:
            number = _feistel(number, bits, key, kind, rounds)
        return number

    there = (walk(value, range(_ROUNDS)) + (-1 if undo else 1)) % size
    return walk(there, range(_ROUNDS - 1, -1, -1))


def _luhn(digits: str) -> int:
    """The sum that is a multiple of ten for valid card numbers."""
    numbers = [int(digit) for digit in reversed(digits)]
    return sum(numbers[::2]) + sum(sum(divmod(2 * number, 10)) for number in numbers[1::2])


def _iban_check(country: str, body: str) -> int:
    """The check digits that make the account's number 1 modulo 97."""
    return 98 - int("".join(str(int(c, 36)) for c in f"{body}{country}00")) % 97


def _refill(pattern: str, digits: str) -> str:
    """Puts new digits, or capitals, in place of the old ones."""
    fresh = iter(digits)
    return re.sub(r"[0-9A-Z]", lambda _: next(fresh), pattern)


def _letters(text: str, key: bytes, undo: bool, kind: str = "email") -> str:
    """Permutes letters among letters and digits among digits; case and signs stay."""
    sets = [_LOWER if c.isalpha() else _DIGIT for c in text if c.isalnum()]
    value, size = 0, 1
    for c, allowed in zip(filter(str.isalnum, text.lower()), sets, strict=True):
        value, size = value * len(allowed) + allowed.index(c), size * len(allowed)
    value, drawn = permute(value, size, key, f"{kind}{size}", undo), []
    for allowed in reversed(sets):
        value, place = divmod(value, len(allowed))
        drawn.append(allowed[place])
    return "".join(
        (fresh.upper() if c.isupper() else fresh) if c.isalnum() else c
        for c, fresh in ((c, drawn.pop() if c.isalnum() else "") for c in text)
    )


def replace_value(kind: str, text: str, key: bytes, undo: bool = False) -> str | None:
    """The pseudonym of a found value; None if the value isn't valid for its kind."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "email":
        name, _, host = text.partition("@")
        return f"{_letters(name, key, undo)}@{host}" if re.search("[A-Za-z0-9]", name) else None
    if kind == "card":
        if _luhn(digits) % 10 or len(set(digits)) == 1:
            return None
        size, fresh = len(digits), digits
        while fresh == digits or (size > 16 and (_luhn(fresh[:16]) % 10 == 0) != (_luhn(digits[:16]) % 10 == 0)):
            # a long number that starts like a whole shorter one, or doesn't, stays so
            inner = permute(int(fresh[1:-1]), 10 ** (size - 2), key, f"card{digits[0]}{size}", undo)
            body = f"{digits[0]}{inner:0{size - 2}d}"
            fresh = f"{body}{-_luhn(body + '0') % 10}"
        return _refill(text, fresh)
    if kind == "iban":
        account = text.replace(" ", "")
        country, check, body = account[:2], int(account[2:4]), account[4:]
        if not 2 <= check <= 98 or check != _iban_check(country, body):
            return None
        body = _letters(body, key, undo, f"iban{country}{re.sub('[0-9]', '0', re.sub('[A-Z]', 'A', body))}")
        return _refill(text, f"{country}{_iban_check(country, body):02d}{body}")
    if kind == "national_id":
        area, group, serial = int(digits[:3]), int(digits[3:5]), int(digits[5:])
        if area in (0, 666) or not group or not serial:
            return None
        place = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        place, serial = divmod(permute(place, 998 * 99 * 9999, key, kind, undo), 9999)
        area, group = divmod(place, 99)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"
    if kind == "phone" and text[0] == "+" and text[1] != "1":
        # a zero in brackets is dialled within the country only
        before, zero, after = text.partition("(0)")
        digits = re.sub(r"[^0-9]", "", before + after)
        code = _COUNTRY.match(digits)[0]
        own = digits[len(code):]
        inner = permute(int(own[1:]), 10 ** (len(own) - 1), key, f"phone{code}/{own[0]}{len(own)}", undo)
        fresh = f"{code}{own[0]}{inner:0{len(own) - 1}d}"
        cut = len(re.sub(r"[^0-9]", "", before))
        return _refill(before, fresh[:cut]) + zero + _refill(after, fresh[cut:])
    if kind == "phone":
        # the country, and the first digits of area and exchange, keep the number dialable
        own = digits[-10:]
        inner = f"{permute(int(own[1:3] + own[4:]), 10**8, key, 'phone' + own[0] + own[3], undo):08d}"
        return _refill(text, f"{digits[:-10]}{own[0]}{inner[:2]}{own[3]}{inner[2:]}")
    if kind == "ip":
        parts = [int(part) for part in text.split(".")]
        if max(parts) > 255:
            return None
        drawn = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, kind, undo)
        return ".".join(map(str, drawn.to_bytes(4, "big")))
    numbers = [int(part) for part in re.split(r"[-./]", text)]
    year_first = "-" in text
    # slashes put the month first; dots, the day
    order = (0, 1, 2) if year_first else (2, 0, 1) if "/" in text else (2, 1, 0)
    try:
        day = (datetime.date(*(numbers[k] for k in order)) - _FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= day < _DAYS:
        return None
    fresh = _FIRST_DAY + datetime.timedelta(days=permute(day, _DAYS, key, kind, undo))
    values = dict(zip(order, (fresh.year, fresh.month, fresh.day), strict=True))
    sign = "-" if year_first else "/" if "/" in text else "."
    return sign.join(f"{values[k]:02d}" for k in range(3))


def pseudonymise(text: str | None, key: bytes, undo: bool = False) -> tuple[str | None, list[int]]:
    """The text with its valid values replaced, and their number by kind.

    What only looks like a value of one kind is searched for the others, also from its
    next number on.
    """
    counts = dict.fromkeys(KINDS, 0)
    if not text:
        return text, list(counts.values())
    found: list[tuple[int, int, str]] = []

    def search(kind: str, form: re.Pattern, part: str, first: int) -> str:
        """Notes the values of one kind in a part of the text, and blanks them there."""
        at, end, rest = 0, 0, []
        while value := form.search(part, at):
            # in tables of numbers, some run from almost any place would pass as a card
            at = value.end() if _ANY_GROUPING in form.pattern else value.start() + 1
            fresh = replace_value(kind, value[0], key, undo)
            if fresh is not None:
                counts[kind] += 1
                found.append((first + value.start(), first + value.end(), fresh))
                rest += part[end:value.start()], _TAKEN * len(value[0])
                at = end = value.end()
        return "".join([*rest, part[end:]]) if rest else part

    left = search("iban", IBAN, search("email", EMAIL, text, 0), 0)
    for match in STRETCH.finditer(left):
        # with the signs around it, as they decide where a value may start and end
        first = max(0, match.start() - 2)
        part = left[first:match.end() + 2]
        for kind, form in NUMBERS:
            part = search(kind, form, part, first)
    pieces, end = [], 0
    for start, stop, fresh in sorted(found):
        pieces += text[end:start], fresh
        end = stop
    return "".join([*pieces, text[end:]]), list(counts.values())


def _apply(batches: Iterator[pa.RecordBatch], key: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.schema.get_field_index("text")
        for start in range(0, batch.num_rows, 256):  # few texts are held as Python strings at once
            part = batch.slice(start, 256)
            found = [pseudonymise(text, key) for text in part.column(place).to_pylist()]
            columns = part.columns
            columns[place] = pa.array([text for text, _ in found], pa.string())
            counts = [pa.array([own[k] for _, own in found], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [*columns, *counts], [*part.schema.names, *(f"n_{kind}" for kind in KINDS)]
            )


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """doc_id, text with pseudonyms, and replaced values by kind, for every row.

    Card and account numbers must pass their checksum, addresses and dates must exist; what
    fails stays as it is. National ids are US social security numbers. Phone numbers are
    North American ones and those with a plus sign and country code. A null text stays null. Equal keys give equal pseudonyms, so keep one
    key for all tables that must stay linked, and keep it secret.
    """
    schema = "doc_id bigint, text string, " + ", ".join(f"n_{kind} bigint" for kind in KINDS)
    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        partial(_apply, key=key), schema
    )
