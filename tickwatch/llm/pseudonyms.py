"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A value's variable characters are read as one number and permuted within the
numbers of that format by a Feistel network, so a card number becomes another
valid card number and a date another date. With the same key, equal values
get equal pseudonyms in every document, and different values stay different.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv4Address
from itertools import islice, takewhile
from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickwatch.llm.text_arrays import with_text_columns

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
N_DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY
FOUND_DDL = "replaced array<struct<kind:string,start:bigint,end:bigint>>"


def permute(value: int, size: int, key: bytes, domain: str) -> int:
    """A keyed permutation of 0 .. ``size`` - 1: a Feistel network over a slightly larger range, walked until inside."""
    left_size = isqrt(size - 1) + 1 if size > 1 else 1
    right_size = -(-size // left_size)
    while True:
        sizes, left, right = (left_size, right_size), value // right_size, value % right_size
        for i in range(ROUNDS):
            digest = blake2b(f"{domain}:{size}:{i}:{right}".encode(), key=key, digest_size=16).digest()
            left, right = right, (left + int.from_bytes(digest, "big")) % sizes[i % 2]
        value = left * right_size + right
        if value < size:
            return value


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    rest = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(rest), text)


def check_digit(digits: str) -> int:
    """The Luhn digit that makes ``digits`` a valid number when it follows them."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def card(text: str, key: bytes) -> str | None:
    """13 to 19 digits that end in their Luhn digit."""
    digits = _digits(text)
    if not 13 <= len(digits) <= 19 or check_digit(digits[:-1]) != int(digits[-1]):
        return None
    body = f"{permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, 'card'):0{len(digits) - 1}d}"
    return _refill(text, f"{body}{check_digit(body)}")


def account(text: str, key: bytes) -> str | None:
    """An international bank account number whose remainder is right; country and form are kept."""
    plain = text.replace(" ", "")

    def remainder(x: str) -> int:
        return int("".join(str(int(c, 36)) for c in x)) % 97

    if not 15 <= len(plain) <= 34 or remainder(plain[4:] + plain[:4]) != 1:
        return None
    body = _mixed(plain[4:], key, "account")
    found = iter(f"{plain[:2]}{98 - remainder(body + plain[:2] + '00'):02d}{body}")
    return re.sub(r"[A-Z0-9]", lambda _: next(found), text)


def phone(text: str, key: bytes) -> str | None:
    """8 to 15 digits in telephone form; the country code is kept."""
    digits = _digits(text)
    if not 8 <= len(digits) <= 15:
        return None
    code = _digits(re.match(r"(?:\+[0-9]{1,3}(?![0-9]))?", text)[0])
    rest = digits[len(code):]
    return _refill(text, f"{code}{permute(int(rest), 10 ** len(rest), key, 'phone'):0{len(rest)}d}")


def social(text: str, key: bytes) -> str | None:
    """A United States social security number in one of the ranges that are given out."""
    area, group, serial = text.split("-")
    if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
        return None
    areas = [a for a in range(1, 900) if a != 666]
    value = (areas.index(int(area)) * 99 + int(group) - 1) * 9999 + int(serial) - 1
    value, serial = divmod(permute(value, len(areas) * 99 * 9999, key, "social"), 9999)
    return f"{areas[value // 99]:03d}-{value % 99 + 1:02d}-{serial + 1:04d}"


def address(text: str, key: bytes) -> str | None:
    """An IPv4 address."""
    try:
        value = int(IPv4Address(text))
    except ValueError:
        return None
    return str(IPv4Address(permute(value, 1 << 32, key, "address")))


def _shape(parts: list[str]) -> list[tuple[int, bool]]:
    """The number of digits in each part of a date, and whether it starts with a zero where not all short parts have two."""
    return [(len(p), p[0] == "0" and any(len(q) == 1 for q in parts)) for p in parts]


def date(text: str, key: bytes) -> str | None:
    """A calendar date from 1900 to 2099 as year-month-day, day.month.year, month/day/year or, if only that exists, day/month/year.

    The pseudonym has as many digits in each part, and is read in the same order.
    """
    mark = next(c for c in text if not c.isdigit())
    orders = {"-": [(0, 1, 2)], ".": [(2, 1, 0)], "/": [(1, 2, 0), (2, 1, 0)]}[mark]
    parts = text.split(mark)
    for order in orders:
        try:
            day = datetime.date(*(int(parts[order.index(i)]) for i in range(3))).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= day < N_DAYS:
            return None
        while True:  # a permutation of all days leads back into those that are written like this one
            day = permute(day, N_DAYS, key, "date")
            new = datetime.date.fromordinal(FIRST_DAY + day)
            placed = [f"{(new.year, new.month, new.day)[i]:0{len(p)}d}" for i, p in zip(order, parts, strict=True)]
            if _shape(placed) == _shape(parts) and (order == orders[0] or new.day > 12):
                return mark.join(placed)
    return None


def _mixed(text: str, key: bytes, domain: str) -> str:
    """Letters and digits permuted together, each staying a letter of its case or a digit."""
    first = [{"d": 48, "l": 97, "u": 65}["d" if c.isdigit() else "l" if c.islower() else "u"] if c.isascii() and c.isalnum() else 0
             for c in text]
    value, size = 0, 1
    for c, low in zip(text, first, strict=True):
        if low:
            base = 10 if low == 48 else 26
            value, size = value * base + ord(c) - low, size * base
    value, out = permute(value, size, key, f"{domain}:{first}"), []
    for c, low in zip(reversed(text), reversed(first), strict=True):
        if low:
            value, digit = divmod(value, 10 if low == 48 else 26)
            c = chr(low + digit)
        out.append(c)
    return "".join(reversed(out))


def mail(text: str, key: bytes) -> str | None:
    """An e-mail address; the person's part changes, the host stays."""
    name, _, host = text.rpartition("@")
    return f"{_mixed(name, key, 'mail')}@{host}"


#: What to look for, in order of precedence where two start at the same place, and how to check and replace it.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "mail": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", mail),
    "account": (r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", account),
    "address": (r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", address),
    "date": (r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", date),
    "social": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}", social),
    "card": (r"[0-9](?:[ -]?[0-9]){12,18}", card),
    "phone": (r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}"
              r"|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}|0[1-9][0-9]{1,3}[ /-][0-9]{6,8}", phone),
}


#: What may not follow a value. A date may be followed by the T of a time.
NO_END = {kind: r"(?![A-Za-z0-9_])" for kind in KINDS} | {"date": r"(?!(?![Tt][0-9]{2})[A-Za-z0-9_])"}
#: Four groups of four digits, the form in which most card numbers are written.
EVEN_CARD = re.compile(r"[0-9]{4}([ -]?)[0-9]{4}(?:\1[0-9]{4}){2}")


@lru_cache(maxsize=1)
def _search() -> re.Pattern:
    """One expression that starts where any kind can start and offers every kind there."""
    kinds = "".join(rf"(?=(?P<{k}>(?:{p}){NO_END[k]})?)" for k, (p, _) in KINDS.items())
    return re.compile(rf"(?<![A-Za-z0-9_])(?=[+(0-9]|[A-Z]{{2}}[0-9]{{2}}|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@){kinds}")


def _whole(m: re.Match, key: bytes) -> tuple[str, int, str] | None:
    """Kind, end and pseudonym of the first kind whose longest match passes its check."""
    for kind, (_, change) in KINDS.items():
        new = change(m[kind], key) if m[kind] else None
        if new is not None:
            return kind, m.start() + len(m[kind]), new
    return None


def _shorter(m: re.Match, key: bytes) -> Iterator[tuple[str, int, str]]:
    """The same for what is left of a match without its last groups, longest first: a number may follow a number."""
    for kind in ("account", "card", "phone"):
        text, (pattern, change) = m[kind] or "", KINDS[kind]
        for cut in reversed([c.start() for c in re.finditer(r"(?<=[A-Za-z0-9])[^A-Za-z0-9]", text)]):
            new = change(text[:cut], key) if re.fullmatch(pattern, text[:cut]) else None
            if new is not None:
                yield kind, m.start() + cut, new


def _value(places: list[re.Match], i: int, key: bytes) -> tuple[str, int, str] | None:
    """The value that starts at a place.

    A shortened match can pass its check by chance and end inside the value
    that follows. So it counts only if no whole match starts in it and ends
    after it, or if it is a card number in its usual form.
    """
    whole = _whole(places[i], key)
    if whole:
        return whole
    found = list(_shorter(places[i], key))
    for kind, end, new in found:
        if kind == "card" and EVEN_CARD.fullmatch(places[i].string, places[i].start(), end):
            return kind, end, new
    for kind, end, new in found:
        inside = takewhile(lambda m, end=end: m.start() < end, islice(places, i + 1, None))
        if not any(later and later[1] > end for later in (_whole(m, key) for m in inside)):
            return kind, end, new
    return None


def replace_personal(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with pseudonyms, and kind and place (in characters of the input) of what was replaced."""
    out, found, at = [], [], 0
    places = list(_search().finditer(text))
    for i, m in enumerate(places):
        value = _value(places, i, key) if m.start() >= at else None
        if value:
            kind, end, new = value
            out += [text[at:m.start()], new]
            at = end
            found.append({"kind": kind, "start": m.start(), "end": end})
    return "".join([*out, text[at:]]), found


def pseudonymize(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in the texts, and ``replaced``: kind, start and end of each value in the input text.

    ``key`` (1 to 64 bytes) must stay secret; who has it can undo the
    permutation. Null texts stay null. Values that fail their check (a wrong
    check digit, a date that does not exist) are left alone. A column named
    replaced is replaced.
    """
    if not 1 <= len(key) <= 64:
        raise ValueError("key must have 1 to 64 bytes")

    def prepare() -> Callable[[pa.Array], list]:
        def change(texts: pa.Array) -> list:
            strings, found = texts.to_pylist(), [[] for _ in range(len(texts))]
            for i in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)).to_pylist():
                strings[i], found[i] = replace_personal(strings[i], key)
            return [strings, found]

        return change

    return with_text_columns(docs, text_col, f"`{text_col}` string, {FOUND_DDL}", prepare)
