"""Replaces personal data by pseudonyms of the same format.

A value found in a text is checked (check digits, calendar, number ranges),
numbered within the set of all values of its format, and moved to another
number of that set by a keyed Feistel permutation. Equal values get equal
pseudonyms in all documents, different values get different ones, and whoever
has the key can reverse it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.sources.tables import read_table

ROUNDS = 10
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
DEMO_KEY = b"replace this key in production"

# Digits, capitals and small letters each stay within their own alphabet.
ALPHABETS = ("0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
HEX_ALPHABETS = ("0123456789abcdef",)
#: Names may also have accented, Greek, Cyrillic, Hebrew, Arabic, Japanese, Chinese and Korean letters.
SCRIPTS = ((0xC0, 0x24F), (0x370, 0x52F), (0x5D0, 0x64A), (0x3041, 0x30FE), (0x4E00, 0x9FFF), (0xAC00, 0xD7A3))
NAME_ALPHABETS = (*ALPHABETS, *("".join(c for c in map(chr, range(first, last + 1)) if c.isalpha() and c.isupper() == upper)
                                for first, last in SCRIPTS for upper in (True, False)))


class Permutation(NamedTuple):
    """A keyed permutation of the numbers below any size, separate for each format."""

    key: bytes
    reverse: bool = False

    def move(self, value: int, size: int, tweak: str) -> int:
        """Run the Feistel rounds until the result is below ``size`` again."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask, width = (1 << half) - 1, (half + 7) // 8
        seed = hashlib.shake_256(len(self.key).to_bytes(4, "big") + self.key + f"{tweak}/{size}/".encode())
        order = range(ROUNDS)[::-1] if self.reverse else range(ROUNDS)
        while True:
            left, right = value >> half, value & mask
            for i in order:
                known = left if self.reverse else right
                shake = seed.copy()
                shake.update(bytes([i]) + known.to_bytes(width, "big"))
                noise = int.from_bytes(shake.digest(width), "big") & mask
                left, right = (right ^ noise, left) if self.reverse else (right, left ^ noise)
            value = left << half | right
            if value < size:
                return value

    def characters(self, text: str, tweak: str, valid: Callable[[str], bool] = lambda _: True,
                   alphabets: tuple[str, ...] = ALPHABETS) -> str:
        """Permute the letters and digits of ``text`` within their alphabets; other characters stay."""
        places = [(i, a) for i, c in enumerate(text) for a in alphabets if c in a]
        out = list(text)
        value, size = 0, 1
        for i, alphabet in places:
            value, size = value * len(alphabet) + alphabet.index(text[i]), size * len(alphabet)
        while True:
            value = rest = self.move(value, size, tweak)
            for i, alphabet in reversed(places):
                rest, digit = divmod(rest, len(alphabet))
                out[i] = alphabet[digit]
            if valid("".join(out)):
                return "".join(out)


def luhn_digit(digits: str) -> str:
    """Check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _with_digits(template: str, digits: str) -> str:
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in template)


def _card(found: str, p: Permutation) -> str | None:
    digits = re.sub(r"\D", "", found)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = p.characters(digits[:-1], "card")
    return _with_digits(found, body + luhn_digit(body))


def iban_digits(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _iban(found: str, p: Permutation) -> str | None:
    plain = found.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if not 15 <= len(plain) <= 34 or iban_digits(country, account) != check:
        return None
    account = p.characters(account, "iban" + country)
    new = iter(country + iban_digits(country, account) + account)
    return "".join(c if c == " " else next(new) for c in found)


def _address(found: str, p: Permutation) -> str | None:
    octets = [int(x) for x in found.split(".")]
    if max(octets) > 255:
        return None
    value = p.move(int.from_bytes(bytes(octets), "big"), 1 << 32, "ip")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _social_security(found: str, p: Permutation) -> str | None:
    def valid(s: str) -> bool:
        return s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000"

    return p.characters(found, "ssn", valid) if valid(found) else None


#: Numbers with a trunk zero: its area code in parentheses or before a slash, or five pairs of digits.
NATIONAL_PHONE = re.compile(r"\(0\d{1,4}\)|0\d{1,4}/|0[1-9](?:([ .-])\d\d)(?:\1\d\d){3}$")


def _phone(found: str, p: Permutation) -> str | None:
    country = re.match(r"\+\d{1,3}(?=\D)|\+\d{2}|1(?=[ .-]\d{3}[ .-]\d{3}[ .-]\d{4}$)|", found).group()
    rest = found[len(country):]
    groups = re.findall(r"\d+", rest)
    american = country in ("", "+1", "1") and [len(g) for g in groups] == [3, 3, 4]
    if not country and NATIONAL_PHONE.match(rest):
        return p.characters(rest, "phone", NATIONAL_PHONE.match) if 9 <= len("".join(groups)) <= 12 else None

    punctuated = country or re.match(r"\(|\d+([-.])\d+\1", rest)

    def assigned(s: str) -> bool:
        return all(g[0] in "23456789" for g in re.findall(r"\d+", s)[:2])

    if not (american and (punctuated or assigned(rest)) or country and 7 <= len("".join(groups)) <= 13):
        return None
    # Numbers in and outside the assigned ranges move among themselves, so a number has one pseudonym in every notation.
    return country + p.characters(rest, "phone", lambda s: not american or assigned(s) == assigned(rest))


def _email(found: str, p: Permutation) -> str | None:
    local, _, domain = found.rpartition("@")
    return p.characters(local, "email", alphabets=NAME_ALPHABETS) + "@" + domain


def _secret(found: str, p: Permutation) -> str | None:
    if not re.search(r"\d", found):
        return None
    plain_hex = re.fullmatch(r"[0-9a-f]+", found)
    return p.characters(found, "secret", alphabets=HEX_ALPHABETS if plain_hex else ALPHABETS)


def _date(found: str, p: Permutation) -> str | None:
    separator = re.search(r"\D", found).group()
    parts = found.split(separator)
    orders = ("ymd",) if len(parts[0]) == 4 else ("mdy", "dmy") if separator == "/" else ("dmy",)
    for order in orders:
        fields = dict(zip(order, map(int, parts)))
        try:
            day = date(fields["y"], fields["m"], fields["d"])
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = day
            # Dates with a one-digit field move among themselves, so that those without leading zeros stay such. So
            # do days beyond 12, since only they tell that the day comes first.
            while new is day or (min(new.month, new.day) < 10, new.day > 12) != (min(day.month, day.day) < 10, day.day > 12):
                moved = p.move((new - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date")
                new = FIRST_DAY + timedelta(moved)
            width = min(map(len, parts))
            fields = {"y": f"{new.year:04d}", "m": f"{new.month:0{width}d}", "d": f"{new.day:0{width}d}"}
            return separator.join(fields[f] for f in order)
    return None


#: Characters of an IBAN by country.
IBAN_SIZES = {country: int(size) for size, countries in (line.split(": ") for line in """\
15: NO
16: BE
18: DK FI FK FO GL NL SD
19: MK SI
20: AT BA EE KZ LT LU MN XK
21: CH HR LI LV
22: BG BH CR DE GB GE IE ME RS VA
23: AE GI IL IQ OM SO TL
24: AD CZ ES MD PK RO SA SE SK TN VG
25: LY PT ST
26: IS TR
27: BI DJ FR GR IT MC MR SM
28: AL AZ BY CY DO GT HN HU LB NI PL SV
29: BR EG PS QA UA
30: JO KW MU YE
31: MT SC
32: LC
33: RU""".splitlines()) for country in countries.split()}


def _iban_ends(run: str, whole: bool) -> list[int]:
    """Where an IBAN at the start of ``run`` may end: by its country's size, else at any space."""
    places = [i + 1 for i, c in enumerate(run) if c != " "]
    size = IBAN_SIZES.get(run[:2])
    if size:
        return [*places[size - 1:size], len(run)]
    return [len(run), *[i for i in range(len(run) - 1, 0, -1) if run[i] == " "]]


def _card_ends(run: str, whole: bool) -> list[int]:
    """Where a card number at the start of ``run`` may end, the longest first.

    One in ten numbers has a fitting check digit. So a part of a longer run must begin like a card
    number and have groups of four digits or more, or tables of numbers would be full of cards.
    """
    ends = [len(run)] if whole else []
    if re.match(r"[3-6]|2[2-7]", run):
        gaps = [m.start() for m in re.finditer(r"[ -]|$", run)]
        sizes = [b - a - 1 for a, b in zip([-1, *gaps], gaps)]
        ends += [gap for i, gap in reversed(list(enumerate(gaps))) if min(sizes[:i], default=4) >= 4]
    return ends


#: Kinds whose pattern may take in what stands next to the value.
ENDS = {"iban": _iban_ends, "card": _card_ends}

#: Kinds of personal data in order of precedence: what may be one, and the function that checks and replaces it.
KINDS = (
    ("email", re.compile(r"(?<![\w.+-])(?<!\w')[^\W_][\w.+'-]{0,63}@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"), _email),
    ("secret", re.compile(r"(?i:api[_-]?key|token|secret|password|passwd)[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
                          r"(?P<value>[A-Za-z0-9+/_-]{8,})", re.ASCII), _secret),
    ("iban", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"), _iban),
    ("ip", re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"), _address),
    ("ssn", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])"), _social_security),
    ("date", re.compile(r"(?<![0-9./-])(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4})"
                        r"(?![0-9]|[./-][0-9])"), _date),
    ("card", re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"), _card),
    ("phone", re.compile(r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,5}\)[ .-]?|0[0-9]{1,4}/)?[0-9]{1,4}"
                         r"(?:[ .-]?[0-9]{2,4}){1,5}(?![0-9A-Za-z])"), _phone),
)
MAY_HOLD = re.compile(r"[0-9@]")


def pseudonymize(text: str | None, key: bytes, reverse: bool = False) -> tuple[str | None, list[str]]:
    """The text with its personal data replaced, and the kinds replaced, in text order."""
    if not text or not MAY_HOLD.search(text):
        return text, []
    permutation = Permutation(key, reverse)
    found: list[tuple[int, int, str, str]] = []
    for kind, pattern, replace in KINDS:
        taken = sorted((start, end) for start, end, _, _ in found)
        at = begin = tried = 0
        while match := pattern.search(text, begin):
            start, end = match.span("value" if "value" in pattern.groupindex else 0)
            begin = end
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            free = taken[at][0] if at < len(taken) else len(text)
            ends = ENDS[kind](text[start:end], start >= tried) if kind in ENDS else [end - start]
            for stop in (start + size for size in ends):
                if stop <= free and (new := replace(text[start:stop], permutation)) is not None:
                    found.append((start, stop, new, kind))
                    begin = stop
                    break
            else:
                # The value may also begin later in the run.
                if kind in ENDS and (gap := re.search(r"[ -]", text[start:end])):
                    begin = start + gap.end()
                    tried = max(tried, end) if start >= tried else tried
    found.sort()
    parts, done = [], 0
    for start, end, new, _ in found:
        parts += [text[done:start], new]
        done = end
    return "".join([*parts, text[done:]]), [kind for *_, kind in found]


def pseudonymize_text(documents: DataFrame, key: bytes, text: str = "text", kinds: str | None = None) -> DataFrame:
    """Replace personal data in the text column of every row.

    With ``kinds``, a column of that name, which replaces one of the same name in
    any case, lists the kinds of data replaced in each text. Null and empty
    texts stay as they are, with an empty list. Values that fail their check are
    no personal data and stay. Every row is treated by itself, so repeated rows
    stay alike, and an empty table gives an empty one.
    """
    @F.pandas_udf("text string, kinds array<string>")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([pseudonymize(t, key) for t in texts], columns=["text", "kinds"])

    kept = [c for c in documents.columns if c.lower() != (kinds or "").lower()]
    replaced = documents.select(*[F.col(f"`{c}`") for c in kept if c != text],
                                replace(F.col(f"`{text}`")).alias("_replaced"))
    out = [F.col("_replaced.text").alias(c) if c == text else F.col(f"`{c}`") for c in kept]
    return replaced.select(*out, *([F.col("_replaced.kinds").alias(kinds)] if kinds else []))


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with pseudonyms, and what was replaced."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize_text(documents, DEMO_KEY, kinds="replaced")
