"""Personal data in texts, also where it is disguised.

A text is searched as it is, and once more after a transducer has undone disguises: letters and
digits of other scripts that look like ASCII ones, characters of no width, spelled digits, and "at"
and "dot" in words or brackets. The transducer keeps, for every character that it writes, the span
that it was read from, so what is found is reported at its place in the source text.
"""

from __future__ import annotations

import re
import string
import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MAILBOX = "._%+-" + string.ascii_letters + string.digits
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += sum(divmod(2 * int(d), 10)) if i % 2 else int(d)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ on, so that each part of a text is read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(MAILBOX))
        end = at + 1
        if start < at and (domain := DOMAIN.match(text, end)):
            end = domain.end()
            yield start, end
        at = text.find("@", end)


def plain_spans(text: str) -> Iterator[Span]:
    """Every kind's spans, by kind and then start."""
    if "@" in text:
        yield from (("email", *span) for span in emails(text))
    if not re.search("[0-9]", text):
        return
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                yield "phone", *m.span()


# Cyrillic and Greek letters, and the ASCII letters that they look like.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "abekmhopctyxijsdhqwABEKMHOPCTYXIJSaeikvoptuxABEZHIKMNOPTYX"))
NO_WIDTH = "­​‌‍⁠﻿"
DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
          "six": "6", "seven": "7", "eight": "8", "nine": "9"}


def plain_characters() -> dict[int, str]:
    """What each disguised character stands for: lookalikes, digits of all scripts, and letters
    and signs whose compatibility form is one ASCII character."""
    table = {ord(k): v for k, v in LOOKALIKES.items()}
    for code in range(0x80, sys.maxunicode + 1):
        c = chr(code)
        if unicodedata.category(c) == "Nd":
            table[code] = str(unicodedata.decimal(c))
        elif (0xFF00 <= code < 0xFF5F or 0x1D400 <= code < 0x1D800) and (
                form := unicodedata.normalize("NFKC", c)).isascii() and len(form) == 1:
            table[code] = form
    return table | dict.fromkeys(map(ord, NO_WIDTH), "")


CHARACTERS = plain_characters()
DISGUISED = frozenset(map(chr, CHARACTERS))

NUMBER = "(?:" + "|".join(DIGITS) + ")"
# Each disguise, and what it is written as; spelled digits that follow each other are joined.
DISGUISES = re.compile(rf"""
    (?P<digit>\b{NUMBER}\b) (?:[ -]+(?={NUMBER}\b))?
  | (?P<plus>\bplus[ ]+(?={NUMBER}\b|[0-9]))
  | (?P<at>[ ]?[\[({{<][ ]?at[ ]?[\])}}>][ ]? | [ ]at[ ](?=[a-z0-9-]+[ ]?[\[({{<]?[ ]?dot\b))
  | (?P<dot>[ ]?[\[({{<][ ]?dot[ ]?[\])}}>][ ]? | (?<=[a-z0-9])[ ]dot[ ](?=[a-z0-9]))
""", re.VERBOSE | re.IGNORECASE)
# Every disguise has one of these; hyphens count as spaces. A spelled digit may end a sentence.
HINTS = (" dot ", *(f"{mark}{space}{word}" for mark in "([{<" for space in ("", " ")
                    for word in ("at", "dot")), *(f" {digit}" for digit in DIGITS),
         "plus  ", *(f"plus {digit}" for digit in string.digits))


def transduce(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text without disguises, with each character's start and end in the source; None if the
    text has none."""
    changed = not text.isascii() and not DISGUISED.isdisjoint(text)
    at = [i for i, c in enumerate(text) if c not in NO_WIDTH] if changed else range(len(text))
    plain = text.translate(CHARACTERS) if changed else text
    low = plain.lower().replace("-", " ")
    hinted = any(hint in low for hint in HINTS)
    if not changed and not hinted:
        return None
    out, starts, ends, last = [], [], [], 0
    for m in DISGUISES.finditer(plain) if hinted else ():
        out += [plain[last:m.start()], {"plus": "+", "at": "@", "dot": "."}.get(m.lastgroup) or
                DIGITS[m["digit"].lower()]]
        starts += [*at[last:m.start()], at[m.start()]]
        end = m.end("digit") if m["digit"] else m.end()
        ends += [*at[last:m.start()], at[end - 1]]
        last = m.end()
    if not changed and not last:
        return None
    return ("".join([*out, plain[last:]]), [*starts, *at[last:]],
            [i + 1 for i in [*ends, *at[last:]]])


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """All spans by kind and start; the last item tells those that stand undisguised. What stands
    undisguised may be a fragment of a disguised span, so only whole cover makes that one needless."""
    base = list(plain_spans(text))
    found = [(*s, True) for s in base]
    if made := transduce(text):
        plain, starts, ends = made
        for kind, a, b in plain_spans(plain):
            start, end = starts[a], ends[b - 1]
            if not any(k == kind and s <= start and end <= e for k, s, e in base):
                found.append((kind, start, end, False))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(text: Column) -> Column:
    """The spans of personal data in a text, ordered by kind (email, ip, card, phone) and start:
    an array of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``plain``, which is
    false for disguised ones. A null text has none. A disguised span may hold a plain one, of which
    it is the whole, but no plain one of its kind covers it."""
    @F.pandas_udf("array<struct<kind:string,start:int,end:int,plain:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "plain"), s))
                           for s in find_spans(t)] for t in texts], dtype=object)

    return find(F.coalesce(text, F.lit("")))
