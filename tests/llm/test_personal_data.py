"""Personal data: what is found, plain and disguised. All addresses and numbers are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from shoplane.llm.personal_data import find_spans, personal_data, plain_spans

CARD = "4111111111111111"  # a well-known test number


@pytest.mark.parametrize("text, kind, found", [
    ("to ann.b@mail.example.com.", "email", "ann.b@mail.example.com"),
    ("ann at example dot com now", "email", "ann at example dot com"),
    ("é ann [at] mail (dot) example (dot) com", "email", "ann [at] mail (dot) example (dot) com"),
    ("ann(at)example.com", "email", "ann(at)example.com"),
    ("say аnn@еxample.com", "email", "аnn@еxample.com"),  # Cyrillic letters
    ("a​nn@exa​mple.com", "email", "a​nn@exa​mple.com"),
    ("ip １０.0.0.1 x", "ip", "１０.0.0.1"),
    ("ip ten one dot two dot three dot four x", "ip", "one dot two dot three dot four"),
    ("card " + "four " + "one " * 15 + "end", "card", "four " + ("one " * 15).strip()),
    ("call plus one two three five five five zero one zero zero!", "phone",
     "plus one two three five five five zero one zero zero"),
    ("plus 1 234 555 0100", "phone", "plus 1 234 555 0100"),
    ("call ＋1 (234) 555-0100", "phone", "＋1 (234) 555-0100"),
    (f"x {CARD}", "card", CARD),
])
def test_found(text, kind, found):
    got = {(k, text[a:b]) for k, a, b, _ in find_spans(text)}
    assert (kind, found) in got


@pytest.mark.parametrize("text, kind, fragment, whole", [
    ("to jоhn.smith@example.com.", "email", "hn.smith@example.com", "jоhn.smith@example.com"),
    ("to john dot smith@example.com.", "email", "smith@example.com", "john dot smith@example.com"),
    ("to ann@mail.example dot com.", "email", "ann@mail.example", "ann@mail.example dot com"),
    ("call +1 234 555 01 zero zero.", "phone", "+1 234 555 01", "+1 234 555 01 zero zero"),
    ("call +1 234 555 010 zero.", "phone", "+1 234 555 010", "+1 234 555 010 zero"),
])
def test_whole_span_beside_its_plain_fragment(text, kind, fragment, whole):
    got = [(k, text[a:b], plain) for k, a, b, plain in find_spans(text)]
    assert sorted(got) == sorted([(kind, fragment, True), (kind, whole, False)])


def test_plain_spans_are_found_once():
    text = "é１ ann@example.com, +1 234 555 0100, 10.0.0.1 and " + CARD
    assert [(k, plain) for k, _, _, plain in find_spans(text)] == [
        ("email", True), ("ip", True), ("card", True), ("phone", True)]


@pytest.mark.parametrize("text", [
    "", "We met at noon. The dot is red.", "one two three", "999.1.1.1", "4111111111111112",
    "look at example.com", "+1 23", "a@b", "Пожалуйста, один", "seven at once"])
def test_clean(text):
    assert not find_spans(text)


def test_plain_spans_equal_a_plain_search():
    """Made-up strings of the characters that addresses consist of."""
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choices("ab.@-_ 10", [4, 2, 5, 2, 1, 1, 1, 2, 2], k=rng.randrange(40)))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in ip.finditer(text)
                 if all(int(part) <= 255 for part in m[0].split("."))]
        assert [s for s in plain_spans(text) if s[0] in ("email", "ip")] == want, text


def test_very_long_runs():
    for text in ("x" * 1_000_000 + " @", "@" + "x" * 1_000_000, "1" * 1_000_000, "a@" * 300_000,
                 "+1" * 300_000, "0" * 1_000_000 + ".0.0.1"):
        start = time.perf_counter()
        found = find_spans(text)
        assert time.perf_counter() - start < 10
        assert [s[0] for s in found] == (["ip"] if text.endswith(".0.0.1") else [])


def test_rows(spark):
    rows = [(1, "ann@example.com"), (2, None), (3, ""), (4, "x" * 200_000 + " 1.2.3.4"), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = docs.select("doc_id", personal_data(docs.text).alias("s")).collect()
    assert sorted((r.doc_id, [tuple(s) for s in r.s]) for r in got) == [
        (1, [("email", 0, 15, True)]), (2, []), (3, []), (4, []),
        (4, [("ip", 200_001, 200_008, True)])]
