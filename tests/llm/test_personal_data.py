"""Strict formats against plain regular expressions, and identifiers found by context.  All data is made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

from hypothesis import example, given
from hypothesis import strategies as st

from reviscope.llm.personal_data import document_personal_data, luhn, personal_data, well_formed

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain(text: str | None) -> list[tuple[int, int, int]]:
    size = lambda m: len(re.sub("[^0-9]", "", m[0]))
    good = [lambda m: True, lambda m: all(int(p) <= 255 for p in m[0].split(".")),
            lambda m: 13 <= size(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0])), lambda m: 9 <= size(m) <= 15]
    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text or "") if good[k](m)]


@given(st.text(alphabet="a1.@-+ ()0é5", max_size=60))
@example("a@b@c.d e@f..g.h@i.j 1.2.3.4.5.6.7.8 +1 (555) 010-4477")
@example("4242 4242 4242 4242 256.1.1.1 001.2.3.4")
def test_strict_formats(text):
    assert well_formed(text) == plain(text)


def test_luhn():
    assert luhn("4242424242424242") and luhn("79927398713") and not luhn("4242424242424241")


def test_context_finds_unseen_identifiers(spark):
    """Numbers without a country code follow the words that international numbers follow; years and counts don't."""
    dice = random.Random(3)
    number = lambda: f"{dice.randrange(200, 999)}-555-0{dice.randrange(100, 999)}"
    say = ["You can reach me on {} after six.", "Call my mobile {} please.", "Her mobile {} is off.\nPhone: {}"]
    rows = [(i, dice.choice(say).replace("{}", f"+1 {number()}")) for i in range(60)]
    hidden = {1000 + i: say[i % 2].replace("{}", number()) for i in range(10)}
    clean = {2000 + i: text for i, text in enumerate([
        "The town has 120345 people.", "It was sold for 1200000 dollars on 2021-03-04.", "You can reach me on Monday.",
        "Order 7788990011 was sent.", "", None, "x" * 100_000])}
    rows += [*hidden.items(), *clean.items()] * 2
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in hidden.items():
        spans = [(s.kind, text[s.start:s.end]) for s in found[i].spans]
        assert spans == [(3, re.search("[0-9-]{12}", text)[0])] and not found[i].base
    assert all(not found[i].spans for i in clean)


def test_long_texts_take_time_in_proportion():
    start = time.monotonic()
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 150_000, "1." * 150_000, "+1 " * 100_000, "a.b@c-" * 50_000):
        well_formed(text)
    assert time.monotonic() - start < 10
