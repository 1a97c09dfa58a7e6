"""Identifiers in ordinary and disguised writing; all of them are made up for the test."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskfold.llm import personal

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="a1.@-+ _3é", max_size=40))
def test_plain_spans_like_patterns(text):
    found = personal.plain_spans(text)
    assert found["email"] == [m.span() for m in EMAIL.finditer(text)]
    assert found["ip"] == [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


@pytest.mark.parametrize("text, kind, part", [
    ("mail jo.hn at example dot com now", "email", "jo.hn at example dot com"),
    ("x (at) ex [dot] com", "email", "x (at) ex [dot] com"),
    ("wr\u0456te to c\u0430rl@ex\u0430mple.com!", "email", "c\u0430rl@ex\u0430mple.com"),
    ("call plus four nine one seven six one two three four five", "phone", "plus four nine one seven six one two three four five"),
    ("host 192 dot 168 dot 0 dot 1", "ip", "192 dot 168 dot 0 dot 1"),
    ("host one nine two dot one six eight dot zero dot one", "ip", "one nine two dot one six eight dot zero dot one"),
    ("call +49 one seven six 1234567", "phone", "+49 one seven six 1234567"),
    ("call +1 555 one two three 4567", "phone", "+1 555 one two three 4567"),
    ("call +49 (one seven six) 1234567", "phone", "+49 (one seven six) 1234567"),
    ("host one 192 dot 168 dot 0 dot 1", "ip", "192 dot 168 dot 0 dot 1"),
    ("é +1 (487) 555-7209.", "phone", "+1 (487) 555-7209"),
    ("card 4111 1111 1111 1111 ok", "card", "4111 1111 1111 1111"),
])
def test_found_at_source_offsets(text, kind, part):
    start = text.index(part)
    assert [s[:3] for s in personal.all_spans(text)] == [(kind, start, start + len(part))]


@pytest.mark.parametrize("text", ["look at example.com", "meet at one", "the dot on the i", "follow @jane.doe", "999.1.1.1", "", "4111 1111 1111 1112"])
def test_clean(text):
    assert personal.all_spans(text) == []


def test_odd_rows_and_long_text(spark):
    long = "a" * 300_000 + "@" * 1000 + "1" * 300_000
    rows = [(1, None, 0), (1, "", 0), (2, long, 0), (3, "a@b.co", 0)]
    found = personal.find_personal(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()
    assert [len(r["spans"]) for r in sorted(found, key=lambda r: (r["doc_id"], r["text"] or ""))] == [0, 0, 0, 1]
