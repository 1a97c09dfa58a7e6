"""Personal identifiers in text, also where they are disguised, as offsets of the source text."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones, and the Latin ones.
LOOKALIKES = str.maketrans("авекмнорстухіјѕԁАВЕКМНОРСТУХІЈЅαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                           "abekmhopctyxijsdABEKMHOPCTYXIJSaeiknoptuxABEZHIKMNOPTYX")
#: Full-width forms of the printable ASCII characters.
LOOKALIKES |= {code + 0xFEE0: chr(code) for code in range(0x21, 0x7F)}
#: Greek, Cyrillic and full-width letters, and characters that don't show.
FOREIGN = re.compile("[­Ͱ-ԯ​-‍⁠﻿！-～]")
HIDDEN = re.compile("[­​-‍⁠﻿]")
#: Digits and the plus sign as they are spelled in English, German, French and Spanish.
SPELLED = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9", "plus": "+",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4",
    "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4",
    "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9", "más": "+",
}
DIGIT = "(?:" + "|".join(sorted(SPELLED, key=len, reverse=True)) + "|[0-9])"
DIGIT_RUN = re.compile(rf"\b{DIGIT}(?:[\s,-]+{DIGIT}\b){{3,}}", re.IGNORECASE)
LOWER_DIGIT_RUN = re.compile(DIGIT_RUN.pattern)
ONE_DIGIT = re.compile(DIGIT, re.IGNORECASE)
#: Spelled digits and written numbers in a row, and what any text holds that has a spelled digit beside another one.
SPELLED_DIGIT = "(?:" + "|".join(sorted(SPELLED, key=len, reverse=True)) + ")"
NUMBER = re.compile(rf"\b{SPELLED_DIGIT}\b|[0-9]+", re.IGNORECASE)
NUMBERS = re.compile(rf"\b(?:[0-9]++[\s,-]++)?(?:[0-9][\s,-]+){{0,3}}{SPELLED_DIGIT}\b(?:[\s,-]+(?:{SPELLED_DIGIT}|[0-9]+)\b)*", re.IGNORECASE)
LOWER_NEIGHBOURS = re.compile(rf"\b{SPELLED_DIGIT}\b[\s,.()+-]+(?:{SPELLED_DIGIT}\b|[0-9])|[0-9][\s,.()+-]+{SPELLED_DIGIT}\b")
#: "at" and "dot" in brackets, and between spaces where the rest reads like an address.
BRACKET_AT = re.compile(r"\s*[\[({<]\s*(?:at|arroba|arobase|@)\s*[\])}>]\s*", re.IGNORECASE)
BRACKET_DOT = re.compile(r"\s*[\[({<]\s*(?:dot|punkt|point|punto|\.)\s*[\])}>]\s*", re.IGNORECASE)
PLAIN_DOT = re.compile(r"(?<=\w)\s+(?:dot|punkt|point|punto)\s+(?=\w)", re.IGNORECASE)
PLAIN_AT = re.compile(r"(?<=\w)(?:\s+@\s+|\s+(?:at|arroba|arobase)\s+(?=[\w.-]+\s+(?:dot|punkt|point|punto)\s+\w))(?=\w)", re.IGNORECASE)
#: What any text with such a disguise holds, lower-cased.
SIGNS = ("dot", "punkt", "point", "punto", "[at", "(at", "{at", "<at", "[ at", "( at", "{ at", "< at", "arroba", "arobase",
         "@ ", " @", "(@", "[@", "{@", "<@", "[.", "(.", "{.", "<.")


class Mapped(NamedTuple):
    """A rewritten text; its character i comes from source characters start[i] to end[i]."""
    text: str
    start: list[int]
    end: list[int]


def find_personal(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans`` to each document: its e-mail and IP addresses, card and phone numbers.

    A span has a kind, a start and an end (characters of the source text, end
    exclusive) and says whether it was found only once disguises were undone.
    Spans are sorted by kind (as in KINDS), then start.  Null and empty texts
    have none; an input column ``spans`` is replaced.
    """
    return docs.withColumn("spans", F.pandas_udf(_find, SPANS)(text_col))


def _find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(lambda text: all_spans(text or ""))


def all_spans(text: str) -> list[tuple[str, int, int, bool]]:
    found = {kind: [(*span, False) for span in spans] for kind, spans in plain_spans(text).items()}
    mapped = undisguised(text)
    if mapped.text != text:
        for kind, spans in plain_spans(mapped.text).items():
            for a, b in spans:
                start, end = mapped.start[a], mapped.end[b - 1]
                changed = text[start:end] != mapped.text[a:b]
                if changed and all(end <= x[0] or x[1] <= start for x in found[kind]):
                    found[kind].append((start, end, True))
    return [(kind, *span) for kind in KINDS for span in sorted(found[kind])]


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Identifiers in ordinary writing, leftmost first and without overlaps in a kind."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return {
        "email": emails(text),
        "ip": [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := digits(m)) <= 19 and luhn(d)],
        "phone": [m.span() for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15],
    }


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, searched from each @ so that long words aren't scanned again and again."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((start, free))
        at = text.find("@", free)
    return found


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def undisguised(text: str) -> Mapped:
    """The text with lookalike letters, spelled digits and at/dot disguises undone."""
    low = text.lower()
    foreign = not text.isascii() and FOREIGN.search(text)
    if not (foreign or any(sign in low for sign in SIGNS) or LOWER_DIGIT_RUN.search(low) or LOWER_NEIGHBOURS.search(low)):
        return Mapped(text, [], [])
    mapped = Mapped(text.translate(LOOKALIKES), list(range(len(text))), list(range(1, len(text) + 1)))
    mapped = rewrite(mapped, HIDDEN, lambda m: [])
    mapped = rewrite(mapped, DIGIT_RUN, lambda m: [
        (SPELLED.get(d[0].lower(), d[0]), *d.span()) for d in ONE_DIGIT.finditer(m.string, *m.span())])
    mapped = rewrite(mapped, NUMBERS, written_numbers)
    mapped = rewrite(mapped, BRACKET_AT, lambda m: [("@", *m.span())])
    mapped = rewrite(mapped, BRACKET_DOT, lambda m: [(".", *m.span())])
    mapped = rewrite(mapped, PLAIN_AT, lambda m: [("@", *m.span())])
    return rewrite(mapped, PLAIN_DOT, lambda m: [(".", *m.span())])


def written_numbers(match: re.Match) -> list[tuple[str, int, int]]:
    """Single digits in a row as one number, apart from the longer numbers beside them."""
    new, last = [], None
    for number in NUMBER.finditer(match.string, *match.span()):
        single = number[0].lower() in SPELLED or len(number[0]) == 1
        if last and not (single and last[0]):
            new.append((" ", last[1], number.start()))
        if number[0].lower() in SPELLED:
            new.append((SPELLED[number[0].lower()], *number.span()))
        else:
            new += [(digit, at, at + 1) for at, digit in enumerate(number[0], number.start())]
        last = single, number.end()
    return new


def rewrite(mapped: Mapped, pattern: re.Pattern, replace: Callable[[re.Match], list[tuple[str, int, int]]]) -> Mapped:
    """Replace each match by characters that each stand for a range of the old text."""
    text, start, end, at = [], [], [], 0
    for match in pattern.finditer(mapped.text):
        new = replace(match)
        text += [mapped.text[at:match.start()], *(c for c, _, _ in new)]
        start += mapped.start[at:match.start()] + [mapped.start[a] for _, a, _ in new]
        end += mapped.end[at:match.start()] + [mapped.end[b - 1] for _, _, b in new]
        at = match.end()
    if not at:
        return mapped
    return Mapped("".join([*text, mapped.text[at:]]), start + mapped.start[at:], end + mapped.end[at:])
