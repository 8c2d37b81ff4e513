"""Finding secrets in texts: keyword search first, expressions only where a keyword stands.

An Aho-Corasick automaton passes over each text once and gives the places of
all keywords. Only there is the expression of the keyword's kind tried,
anchored to the place. A run of hex digits has no keyword; one that is long
enough covers a place divisible by its least length, so those places are
looked at instead. Tokens that carry a checksum count only if it is right.

======  ==================================================================
kind    what is found
======  ==================================================================
assign  a value of 8 or more characters given to a password, token or key
access  an access key id of 16 or more characters
hex     32 or more hex digits in lower case
github  an access token of a code host whose checksum is right
npm     an access token of a package registry whose checksum is right
======  ==================================================================

The matches of a kind are those of its expression from left to right without
overlap; a match that is too short uses up its text, too.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

_DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_DIGITS = 32


def checksum(secret: bytes) -> bytes:
    """CRC-32 as six base-62 digits."""
    rest, digits = crc32(secret), bytearray()
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits.append(_DIGITS[digit])
    return bytes(reversed(digits))


def _checked(found: re.Match[bytes]) -> bool:
    return checksum(found[1]) == found[2]


class Kind(NamedTuple):
    name: str
    keywords: list[str]  # in lower case; every match starts with one, in any case
    expression: re.Pattern[bytes]
    valid: Callable[[re.Match[bytes]], bool]


_CHECKED = rb"([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"
KINDS = [
    Kind("assign", ["password", "passwd", "secret", "token", "apikey", "api_key"],
         re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I),
         lambda found: len(found[2]) >= 8),
    Kind("access", ["akia"], re.compile(rb"AKIA[A-Z0-9]+"), lambda found: len(found[0]) >= 16),
    Kind("hex", [], re.compile(rb"[0-9a-f]+"), lambda found: len(found[0]) >= HEX_DIGITS),
    Kind("github", ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"], re.compile(rb"gh[pousr]_" + _CHECKED), _checked),
    Kind("npm", ["npm_"], re.compile(rb"npm_" + _CHECKED), _checked),
]
#: Kinds told by their form alone; the others add those that a checksum confirms.
BASE = ["assign", "access", "hex"]
_HEX = next(i for i, kind in enumerate(KINDS) if kind.name == "hex")
_IS_HEX = bytes(1 if chr(i) in "0123456789abcdef" else 0 for i in range(256))


@cache
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for i, kind in enumerate(KINDS):
        for word in kind.keywords:
            found.add_word(word, (i, len(word) - 1))
    found.make_automaton()
    return found


def _places(text: bytes) -> Iterator[tuple[int, int]]:
    """``(kind, place)`` wherever a match can start, ascending for each kind."""
    # One character for each byte, so that places are those in ``text``.
    for last, (kind, before) in _keywords().iter(text.lower().decode("latin-1")):
        yield kind, last - before
    hit = (looked_at := text[::HEX_DIGITS].translate(_IS_HEX)).find(1)
    while hit >= 0:
        start = at = hit * HEX_DIGITS
        while start and _IS_HEX[text[start - 1]] and at - start < HEX_DIGITS:
            start -= 1
        yield _HEX, start
        hit = looked_at.find(1, hit + 1)


def find_spans(text: bytes) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the secrets in a UTF-8 text, by start and then in the order of ``KINDS``.

    Places count characters; the end is the first that no longer belongs.
    """
    ends, found = [0] * len(KINDS), []
    for kind, place in _places(text):
        if place >= ends[kind] and (match := KINDS[kind].expression.match(text, place)):
            ends[kind] = match.end()
            if KINDS[kind].valid(match):
                found.append((place, kind, match.end()))
    if not found:
        return []
    found.sort()
    if not text.isascii():
        characters, done, at = {}, 0, 0
        for edge in sorted({edge for start, _, end in found for edge in (start, end)}):
            done, at = done + len(text[at:edge].decode()), edge
            characters[edge] = done
        found = [(characters[start], kind, characters[end]) for start, kind, end in found]
    return [(KINDS[kind].name, start, end) for start, kind, end in found]


def with_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, secrets)`` for every row of ``docs(doc_id, text)``.

    ``secrets`` is an array of ``(kind, start, end)``, empty if the text is
    null or holds none. Whole texts of any length are read. Repeated rows are
    kept; further columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), x)) for x in find_spans(text.as_buffer().to_pybytes() if text.is_valid else b"")]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, secrets array<struct<kind: string, start: long, end: long>>")
