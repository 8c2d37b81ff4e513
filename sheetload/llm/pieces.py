"""Cutting texts where a byte-level tokenizer always cuts, so that results for pieces can be reused."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")
#: White space of Unicode, as a character class.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters up to an ASCII character that is none; marks up to white space; else a
#: run without white space. The first and last may begin with a space. White
#: space comes as a run without its last character, or as that character.
_PIECE = re.compile(
    r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+(?=[\x00-@\[-`{-\x7f]|\Z)"
    rf"|[!-&(-/:-@\[-`{{-~]+(?=[{_SPACE}]|\Z)"
    rf"| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")


def split_pieces(text: str) -> list[str]:
    """Pieces that join to ``text``; every tokenizer split lies at or inside their edges."""
    return _PIECE.findall(text)


class Reused:
    """Results by piece, made in batches for pieces not seen lately.

    Holds about ``most`` results. When half of that is new, the results not
    asked for since the last time are let go.
    """

    def __init__(self, make: Callable[[Sequence[T]], Sequence[bytes]], most: int) -> None:
        self.make, self.most = make, most
        self.recent: dict[T, bytes] = {}
        self.older: dict[T, bytes] = {}

    def results(self, pieces: set[T]) -> dict[T, bytes]:
        """A table that holds the results of ``pieces``, and others."""
        if 2 * len(self.recent) > self.most:
            self.older, self.recent = self.recent, {}
        missing = pieces - self.recent.keys()
        known = {piece: self.older[piece] for piece in missing if piece in self.older}
        new = sorted(missing - known.keys())
        self.recent |= known
        if new:
            self.recent.update(zip(new, self.make(new)))
        return self.recent


def slices(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with about ``most`` bytes in a text column; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)
