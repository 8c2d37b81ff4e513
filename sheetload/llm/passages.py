"""Passages that repeat across documents, found by content-defined chunks.

A gear rolling hash over the bytes of a text picks its cut points, so cuts
depend on the words around them and not on their position: text inserted
before a passage does not change the chunks inside it. Chunks are compared
by a 128-bit digest over the whole corpus; a run of repeated chunks is a
repeated passage. It stays in the document with the smallest id and is
removed from the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir

_GEAR = np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint32)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A cut is the smallest hash among this many possible cuts on either side.
REACH = 4
#: Where a phrase of up to ``REACH`` words repeats, no hash is the smallest; turns of it with so many words make a chunk then.
TURNS = 12
#: Beyond so many bytes without white space, cuts may fall between any two characters.
LONG_WORD = 64
#: Repeated runs of fewer words than this stay.
MIN_WORDS = 20


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Rolling hash of the last 16 bytes at every byte."""
    value = _GEAR[data]
    for width in (1, 2, 4, 8):
        value[width:] += value[:-width] << np.uint32(width)
    return value


def cut_points(data: np.ndarray) -> np.ndarray:
    """Byte positions at which chunks end, without the end of the text."""
    if len(data) < 2:
        return np.zeros(0, np.int64)
    at, space = np.arange(len(data)), _SPACE[data]
    possible = np.zeros(len(data), bool)
    possible[1:] = space[1:] & ~space[:-1]
    lone = at - np.maximum.accumulate(np.where(space, at, 0)) > LONG_WORD
    possible |= lone & (data & 0xC0 != 0x80)
    spots = np.flatnonzero(possible)
    value = gear_hash(data)[spots - 1].astype(np.int64)
    padded = np.pad(value, REACH, constant_values=1 << 33)
    least, tied = np.ones(len(spots), bool), np.zeros(len(spots), bool)
    for k in range(1, REACH + 1):
        left = padded[REACH - k: len(padded) - REACH - k]
        least &= (value <= left) & (value <= padded[REACH + k: len(padded) - REACH + k])
        tied |= value == left
    turns = np.flatnonzero(least & tied)
    least &= ~tied
    if len(turns):
        # The first and last turn of a run are cuts too: what lies around it does not depend on the count.
        step = np.diff(turns)
        starts = np.concatenate(([0], np.flatnonzero((step > REACH) | (np.diff(value[turns]) != 0)) + 1))
        sizes = np.diff(np.append(starts, len(turns)))
        count = np.arange(len(turns)) - np.repeat(starts, sizes)
        most = np.repeat(-(-TURNS // np.minimum(np.append(step, REACH), REACH)[starts]), sizes)
        size = np.repeat(sizes, sizes)
        least[turns[(size > most) & ((count % most == 0) | (count == size - 1))]] = True
    return spots[least]


def chunks(text: str) -> Iterator[tuple[int, int, int, int, int]]:
    """``(start, end, words, digest_high, digest_low)``, positions in characters.

    White space between two chunks belongs to neither.
    """
    raw = text.encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    cuts = [0, *cut_points(data).tolist(), len(raw)]
    char = None if len(raw) == len(text) else np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))
    for i, j in zip(cuts, cuts[1:]):
        piece = raw[i:j].strip(b" \t\n\r\x0b\x0c")
        if piece:
            i = raw.index(piece, i)
            j = i + len(piece)
            digest = xxhash.xxh3_128_intdigest(piece)
            if char is not None:
                i, j = int(char[i]), int(char[j])
            yield i, j, len(piece.split()), (digest >> 64) - (1 << 63), (digest & (1 << 64) - 1) - (1 << 63)


def chunk_table(docs: DataFrame) -> DataFrame:
    """One row per chunk: ``doc_id, row_key, no, start, end, words, high, low``."""
    names = ["doc_id", "row_key", "no", "start", "end", "words", "high", "low"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                rows += [(doc_id, key, no, *x) for no, x in enumerate(chunks(text.as_py()))]
                if len(rows) > 50_000:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], names)

    return docs.where("text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text"), "text").mapInArrow(
            run, "doc_id long, row_key long, no int, start int, end int, words int, high long, low long")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` that an earlier document has too.

    One row per passage: ``doc_id, row_key, start, end, words, first_doc_id``.
    ``start`` and ``end`` count characters, ``first_doc_id`` is the smallest
    id of a document that keeps its beginning. Repeats inside one document
    stay. A passage is found from its first cut to its last, so up to a
    chunk at either edge is left out; runs under ``min_words`` words are
    passed over. Null texts have no passages. Rows with a null ``doc_id``
    count as the first of all.
    """
    path = new_work_dir(docs.sparkSession, "chunks")
    chunk_table(docs).write.parquet(path)
    table = docs.sparkSession.read.parquet(path)
    # A digest that repeats in one document only is matched with that document alone, and goes below.
    first = (table.groupBy("high", "low").agg(F.min(F.struct("doc_id", "row_key")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("high", "low", "first"))
    found = (table.join(first, ["high", "low"])
             .where(~F.struct("doc_id", "row_key").eqNullSafe(F.col("first"))).drop("high", "low").distinct())
    text = ["doc_id", "row_key"]
    run = F.col("no") - F.row_number().over(Window.partitionBy(*text).orderBy("no"))
    return (found.withColumn("run", run).groupBy(*text, "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
                 F.min_by("first.doc_id", "no").alias("first_doc_id"))
            .where(F.col("words") >= min_words).drop("run"))


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; no row is dropped.

    Other columns stay as they are, and texts without repeats are unchanged.
    A text that repeats as a whole becomes empty. The column names
    ``doc_id`` and ``text`` are required; any others may have any name.
    """
    spans = (repeated_passages(docs, min_words).groupBy("doc_id", "row_key")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    named = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    text, doc_id = (F.col(f"c{docs.columns.index(c)}") for c in ("text", "doc_id"))
    rows = named.join(spans, (F.xxhash64(doc_id, text) == F.col("row_key")) & doc_id.cast("long").eqNullSafe(F.col("doc_id")), "left")
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.char_length(text)))
    cut = F.array_join(F.zip_with(starts, ends, lambda i, j: F.substring(text, i + 1, j - i)), "")
    cut = F.when(F.col("spans").isNull(), text).otherwise(cut)
    return rows.select(*((cut if c == "text" else F.col(f"c{i}")).alias(c) for i, c in enumerate(docs.columns)))
