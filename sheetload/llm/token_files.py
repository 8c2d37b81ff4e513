"""Token ids in compact binary files.

Ids are replaced by their rank in the file, the most frequent first, so that
most take one byte. Ranks are stored in one to four whole bytes; the byte
counts stand apart, two bits each, in control bytes. A reader looks these up
in a table and gets all positions at once.

A file holds whole documents in ascending order of their ids::

    TOK1                     4 bytes
    documents, tokens, ids   3 x unsigned 64 bit: counts in this file
    doc ids                  signed 64 bit each
    document lengths         unsigned 32 bit each, in tokens
    ids by rank              unsigned 32 bit each
    control bytes            one for four tokens, the first in the low bits
    data bytes               1 to 4 for each token, low byte first
    line feed                1 byte, the end mark

Integers are little-endian. Every file carries its own ranks, so it can be
written, lost, rewritten and read without the others.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .pieces import slices, split_pieces

MAGIC = b"TOK1"
#: A file ends with the document that brings it to so many tokens.
FILE_TOKENS = 2_000_000
#: Pieces whose ids a task keeps for reuse.
REUSED_PIECES = 600_000
_WORD = re.compile(r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+").fullmatch
#: Byte counts of four tokens for each control byte.
_SIZES = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.uint8) + 1


def pack_ids(doc_ids: Sequence[int], documents: Sequence[np.ndarray]) -> bytes:
    """One file's bytes."""
    ids = np.concatenate([np.zeros(0, np.uint32), *documents]).astype(np.uint32)
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    known = known[np.argsort(-counts[known], kind="stable")]
    rank = np.zeros(len(counts), np.uint32)
    rank[known] = np.arange(len(known), dtype=np.uint32)
    values = rank[ids]
    sizes = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    head = np.array([len(documents), len(ids), len(known)], "<u8")
    lengths = np.array([len(x) for x in documents], "<u4")
    parts = (head, np.array(doc_ids, "<i8"), lengths, known.astype("<u4"), control, data)
    return MAGIC + b"".join(x.tobytes() for x in parts) + b"\n"


def unpack_ids(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(doc_ids, lengths, ids)`` of one file."""
    if content[:4] != MAGIC or content[-1:] != b"\n":
        raise ValueError("not a complete token file")
    n, tokens, known = map(int, np.frombuffer(content, "<u8", 3, 4))
    at = 28

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, count, at)
        at += found.nbytes
        return found

    doc_ids, lengths, by_rank, control = take("<i8", n), take("<u4", n), take("<u4", known), take("u1", -(-tokens // 4))
    sizes = _SIZES[control].reshape(-1)[:tokens]
    values = np.zeros((tokens, 4), np.uint8)
    values[np.arange(4) < sizes[:, None]] = take("u1", int(sizes.sum(dtype=np.int64)))
    return doc_ids, lengths, by_rank[values.view("<u4").reshape(-1)]


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(sorted(set(range(256)) - set(visible)))}


class PieceIds(dict):
    """Ids by piece, encoded when first asked for. Pieces not asked for lately are let go."""

    def __init__(self, tokenizer: str, most: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most, self.older, self.characters = Tokenizer.from_str(tokenizer), most, {}, byte_characters()
        self.tokenizer.encode_special_tokens = True
        self.of_word = self.tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if 2 * len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        ids = self[piece] = self.older.get(piece) or self._encode(piece)
        return ids

    def _encode(self, piece: str) -> bytes:
        if _WORD(piece):  # the tokenizer would not split it, so its model is asked at once
            return array("I", [x.id for x in self.of_word(piece.encode().decode("latin-1").translate(self.characters))]).tobytes()
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()


class Encoder:
    """Ids of whole texts by a tokenizer file, without special tokens; repeated pieces are encoded once."""

    def __init__(self, tokenizer: str) -> None:
        self.ids = PieceIds(tokenizer, REUSED_PIECES)

    def encode(self, text: str, end_id: int) -> np.ndarray:
        return np.frombuffer(b"".join([*map(self.ids.__getitem__, split_pieces(text)), np.uint32(end_id).tobytes()]), np.uint32)


@cache
def encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str, file_tokens: int = FILE_TOKENS) -> None:
    """Write the ids of every row of ``docs(doc_id, text)`` as files in the folder ``path``.

    ``tokenizer`` is the content of a tokenizer file with byte-level
    pre-tokenization. Every document ends with ``end_id``; a null text is
    that id alone. Documents are dealt to tasks by ranges of ``doc_id`` and
    written in its order; the numbers in a file's name are its task and its place there. Rows that repeat are
    written again. ``doc_id`` must not be null. Spark commits the files, so
    a lost task leaves nothing behind.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, doc_ids, ids, total = encoder(tokenizer), [], [], 0
        for batch in batches:
            for part in slices(batch, 1, 2_000_000):
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    x = own.encode(text or "", end_id)
                    doc_ids.append(doc_id)
                    ids.append(x)
                    total += len(x)
                    if total >= file_tokens:
                        yield pa.RecordBatch.from_arrays([pa.array([pack_ids(doc_ids, ids)[:-1]], pa.binary())], ["value"])
                        doc_ids, ids, total = [], [], 0
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([pack_ids(doc_ids, ids)[:-1]], pa.binary())], ["value"])

    # The text writer puts out the bytes as they are and ends each row with a line feed.
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("compression", "none").text(path))


def read_token_files(spark: SparkSession, path: str, *values: Column) -> DataFrame:
    """``(doc_id, start, ids)`` for every document in the files of the folder ``path``.

    ``ids`` holds unsigned 32-bit little-endian integers; ``start`` is the
    number of tokens of all documents before this one. Where ``values`` are
    given, they take the place of ``ids``, which then never leave their task.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [int(np.frombuffer(x.as_buffer(), "<u8", 1, 12)[0]) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["path", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids, lengths, ids = unpack_ids(content.as_py())
                ends = np.cumsum(lengths, dtype=np.int64)
                for i in range(0, len(doc_ids), 1000):
                    some = slice(i, i + 1000)
                    parts = [ids[e - n: e].tobytes() for e, n in zip(ends[some].tolist(), lengths[some].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file] * len(parts)), pa.array(doc_ids[some]), pa.array((ends - lengths)[some]), pa.array(parts, pa.binary())],
                        ["path", "doc_id", "within", "ids"])

    # Files are ordered by task and then by their number in it, so sums by task come before sums by file.
    task, number = (F.regexp_extract("path", r"part-(\d+)-[^/]*-c(\d+)[^/-]*$", i).cast("long") for i in (1, 2))
    sizes = files.mapInArrow(totals, "path string, tokens long").select(task.alias("task"), number.alias("number"), "path", "tokens")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = sizes.groupBy("task").agg(F.sum("tokens").alias("tokens")).select(
        "task", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("task_start"))
    inside = Window.partitionBy("task").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("file_start", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(tasks, "task").select(
        "path", (F.col("task_start") + F.col("file_start")).alias("file_start"))
    found = files.mapInArrow(run, "path string, doc_id long, within long, ids binary").select(
        "path", "doc_id", "within", *(values or ["ids"]))
    return found.join(starts, "path").select("doc_id", (F.col("file_start") + F.col("within")).alias("start"), *found.columns[3:])
