"""Packing documents into training sequences of fixed length.

Best fit with conflicts: a sequence never holds two documents of one source
or of one cluster of duplicates. Documents are dealt at random to racks of
bounded size, and each rack is packed by one task, longest document first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents in a rack, on average. Bounds the memory of a task.
RACK = 40_000


class Bins:
    """Open bins by residual space, each with a bitmap of sources and one of clusters.

    For every source bit the number of bins without it is known at each
    residual, so the successor search skips levels that cannot fit.
    """

    def __init__(self, capacity: int) -> None:
        self.levels: list[dict[int, list[tuple[int, int]]]] = [{} for _ in range(capacity + 1)]
        self.free_of = np.zeros((64, capacity + 1), np.int32)
        self.count = 0

    def _store(self, residual: int, sources: int, clusters: int, number: int) -> None:
        self.levels[residual].setdefault(sources, []).append((clusters, number))
        self._tally(residual, sources, 1)

    def _tally(self, residual: int, sources: int, by: int) -> None:
        self.free_of[:, residual] += by
        while sources:
            low = sources & -sources
            self.free_of[low.bit_length() - 1, residual] -= by
            sources ^= low

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """``(bin, residual before)`` of the tightest bin that fits and has neither bit."""
        bit, mark, at = 1 << source, 1 << cluster, size
        while at < len(self.levels):
            row = self.free_of[source, at:] > 0
            step = int(row.argmax())
            if not row[step]:
                break
            at += step
            for sources, bins in self.levels[at].items():
                if not sources & bit:
                    for i in range(len(bins) - 1, -1, -1):
                        clusters, number = bins[i]
                        if not clusters & mark:
                            del bins[i]
                            if not bins:
                                del self.levels[at][sources]
                            self._tally(at, sources, -1)
                            self._store(at - size, sources | bit, clusters | mark, number)
                            return number, at
            at += 1
        self.count += 1
        full = len(self.levels) - 1
        self._store(full - size, bit, mark, self.count - 1)
        return self.count - 1, full


def pack(docs: DataFrame, capacity: int, rack: int = RACK) -> DataFrame:
    """Sequences for every row of ``docs(doc_id, size, source, cluster)``.

    One row per piece: ``rack, sequence, doc_id, piece, piece_start, size,
    place``. A document longer than ``capacity`` is cut into full pieces,
    which have sequences of their own, and a rest. ``place`` is the piece's
    first position in its sequence. Sources and clusters are hashed to 64
    bits; two that share a bit never meet, which costs space and no rule. A
    null source or cluster conflicts with nothing of its kind except by such
    a hash. Documents of null size or size 0 take no space and are placed
    like others. No row is dropped.
    """
    n = docs.count()
    racks = max(1, -(-n // rack))
    alone = F.concat(F.lit("\0"), F.hex(F.xxhash64("doc_id", "size")))

    def bit(name: str) -> Column:
        return F.pmod(F.xxhash64(F.coalesce(F.col(name).cast("string"), alone)), F.lit(64)).cast("int")

    items = docs.select(
        F.pmod(F.xxhash64(F.lit("rack"), "doc_id", "size", "cluster"), F.lit(racks)).cast("int").alias("rack"),
        F.col("doc_id").cast("long"), F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"),
        bit("source").alias("source"), bit("cluster").alias("cluster"))
    schema = "rack int, sequence long, doc_id long, piece int, piece_start long, size int, place int"

    def fill(table: pa.Table) -> pa.Table:
        rack_no = table.column("rack")[0].as_py()
        table = table.sort_by([("size", "descending"), ("doc_id", "ascending")])
        doc_ids, sizes, sources, clusters = (table.column(c).to_pylist() for c in ("doc_id", "size", "source", "cluster"))
        rests = sorted(range(len(sizes)), key=lambda i: -(sizes[i] % capacity if sizes[i] else 0))
        bins, rows = Bins(capacity), []
        for i in rests:
            whole, rest = divmod(sizes[i], capacity)
            if rest or not whole:
                number, room = bins.place(rest, sources[i], clusters[i])
                rows.append((number, doc_ids[i], whole, whole * capacity, rest, capacity - room))
        extra = bins.count
        for i, size in enumerate(sizes):
            for piece in range(size // capacity):
                rows.append((extra, doc_ids[i], piece, piece * capacity, capacity, 0))
                extra += 1
        columns = [*zip(*rows)]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]
        return pa.Table.from_arrays([pa.array([rack_no] * len(rows), pa.int32()), *map(pa.array, columns, types)],
                                    ["rack", "sequence", "doc_id", "piece", "piece_start", "size", "place"])

    return items.groupBy("rack").applyInArrow(fill, schema)
