"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one vote per word shingle. Documents whose
fingerprints differ in few bits are linked by a generalised pigeonhole
search: the bits are grouped into parts, correlated bits together, and every
part gets its own allowance of differing bits. The allowances add up to
``max_bits - parts + 1``, so two fingerprints within ``max_bits`` agree on at
least one part up to that part's allowance. A small dynamic programme spends
the allowances where they are estimated to bring the fewest candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import cut_lineage, new_work_dir
from .components import connected_components
from .located import AT, Located

BITS = 64
SEED = 42
#: Fingerprints that share a key are compared in blocks of at most this many.
BLOCK = 4096
#: Groups up to this size are compared pair by pair, larger ones by search.
SMALL = 48


def simhash(text: str | None, shingle: int) -> int:
    """Unsigned fingerprint of one text.

    A-Z are lower-cased, words are runs of anything but ASCII white space,
    and every shingle of ``shingle`` words votes with its XXH64. A shorter
    text votes as a whole; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    joined, width = b" ".join(words), min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    votes = np.fromiter((digest(joined[i:j], SEED) for i, j in spans), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(votes), 65536):
        part = votes[at: at + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(votes)).tolist())


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` with its last column, a text, replaced by ``fingerprint``, the signed 64-bit value."""
    schema = StructType(docs.schema.fields[:-1]).add("fingerprint", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(x.as_py(), shingle) for x in batch.columns[-1]], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.view(np.int64))], schema.names)

    return docs.mapInArrow(run, schema)


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How often each two bits are set together, as a 64 x 64 table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            raw = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False))
            for at in range(0, len(raw), 65536):
                part = raw[at: at + 65536].view(np.uint8).reshape(-1, 8)
                bits = np.unpackbits(part, axis=1, bitorder="little").astype(np.float32)
                total += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS)), *map(pa.array, total.T)],
                                         ["bit", *(f"c{i}" for i in range(BITS))])

    names = [f"c{i}" for i in range(BITS)]
    rows = (prints.select("fingerprint").mapInArrow(run, "bit long, " + ", ".join(f"{n} long" for n in names))
            .groupBy("bit").agg(*(F.sum(n).alias(n) for n in names)).collect())
    table = np.zeros((BITS, BITS))
    for row in rows:
        table[row["bit"]] = row[1:]
    return table


def group_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the bits into even parts, each grown from its most correlated bits."""
    p = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.outer(p * (1 - p), p * (1 - p)))
    link = np.abs(together / max(n, 1) - np.outer(p, p)) / np.where(spread > 0, spread, np.inf)
    np.fill_diagonal(link, 0)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [max(free, key=lambda b: (link[b, list(free)].sum(), -b))]
        free -= {group[0]}
        while len(group) < (len(free) + len(group)) // left:
            group.append(max(free, key=lambda b: (link[b, group].sum(), -b)))
            free -= {group[-1]}
        groups.append(group)
    return groups


def _distance_odds(together: np.ndarray, n: int, group: list[int], most: int) -> np.ndarray:
    """Estimated odds that two fingerprints differ in 0..most bits of a part.

    Walks along the part as a chain: whether a bit differs depends on
    whether the bit before it did, by their joint frequencies.
    """
    p = np.diag(together) / n

    def joint(a: int, b: int) -> np.ndarray:
        both = together[a, b] / n
        cells = np.array([[1 - p[a] - p[b] + both, p[b] - both], [p[a] - both, both]]).clip(0)
        same = (cells ** 2).sum()
        first, second = (cells.sum(axis=1) ** 2).sum(), (cells.sum(axis=0) ** 2).sum()
        return np.array([[same, first - same], [second - same, 1 - first - second + same]]).clip(1e-12)

    odds = np.zeros((most + 2, 2))
    agree = p[group[0]] ** 2 + (1 - p[group[0]]) ** 2
    odds[0, 0], odds[1, 1] = agree, 1 - agree
    for a, b in zip(group, group[1:]):
        step = joint(a, b)
        step = step / step.sum(axis=1, keepdims=True)
        moved = np.zeros_like(odds)
        moved[:, 0] = odds @ step[:, 0]
        moved[1:, 1] = (odds @ step[:, 1])[:-1]
        odds = moved
    return odds.sum(axis=1)[: most + 1]


def allot(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Cheapest allowances that add up to ``total``.

    ``costs[i][t + 1]`` is the cost of allowance ``t`` in part ``i``; -1
    leaves a part out.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, picks) in best.items():
            for i, more in enumerate(row):
                now = spent + i - 1
                if now not in step or cost + more < step[now][0]:
                    step[now] = (cost + more, [*picks, i - 1])
        best = step
    return best[total]


def plan_search(together: np.ndarray, n: int, max_bits: int) -> list[tuple[int, list[int]]]:
    """``(mask, flips)`` for each part that is searched.

    Tries several numbers of parts and keeps the plan with the lowest
    estimated work: one unit for each key written, a tenth for each
    candidate pair compared.
    """
    plans = []
    for parts in range(2, max_bits + 2):
        groups, costs = group_bits(together, n, parts), []
        for group in groups:
            odds = np.cumsum(_distance_odds(together, max(n, 1), group, max_bits))
            keys = np.cumsum([math.comb(len(group), t) for t in range(max_bits + 1)])
            costs.append([0.0, *(float(n * k + 0.1 * n * n / 2 * o * (1 + t)) for t, (k, o) in enumerate(zip(keys, odds)))])
        cost, allowed = allot(costs, max_bits - parts + 1)
        plans.append((cost, parts, groups, allowed))
    _, _, groups, allowed = min(plans, key=lambda x: x[:2])
    def signed(bits):
        return int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0])

    return [(signed(g), [signed(c) for k in range(t + 1) for c in combinations(g, k)])
            for g, t in zip(groups, allowed) if t >= 0]


def _small_groups(group: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for step in range(1, SMALL):
        same = np.flatnonzero(group[step:] == group[:-step])
        if not len(same):
            return
        near = same[np.bitwise_count(prints[same] ^ prints[same + step]) <= max_bits]
        yield prints[near], prints[near + step]


def _large_group(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all of the group that is near each other: one for each member at most."""
    rest = prints
    while len(rest):
        queue, rest = [rest[:1]], rest[1:]
        while queue and len(rest):
            reached = queue.pop()
            for x in reached:
                near = np.bitwise_count(rest ^ x) <= max_bits
                if near.any():
                    found, rest = rest[near], rest[~near]
                    yield np.full(len(found), x), found
                    queue.append(found)


def link_groups(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints with equal, adjacent group numbers."""
    edges = np.flatnonzero(np.diff(group, prepend=group[:1] - 1, append=group[-1:] + 1))
    large = [(i, j) for i, j in zip(edges, edges[1:]) if j - i > SMALL]
    small = np.ones(len(group), bool)
    for i, j in large:
        small[i:j] = False
    links = [*_small_groups(group[small], prints[small], max_bits)]
    for i, j in large:
        links += _large_group(prints[i:j], max_bits)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *(a for a, _ in links)]), np.concatenate([none, *(b for _, b in links)])


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits``.

    Fingerprints meet under the keys of the search plan. A key with more
    than ``BLOCK`` of them is dealt out as pairs of blocks, so no task holds
    a whole group; a large group gives a link for each member, not for each
    pair.
    """
    together = bit_statistics(prints)
    n = prints.count()
    plan = plan_search(together, n, max_bits)

    def keys(part: int, mask: int, flips: list[int]) -> Column:
        own = F.col("fingerprint").bitwiseAND(F.lit(mask))
        return F.transform(F.array(*map(F.lit, flips)), lambda flip: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(flip).alias("key")))

    every = F.concat(*(keys(part, *search) for part, search in enumerate(plan)))
    keyed = prints.select("fingerprint", F.explode(every).alias("k")).select("fingerprint", "k.part", "k.key")
    crowded = (keyed.groupBy("part", "key").count().where(F.col("count") > BLOCK)
               .select("part", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (keyed.join(crowded, ["part", "key"], "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("fingerprint", "part", "key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")))
    where = ["part", "key", "x", "y"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None

        def links(table: pa.Table) -> pa.RecordBatch:
            change = np.zeros(table.num_rows, bool)
            for name in where:
                column = table.column(name).to_numpy()
                change[1:] |= column[1:] != column[:-1]
            prints = table.column("fingerprint").to_numpy().view(np.uint64)
            a, b = link_groups(np.cumsum(change), prints, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([kept, table]).combine_chunks() if kept is not None else table
            last = np.ones(table.num_rows, bool)
            for name in where:
                column = table.column(name).to_numpy()
                last &= column == column[-1]
            open_at = int(np.argmax(last))
            if open_at:
                yield links(table.slice(0, open_at))
            kept = table.slice(open_at)
        if kept is not None and kept.num_rows:
            yield links(kept)

    return dealt.repartition(*where).sortWithinPartitions(*where).mapInArrow(run, "a long, b long")


def _rows_and_roots(docs: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``fingerprint`` instead of its last column, a text; and ``(fingerprint, root)`` of each component."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "fingerprints")
    with_fingerprints(docs, shingle).write.parquet(path)
    rows = spark.read.parquet(path)
    prints = rows.select("fingerprint").distinct()
    roots = connected_components(near_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    return rows, prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def _with_first(rows: DataFrame, roots: DataFrame, order: Column) -> DataFrame:
    """``rows`` with the smallest ``order`` of their component as ``first``.

    Works by fingerprint before components meet, and writes the result, so
    that Spark can split the rows of a frequent fingerprint in the last join.
    """
    least = rows.groupBy("fingerprint").agg(F.min(order).alias("first")).join(roots, "fingerprint")
    whole = least.groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(cut_lineage(roots.join(whole, "root").select("fingerprint", "first")), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest ``doc_id`` reachable
    over links. A null text counts as empty; texts without words share
    fingerprint 0 and are linked like any other. Rows with a null ``doc_id``
    take part, and a component of them alone has a null id. An empty table
    gives an empty result; further columns are ignored.
    """
    rows = _with_first(*_rows_and_roots(docs.select(F.col("doc_id").cast("long"), "text"), shingle, max_bits), F.col("doc_id"))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``docs`` with one row of each component of :func:`near_duplicates`, and all its columns.

    The row with the smallest ``doc_id`` stays, a null id being the largest;
    of rows that tie, the first by file and place.
    """
    located = Located(docs)
    docs = located.rows.select(located["doc_id"].cast("long").alias("doc_id"), *AT, located["text"].alias("text"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *AT)
    return located.without(_with_first(*_rows_and_roots(docs, shingle, max_bits), order).where(~order.eqNullSafe(F.col("first"))))
