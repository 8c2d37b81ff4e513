"""Upserts that write only the rows they change.

A table may be kept as parts, one for each load: ``v`` tells the part of a row
and sorts as the loads did. A part replaces all earlier rows of its keys, so
the table is the newest part of each key (:func:`latest`). Rows whose key has
a null part are never replaced. The rules of an upsert are those of
:mod:`.merge`. As it overwrites all values of a stored row, it needs no more of
the table than the number of rows that each incoming key has there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from . import merge as M


def latest(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table that ``parts`` amount to."""
    last = parts.filter(M._all_not_null(keys)).groupBy(*keys).agg(F.max("v").alias("__last"))
    current = F.col("__last").isNull() | (F.col("v") == F.col("__last"))
    return parts.join(last, list(keys), "left").filter(current).select(*[c for c in parts.columns if c != "v"])


def with_copies(source: DataFrame, parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``source`` with ``__copies``: how many rows the table has of the row's key; null if the key is not stored (null-safe)."""
    wanted = source.select(*keys)
    stored = parts.select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)], "v")
    found = stored.join(wanted, M._null_safe_on(wanted, stored, keys), "left_semi")
    key = [c for c in stored.columns if c != "v"]
    copies = found.groupBy(*key, "v").agg(F.count(F.lit(1)).alias("n")).groupBy(*key).agg(F.max_by("n", "v").alias("__copies"))
    return source.join(copies, M._null_safe_on(source, copies, keys), "left").select(*source.columns, "__copies")


def upsert_changes(routed: DataFrame, keys: Sequence[str], values: Sequence[str], now: Column | None = None) -> DataFrame:
    """The part that an upsert of ``routed``, a result of :func:`with_copies`, adds to the table.

    Rows with a new key are inserted as they are. Each stored row of another
    key becomes a copy of the key's last incoming row, stamped with ``now``.
    """
    stored = F.col("__copies").isNotNull()
    # New rows are groups of their own, so that one aggregation does for both.
    own = F.when(~stored, F.monotonically_increasing_id()).alias("__own")
    last = (
        routed.filter(~stored | M._all_not_null(keys)).groupBy(*keys, own)
        .agg(F.max_by(F.struct(*values, "__copies"), F.struct(*M.ORDER)).alias("__w"))
        .select(*keys, "__w.*", F.explode(F.sequence(F.lit(1), F.coalesce("__w.__copies", F.lit(1)))).alias("__copy"))
    )
    rows = last.select(*keys, *values, "__copies")
    if now is not None:
        rows = rows.withColumn("updated_at", F.when(stored, now))
    return rows.drop("__copies")
