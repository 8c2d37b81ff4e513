"""Keyed merges of incoming rows into a stored table.

Three load modes share these operators:

* ``truncate`` (:func:`replace_table`): the table becomes the incoming rows.
* ``conflict`` (:func:`merge_on_conflict`): insert-or-update on a unique key;
  the last incoming row per key wins.
* ``upsert`` (:func:`upsert`): incoming rows are split against the keys
  stored *before* the load; rows with a new key are all inserted (duplicates
  kept), rows with a stored key update every stored row of that key with the
  last such row's values.

Row order is the data columns ``(source_file, row_no)``. "Last row per key"
is a grouped ``max_by`` rather than a window, so it aggregates partially on
the map side: a hot key costs one row per map task in the shuffle, never a
whole group buffered in one task. Key matching is null-safe where a stored
null key counts as "stored" and plain where an UPDATE ... WHERE k = value
would be issued, so a null key part never updates anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, functions as F

ORDER = ("source_file", "row_no")


def _all_not_null(keys: Sequence[str]) -> Column:
    return reduce(and_, [F.col(k).isNotNull() for k in keys])


def has_null_part(keys: Sequence[str]) -> Column:
    return ~_all_not_null(keys)


def target_keys(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples of a stored table (a null tuple is one value)."""
    return target.select(*keys).distinct()


def _stored_flags(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = [F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)]
    return target.select(*renamed).distinct().withColumn("__stored", F.lit(True))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(and_, [left[k].eqNullSafe(right[f"__key{i}"]) for i, k in enumerate(keys)])


def route_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows with ``stored``: whether the key is in the target, null-safe."""
    flags = _stored_flags(target, keys)
    joined = source.join(flags, _null_safe_on(source, flags, keys), "left")
    return joined.select(*source.columns, F.coalesce(F.col("__stored"), F.lit(False)).alias("stored"))


def new_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not stored (null-safe); duplicates all stay."""
    flags = _stored_flags(target, keys)
    return source.join(flags, _null_safe_on(source, flags, keys), "left_anti")


def matched_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is stored (null-safe), each once."""
    flags = _stored_flags(target, keys)
    return source.join(flags, _null_safe_on(source, flags, keys), "left_semi")


def last_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """For each key (nulls equal to nulls), the row with the greatest ``order``."""
    others = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("__last"))
        .select(*keys, *[F.col(f"__last.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def _winners(source: DataFrame, keys: Sequence[str], values: Sequence[str],
             order: Sequence[str] = ORDER) -> DataFrame:
    """Last incoming values per fully non-null key, as ``__w`` struct."""
    return (
        source.filter(_all_not_null(keys))
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("__w"))
    )


def update_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  values: Sequence[str], now: Column | None = None,
                  hit_column: str | None = None) -> DataFrame:
    """Overwrite stored rows with the last incoming values of their key.

    Every column in ``values`` takes the winner's value, nulls included.
    Stored rows whose key has a null part, or no incoming match, stay as they
    are. With ``now``, updated rows get ``updated_at = now``. ``hit_column``
    adds a flag telling which stored rows were overwritten.
    """
    winners = _winners(source, keys, values)
    joined = target.join(winners, list(keys), "left")
    hit = F.col("__w").isNotNull()
    out = []
    for c in target.columns:
        if c in values:
            out.append(F.when(hit, F.col(f"__w.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at" and now is not None:
            out.append(F.when(hit, now).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    if hit_column:
        out.append(hit.alias(hit_column))
    return joined.select(*out)


def stamp_updated_at(target: DataFrame, source: DataFrame, keys: Sequence[str], now: Column) -> DataFrame:
    """Set ``updated_at = now`` on stored rows an incoming non-null key matches."""
    hits = source.filter(_all_not_null(keys)).select(*keys).distinct().withColumn("__hit", F.lit(True))
    joined = target.join(hits, list(keys), "left")
    return joined.select(*[
        F.when(F.col("__hit"), now).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c)
        for c in target.columns
    ])


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Bag union; columns missing from ``rows`` are null."""
    rows = rows.select(*[c for c in rows.columns if c in target.columns])
    return target.unionByName(rows, allowMissingColumns=True).select(*target.columns)


def replace_table(target: DataFrame, source: DataFrame) -> DataFrame:
    """Full replacement: exactly the incoming rows, duplicates kept."""
    return append_rows(target.limit(0), source)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           values: Sequence[str], now: Column | None = None,
           with_action: bool = False) -> DataFrame:
    """Key-split upsert against the keys stored before the load.

    Returns the resulting table. With ``with_action``, an ``action`` column
    tells ``inserted``, ``updated`` or ``kept`` for every row.
    """
    inserts = new_rows(source, target, keys)
    updated = update_by_key(target, source, keys, values, now, hit_column="__hit")
    cols = target.columns
    ins = inserts.select(*[
        F.col(c) if c in inserts.columns else F.lit(None).cast(target.schema[c].dataType).alias(c)
        for c in cols
    ])
    if with_action:
        kept = updated.select(*cols, F.when(F.col("__hit"), F.lit("updated"))
                              .otherwise(F.lit("kept")).alias("action"))
        return kept.unionByName(ins.withColumn("action", F.lit("inserted")))
    return updated.select(*cols).unionByName(ins)


def merge_on_conflict(target: DataFrame, source: DataFrame, keys: Sequence[str],
                      values: Sequence[str], now: Column | None = None) -> DataFrame:
    """Insert-or-update on a unique key, as one statement per incoming row.

    Incoming rows with a null key part never collide: all are inserted.
    Otherwise one row per key holds the last incoming values; a stored key is
    stamped, and so is a new key written more than once. A stored table with
    a non-null key twice fails the merge when it runs.

    Stored and incoming rows are unioned and grouped once by key, so the
    merge is a single partially aggregated shuffle.
    """
    stamped = "updated_at" in target.columns
    cols = target.columns
    tgt = target.filter(_all_not_null(keys)).select(
        *keys, F.struct(*[c for c in cols if c not in keys]).alias("__t"),
        F.lit(None).cast("struct<source_file:string,row_no:bigint>").alias("__o"),
    )
    value_fields = [c for c in cols if c not in keys]
    src_struct = F.struct(*[
        (F.col(c) if c in source.columns else F.lit(None).cast(target.schema[c].dataType)).alias(c)
        for c in value_fields
    ])
    src = source.filter(_all_not_null(keys)).select(*keys, src_struct.alias("__t"), F.struct(*ORDER).alias("__o"))
    grouped = tgt.unionByName(src).groupBy(*keys).agg(
        F.count_if(F.col("__o").isNull()).alias("__tn"),
        F.count_if(F.col("__o").isNotNull()).alias("__sn"),
        F.max_by("__t", F.when(F.col("__o").isNull(), F.lit(1))).alias("__old"),
        F.max_by("__t", F.col("__o")).alias("__new"),
    )
    guard_error = F.raise_error(
        F.concat(F.lit("conflict key stored more than once: "), F.to_json(F.struct(*keys)))
    )
    out = []
    for c in cols:
        if c == keys[0]:
            # The guard rides on a key column so that it is evaluated
            # whenever the merged table is produced.
            out.append(F.when(F.col("__tn") > 1, guard_error).otherwise(F.col(c)).alias(c))
        elif c in keys:
            out.append(F.col(c))
        elif c == "updated_at" and stamped and now is not None:
            out.append(
                F.when(F.col("__sn") == 0, F.col("__old.updated_at"))
                .when((F.col("__tn") == 1) | (F.col("__sn") > 1), now)
                .otherwise(F.lit(None).cast("timestamp")).alias(c)
            )
        else:
            out.append(F.when(F.col("__sn") == 0, F.col(f"__old.{c}")).otherwise(F.col(f"__new.{c}")).alias(c))
    merged = grouped.select(*out)
    null_target = target.filter(has_null_part(keys)).select(*cols)
    null_source = append_rows(target.limit(0), source.filter(has_null_part(keys)))
    return merged.unionByName(null_target).unionByName(null_source)


def upsert_split(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Route each incoming row: ``insert``, ``update`` or ``unapplied``.

    ``winner`` marks the last update row (by ``(source_file, row_no)``) of
    its key; it is null for rows that are not updates.
    """
    routed = route_rows(source, target, keys)
    route = (
        F.when(~F.col("stored"), F.lit("insert"))
        .when(has_null_part(keys), F.lit("unapplied"))
        .otherwise(F.lit("update"))
    )
    routed = routed.withColumn("route", route)
    last = (
        routed.filter(F.col("route") == "update")
        .groupBy(*keys)
        .agg(F.max(F.struct(*ORDER)).alias("__last"))
    )
    joined = routed.join(last, list(keys), "left")
    winner = F.when(F.col("route") == "update", F.struct(*ORDER) == F.col("__last"))
    return joined.select(*routed.columns, winner.alias("winner"))
