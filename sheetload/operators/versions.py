"""The whole history of an upserted table: every row in every version it had.

A version holds from the batch that wrote it (``valid_from``; null if the
row comes from the stored table) until the batch that overwrote it
(``valid_to``; null if none did). Versions follow from the rules that
:mod:`.history` states for the end state, so one set-based job writes them all
and no batch is applied after another:

* A row is overwritten by each later batch that holds its key, if no part of
  the key is null.
* Rows whose key is not stored begin with the first batch that holds it.

Each key is grouped once per batch, so a frequent key costs a row for each
batch, whatever the number of its incoming rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from . import merge as M


def upsert_versions(stored: DataFrame, source: DataFrame, keys: Sequence[str], values: Sequence[str],
                    batch: str = "batch", now: str = "now", order: Sequence[str] = M.ORDER) -> DataFrame:
    """All versions that the rows of ``stored`` and ``source`` had, as columns of ``stored`` plus their validity.

    ``source`` holds the sheet columns, ``batch`` (sortable), ``now`` (the
    batch's stamp) and the ``order`` of rows within a batch. Of one batch,
    the last row of a key counts. Rows that are stored or inserted twice have
    their versions twice.
    """
    keys, columns = list(keys), stored.columns
    own = [c for c in columns if c not in values and c != "updated_at"]
    writes = (
        source.filter(M._all_not_null(keys)).groupBy(*keys, F.col(batch).alias("__batch"))
        .agg(F.max_by(F.struct(*values, F.col(now).alias("updated_at")), F.struct(*order)).alias("__new"))
        .withColumn("__next", F.lead("__batch").over(Window.partitionBy(*keys).orderBy("__batch")))
    )
    first = writes.groupBy(*keys).agg(F.min("__batch").alias("__until"))
    kept = stored.join(first, keys, "left").select(
        *columns, F.lit(None).cast(source.schema[batch].dataType).alias("valid_from"), F.col("__until").alias("valid_to"))

    begun = _first_batches(M.new_rows(source, stored, keys), keys, batch)
    later = writes.select(*keys, F.col("__batch").alias(batch), "__next")
    inserted = begun.join(later, [*keys, batch], "left").select(
        *[F.col(c) if c in begun.columns else F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in columns],
        F.col(batch).alias("valid_from"), F.col("__next").alias("valid_to"))

    rows = kept.unionByName(inserted)
    overwritten = rows.filter(F.col("valid_to").isNotNull()).select(*own, F.col("valid_to").alias("__since")).join(writes, keys)
    again = overwritten.filter(F.col("__batch") >= F.col("__since")).select(
        *[F.col(c) if c in own else F.col(f"__new.{c}").alias(c) for c in columns],
        F.col("__batch").alias("valid_from"), F.col("__next").alias("valid_to"))
    return rows.unionByName(again)


def _first_batches(rows: DataFrame, keys: Sequence[str], batch: str) -> DataFrame:
    """``rows`` of the first batch that holds their key; a null part equals a null part."""
    first = rows.groupBy(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)]).agg(F.min(batch).alias("__first"))
    return rows.join(first, M._null_safe_on(rows, first, keys) & (rows[batch] == first["__first"]), "left_semi")


def as_of(versions: DataFrame, batch: Column | None) -> DataFrame:
    """The table after ``batch``, or as it was stored before the first one if that is null."""
    since, until = F.col("valid_from"), F.col("valid_to")
    if batch is None:
        found = versions.filter(since.isNull())
    else:
        found = versions.filter((since.isNull() | (since <= batch)) & (until.isNull() | (until > batch)))
    return found.drop("valid_from", "valid_to")
