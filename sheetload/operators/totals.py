"""Running totals that no single key can hold up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def running_total(rows: DataFrame, key: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the key's rows up to this one, by ``order``, nulls last.

    The order columns are levels, like day, file and row. Rows are added up
    within the level above them only, and what came before is a running total
    over that level's sums. So a task holds the rows of one key in one file,
    not all rows of a frequent key.
    """
    *above, last = order
    inside = Window.partitionBy(key, *above).orderBy(F.asc_nulls_last(last)).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn(name, F.sum(value).over(inside))
    if not above:
        return found
    level = [key, *above]
    sums = rows.groupBy(*level).agg(F.sum(value).alias("__sum"))
    before = running_total(sums, key, above, "__sum", "__upto").select(
        *[F.col(c).alias(f"__{i}") for i, c in enumerate(level)], (F.col("__upto") - F.col("__sum")).alias("__before"))
    same = F.lit(True)
    for i, c in enumerate(level):
        same = same & found[c].eqNullSafe(before[f"__{i}"])
    return found.join(before, same).select(*rows.columns, (F.col(name) + F.col("__before")).alias(name))
