"""Profiles of cleaned report rows: text widths and distinct key estimates.

Both work on the shared cleaned grid (one row per sheet row with a ``label``
and its cells) in a single pass with partial aggregation, instead of one
scan per target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from .. import presets
from ..functions import cells as C
from ..spec import LONG, STRING, LoadSpec

# Nominal entries (log2) of the theta sketches behind distinct-key estimates:
# exact below 2**14 distinct keys, about 0.8% relative error above.
THETA_LG_NOMINAL = 14


def _layout_table(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def max_text_length(clean: DataFrame, specs: Sequence[LoadSpec] = presets.ALL_SPECS) -> DataFrame:
    """Longest value, in code points, of every text column of every layout.

    Nulls are ignored; a column without a value gives null.
    """
    width = max(s.width for s in specs)
    per_label = clean.groupBy("label").agg(*[
        F.max(F.char_length(F.get(F.col("cells"), i))).alias(f"p{i}") for i in range(width)
    ])
    long_form = per_label.select(
        "label",
        F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.col(f"p{i}").alias("max_len"))
                            for i in range(width)])).alias("e"),
    ).select("label", "e.pos", "e.max_len")
    wanted = [
        (s.label, i, c.name) for s in specs for i, c in enumerate(s.columns) if c.kind == STRING
    ]
    names = _layout_table(clean.sparkSession, wanted, "label string, pos int, column_name string")
    return (
        F.broadcast(names).join(long_form, ["label", "pos"], "left")
        .select("label", "column_name", F.col("max_len").cast("int").alias("max_len"))
    )


# Share of a column's filled cells that must have a type's form for the column to get it.
TYPE_SHARE = 0.9
_NUMBER = r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?\z"
MAX_DECIMAL_DIGITS = 38


def table_definitions(rows: DataFrame, specs: Sequence[LoadSpec] = presets.ALL_SPECS) -> DataFrame:
    """The type and text length that each column of the tables needs to hold ``rows`` (``label``, ``cells``).

    Numbers have no needless leading zeros, so codes such as tax numbers stay
    text. ``misfits`` counts the filled cells that the type can't hold.
    """
    cells = rows.select("label", F.posexplode("cells").alias("pos", "cell"))
    number, cell = F.col("cell").rlike(_NUMBER), F.col("cell")
    whole = F.char_length(F.regexp_replace(F.substring_index(cell, ".", 1), "-", ""))
    places = F.char_length(F.regexp_extract(cell, r"\.([0-9]+)", 1))
    found = cells.groupBy("label", "pos").agg(
        F.count("cell").alias("filled"), F.max(F.char_length(cell)).alias("max_len"),
        F.count_if(number).alias("numbers"),
        F.count_if(F.when(~number, C.coerce_timestamp(cell).isNotNull())).alias("dates"),
        F.max(F.when(number, whole)).alias("whole"), F.max(F.when(number, places)).alias("places"),
        F.bool_and(F.when(number, ~cell.contains(".") & cell.try_cast("bigint").isNotNull())).alias("integers"),
    )

    def most(count: str) -> Column:
        return (F.col("filled") > 0) & (F.col(count) >= F.lit(TYPE_SHARE).cast("decimal(3,2)") * F.col("filled"))

    digits = F.col("whole") + F.col("places")
    kind = (
        F.when(most("numbers") & F.col("integers"), "bigint")
        .when(most("numbers") & (digits <= MAX_DECIMAL_DIGITS), F.format_string("decimal(%d,%d)", digits, "places"))
        .when(~most("numbers") & most("dates"), "timestamp_ntz").otherwise("string")
    )
    fitting = F.when(F.col("type") == "string", F.col("filled")).when(F.col("type") == "timestamp_ntz", F.col("dates")).otherwise(F.col("numbers"))
    names = _layout_table(rows.sparkSession, [(s.label, i, n) for s in specs for i, n in enumerate(s.names)],
                          "label string, pos int, column_name string")
    return found.withColumn("type", kind).join(F.broadcast(names), ["label", "pos"]).select(
        "label", (F.col("pos") + 1).alias("position"), "column_name", "type", "filled",
        (F.col("filled") - fitting).alias("misfits"), "max_len")


def key_text(specs: Sequence[LoadSpec]) -> Column:
    """The typed key of a cleaned row as one comparable text (null parts kept)."""
    expr = None
    for spec in specs:
        parts = []
        for k in spec.key:
            i = spec.names.index(k)
            cell = F.col("cells")[i]
            typed = C.parse_as(spec.kind_of(k), cell)
            parts.append(typed.cast("string") if spec.kind_of(k) == LONG else typed.cast("string"))
        value = F.to_json(F.array(*parts))
        cond = F.col("label") == F.lit(spec.label)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def approx_distinct_keys(clean: DataFrame, specs: Sequence[LoadSpec]) -> DataFrame:
    """Per keyed layout: exact incoming rows and an estimate of distinct keys.

    Theta sketches merge across partitions, so the estimate costs one
    partially aggregated pass whatever the key skew.
    """
    keyed = [s for s in specs if s.key]
    rows = clean.filter(F.col("label").isin([s.label for s in keyed]))
    return rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg(key_text(keyed), THETA_LG_NOMINAL)).alias("keys"),
    ).select("label", "rows", F.col("keys").cast("bigint").alias("keys"))
