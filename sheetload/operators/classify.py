"""Recognising which report a sheet is from its content alone.

A multinomial naive Bayes model, written as Spark aggregations:

* Features of a sheet are counts of hashed tokens taken from its cells: the
  width of each row, per column position the value's shape (digits to ``9``,
  letters to ``a``) and its words, and each value with its row and column,
  which tells titles and headers. Path and file name are never
  used, so a report saved under an unexpected name is still recognised.
* Training counts tokens per report kind; scoring joins a sheet's token
  counts with those per-kind counts. Tokens are hashed into
  ``2**HASH_BITS`` buckets, so the model has at most that many rows per
  kind whatever the data size, and it is broadcast only within that bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

HASH_BITS = 14
#: Every sheet counts as so many tokens in training, however long it is.
SHEET_TOKENS = 10_000


def _shape(cell: Column) -> Column:
    s = F.regexp_replace(cell, r"[0-9]+", "9")
    s = F.regexp_replace(s, r"[^\s0-9.,/:()\-]+", "a")
    return F.regexp_replace(s, r"\s+", " ")


def sheet_tokens(grid: DataFrame) -> DataFrame:
    """Hashed token counts per sheet: (source_file, token, n)."""
    rows = grid.select("source_file", "row_no", F.size("cells").alias("width"), "cells")
    width_tokens = rows.select("source_file", F.concat(F.lit("w"), F.col("width").cast("string")).alias("t"))
    cells = rows.select("source_file", "row_no", F.posexplode("cells").alias("pos", "cell")) \
        .filter(F.col("cell").isNotNull() & (F.col("cell") != ""))
    shape_tokens = cells.select(
        "source_file", F.concat(F.lit("s"), F.col("pos").cast("string"), F.lit(":"), _shape(F.col("cell"))).alias("t"))
    words = F.split(F.lower(F.trim(F.col("cell"))), r"\s+")
    word_tokens = cells.select(
        "source_file",
        F.explode(F.transform(words, lambda w: F.concat(F.lit("p"), F.col("pos").cast("string"), F.lit(":"), w)))
        .alias("t"))
    place_tokens = cells.select("source_file", F.concat_ws(":", F.lit("r"), "row_no", "pos", F.lower(F.trim("cell"))).alias("t"))
    tokens = width_tokens.unionByName(shape_tokens).unionByName(word_tokens).unionByName(place_tokens)
    bucket = F.pmod(F.xxhash64("t"), F.lit(1 << HASH_BITS))
    return tokens.groupBy("source_file", bucket.alias("token")).agg(F.count(F.lit(1)).alias("n"))


def train(tokens: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-kind token counts and per-kind constants from labelled sheets.

    ``labels``: (source_file, label). Returns ``(token_weights, kinds)``:
    token_weights (label, token, w = log(count + 1)) and kinds (label,
    prior = log share of sheets, norm = log(total tokens + vocabulary)).
    """
    sizes = tokens.groupBy("source_file").agg(F.sum("n").alias("size"))
    labelled = tokens.join(sizes, "source_file").join(labels, "source_file")
    per_token = labelled.groupBy("label", "token").agg((SHEET_TOKENS * F.sum(F.col("n") / F.col("size"))).alias("c"))
    vocab = per_token.select("token").distinct().count()
    sheets = labels.groupBy("label").agg(F.count(F.lit(1)).alias("sheets"))
    totals = per_token.groupBy("label").agg(F.sum("c").alias("total"))
    n_sheets = labels.count()
    kinds = sheets.join(totals, "label").select(
        "label",
        F.log(F.col("sheets") / F.lit(n_sheets)).alias("prior"),
        F.log(F.col("total") + F.lit(vocab)).alias("norm"),
    )
    weights = per_token.select("label", "token", F.log1p("c").alias("w"))
    return weights, kinds


def predict(tokens: DataFrame, weights: DataFrame, kinds: DataFrame) -> DataFrame:
    """Most likely kind per sheet with its posterior probability."""
    kind_rows = kinds.collect()  # one row per report kind
    matched = tokens.join(F.broadcast(weights), "token").groupBy("source_file", "label") \
        .agg(F.sum(F.col("n") * F.col("w")).alias("hit"))
    totals = tokens.groupBy("source_file").agg(F.sum("n").alias("size"))
    per_kind = F.array(*[
        F.struct(F.lit(k["label"]).alias("label"), F.lit(k["prior"]).alias("prior"), F.lit(k["norm"]).alias("norm"))
        for k in kind_rows
    ])
    base = totals.select("source_file", "size", F.explode(per_kind).alias("k")).select(
        "source_file", "k.label", (F.col("k.prior") - F.col("size") * F.col("k.norm")).alias("base"))
    scores = base.join(matched, ["source_file", "label"], "left").select(
        "source_file", "label", (F.col("base") + F.coalesce("hit", F.lit(0.0))).alias("score"))
    best = scores.groupBy("source_file").agg(
        F.max_by("label", "score").alias("predicted"), F.max("score").alias("top"))
    spread = scores.join(best, "source_file").groupBy("source_file", "predicted").agg(
        F.sum(F.exp(F.col("score") - F.col("top"))).alias("z"))
    return spread.select("source_file", "predicted", (F.lit(1.0) / F.col("z")).alias("confidence"))
