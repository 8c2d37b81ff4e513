"""The operators with production settings, over the tables of one folder.

Each function reads ``<location>/<table>.parquet`` whole and returns one row
per input row, or per found passage, sequence or placement.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from . import articles, bpe, exact, languages, packing, passages, secrets, shards, simhash, token_files, whitening

#: Words in a SimHash shingle, and differing bits up to which fingerprints link.
SHINGLE, MAX_BITS = 4, 4
#: Shards of the training set.
SHARDS = [f"shard-{i:03}" for i in range(256)]
#: Words in a training sequence.
SEQUENCE_WORDS = 2048
#: The id that ends a document in token files.
END_ID = 2
#: Components that embeddings are whitened to, and the grid that their entries are rounded down to.
COMPONENTS, STEPS_A_UNIT, OFFSET = 16, 64, 1_000_000


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked."""
    return simhash.near_duplicates(read_table(spark, location, "documents"), SHINGLE, MAX_BITS)


def byte_pair_round_trip(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Length and digest of every document's token ids, and the digest of what they decode to."""
    ranks = Path(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    found = bpe.encode_documents(read_table(spark, location, "documents"), ranks)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    return passages.repeated_passages(read_table(spark, location, "documents")).drop("row_key")


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Write every whole document to its shard and list which shard holds it."""
    path = new_work_dir(spark, "shards")
    shards.write_shards(read_table(spark, location, "documents"), ["doc_id"], SHARDS, path)
    return spark.read.parquet(path).select("doc_id", "source", "slot", "shard")


def page_articles(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    return articles.extract_articles(read_table(spark, location, "pages"))


def with_sizes(docs: DataFrame) -> DataFrame:
    """What packing needs: size in words, source, and exact copies as clusters."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
    return docs.select("doc_id", words.alias("size"), "source", F.xxhash64("text").alias("cluster"))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """The place of every document in training sequences."""
    return packing.pack(with_sizes(read_table(spark, location, "documents")), SEQUENCE_WORDS)


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact.exact_duplicates(read_table(spark, location, "documents"))


def held_out() -> Column:
    """Documents that language models do not learn from: a quarter, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, location, "documents")
    model = languages.learn(docs, ~held_out())
    return languages.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_file_contents(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    tokenizer = Path(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, location, "documents"), tokenizer, END_ID, path)
    return token_files.read_token_files(
        spark, path, (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """How many secrets of each form every document holds, and where all of them are."""

    def of(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(kinds))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = secrets.with_secrets(read_table(spark, location, "documents"))
    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in secrets.BASE]
    return found.select("doc_id", *counts, F.sha2(places(of(secrets.BASE)), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every usable embedding on the strongest components of all distinct ones, one row for each component."""
    entries = F.when(whitening.usable(F.col("embedding")), F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * STEPS_A_UNIT) + OFFSET))
    rows, model = whitening.whiten(read_table(spark, location, "embeddings").select("vec_id", entries.alias("vector")), COMPONENTS)
    n, sums = F.lit(model.count).cast("long"), F.array(*map(F.lit, model.sums)).cast("array<long>")
    far = F.aggregate(F.zip_with("vector", sums, lambda x, s: (n * x - s) * (n * x - s)), F.lit(0).cast("long"), lambda a, b: a + b)
    explained = F.array(*(F.lit(float(e / model.trace)) for e in model.variances)).cast("array<double>")
    return rows.select("vec_id", far.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
