"""Training text from raw documents: filter, deduplicate, pack.

Each stage takes the documents its predecessor kept, as a table read from
Parquet, and its decisions take effect. All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetload.llm import exact, languages, packing, passages, queries, simhash
from sheetload.session import new_work_dir
from sheetload.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language can be told; texts without letters go.

    If no document has a label to learn from, any text with letters stays.
    """
    model = languages.learn(docs, F.lit(True))
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Packed into one column, the documents' own columns can have any names.
    rows = languages.with_language(docs.select("text", F.struct("*").alias("document")), model)
    return rows.where(F.col("lang_pred") != languages.UNKNOWN).select("document.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact.without_duplicates(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.without_near_duplicates(docs, queries.SHINGLE, queries.MAX_BITS)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; documents with nothing else go."""
    return passages.without_repeats(docs).where(F.col("text").rlike(r"\S"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lays the documents out in training sequences."""
    return packing.pack(queries.with_sizes(docs), queries.SEQUENCE_WORDS)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next stage reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
