"""Exact duplicates by stateful streaming.

Documents arrive as a stream of digests. Keyed state on disk holds, for each
digest and without expiry, the largest document id, where that document's
content lies, and how many have come. Where a digest comes again, the texts
themselves are compared in full.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from .located import AT, Located

_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "400",
    # Each store would else take some megabytes of disk in advance, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def keep_state(spark: SparkSession, arrivals: str, folder: str) -> DataFrame:
    """Run the stream over the folder ``arrivals`` up to now; the state of each digest.

    ``folder`` holds the stream's progress and state. A later call with the
    same two folders takes in only what has arrived since.
    """
    deltas = posixpath.join(folder, "deltas")
    stream = (spark.readStream.schema("digest binary, doc_id long, file long, row long").parquet(arrivals)
              .groupBy("digest").agg(F.max(F.struct("doc_id", *AT)).alias("keeper"), F.count("*").alias("group_size")))

    def write(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch)).write.mode("overwrite").parquet(posixpath.join(deltas, f"of={batch}"))

    before = {k: spark.conf.get(k, None) for k in _STATE}
    try:
        for key, value in _STATE.items():
            spark.conf.set(key, value)
        query = (stream.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", posixpath.join(folder, "progress")).foreachBatch(write).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
    schema = "digest binary, keeper struct<doc_id: long, file: long, row: long>, group_size long, batch long"
    latest = (spark.read.schema(schema).parquet(posixpath.join(deltas, "of=*")).groupBy("digest")
              .agg(F.max_by(F.struct("keeper", "group_size"), "batch").alias("s")).select("digest", "s.*"))
    # Written, so that Spark can split the rows of a frequent digest in a join with it.
    path = new_work_dir(spark, "digests")
    latest.write.parquet(path)
    return spark.read.parquet(path)


def _groups(docs: Located, digest: Callable[[Column], Column]) -> DataFrame:
    """``(doc_id, digest, file, row, keeper, group_size)`` for every row."""
    spark = docs.rows.sparkSession
    folder = new_work_dir(spark, "exact")
    arrivals, text = posixpath.join(folder, "arrivals"), F.coalesce(docs["text"], F.lit(""))
    docs.rows.select(digest(text).alias("digest"), docs["doc_id"].cast("long").alias("doc_id"), *AT).write.parquet(arrivals)
    rows = spark.read.parquet(arrivals).join(keep_state(spark, arrivals, folder), "digest")

    again = rows.where("group_size > 1").join(docs.rows.select(*AT, text.alias("text")), AT)
    unlike = again.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a != b").select("digest")
    path = posixpath.join(folder, "unlike")
    unlike.write.parquet(path)
    unlike = spark.read.parquet(path)
    if unlike.isEmpty():
        return rows
    apart = again.join(unlike, "digest", "left_semi")
    own = apart.groupBy("digest", "text").agg(F.max(F.struct("doc_id", *AT)).alias("keeper"), F.count("*").alias("group_size"))
    apart = apart.drop("keeper", "group_size").join(own, ["digest", "text"]).select(*rows.columns)
    return rows.join(unlike, "digest", "left_anti").unionByName(apart)


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs(doc_id, text)``.

    Texts are equal when all their bytes are; null counts as empty. Of equal
    texts the row with the largest ``doc_id`` stays, null being the
    smallest, and of rows that tie the last by file and place, so exactly
    one row of a group is ``kept``. Texts that share a digest and differ are
    told apart. ``docs`` is read more than once: a table read from files is
    read in place, rows from elsewhere are written first.
    """
    rows = _groups(Located(docs), digest)
    shown = F.lower(F.hex("digest"))
    return rows.select("doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size", _stays().alias("kept"), shown.alias("text_sha256"))


def _stays() -> Column:
    return F.struct(*AT) == F.struct("keeper.file", "keeper.row")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    located = Located(docs)
    return located.without(_groups(located, sha256).where(~_stays()))
