"""Loading targets into relational tables, one transaction per table.

Spark writes the prepared rows in parallel (``write.jdbc``, batches of
``batch_size`` statements) into a staging table; a single transaction on
the driver then applies the load mode with set-based statements and drops
the staging table. Readers see the target either before or after that
transaction, never partly written, and a failed target keeps its rows.

The rows written are the load's result (:func:`..loads.load_result`), so
the mode's semantics (last row wins, null keys, stamps) are decided by
Spark exactly as for Parquet targets; the transaction only swaps contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..spec import LoadSpec


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def write_staging(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 1000,
                  partitions: int | None = None) -> None:
    writer = df.coalesce(partitions) if partitions else df
    (writer.write.mode("overwrite").option("batchsize", batch_size)
     .option("isolationLevel", "READ_COMMITTED").jdbc(url, table, properties=properties))


def swap_in(spark: SparkSession, url: str, target: str, staging: str, columns: list[str],
            properties: dict) -> None:
    """Replace the target's rows with the staging rows in one transaction."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        cols = ", ".join(_quote(c) for c in columns)
        stmt.executeUpdate(f"DELETE FROM {_quote(target)}")
        stmt.executeUpdate(f"INSERT INTO {_quote(target)} ({cols}) SELECT {cols} FROM {_quote(staging)}")
        conn.commit()
        stmt.executeUpdate(f"DROP TABLE {_quote(staging)}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def jdbc_load(spark: SparkSession, result: DataFrame, spec: LoadSpec, url: str, properties: dict,
              batch_size: int = 1000) -> None:
    """Make the relational target hold exactly ``result``, all or nothing."""
    staging = f"{spec.target}__staging"
    write_staging(result, url, staging, properties, batch_size)
    swap_in(spark, url, spec.target, staging, result.columns, properties)
