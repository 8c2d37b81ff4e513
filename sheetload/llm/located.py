"""Rows told apart by where they lie, so that equal or missing ids do no harm."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir

#: A row's file, hashed, and its place in that file.
AT = ["file", "row"]


def _has_places(docs: DataFrame) -> bool:
    """Whether Spark knows the file and place of each row: only in a plain read of files."""
    try:
        return bool(docs.select("_metadata.row_index").inputFiles())
    except AnalysisException:
        return False


class Located:
    """A table with the locator of each row.

    Its columns are renamed, so any names may occur in it. A table read
    from files is used in place; rows from elsewhere are written first.
    """

    def __init__(self, docs: DataFrame) -> None:
        if not _has_places(docs):
            path = new_work_dir(docs.sparkSession, "landed")
            docs.write.parquet(path)
            docs = docs.sparkSession.read.schema(docs.schema).parquet(path)
        self.columns = docs.columns
        self.rows = docs.select(*(docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)),
                                F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))

    def __getitem__(self, name: str) -> Column:
        """A column of the table in ``rows``."""
        return F.col(f"c{self.columns.index(name)}")

    def without(self, gone: DataFrame) -> DataFrame:
        """The table as it was, without the rows whose locators are in ``gone``."""
        return self.rows.join(gone.select(*AT), AT, "left_anti").select(
            *(F.col(f"c{i}").alias(c) for i, c in enumerate(self.columns)))
