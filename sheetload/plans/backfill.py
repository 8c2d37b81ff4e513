"""The daily loads of all tables, run for every export day in order.

Each day's load starts from the tables that the day before published, as if
it had run on its day. The sheets of all days are cleaned and checked once,
before the first load; a day then reads its own part. Upserts publish only the
rows they change, so a day costs what it brings and not a copy of each table.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import grid as G
from ..operators import merge as M
from ..session import new_work_dir, written
from ..sources import landing
from ..spec import LoadSpec
from .history import DAILY_LOAD_SECONDS
from .loads import LOADS_AT_ONCE, LoadInputs, daily_file_status, load_targets, write_report
from .publish import TableStore

BACKFILL_SCHEMA = ("export_day date, label string, mode string, status string, rows_read bigint, inserted bigint, "
                   "updated bigint, upserted bigint, unapplied bigint, table_rows bigint")


def export_days(landed: DataFrame) -> list[date]:
    """The days that landing folders are named by, ascending."""
    days = landed.select(landing.folder_date(F.col("path")).alias("day")).filter("day is not null").distinct()
    return [r["day"] for r in days.orderBy("day").collect()]


def load_time(day: date) -> datetime:
    return datetime.combine(day, time(DAILY_LOAD_SECONDS // 3600), timezone.utc)


def backfill(inputs: LoadInputs, root: str) -> DataFrame:
    """Load every target once for each export day into ``<root>/<table>``; return the reports of all days.

    A target without an accepted file on a day, or whose load fails, keeps its
    table and stops neither the other targets nor later days. ``table_rows``
    counts the target's table after the day's load.
    """
    spark = inputs.spark
    path_day = landing.folder_date(F.col("path"))
    outcomes = written(inputs.outcomes.withColumn("day", path_day).repartitionByRange("day", "path"), "file-outcomes", "day")
    statuses = daily_file_status(inputs, path_day)
    source_day = landing.folder_date(F.col("source_file"))
    clean = inputs.clean  # written before the targets share it

    def typed(spec: LoadSpec) -> DataFrame:
        # Dealt out by day, else every task would write a small file for each day.
        rows = clean.filter(F.col("label") == spec.label).repartitionByRange(source_day, *M.ORDER)
        return written(G.typed_rows(rows, spec).withColumn("day", source_day), "typed-days", "day")

    with ThreadPoolExecutor(LOADS_AT_ONCE) as pool:
        incoming = dict(zip([spec.label for spec in inputs.specs], pool.map(typed, inputs.specs)))
    stores = {spec.label: TableStore(spark, posixpath.join(root, spec.target)) for spec in inputs.specs}
    rows, reports = [], []
    with ThreadPoolExecutor(1) as writer:  # a day's report is written while the next day loads
        for day in export_days(inputs.landed):
            own = F.col("day") == F.lit(day)
            today = replace(inputs, landed=inputs.landed.filter(path_day == F.lit(day)),
                            typed={label: df.filter(own).drop("day") for label, df in incoming.items()})
            today.outcomes, today.statuses = outcomes.filter(own).drop("day"), statuses[day]
            report = load_targets(today, root, load_time(day))
            reports.append(writer.submit(write_report, today, report, root))
            for row in report:
                store = stores[row["label"]]
                tag = store.current()
                rows.append({**row, "export_day": day, "table_rows": store.row_count(tag) if tag else 0})
    for written_report in reports:
        written_report.result()
    columns = [part.split()[0] for part in BACKFILL_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(row[c] for c in columns) for row in rows], BACKFILL_SCHEMA)


def backfill_daily_loads(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Bring all ten tables up to date from the exports of every day that landed."""
    return backfill(LoadInputs.at(spark, location), root or new_work_dir(spark, "backfill"))
