"""Whether stock and open purchases cover the open sales orders, and from which day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import presets
from ..functions import cells as C
from ..operators.totals import running_total
from ..session import written
from ..sources import landing
from .checks import current_stock
from .history import replay
from .loads import LoadInputs

#: The status of a cancelled order.
CANCELLED = "Đã hủy bỏ"


def _open(lines: DataFrame) -> DataFrame:
    """Lines with an item and something left to deliver, but for cancelled orders."""
    return lines.filter((F.col("remaining_quantity") > 0) & F.col("good_code").isNotNull()
                        & ~F.col("order_status").eqNullSafe(F.lit(CANCELLED)))


def newest_lines(lines: DataFrame) -> DataFrame:
    """Of each order, the lines of the last export day that shows it; lines without an order number all stay."""
    dated = lines.withColumn("day", landing.folder_date(F.col("source_file")))
    newest = written(dated.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max("day").alias("day")), "order-days")
    return (dated.join(newest, ["order_id", "day"], "left_semi").select(*lines.columns)
            .unionByName(lines.filter(F.col("order_id").isNull())))


def supply_levels(stock: DataFrame, purchases: DataFrame) -> DataFrame:
    """``(good_code, stock, levels)``: what is on hand, and how much there will be after each delivery day.

    ``levels`` has one ``(day, level)`` for each day, so its length is bounded
    by the calendar, not by the number of purchases.
    """
    days = purchases.groupBy("good_code", F.to_date("expected_deliver_date").alias("day")).agg(
        F.sum("remaining_quantity").alias("quantity"))
    levels = running_total(days, "good_code", ["day"], "quantity", "level").groupBy("good_code").agg(
        F.collect_list(F.struct("day", "level")).alias("levels"))
    on_hand = stock.filter(F.col("good_code").isNotNull()).groupBy("good_code").agg(F.sum("stock_remaining_quantity").alias("stock"))
    return on_hand.join(levels, "good_code", "full").withColumn("stock", F.coalesce("stock", F.lit(0).cast(C.DECIMAL_TYPE)))


def cover(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Each demand row with what its item needs up to it, by order date, and what covers that.

    Earlier orders are served first. ``covered_on`` is the first day on which
    stock and the purchases expected until then are enough.
    """
    needs = running_total(demand, "good_code", ["order_date", "source_file", "row_no"], "remaining_quantity", "needed")
    enough = F.filter("levels", lambda at: F.col("stock") + at["level"] >= F.col("needed"))
    day = F.array_min(F.transform(enough, lambda at: at["day"]))
    in_stock = F.col("needed") <= F.coalesce("stock", F.lit(0))
    return needs.join(supply, "good_code", "left").withColumn("day", F.when(~in_stock, day)).select(
        "source_file", "row_no", "order_id", "good_code", F.col("remaining_quantity").alias("open_quantity"),
        F.col("needed").cast(C.DECIMAL_TYPE).alias("needed"),
        F.when(in_stock, "stock").when(F.col("day").isNotNull(), "purchase").otherwise("none").alias("covered_by"),
        F.col("day").alias("covered_on"))


def open_sales_supply(spark: SparkSession, location: str) -> DataFrame:
    """For every open sales-order line: is it covered by stock or by open purchases, and from which day."""
    inputs = LoadInputs.at(spark, location, specs=[presets.STOCK_IN, presets.STOCK_OUT, presets.STOCK_REMAINING])
    sales = inputs.source_rows(presets.STOCK_OUT).select(
        "source_file", "row_no", "order_id", "order_date", "order_status", "good_code", "remaining_quantity")
    purchases = _open(replay(inputs)).filter(F.col("expected_deliver_date").isNotNull())
    # Written, so that the join can split the lines of a frequent item over tasks.
    supply = written(supply_levels(current_stock(inputs), purchases), "supply")
    return cover(written(_open(newest_lines(sales)), "demand"), supply)
