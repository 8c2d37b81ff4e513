"""Supply of open sales orders against a plain walk over the lines; all rows are made up for the test."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from sheetload.plans import supply

DAY = datetime(2026, 1, 1)
LINES = ("source_file string, row_no bigint, order_id string, order_date timestamp_ntz, order_status string, "
         "good_code string, remaining_quantity decimal(20,4)")


def test_supply_equals_serving_the_lines_in_order(spark):
    pick = random.Random(1)

    def amount():
        return Decimal(pick.choice(["0.5", "1", "3", "7"]))

    lines = [(f"landing/b/2026-01-0{pick.randint(1, 3)}/{pick.choice('xy')}.xlsx", i, f"O{i}",
              pick.choice([None, DAY, DAY + timedelta(1), DAY + timedelta(hours=30)]), None, pick.choice("AAAABCD"), amount())
             for i in range(150)]
    stock = [("A", Decimal(20)), ("A", None), ("A", Decimal(5)), ("B", Decimal(-4)), (None, Decimal(9)), ("E", Decimal(1))]
    bought = [(pick.choice("AAAB"), DAY + timedelta(pick.randint(0, 30), hours=5), amount()) for _ in range(40)]
    levels = supply.supply_levels(
        spark.createDataFrame(stock, "good_code string, stock_remaining_quantity decimal(20,4)"),
        spark.createDataFrame(bought, "good_code string, expected_deliver_date timestamp_ntz, remaining_quantity decimal(20,4)"))
    got = {r.row_no: r for r in supply.cover(spark.createDataFrame(lines, LINES), levels).collect()}

    needed = {}
    for file, i, order, _, _, good, quantity in sorted(lines, key=lambda x: (x[3] is None, x[3] or DAY, x[0], x[1])):
        needed[good] = needed.get(good, 0) + quantity
        level = sum(q for g, q in stock if g == good and q)
        by, on = ("stock" if needed[good] <= level else "none"), None
        for day in sorted(day.date() for g, day, _ in bought if g == good) if by == "none" else ():
            if level + sum(q for g, d, q in bought if g == good and d.date() <= day) >= needed[good]:
                by, on = "purchase", day
                break
        assert tuple(got[i]) == (file, i, order, good, quantity, needed[good], by, on)
    assert len(got) == len(lines) and {r.covered_by for r in got.values()} == {"stock", "purchase", "none"}


def test_an_order_counts_as_its_newest_export_shows_it(spark):
    old, new = "landing/b1/2026-01-05/stock_out.xlsx", "landing/b2/2026-01-06/stock_out.xlsx"
    rows = [(old, 1, "O1"), (old, 2, "O2"), (old, 3, None), (new, 1, "O1"), (new, 2, "O1"), (new, 3, None)]
    kept = supply.newest_lines(spark.createDataFrame(rows, "source_file string, row_no bigint, order_id string"))
    assert {tuple(r) for r in kept.collect()} == set(rows) - {(old, 1, "O1")}


def test_cancelled_and_finished_lines_are_not_open(spark):
    rows = [(1, "A", None), (0, "A", None), (2, None, None), (3, "A", supply.CANCELLED), (4, "A", "done")]
    lines = spark.createDataFrame(rows, "remaining_quantity int, good_code string, order_status string")
    assert [r.remaining_quantity for r in supply._open(lines).collect()] == [1, 4]


def test_no_supply_at_all(spark):
    line = ("landing/b/2026-01-05/stock_out.xlsx", 1, "O1", None, None, "A", Decimal(1))
    levels = supply.supply_levels(
        spark.createDataFrame([], "good_code string, stock_remaining_quantity decimal(20,4)"),
        spark.createDataFrame([("B", date(2026, 1, 5), Decimal(1))], "good_code string, expected_deliver_date date, remaining_quantity decimal(20,4)"))
    found, = supply.cover(spark.createDataFrame([line], LINES), levels).collect()
    assert (found.covered_by, found.covered_on) == ("none", None)
