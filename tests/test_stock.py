"""Stock reports and the sheet profile on small made-up tables."""

from __future__ import annotations

from skumargin.operators import stock
from skumargin.operators.prices import point_specs
from skumargin.operators.unreadable import profile_sheet
from skumargin.plans import reports
from skumargin.sources.sheets import read_sheet


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def containers(spark, rows):
    df = frame(spark, rows, "invoice_number string, sku string, inbound string, qty double")
    return df.selectExpr("invoice_number", "sku", "CAST(inbound AS DATE) AS inbound_time", "qty")


def test_stock_is_what_arrived_last(spark):
    shipped = containers(spark, [
        ("1", "A", "2024-01-01", 10.0), ("2", "A", "2024-02-01", 3.0), ("3", "A", "2024-02-01", 2.0), ("4", "A", "2025-01-01", 99.0),
        ("5", "A", None, 7.0), ("6", "B", "2024-01-01", 1.0), ("7", "A", "2023-01-01", 5.0), ("8", "A", "2023-06-01", -4.0),
    ])
    inventory = frame(spark, [("A", 8.5, 2.0), ("B", 4.0, None), ("C", 1.0, 1.0), ("D", 0.0, 1.0), ("E", None, 1.0)], "sku string, stock_on_hand double, cogs double")
    fact = frame(spark, [("A", "2024-03-01")], "sku string, d string").selectExpr("sku", "CAST(d AS DATE) AS sale_date")
    got = {(r.sku, str(r.inbound_time)): (r.units, r.age_days, r.stock_value) for r in stock.stock_ageing(inventory, shipped, fact).collect()}
    assert got == {
        ("A", "2024-02-01"): (5.0, 29, 10.0), ("A", "2024-01-01"): (3.5, 60, 7.0),
        ("B", "2024-01-01"): (1.0, 60, None), ("B", "None"): (3.0, None, None), ("C", "None"): (1.0, None, 1.0),
    }


def test_reorder_plan_covers_lead_time_and_horizon(spark):
    lines = frame(spark, [
        (" a", "1", "2024-01-01", "5", "Received"), ("A", "2", "2024-01-11", "5", " open"), ("A", "3", "2024-03-01", "x", "OPEN "),
        ("A", None, "2024-03-01", "4", "Open"), ("B", "1", "2024-01-21", "1", None), ("B", "9", "2024-01-01", "1", "Cancelled"), (None, "1", "2024-01-01", "1", "open"),
    ], "sku string, invoice_number string, order_date string, order_qty string, order_status string")
    orders = stock.order_lines(lines.selectExpr("*", "0L AS row_no", "'S' AS supplier"))
    shipped = containers(spark, [("1", "A", "2024-01-31", 1.0), ("2", "A", "2024-03-01", 1.0), ("3", "A", "2024-02-01", 1.0), ("1", "B", "2024-02-10", 1.0), (None, "A", "2024-03-09", 1.0)])
    inventory = frame(spark, [("A", 10.0), ("C", 100.0), ("D", None)], "sku string, stock_on_hand double")
    forecast = frame(spark, [("A", 30.0), ("B", 10.0), ("C", 3.0)], "sku string, forecast_units double")
    got = {r.sku: tuple(r)[1:] for r in stock.stock_reorder_plan(inventory, orders, shipped, forecast).collect()}
    # A: shipments took 30 and 50 days, so 30 * (1 + 40 / 30) = 70 units are needed and 19 are there or on order.
    assert got == {"A": (10.0, 9.0, 40.0, 30.0, 51), "B": (None, 0.0, 20.0, 10.0, None), "C": (100.0, 0.0, 30.0, 3.0, 0), "D": (None, 0.0, 30.0, 0.0, None)}


def test_profile_counts_every_cell_once(spark):
    lines = frame(spark, [("1", "2024-05-08"), ("TBC", " "), ("TBC", "45420"), (None, "8/5/24"), (" ", None), ("１２", "x")], "qty string, day string")
    got = {r.column: tuple(r)[2:] for r in profile_sheet(lines, "s", ("qty",), ("day",)).collect()}
    assert got == {"qty": ("number", 1, 2, 3, "TBC"), "day": ("date", 2, 2, 2, "45420")}
    empty = {r.column: tuple(r)[3:] for r in profile_sheet(lines.limit(0), "s", ("qty",), ("day",)).collect()}
    assert empty == {"qty": (0, 0, 0, None), "day": (0, 0, 0, None)}


def test_profile_covers_the_price_columns(spark, sf001):
    specs = point_specs(read_sheet(spark, str(sf001), "price_change_head"))
    lines = read_sheet(spark, str(sf001), "price_change").count()
    rows = reports.unreadable_cells(spark, str(sf001)).where("sheet = 'price_change'").collect()
    assert {r.column for r in rows} == {c for s in specs for c in (s.stock_column, s.price_column) if c}
    assert all(r.readable_cells + r.blank_cells + r.unreadable_cells == lines for r in rows)
