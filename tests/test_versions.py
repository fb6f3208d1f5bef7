"""Append-only table versions and the month-by-month sales refresh."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from skumargin.operators.cleanse import clean_sales
from skumargin.streaming import sales_refresh


def test_merging_new_lines_groups_no_rows_of_the_table(spark):
    rows = spark.createDataFrame([(1, "2024-01-05", "K1", None)], "row_no bigint, sale_date string, sku_code string, platform_name string")
    table = clean_sales(rows).withColumn("sale_month", F.lit("2024-01"))
    plan = sales_refresh.with_new_lines(table, table)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan


def test_streams_keep_their_own_rejected_lines(spark):
    out = tempfile.mkdtemp(prefix="refresh-")
    for stream, row in (("a", 1), ("b", 2), ("b", 2)):
        line = spark.createDataFrame([(row, "no date", "K1")], "row_no bigint, sale_date string, sku_code string")
        sales_refresh.refresh_months(line.selectExpr("*", "CAST(NULL AS STRING) AS platform_name"), out, 0, stream)
    assert sorted(r.row_no for r in sales_refresh.read_quarantine(spark, out).collect()) == [1, 2]
