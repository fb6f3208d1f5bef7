"""Laws the reports must keep, checked without a second engine."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from skumargin.operators import pnl, trend
from skumargin.plans import reports
from skumargin.plans.workbook import Workbook
from skumargin.sources.sheets import read_sheet

MEASURES = ["sku_qty", "sales_amt", "extra_freight", "promo_rebate", "selling_fee", "ads_fee", "resend_amt",
            "refund_amt", "profit_incl_rn"]


@pytest.fixture(scope="module")
def periods(spark, sf001):
    return reports.period_platform_pnl(spark, str(sf001)).toPandas()


def test_totals_equal_sum_of_platforms(periods):
    plat = periods[~periods.is_total].groupby(["sku", "period"])[MEASURES].sum()
    tot = periods[periods.is_total].set_index(["sku", "period"])[MEASURES].sort_index()
    assert np.allclose(plat.sort_index().to_numpy(), tot.to_numpy())


def test_periods_are_parts_of_lifetime(periods):
    rows = periods[~periods.is_total].set_index(["sku", "platform", "period"])
    life = rows.xs("lifetime", level="period")
    for p in ("recent", "year"):
        part = rows.xs(p, level="period")
        assert set(part.index) <= set(life.index)


def test_every_sku_has_recent_and_total_rows(periods):
    skus = set(periods.sku)
    recent_totals = periods[(periods.period == "recent") & periods.is_total]
    assert set(recent_totals.sku) == skus


def test_summary_equals_total_rows(spark, sf001, periods):
    summary = reports.period_summary(spark, str(sf001)).toPandas().set_index(["sku", "period"]).sort_index()
    tot = periods[periods.is_total].set_index(["sku", "period"]).sort_index()
    assert np.allclose(summary.sales.to_numpy(), tot.sales_amt.to_numpy())
    assert np.allclose(summary.profit.to_numpy(), tot.profit_incl_rn.to_numpy())


def test_lifetime_equals_sum_of_months(spark, sf001):
    wb = Workbook(spark, str(sf001))
    months = trend.monthly_trend(wb.sales_fact(), months=10_000).groupBy("sku").agg(F.sum("sales").alias("s")).toPandas()
    life = pnl.lifetime_platform_pnl(wb.sales_fact()).where("is_total").select("sku", "sales_amt").toPandas()
    merged = months.merge(life, on="sku")
    assert len(merged) == len(life) and np.allclose(merged.s, merged.sales_amt)


def test_shares_sum_to_one(spark, sf001):
    shares = reports.platform_share(spark, str(sf001)).toPandas().dropna(subset=["share"])
    sums = shares.groupby("sku").share.sum()
    assert np.allclose(sums.to_numpy(), 1.0)


def test_csv_export_reads_like_parquet(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="csv-export-")
    raw = spark.read.parquet(str(sf001 / "sku_sheet.parquet"))
    (raw.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(scratch + "/sku_sheet.csv"))
    from_csv = read_sheet(spark, scratch, "sku_sheet", fmt="csv")
    from_parquet = read_sheet(spark, str(sf001), "sku_sheet")
    a = sorted(tuple(r) for r in from_csv.fillna("").collect())
    b = sorted(tuple(r) for r in from_parquet.fillna("").collect())
    assert a == b
    from skumargin.operators.cleanse import sku_master_table

    assert sorted(map(tuple, sku_master_table(from_csv).collect())) == sorted(map(tuple, sku_master_table(from_parquet).collect()))
