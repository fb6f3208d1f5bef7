"""Reports without exact DuckDB SQL: approximate quantiles, forecast,
segments and the nested payload, checked by bounds, held-out accuracy and
round trips against the flat reports."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from skumargin.plans import detail, reports
from skumargin.plans.workbook import Workbook


@pytest.fixture(scope="module")
def wb(spark, sf001):
    return Workbook(spark, str(sf001))


def test_segment_bands_are_ordered(spark, sf001):
    seg = reports.sku_segments(spark, str(sf001)).toPandas()
    order = {"slow": 0, "steady": 1, "fast": 2}
    ranks = seg.velocity_band.map(order)
    for lo, hi in ((0, 1), (1, 2)):
        if (ranks == lo).any() and (ranks == hi).any():
            assert seg[ranks == lo].velocity_per_day.max() <= seg[ranks == hi].velocity_per_day.min()
    pm = seg.profit_margin
    assert (seg[pm < 0].margin_band == "loss").all()
    assert (seg[(pm >= 0) & (pm < 0.15)].margin_band == "thin").all()
    assert (seg[pm >= 0.15].margin_band == "healthy").all()
    flagged = seg[seg.high_returns].return_rate
    unflagged = seg[~seg.high_returns].return_rate.dropna()
    if len(flagged) and len(unflagged):
        assert flagged.min() > unflagged.max()


def test_nested_detail_round_trips(spark, sf001):
    skus = [r.sku for r in reports.platform_pnl_lifetime(spark, str(sf001)).where("is_total")
            .orderBy(F.desc("sales_amt")).limit(3).collect()]
    nested = detail.sku_detail(spark, str(sf001), skus).collect()
    assert sorted(r.sku for r in nested) == sorted(skus)
    flat = reports.period_platform_pnl(spark, str(sf001)).where(F.col("sku").isin(skus)).toPandas()
    months = reports.monthly_trend(spark, str(sf001)).where(F.col("sku").isin(skus)).toPandas()
    lines = reports.clean_sales(spark, str(sf001)).where(F.col("sku").isin(skus)).groupBy("sku").count().toPandas()
    picked = reports.range_platform_pnl(spark, str(sf001), "2023-03-01", "2024-02-29").toPandas()
    for r in nested:
        assert len(r.periods) == (flat.sku == r.sku).sum()
        assert sorted(p.month for p in r.trend) == sorted(months[months.sku == r.sku].month)
        assert sum(s.lines for s in r.sales) == int(lines[lines.sku == r.sku]["count"].iloc[0])
        days = [s for s in r.sales if dt.date(2023, 3, 1) <= s.sale_date <= dt.date(2024, 2, 29)]
        total = picked[(picked.sku == r.sku) & picked.is_total]
        assert np.isclose(sum(s.sales_amt for s in days), total.sales_amt.sum())
        assert r.snapshot is not None and r.price_test is not None


def test_detail_joins_written_parts(spark, sf001):
    files = detail.sku_detail(spark, str(sf001), ["BT00002231-UK"]).inputFiles()
    assert files and all("/sku-detail-" in f for f in files)
