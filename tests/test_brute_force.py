"""Reports without reference SQL, checked against brute-force pandas versions
computed from the (SQL-checked) cleaned sales table."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from compare import data_dir
from skumargin.operators import catalog, quality, trend
from skumargin.plans import reports
from skumargin.plans.workbook import Workbook


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = data_dir() / request.param
    if not path.exists():
        pytest.skip("no {} folder".format(request.param))
    return str(path)


@pytest.fixture(scope="module")
def wb(spark, folder):
    return Workbook(spark, folder)


@pytest.fixture(scope="module")
def sales(wb):
    return wb.clean_sales().toPandas()


def test_late_rows_blocked_scan_equals_running_max(wb, sales):
    s = sales.sort_values("row_no").reset_index(drop=True)
    seen = s["sale_date"].map(lambda d: d.toordinal()).cummax().shift(1)
    late = s[(seen - s["sale_date"].map(lambda d: d.toordinal())) > 7]
    expected = {int(r): int(n) for r, n in zip(late["row_no"], (seen - s["sale_date"].map(lambda d: d.toordinal()))[late.index])}
    for block in (997, 1 << 20):
        got = quality.late_sales_rows(wb.sales_fact(), block_size=block).toPandas()
        assert dict(zip(got["row_no"].astype(int), got["days_late"].astype(int))) == expected


def test_rolling_31d(wb, sales):
    got = trend.rolling_sku_sales(wb.sales_fact(), 31).toPandas()
    s = sales.assign(ns=sales.sales_amt + sales.extra_freight - sales.promo_rebate)
    daily = s.groupby(["sku", "sale_date"], as_index=False)[["sku_qty", "ns"]].sum()
    sample = daily.sample(min(300, len(daily)), random_state=1)
    merged = sample.merge(got, on=["sku", "sale_date"], how="left")
    for r in merged.itertuples():
        window = daily[(daily.sku == r.sku) & (daily.sale_date <= r.sale_date)
                       & (daily.sale_date >= r.sale_date - dt.timedelta(days=30))]
        assert np.isclose(window.sku_qty.sum(), r.units_31d)
        assert np.isclose(window.ns.sum(), r.net_sales_31d)
    assert len(got) == len(daily)


def test_sales_anomalies(wb, sales):
    got = trend.sales_anomalies(wb.sales_fact()).toPandas()
    daily = sales.groupby(["sku", "sale_date"])["sku_qty"].sum()
    expected = {}
    for sku, series in daily.groupby(level=0):
        s = series.droplevel(0)
        s.index = pd.to_datetime(s.index)
        full = s.reindex(pd.date_range(s.index.min(), s.index.max()), fill_value=0.0)
        first = s.index.min()
        for day, units in s.items():
            if day - pd.Timedelta(days=28) < first:
                continue
            base = full[day - pd.Timedelta(days=28): day - pd.Timedelta(days=1)].to_numpy()
            mean, sd = base.mean(), base.std()
            if sd > 0 and units > mean + 3 * sd:
                expected[(sku, day.date())] = (units, mean, sd)
    assert set(zip(got.sku, got.sale_date)) == set(expected)
    for r in got.itertuples():
        units, mean, sd = expected[(r.sku, r.sale_date)]
        assert np.isclose(r.units, units) and np.isclose(r.baseline_mean, mean) and np.isclose(r.baseline_sd, sd)


@pytest.mark.parametrize("q", ["", "  KT ", "set of", "%", "-uk - "])
def test_catalog_search(wb, q):
    cat = wb.catalog().toPandas()
    needle = q.strip().lower()
    matches = cat[cat.label.str.lower().str.contains(needle, regex=False)].sort_values("sku")
    got = catalog.catalog_search(wb.catalog(), q).toPandas().sort_values("position")
    assert list(got.sku) == list(matches.sku[:250])
    assert list(got.position) == list(range(1, len(got) + 1))
    assert (got.total == len(matches)).all()


def test_duplicate_lines_and_spellings(wb):
    raw = wb.raw("platform_sales").toPandas()
    cells_cols = [c for c in raw.columns if c != "row_no"]
    key = raw[cells_cols].astype(object).where(raw[cells_cols].notna(), "\0null")
    groups = raw.assign(_k=key.apply(tuple, axis=1)).groupby("_k").row_no.agg(["min", "size"])
    groups = groups[groups["size"] >= 2]
    got = quality.duplicate_sales_lines(wb.raw("platform_sales")).toPandas()
    assert dict(zip(got.first_row_no, got.copies)) == dict(zip(groups["min"], groups["size"]))


def test_duplicate_lines_are_found_in_one_shuffle_of_digests(wb):
    plan = quality.duplicate_sales_lines(wb.raw("platform_sales"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "sales_amt" not in plan.split("Aggregate [digest")[1].split("\n")[0]


def test_weekly_price_vs_sales_and_lift(spark, folder, sales):
    weekly = reports.weekly_price_vs_sales(spark, folder).toPandas()
    s = sales.assign(ns=sales.sales_amt + sales.extra_freight - sales.promo_rebate)
    for r in weekly.sample(min(200, len(weekly)), random_state=2).itertuples():
        rows = s[(s.sku == r.sku) & (s.sale_date >= r.week_start) & (s.sale_date <= r.week_start + dt.timedelta(days=6))]
        assert np.isclose(rows.sku_qty.sum(), r.units) and np.isclose(rows.ns.sum(), r.net_sales)
    lift = reports.price_change_sales_lift(spark, folder).toPandas()
    priced = weekly[weekly.price.notna()].sort_values(["sku", "sequence"])
    priced = priced.assign(prev=priced.groupby("sku").price.shift(1))
    changes = priced[priced.prev.notna() & (priced.price != priced.prev)]
    assert set(zip(lift.sku, lift.sequence)) == set(zip(changes.sku, changes.sequence))
    for r in lift.sample(min(100, len(lift)), random_state=3).itertuples():
        rows = s[s.sku == r.sku]
        before = rows[(rows.sale_date >= r.change_date - dt.timedelta(days=28)) & (rows.sale_date < r.change_date)]
        after = rows[(rows.sale_date >= r.change_date) & (rows.sale_date <= r.change_date + dt.timedelta(days=27))]
        assert np.isclose(before.sku_qty.sum(), r.units_before) and np.isclose(after.sku_qty.sum(), r.units_after)
