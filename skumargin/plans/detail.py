"""The nested dashboard payload per SKU.

One row per SKU with its product card, its sales per day and platform, the
platform P&L of the three periods, the period summaries, the monthly trend,
the merged price history and the price test. Every nested list is bounded by
the calendar (platforms x days, 18 months, one point per sheet week), so
``collect_list`` never gathers raw sales lines; the flat lines stay in
``sales_detail``. Any date range a user picks can be summed from the days.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumargin.constants import SALES_MEASURES, WHITESPACE_CHARS
from skumargin.functions import money
from skumargin.operators import pnl, trend, whatif
from skumargin.plans.workbook import Workbook
from skumargin.session import stored


def _nest(df: DataFrame, name: str, order: Iterable[str]) -> DataFrame:
    """Per SKU, the rows of ``df`` as a sorted list of structs."""
    order = list(order)
    others = [c for c in df.columns if c not in ("sku", *order)]
    return df.groupBy("sku").agg(
        F.sort_array(F.collect_list(F.struct(*order, *others))).alias(name)
    )


def sku_detail(spark: SparkSession, root: str, skus: Iterable[str] | None = None) -> DataFrame:
    """Nested dashboard payload of the requested SKUs (all when None)."""
    wb = Workbook(spark, root)
    wb.parse_sales_once()
    fact = wb.sales_fact()
    universe = wb.snapshot()
    if skus is not None:
        wanted = sorted({s.strip(WHITESPACE_CHARS).upper() for s in skus if s and s.strip(WHITESPACE_CHARS)})
        fact = fact.where(F.col("sku").isin(wanted))
        universe = universe.where(F.col("sku").isin(wanted))
    day = stored(
        fact.groupBy("sku", "sale_date", pnl.platform_label().alias("platform")).agg(
            F.count(F.lit(1)).alias("lines"), *[money.dsum(m).alias(m) for m in SALES_MEASURES]
        ),
        "sku-days",
    )
    periods = _nest(pnl.period_platform_pnl(day), "periods", ("period", "is_total", "platform"))
    summary = _nest(pnl.period_summary(day), "summary", ("period",))
    months = _nest(trend.monthly_trend(day), "trend", ("month",))
    history = _nest(wb.price_history(), "price_history", ("sequence",))
    test = whatif.price_test(wb.current_price(), wb.suggested_freight())
    tests = test.select("sku", F.struct(*[c for c in test.columns if c != "sku"]).alias("price_test"))
    doubles = day.select("sku", "sale_date", "platform", "lines", *[F.col(m).cast("double").alias(m) for m in SALES_MEASURES])
    sales = _nest(doubles, "sales", ("sale_date", "platform"))
    card = universe.select("sku", F.struct(*[c for c in universe.columns if c != "sku"]).alias("snapshot"))
    # Each part is written before the join: one task would otherwise hold the
    # sums, windows and lists of all parts at once.
    out, *parts = [stored(part, "sku-detail") for part in (card, sales, periods, summary, months, history, tests)]
    for part in parts:
        out = out.join(part, "sku", "left")
    return out
