"""Sales over time per SKU: monthly trend, trailing 31-day sums and spikes.

Every window here runs over a SKU's days or months, never over raw lines:
lines are first summed per SKU and day (map-side combine), so a window
partition holds at most one row per calendar day of a SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skumargin.constants import TREND_MONTHS
from skumargin.functions import money
from skumargin.operators.pnl import NS_PARTS


def monthly_sums(fact: DataFrame) -> DataFrame:
    """Exact monthly sums per SKU: units, sales, net sales, profit."""
    return (
        fact.withColumn("month", F.date_format("sale_date", "yyyy-MM"))
        .groupBy("sku", "month")
        .agg(
            money.dsum("sku_qty").alias("qty"),
            money.dsum("sales_amt").alias("sales"),
            F.sum(money.net_sales(*NS_PARTS)).alias("net_sales"),
            money.dsum("profit_incl_rn").alias("profit"),
        )
    )


def finish_trend(sums: DataFrame, months: int = TREND_MONTHS) -> DataFrame:
    """Keep each SKU's ``months`` latest months and derive the margin."""
    latest = Window.partitionBy("sku").orderBy(F.desc("month"))
    kept = sums.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") <= months)
    return kept.selectExpr(
        "sku",
        "month",
        "CAST(qty AS DOUBLE) AS qty",
        "CAST(sales AS DOUBLE) AS sales",
        "CAST(net_sales AS DOUBLE) AS net_sales",
        "CAST(profit AS DOUBLE) AS profit",
        "CASE WHEN CAST(net_sales AS DOUBLE) <> 0 THEN CAST(profit AS DOUBLE) / CAST(net_sales AS DOUBLE) END AS profit_margin",
    )


def monthly_trend(fact: DataFrame, months: int = TREND_MONTHS) -> DataFrame:
    """Per SKU, monthly units, sales, net sales, profit and margin for its
    ``months`` latest months with sales."""
    return finish_trend(monthly_sums(fact), months)


def daily_units(fact: DataFrame) -> DataFrame:
    """Per SKU and sale day: exact units and net sales, and the day number."""
    return fact.groupBy("sku", "sale_date").agg(
        money.dsum("sku_qty").alias("units"), F.sum(money.net_sales(*NS_PARTS)).alias("ns")
    ).withColumn("day", F.unix_date("sale_date"))


def rolling_sku_sales(fact: DataFrame, days: int = 31) -> DataFrame:
    """Per SKU and sale day, units and net sales over the trailing ``days`` days."""
    trailing = Window.partitionBy("sku").orderBy("day").rangeBetween(-(days - 1), 0)
    daily = daily_units(fact)
    return daily.select(
        "sku",
        "sale_date",
        F.sum("units").over(trailing).cast("double").alias("units_{}d".format(days)),
        F.sum("ns").over(trailing).cast("double").alias("net_sales_{}d".format(days)),
    )


def sales_anomalies(fact: DataFrame, baseline_days: int = 28, threshold_sd: float = 3.0) -> DataFrame:
    """SKU days whose units jump above the mean plus ``threshold_sd`` standard
    deviations of the SKU's previous ``baseline_days`` days (days without
    sales count as 0). Days whose baseline would start before the SKU's first
    sale are not judged."""
    daily = daily_units(fact)
    before = Window.partitionBy("sku").orderBy("day").rangeBetween(-baseline_days, -1)
    first = F.min("day").over(Window.partitionBy("sku"))
    n = float(baseline_days)
    stats = daily.select(
        "sku",
        "sale_date",
        "day",
        "units",
        first.alias("first_day"),
        F.coalesce(F.sum("units").over(before), F.lit(0)).alias("s1"),
        F.coalesce(F.sum(F.col("units") * F.col("units")).over(before), F.lit(0)).alias("s2"),
    ).where(F.col("day") - baseline_days >= F.col("first_day"))
    # Variance from exact sums: (n*s2 - s1^2) / n^2, with no cancellation error.
    var_num = (F.col("s2") * F.lit(baseline_days) - F.col("s1") * F.col("s1")).cast("double")
    mean = F.col("s1").cast("double") / n
    sd = F.sqrt(F.greatest(var_num, F.lit(0.0))) / n
    scored = stats.select("sku", "sale_date", F.col("units").cast("double").alias("units"),
                          mean.alias("baseline_mean"), sd.alias("baseline_sd"))
    return scored.where(
        (F.col("baseline_sd") > 0)
        & (F.col("units") > F.col("baseline_mean") + F.lit(threshold_sd) * F.col("baseline_sd"))
    )
