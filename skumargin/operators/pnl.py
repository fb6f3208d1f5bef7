"""Profit and loss over the sales fact.

All reports here sum exact decimals (see ``sales_fact``) and derive ratios
from the sums. The per-SKU reports first combine sales lines into one row per
SKU, platform and day (map-side, so a SKU with a third of all lines costs no
more than any other), then work on that much smaller table partitioned by SKU.

* ``platform_pnl``: per key and platform, nine sums, net sales, fee, return
  and margin ratios, unit price and platform rank, plus a ``Grand Total`` row.
* ``period_platform_pnl``: the same for the three dashboard periods at once
  (recent 31 days, calendar year and lifetime, relative to each SKU's latest sale).
* ``range_platform_pnl``, ``period_summary``, ``period_ranges``,
  ``platform_monthly_pnl``, ``group_year_pnl`` (category / brand),
  ``platform_share``, ``top_skus_by_profit``, ``loss_making_skus``,
  ``yoy_sku_growth``, ``new_sku_ramp``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skumargin.constants import (
    GRAND_TOTAL_LABEL,
    NO_PLATFORM_LABEL,
    PERIOD_LIFETIME,
    PERIOD_RECENT,
    PERIOD_YEAR,
    PNL_MEASURES,
    RECENT_DAYS_BACK,
    VAT_MULTIPLIER,
)
from skumargin.functions import cells_sql as _q
from skumargin.functions import money

NS_PARTS = ("sales_amt", "extra_freight", "promo_rebate")


def platform_label() -> Column:
    return F.coalesce(F.col("platform"), F.lit(NO_PLATFORM_LABEL))


def data_end(fact: DataFrame) -> Column:
    """Greatest sale date of the whole fact, as a scalar subquery (computed once)."""
    return fact.agg(F.max("sale_date")).scalar()


def _sums(measures=PNL_MEASURES):
    return [money.dsum(m).alias(m) for m in measures]


def daily_platform(fact: DataFrame) -> DataFrame:
    """One row per SKU, platform label and sale date with the exact sums."""
    return fact.withColumn("platform", platform_label()).groupBy("sku", "platform", "sale_date").agg(*_sums())


def _ratios(df: DataFrame) -> list[Column]:
    ns = F.col("net_sales")
    return [
        money.ratio("selling_fee", ns).alias("selling_fee_pct"),
        money.ratio("ads_fee", ns).alias("ads_fee_pct"),
        money.ratio(F.col("refund_amt") + F.col("resend_amt"), ns).alias("return_pct"),
        money.ratio("profit_incl_rn", ns).alias("profit_margin"),
        money.unit_price("sales_amt", "sku_qty").alias("unit_price"),
    ]


def _ratio_sql(num: str, den: str) -> str:
    return "CASE WHEN CAST({d} AS DOUBLE) <> 0 THEN CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END".format(n=num, d=den)


# Output columns of ``platform_pnl`` as one SQL projection (doubles from the
# exact sums, ratios null when the denominator is 0).
_PNL_OUTPUT_SQL = (
    "platform",
    "is_total",
    *["CAST({0} AS DOUBLE) AS {0}".format(m) for m in PNL_MEASURES],
    "CAST(net_sales AS DOUBLE) AS net_sales",
    _ratio_sql("selling_fee", "net_sales") + " AS selling_fee_pct",
    _ratio_sql("ads_fee", "net_sales") + " AS ads_fee_pct",
    _ratio_sql("refund_amt + resend_amt", "net_sales") + " AS return_pct",
    _ratio_sql("profit_incl_rn", "net_sales") + " AS profit_margin",
    "({}) * CAST({} AS DOUBLE) AS unit_price".format(_ratio_sql("sales_amt", "sku_qty"), VAT_MULTIPLIER),
    "platform_rank",
)

PNL_COLUMNS = (
    "platform",
    "is_total",
    *PNL_MEASURES,
    "net_sales",
    "selling_fee_pct",
    "ads_fee_pct",
    "return_pct",
    "profit_margin",
    "unit_price",
    "platform_rank",
)


def platform_pnl(rows: DataFrame, keys: tuple[str, ...] = ("sku",)) -> DataFrame:
    """Platform P&L per ``keys`` with a Grand Total row per ``keys``.

    ``rows`` holds ``keys``, a ``platform`` label and the decimal measures; it
    may be raw lines or already partly summed. Totals are the sums of the
    platform rows, and every ratio of a total comes from the total sums.
    ``platform_rank`` ranks platforms by sales within the key (1 = most).

    One pass after the aggregate: a single window sort per key gives the
    rank, the key's totals and the row that also carries the total, which an
    ``inline`` then emits as a second row.
    """
    plat = rows.groupBy(*keys, "platform").agg(*_sums())
    by_sales = Window.partitionBy(*keys).orderBy(F.desc("sales_amt"))
    whole = Window.partitionBy(*keys)
    ranked = plat.select(
        *keys,
        "platform",
        *PNL_MEASURES,
        F.rank().over(by_sales).cast("int").alias("platform_rank"),
        F.row_number().over(by_sales).alias("_carrier"),
        *[F.sum(m).over(whole).alias("_total_" + m) for m in PNL_MEASURES],
    )
    platform_row = F.struct(
        F.col("platform").alias("platform"),
        F.lit(False).alias("is_total"),
        *[F.col(m).alias(m) for m in PNL_MEASURES],
        F.col("platform_rank").alias("platform_rank"),
    )
    total_row = F.when(
        F.col("_carrier") == 1,
        F.struct(
            F.lit(GRAND_TOTAL_LABEL).alias("platform"),
            F.lit(True).alias("is_total"),
            *[F.col("_total_" + m).alias(m) for m in PNL_MEASURES],
            F.lit(None).cast("int").alias("platform_rank"),
        ),
    )
    both = ranked.select(*keys, F.inline(F.array_compact(F.array(platform_row, total_row))))
    with_ns = both.withColumn("net_sales", money.net_sales(*NS_PARTS))
    return with_ns.selectExpr(*keys, *_PNL_OUTPUT_SQL)


def lifetime_platform_pnl(fact: DataFrame) -> DataFrame:
    """Per SKU, lifetime platform P&L with a Grand Total row."""
    return platform_pnl(fact.withColumn("platform", platform_label()))


def range_platform_pnl(fact: DataFrame, start: _dt.date | str | None = None,
                       end: _dt.date | str | None = None) -> DataFrame:
    """Platform P&L over sales dated from ``start`` to ``end`` (either may be None: open)."""
    rows = fact
    if start is not None:
        rows = rows.where(F.col("sale_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("sale_date") <= F.lit(end).cast("date"))
    return lifetime_platform_pnl(rows)


def _period_rows(daily: DataFrame, periods: tuple[str, ...]) -> DataFrame:
    """Daily rows tagged with each dashboard period they fall in, relative to
    the SKU's own latest sale date (``as_of``)."""
    as_of = F.max("sale_date").over(Window.partitionBy("sku"))
    dated = daily.withColumn("as_of", as_of)
    member = {
        PERIOD_RECENT: F.col("sale_date") >= F.date_sub("as_of", RECENT_DAYS_BACK),
        PERIOD_YEAR: F.year("sale_date") == F.year("as_of"),
        PERIOD_LIFETIME: F.lit(True),
    }
    tags = F.array_compact(F.array(*[F.when(member[p], F.lit(p)) for p in periods]))
    return dated.withColumn("period", F.explode(tags))


def period_platform_pnl(fact: DataFrame, periods: tuple[str, ...] = (PERIOD_RECENT, PERIOD_YEAR, PERIOD_LIFETIME)) -> DataFrame:
    """Platform P&L of every SKU for each dashboard period, in one pass over the fact."""
    rows = _period_rows(daily_platform(fact), periods)
    pnl = platform_pnl(rows, keys=("sku", "period"))
    return pnl.select("sku", "period", *PNL_COLUMNS)


def single_period_pnl(fact: DataFrame, period: str) -> DataFrame:
    return period_platform_pnl(fact, (period,)).drop("period")


def period_summary(fact: DataFrame) -> DataFrame:
    """Per SKU and period: units, sales, profit, net sales, margin, ads fee and
    its rate, and VAT-inclusive unit price."""
    rows = _period_rows(daily_platform(fact), (PERIOD_RECENT, PERIOD_YEAR, PERIOD_LIFETIME))
    sums = rows.groupBy("sku", "period").agg(*_sums(("sku_qty", *NS_PARTS, "ads_fee", "profit_incl_rn")))
    ns = money.net_sales(*NS_PARTS)
    return sums.select(
        "sku",
        "period",
        F.col("sku_qty").cast("double").alias("qty"),
        F.col("sales_amt").cast("double").alias("sales"),
        F.col("profit_incl_rn").cast("double").alias("profit"),
        ns.cast("double").alias("net_sales"),
        money.ratio("profit_incl_rn", ns).alias("profit_margin"),
        F.col("ads_fee").cast("double").alias("ads_fee"),
        money.ratio("ads_fee", ns).alias("ads_fee_rate"),
        money.unit_price("sales_amt", "sku_qty").alias("unit_price"),
    )


def period_ranges(fact: DataFrame) -> DataFrame:
    """Per SKU, the label and date range of each dashboard period."""
    span = fact.groupBy("sku").agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("as_of"))
    recent_start = F.date_sub("as_of", RECENT_DAYS_BACK)
    year_start = F.trunc("as_of", "year")
    ranges = F.array(
        F.struct(
            F.lit(PERIOD_RECENT).alias("period"),
            F.concat(F.date_format(recent_start, "yyyy-MM-dd"), F.lit(" to "), F.date_format("as_of", "yyyy-MM-dd")).alias("label"),
            recent_start.alias("start_date"),
            F.col("as_of").alias("end_date"),
        ),
        F.struct(
            F.lit(PERIOD_YEAR).alias("period"),
            F.date_format("as_of", "yyyy").alias("label"),
            year_start.alias("start_date"),
            F.date_sub(F.add_months(year_start, 12), 1).alias("end_date"),
        ),
        F.struct(
            F.lit(PERIOD_LIFETIME).alias("period"),
            F.lit("Lifetime").alias("label"),
            F.col("first").alias("start_date"),
            F.col("as_of").alias("end_date"),
        ),
    )
    return span.select("sku", F.inline(ranges))


def platform_monthly_pnl(fact: DataFrame) -> DataFrame:
    """Business-wide P&L by month and platform, with the number of SKUs sold."""
    month = F.date_format("sale_date", "yyyy-MM")
    measures = ("sku_qty", *NS_PARTS, "selling_fee", "ads_fee", "resend_amt", "refund_amt", "profit_incl_rn")
    per_sku = (
        fact.withColumn("platform", platform_label())
        .withColumn("month", month)
        .groupBy("month", "platform", "sku")
        .agg(*_sums(measures))
    )
    sums = per_sku.groupBy("month", "platform").agg(F.count(F.lit(1)).alias("sku_count"), *_sums(measures))
    with_ns = sums.withColumn("net_sales", money.net_sales(*NS_PARTS))
    return with_ns.select(
        "month",
        "platform",
        "sku_count",
        *[F.col(m).cast("double").alias(m) for m in ("sku_qty", "sales_amt", "selling_fee", "ads_fee", "resend_amt", "refund_amt", "profit_incl_rn")],
        F.col("net_sales").cast("double").alias("net_sales"),
        *_ratios(with_ns),
    )


def sku_year_sums(fact: DataFrame) -> DataFrame:
    """Exact sums per SKU and calendar year."""
    return fact.withColumn("year", F.year("sale_date")).groupBy("sku", "year").agg(
        *_sums(("sku_qty", *NS_PARTS, "ads_fee", "refund_amt", "resend_amt", "profit_incl_rn"))
    )


def group_year_pnl(fact: DataFrame, sku_groups: DataFrame, group_col: str) -> DataFrame:
    """P&L by a per-SKU attribute (category, brand) and calendar year.

    ``sku_groups`` maps each SKU to ``group_col`` (one row per SKU); SKUs
    without a row or with a null value fall in ``'-'``. The fact is summed per
    SKU and year before the join, so the join sees one row per SKU-year.
    """
    per_sku = sku_year_sums(fact).join(sku_groups.select("sku", group_col), "sku", "left")
    grouped = per_sku.withColumn(group_col, F.coalesce(F.col(group_col), F.lit(NO_PLATFORM_LABEL)))
    sums = grouped.groupBy(group_col, "year").agg(
        F.count(F.lit(1)).alias("sku_count"),
        *_sums(("sku_qty", *NS_PARTS, "ads_fee", "refund_amt", "resend_amt", "profit_incl_rn")),
    )
    ns = money.net_sales(*NS_PARTS)
    return sums.select(
        group_col,
        F.col("year").cast("int").alias("year"),
        "sku_count",
        F.col("sku_qty").cast("double").alias("sku_qty"),
        F.col("sales_amt").cast("double").alias("sales_amt"),
        ns.cast("double").alias("net_sales"),
        F.col("profit_incl_rn").cast("double").alias("profit_incl_rn"),
        money.ratio("profit_incl_rn", ns).alias("profit_margin"),
        money.ratio("ads_fee", ns).alias("ads_fee_pct"),
        money.ratio(F.col("refund_amt") + F.col("resend_amt"), ns).alias("return_pct"),
    )


def sku_lifetime_sums(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sku").agg(*_sums(("sku_qty", *NS_PARTS, "profit_incl_rn")))


def top_skus_by_profit(fact: DataFrame, sku_groups: DataFrame, group_col: str = "category", n: int = 10) -> DataFrame:
    """Per group, the ``n`` SKUs with the greatest lifetime profit (ties by SKU)."""
    sums = sku_lifetime_sums(fact).join(sku_groups.select("sku", group_col), "sku", "left")
    sums = sums.withColumn(group_col, F.coalesce(F.col(group_col), F.lit(NO_PLATFORM_LABEL)))
    order = Window.partitionBy(group_col).orderBy(F.desc("profit_incl_rn"), F.asc("sku"))
    ns = money.net_sales(*NS_PARTS)
    ranked = sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(
        group_col,
        F.col("rank").cast("int").alias("rank"),
        "sku",
        F.col("profit_incl_rn").cast("double").alias("profit_incl_rn"),
        ns.cast("double").alias("net_sales"),
        money.ratio("profit_incl_rn", ns).alias("profit_margin"),
    )


def loss_making_skus(fact: DataFrame, days_back: int = RECENT_DAYS_BACK) -> DataFrame:
    """SKUs whose profit over the data set's last 31 days is below 0."""
    end = data_end(fact)
    recent = fact.where(F.col("sale_date").between(F.date_sub(end, days_back), end))
    sums = sku_lifetime_sums(recent).where(F.col("profit_incl_rn") < 0)
    ns = money.net_sales(*NS_PARTS)
    return sums.select(
        "sku",
        F.col("sku_qty").cast("double").alias("sku_qty"),
        ns.cast("double").alias("net_sales"),
        F.col("profit_incl_rn").cast("double").alias("profit_incl_rn"),
        money.ratio("profit_incl_rn", ns).alias("profit_margin"),
    )


def platform_share(fact: DataFrame) -> DataFrame:
    """Each platform's share of a SKU's lifetime net sales."""
    ns = money.net_sales(*NS_PARTS)
    plat = fact.withColumn("platform", platform_label()).groupBy("sku", "platform").agg(F.sum(ns).alias("ns"))
    total = F.sum("ns").over(Window.partitionBy("sku"))
    return plat.select(
        "sku", "platform", F.col("ns").cast("double").alias("net_sales"), money.ratio("ns", total).alias("share")
    )


def yoy_sku_growth(fact: DataFrame) -> DataFrame:
    """Net sales of the data set's last 365 days against the 365 days before."""
    end = data_end(fact)
    ns = money.net_sales(*NS_PARTS)
    cur = F.col("sale_date").between(F.date_sub(end, 364), end)
    prev = F.col("sale_date").between(F.date_sub(end, 729), F.date_sub(end, 365))
    sums = (
        fact.where(F.col("sale_date").between(F.date_sub(end, 729), end))
        .groupBy("sku")
        .agg(money.dsum(F.when(cur, ns)).alias("cur"), money.dsum(F.when(prev, ns)).alias("prev"))
    )
    return sums.select(
        "sku",
        F.col("cur").cast("double").alias("cur_net_sales"),
        F.col("prev").cast("double").alias("prev_net_sales"),
        (money.ratio("cur", "prev") - 1).alias("growth"),
    )


def new_sku_ramp(fact: DataFrame, days: int = 90) -> DataFrame:
    """Units and net sales of each SKU's first ``days`` days from its first sale."""
    end = data_end(fact)
    daily = fact.groupBy("sku", "sale_date").agg(
        money.dsum("sku_qty").alias("units"), F.sum(money.net_sales(*NS_PARTS)).alias("ns")
    )
    first = F.min("sale_date").over(Window.partitionBy("sku"))
    tagged = daily.withColumn("first_sale", first)
    in_window = F.col("sale_date") <= F.date_add("first_sale", days - 1)
    sums = tagged.groupBy("sku", "first_sale").agg(
        money.dsum(F.when(in_window, F.col("units"))).alias("units"),
        money.dsum(F.when(in_window, F.col("ns"))).alias("ns"),
    )
    return sums.select(
        "sku",
        "first_sale",
        F.col("units").cast("double").alias("units_90d"),
        F.col("ns").cast("double").alias("net_sales_90d"),
        (F.date_add("first_sale", days - 1) <= end).alias("complete"),
    )


# Reference SQL (DuckDB, over the raw sheet views), built from the same cell
# rules; each constant states what the report above returns.


_M = PNL_MEASURES
_FACT = _q.SALES_FACT_SQL


def _pnl_sql(rows_sql: str, keys: tuple[str, ...]) -> str:
    k = ", ".join(keys)
    sums = ", ".join("sum({0}) AS {0}".format(m) for m in _M)
    dbl = ", ".join("CAST({0} AS DOUBLE) AS {0}".format(m) for m in _M)
    ns = "(sales_amt + extra_freight - promo_rebate)"
    return (
        "WITH r AS ({rows}), p AS (SELECT {k}, coalesce(platform, '-') AS platform, {sums} FROM r GROUP BY ALL), "
        "t AS (SELECT {k}, 'Grand Total' AS platform, {sums} FROM p GROUP BY ALL), "
        "u AS (SELECT {k}, platform, false AS is_total, {ms}, CAST(rank() OVER (PARTITION BY {k} ORDER BY sales_amt DESC) AS INT) AS platform_rank FROM p "
        "UNION ALL SELECT {k}, platform, true AS is_total, {ms}, CAST(NULL AS INT) AS platform_rank FROM t) "
        "SELECT {k}, platform, is_total, {dbl}, CAST({ns} AS DOUBLE) AS net_sales, {sf} AS selling_fee_pct, {af} AS ads_fee_pct, "
        "{rp} AS return_pct, {pm} AS profit_margin, {up} AS unit_price, platform_rank FROM u"
    ).format(
        rows=rows_sql,
        k=k,
        sums=sums,
        ms=", ".join(_M),
        dbl=dbl,
        ns=ns,
        sf=_q.RATIO("selling_fee", ns),
        af=_q.RATIO("ads_fee", ns),
        rp=_q.RATIO("(refund_amt + resend_amt)", ns),
        pm=_q.RATIO("profit_incl_rn", ns),
        up=_q.UNIT_PRICE("sales_amt", "sku_qty"),
    )


_PERIOD_ROWS_SQL = (
    "SELECT f.*, 'lifetime' AS period FROM f "
    "UNION ALL SELECT f.*, 'year' AS period FROM f JOIN a USING (sku) WHERE year(f.sale_date) = year(a.as_of) "
    "UNION ALL SELECT f.*, 'recent' AS period FROM f JOIN a USING (sku) WHERE f.sale_date >= a.as_of - INTERVAL 30 DAY"
)


def _period_sql(periods: tuple[str, ...], with_period_column: bool) -> str:
    keys = ("sku", "period")
    inner = _pnl_sql(
        "WITH f AS ({fact}), a AS (SELECT sku, max(sale_date) AS as_of FROM f GROUP BY sku) "
        "SELECT * FROM ({rows}) WHERE period IN ({ps})".format(
            fact=_FACT, rows=_PERIOD_ROWS_SQL, ps=", ".join("'{}'".format(p) for p in periods)
        ),
        keys,
    )
    cols = "sku, period, " if with_period_column else "sku, "
    rest = ", ".join(PNL_COLUMNS)
    return "SELECT {}{} FROM ({})".format(cols, rest, inner)


PLATFORM_PNL_LIFETIME_SQL = _pnl_sql(_FACT, ("sku",))
PLATFORM_PNL_RECENT_SQL = _period_sql((PERIOD_RECENT,), False)
PLATFORM_PNL_YEAR_SQL = _period_sql((PERIOD_YEAR,), False)
PERIOD_PLATFORM_PNL_SQL = _period_sql((PERIOD_RECENT, PERIOD_YEAR, PERIOD_LIFETIME), True)

PERIOD_SUMMARY_SQL = (
    "SELECT sku, period, CAST(sku_qty AS DOUBLE) AS qty, CAST(sales_amt AS DOUBLE) AS sales, "
    "CAST(profit_incl_rn AS DOUBLE) AS profit, net_sales, profit_margin, CAST(ads_fee AS DOUBLE) AS ads_fee, "
    "ads_fee_pct AS ads_fee_rate, unit_price FROM ({}) WHERE is_total"
).format(PERIOD_PLATFORM_PNL_SQL)

PERIOD_RANGES_SQL = (
    "WITH f AS ({fact}), s AS (SELECT sku, min(sale_date) AS first, max(sale_date) AS as_of FROM f GROUP BY sku) "
    "SELECT sku, 'recent' AS period, strftime(CAST(as_of - INTERVAL 30 DAY AS DATE), '%Y-%m-%d') || ' to ' || strftime(as_of, '%Y-%m-%d') AS label, "
    "CAST(as_of - INTERVAL 30 DAY AS DATE) AS start_date, as_of AS end_date FROM s "
    "UNION ALL SELECT sku, 'year', strftime(as_of, '%Y'), make_date(year(as_of), 1, 1), make_date(year(as_of), 12, 31) FROM s "
    "UNION ALL SELECT sku, 'lifetime', 'Lifetime', first, as_of FROM s"
).format(fact=_FACT)

MONTHLY_TREND_SQL = (
    "WITH f AS ({fact}), m AS (SELECT sku, strftime(sale_date, '%Y-%m') AS month, sum(sku_qty) AS qty, sum(sales_amt) AS sales, "
    "sum(sales_amt + extra_freight - promo_rebate) AS net_sales, sum(profit_incl_rn) AS profit FROM f GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY month DESC) AS n FROM m) "
    "SELECT sku, month, CAST(qty AS DOUBLE) AS qty, CAST(sales AS DOUBLE) AS sales, CAST(net_sales AS DOUBLE) AS net_sales, "
    "CAST(profit AS DOUBLE) AS profit, {pm} AS profit_margin FROM r WHERE n <= 18"
).format(fact=_FACT, pm=_q.RATIO("profit", "net_sales"))

SALES_DETAIL_SQL = (
    "SELECT row_no, sku, sale_date, coalesce(platform, '') AS platform, {} FROM ({})"
).format(", ".join("CAST({0} AS DOUBLE) AS {0}".format(m) for m in _M), _FACT)

PLATFORM_MONTHLY_PNL_SQL = (
    "WITH f AS ({fact}), g AS (SELECT strftime(sale_date, '%Y-%m') AS month, coalesce(platform, '-') AS platform, "
    "count(DISTINCT sku) AS sku_count, {sums} FROM f GROUP BY ALL) "
    "SELECT month, platform, sku_count, {dbl}, CAST({ns} AS DOUBLE) AS net_sales, {sf} AS selling_fee_pct, {af} AS ads_fee_pct, "
    "{rp} AS return_pct, {pm} AS profit_margin, {up} AS unit_price FROM g"
).format(
    fact=_FACT,
    sums=", ".join("sum({0}) AS {0}".format(m) for m in _M),
    dbl=", ".join(
        "CAST({0} AS DOUBLE) AS {0}".format(m)
        for m in ("sku_qty", "sales_amt", "selling_fee", "ads_fee", "resend_amt", "refund_amt", "profit_incl_rn")
    ),
    ns="(sales_amt + extra_freight - promo_rebate)",
    sf=_q.RATIO("selling_fee", "(sales_amt + extra_freight - promo_rebate)"),
    af=_q.RATIO("ads_fee", "(sales_amt + extra_freight - promo_rebate)"),
    rp=_q.RATIO("(refund_amt + resend_amt)", "(sales_amt + extra_freight - promo_rebate)"),
    pm=_q.RATIO("profit_incl_rn", "(sales_amt + extra_freight - promo_rebate)"),
    up=_q.UNIT_PRICE("sales_amt", "sku_qty"),
)

PLATFORM_SHARE_SQL = (
    "WITH f AS ({fact}), p AS (SELECT sku, coalesce(platform, '-') AS platform, sum(sales_amt + extra_freight - promo_rebate) AS ns "
    "FROM f GROUP BY ALL) SELECT sku, platform, CAST(ns AS DOUBLE) AS net_sales, {r} AS share FROM p"
).format(fact=_FACT, r=_q.RATIO("ns", "sum(ns) OVER (PARTITION BY sku)"))

LOSS_MAKING_SKUS_SQL = (
    "WITH f AS ({fact}), d AS (SELECT max(sale_date) AS e FROM f), s AS (SELECT sku, sum(sku_qty) q, "
    "sum(sales_amt + extra_freight - promo_rebate) ns, sum(profit_incl_rn) p FROM f, d WHERE sale_date BETWEEN e - INTERVAL 30 DAY AND e "
    "GROUP BY sku) SELECT sku, CAST(q AS DOUBLE) AS sku_qty, CAST(ns AS DOUBLE) AS net_sales, CAST(p AS DOUBLE) AS profit_incl_rn, "
    "{r} AS profit_margin FROM s WHERE p < 0"
).format(fact=_FACT, r=_q.RATIO("p", "ns"))

YOY_SKU_GROWTH_SQL = (
    "WITH f AS ({fact}), d AS (SELECT max(sale_date) AS e FROM f), s AS (SELECT sku, "
    "coalesce(sum(CASE WHEN sale_date BETWEEN e - INTERVAL 364 DAY AND e THEN sales_amt + extra_freight - promo_rebate END), 0) AS cur, "
    "coalesce(sum(CASE WHEN sale_date BETWEEN e - INTERVAL 729 DAY AND e - INTERVAL 365 DAY THEN sales_amt + extra_freight - promo_rebate END), 0) AS prev "
    "FROM f, d WHERE sale_date BETWEEN e - INTERVAL 729 DAY AND e GROUP BY sku) "
    "SELECT sku, CAST(cur AS DOUBLE) AS cur_net_sales, CAST(prev AS DOUBLE) AS prev_net_sales, {r} - 1 AS growth FROM s"
).format(fact=_FACT, r=_q.RATIO("cur", "prev"))

NEW_SKU_RAMP_SQL = (
    "WITH f AS ({fact}), d AS (SELECT max(sale_date) AS e FROM f), fs AS (SELECT sku, min(sale_date) AS first_sale FROM f GROUP BY sku) "
    "SELECT fs.sku, fs.first_sale, CAST(coalesce(sum(CASE WHEN f.sale_date <= fs.first_sale + INTERVAL 89 DAY THEN f.sku_qty END), 0) AS DOUBLE) AS units_90d, "
    "CAST(coalesce(sum(CASE WHEN f.sale_date <= fs.first_sale + INTERVAL 89 DAY THEN f.sales_amt + f.extra_freight - f.promo_rebate END), 0) AS DOUBLE) AS net_sales_90d, "
    "CAST(fs.first_sale + INTERVAL 89 DAY AS DATE) <= any_value(d.e) AS complete FROM fs JOIN f USING (sku), d GROUP BY fs.sku, fs.first_sale"
).format(fact=_FACT)
