"""Where stock came from and what to order next.

* ``stock_ageing``: stock on hand by the container arrival it came from.
* ``stock_reorder_plan``: units to order so that stock covers the supplier's
  lead time plus the demand forecast.
* ``supplier_scorecard``: delivery times, open orders and results per supplier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skumargin.functions import cells, money
from skumargin.functions import cells_sql as q
from skumargin.operators.arrivals import CONTAINER_MERGE_SQL
from skumargin.operators.freight import FREIGHT_TABLE_SQL
from skumargin.operators.inventory import inventory_table_sql
from skumargin.operators.pnl import NS_PARTS, data_end
from skumargin.sources.sheets import ROW_NO

HORIZON_DAYS = 30
OPEN_STATUS = "open"


def _exact(name: str):
    return F.expr(cells.exact_sql(cells.ident(name)))


def stock_ageing(inventory: DataFrame, containers: DataFrame, fact: DataFrame) -> DataFrame:
    """Units of each SKU's stock by inbound date, their age and cost value.

    Older goods sell first, so stock is what arrived last: from the latest
    arrival back, each holds the lesser of its quantity and the stock not yet
    placed. Stock beyond all arrivals has no inbound date. Ages count to the
    last sale date of the data; later and undated arrivals do not count.
    """
    as_of = data_end(fact)
    arrived = (
        containers.where((F.col("qty") > 0) & (F.col("inbound_time") <= as_of))
        .groupBy("sku", "inbound_time")
        .agg(F.sum(_exact("qty")).alias("qty"))
    )
    # Older arrivals wait behind all later ones; the last row of a SKU takes what is left.
    later = Window.partitionBy("sku").orderBy(F.desc("inbound_time"))
    queued = arrived.select("sku", "inbound_time", "qty", (F.sum("qty").over(later) - F.col("qty")).alias("before"))
    beyond = arrived.groupBy("sku").agg(F.sum("qty").alias("before")).select(
        "sku", F.lit(None).cast("date").alias("inbound_time"), F.lit(None).cast(queued.schema["qty"].dataType).alias("qty"), "before"
    )
    stocked = inventory.where(F.col("stock_on_hand") > 0).select("sku", _exact("stock_on_hand").alias("stock"), "cogs")
    placed = stocked.join(queued.unionByName(beyond), "sku", "left").withColumn(
        "units", F.least(F.col("qty"), F.col("stock") - F.coalesce("before", F.lit(0)))
    )
    units = F.col("units").cast("double")
    return placed.where("units > 0").select(
        "sku", "inbound_time", units.alias("units"), F.datediff(as_of, "inbound_time").alias("age_days"), (units * F.col("cogs")).alias("stock_value")
    )


def order_lines(raw_orders: DataFrame) -> DataFrame:
    """Cleaned lines of the supplier order sheet, one per line with a SKU."""
    return raw_orders.select(
        ROW_NO,
        cells.text("supplier").alias("supplier"),
        cells.sku_key("sku").alias("sku"),
        cells.text("invoice_number").alias("invoice_number"),
        cells.parse_date("order_date").alias("order_date"),
        cells.exact_or_zero("order_qty").alias("order_qty"),
        F.lower(cells.text("order_status")).alias("status"),
    ).where(F.col("sku").isNotNull())


def lead_times(orders: DataFrame, containers: DataFrame, *by: str) -> DataFrame:
    """Days from the first order to the first arrival of each SKU and invoice (and ``by``);
    shipments without both dates, or that arrived before they were ordered, are left out."""
    keys = ["sku", "invoice_number"]
    ordered = orders.where(F.col("invoice_number").isNotNull()).groupBy(*by, *keys).agg(F.min("order_date").alias("ordered"))
    arrived = containers.where(F.col("invoice_number").isNotNull()).groupBy(*keys).agg(F.min("inbound_time").alias("arrived"))
    days = F.datediff("arrived", "ordered")
    return ordered.join(arrived, keys).select(*by, "sku", days.alias("days")).where("days >= 0")


def stock_reorder_plan(inventory: DataFrame, orders: DataFrame, containers: DataFrame, forecast: DataFrame) -> DataFrame:
    """Units to order per SKU. ``forecast`` (sku, forecast_units) covers ``HORIZON_DAYS``.

    ``order_units`` is the least whole number with which stock and open orders
    cover the forecast over the lead time plus the horizon. A SKU's lead time is
    the median of its shipments', else that of all shipments.
    """
    leads = lead_times(orders, containers)
    own = leads.groupBy("sku").agg(F.median("days").alias("own_days"))
    on_order = orders.where(F.col("status") == OPEN_STATUS).groupBy("sku").agg(F.sum("order_qty").cast("double").alias("on_order"))
    skus = inventory.select("sku").union(forecast.select("sku")).distinct()
    joined = (
        skus.join(inventory.select("sku", "stock_on_hand"), "sku", "left")
        .join(on_order, "sku", "left")
        .join(own, "sku", "left")
        .join(forecast, "sku", "left")
        .select(
            "sku",
            "stock_on_hand",
            F.coalesce("on_order", F.lit(0.0)).alias("on_order"),
            F.coalesce("own_days", leads.agg(F.median("days")).scalar()).alias("lead_days"),
            F.greatest(F.coalesce("forecast_units", F.lit(0.0)), F.lit(0.0)).alias("forecast_units"),
        )
    )
    needed = F.col("forecast_units") * (1 + F.col("lead_days") / float(HORIZON_DAYS))
    missing = F.ceil(needed - F.col("stock_on_hand") - F.col("on_order"))
    return joined.withColumn("order_units", F.when(missing.isNotNull(), F.greatest(missing, F.lit(0))).cast("bigint"))


def supplier_scorecard(orders: DataFrame, containers: DataFrame, fact: DataFrame, days: int = 365) -> DataFrame:
    """Per supplier: its orders, delivery times and the sales of its SKUs over the data's last ``days`` days.

    Cancelled orders do not count. A SKU belongs to the supplier it was last
    ordered from; ``slow_lead_days`` is met by nine deliveries in ten.
    """
    placed = orders.where(F.col("supplier").isNotNull() & ~F.col("status").eqNullSafe(F.lit("cancelled")))
    totals = placed.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.coalesce(F.sum(F.when(F.col("status") == OPEN_STATUS, F.col("order_qty"))).cast("double"), F.lit(0.0)).alias("open_units"),
    )
    leads = lead_times(placed, containers, "supplier").groupBy("supplier").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.median("days").alias("lead_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days)").cast("double").alias("slow_lead_days"),
    )
    owners = placed.groupBy("sku").agg(F.max_by("supplier", F.struct("order_date", ROW_NO)).alias("supplier"))
    ns = F.sum(money.net_sales(*NS_PARTS)).alias("ns")
    sold = fact.where(F.col("sale_date") > F.date_sub(data_end(fact), days)).groupBy("sku").agg(
        ns, F.sum("profit_incl_rn").alias("profit"), F.sum(F.col("refund_amt") + F.col("resend_amt")).alias("returns")
    )
    results = owners.join(sold, "sku", "left").groupBy("supplier").agg(
        F.count(F.lit(1)).alias("skus"), *[F.sum(c).alias(c) for c in ("ns", "profit", "returns")]
    )
    joined = totals.join(leads, "supplier", "left").join(results, "supplier", "left")
    return joined.select(
        "supplier",
        "order_lines",
        "open_units",
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
        "lead_days",
        "slow_lead_days",
        F.coalesce("skus", F.lit(0)).alias("skus"),
        F.coalesce(F.col("ns").cast("double"), F.lit(0.0)).alias("net_sales"),
        F.coalesce(F.col("profit").cast("double"), F.lit(0.0)).alias("profit"),
        money.ratio("returns", "ns").alias("return_pct"),
    )


# Reference SQL (DuckDB): each arrival's units from running totals of all arrivals.
STOCK_AGEING_SQL = (
    "WITH s AS (SELECT max({sale}) AS as_of FROM platform_sales WHERE {sku} IS NOT NULL), i AS ({inv}), "
    "a AS (SELECT sku, inbound_time, sum(qty) AS qty FROM ({con}), s WHERE qty > 0 AND inbound_time <= as_of GROUP BY ALL), "
    "r AS (SELECT sku, inbound_time, qty, coalesce(sum(qty) OVER (PARTITION BY sku ORDER BY inbound_time DESC "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM a), "
    "u AS (SELECT i.sku, r.inbound_time, least(r.qty, i.stock_on_hand - r.before) AS units, i.cogs FROM i JOIN r USING (sku) "
    "UNION ALL SELECT i.sku, NULL, i.stock_on_hand - coalesce((SELECT sum(qty) FROM a WHERE a.sku = i.sku), 0), i.cogs FROM i) "
    "SELECT u.sku, inbound_time, units, CAST(date_diff('day', inbound_time, as_of) AS INTEGER) AS age_days, units * u.cogs AS stock_value "
    "FROM u JOIN i USING (sku), s WHERE units > 1e-9 AND i.stock_on_hand > 0"
).format(sale=q.D("sale_date"), sku=q.K("sku_code"), inv=inventory_table_sql(FREIGHT_TABLE_SQL), con=CONTAINER_MERGE_SQL)


def _scorecard_sql() -> str:
    orders = (
        "SELECT row_no, {s} AS supplier, {k} AS sku, {i} AS invoice_number, {d} AS order_date, {n} AS order_qty, lower({t}) AS status "
        "FROM supplier_order_sheet WHERE {s} IS NOT NULL AND {k} IS NOT NULL AND lower({t}) IS DISTINCT FROM 'cancelled'"
    ).format(s=q.T("supplier"), k=q.K("sku"), i=q.T("invoice_number"), d=q.D("order_date"), n=q.N0("order_qty"), t=q.T("order_status"))
    return (
        "WITH o AS ({orders}), c AS (SELECT sku, invoice_number, min(inbound_time) AS arrived FROM ({con}) GROUP BY ALL), "
        "d AS (SELECT supplier, sku, invoice_number, min(order_date) AS ordered FROM o GROUP BY ALL), "
        "l AS (SELECT supplier, count(*) AS deliveries, CAST(median(days) AS DOUBLE) AS lead_days, CAST(quantile_disc(days, 0.9) AS DOUBLE) AS slow_lead_days "
        "FROM (SELECT supplier, date_diff('day', ordered, arrived) AS days FROM d JOIN c USING (sku, invoice_number)) WHERE days >= 0 GROUP BY supplier), "
        "w AS (SELECT sku, supplier FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY order_date DESC NULLS LAST, row_no DESC) AS rn FROM o) WHERE rn = 1), "
        "f AS ({fact}), p AS (SELECT supplier, count(DISTINCT w.sku) AS skus, sum(sales_amt + extra_freight - promo_rebate) AS ns, "
        "sum(profit_incl_rn) AS profit, sum(refund_amt + resend_amt) AS returns FROM w LEFT JOIN (SELECT * FROM f WHERE sale_date >= "
        "(SELECT max(sale_date) FROM f) - INTERVAL 364 DAY) s ON s.sku = w.sku GROUP BY supplier) "
        "SELECT supplier, count(*) AS order_lines, CAST(coalesce(sum(order_qty) FILTER (status = 'open'), 0) AS DOUBLE) AS open_units, "
        "coalesce(any_value(deliveries), 0) AS deliveries, any_value(lead_days) AS lead_days, any_value(slow_lead_days) AS slow_lead_days, "
        "coalesce(any_value(skus), 0) AS skus, CAST(coalesce(any_value(ns), 0) AS DOUBLE) AS net_sales, CAST(coalesce(any_value(profit), 0) AS DOUBLE) AS profit, "
        "{ratio} AS return_pct FROM o LEFT JOIN l USING (supplier) LEFT JOIN p USING (supplier) GROUP BY supplier"
    ).format(orders=orders, con=CONTAINER_MERGE_SQL, fact=q.SALES_FACT_SQL, ratio=q.RATIO("any_value(returns)", "any_value(ns)"))


SUPPLIER_SCORECARD_SQL = _scorecard_sql()
