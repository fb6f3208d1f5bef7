"""Sales, container arrivals and weekly prices of a product as one timeline."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.functions import cells_sql as q
from skumargin.functions import money
from skumargin.operators.arrivals import CONTAINER_MERGE_SQL
from skumargin.operators.pnl import NS_PARTS
from skumargin.operators.prices import week_start
from skumargin.operators.prices_sql import WEEKLY_PRICE_VS_SALES_SQL
from skumargin.operators.snapshot import only_skus


def product_timeline(fact: DataFrame, containers: DataFrame, history: DataFrame, skus: Iterable[str] | None = None) -> DataFrame:
    """One row per SKU, date and kind of event, for the requested SKUs (all when None).

    ``sale``: units and net sales of the day. ``arrival``: units that came in.
    ``price``: the week's stock as units and its price as amount; of several
    points of a week the last one counts.
    """
    sales = only_skus(fact, skus).groupBy("sku", F.col("sale_date").alias("event_date")).agg(
        F.sum("sku_qty").cast("double").alias("units"), F.sum(money.net_sales(*NS_PARTS)).cast("double").alias("amount")
    )
    arrivals = only_skus(containers, skus).where(F.col("inbound_time").isNotNull()).groupBy("sku", F.col("inbound_time").alias("event_date")).agg(
        F.sum("qty").alias("units"), F.lit(None).cast("double").alias("amount")
    )
    points = only_skus(history, skus).withColumn("event_date", week_start()).where("event_date IS NOT NULL AND (stock IS NOT NULL OR price IS NOT NULL)")
    prices = points.groupBy("sku", "event_date").agg(F.max_by(F.struct("stock", "price"), "sequence").alias("p"))
    prices = prices.select("sku", "event_date", F.col("p.stock").alias("units"), F.col("p.price").alias("amount"))
    kinds = {"sale": sales, "arrival": arrivals, "price": prices}
    one, two, three = (rows.select("sku", "event_date", F.lit(kind).alias("kind"), "units", "amount") for kind, rows in kinds.items())
    return one.union(two).union(three)


# Reference SQL (DuckDB).
PRODUCT_TIMELINE_SQL = (
    "SELECT sku, sale_date AS event_date, 'sale' AS kind, CAST(sum(sku_qty) AS DOUBLE) AS units, "
    "CAST(sum(sales_amt + extra_freight - promo_rebate) AS DOUBLE) AS amount FROM ({fact}) GROUP BY sku, sale_date UNION ALL "
    "SELECT sku, inbound_time, 'arrival', sum(qty), NULL FROM ({con}) WHERE inbound_time IS NOT NULL GROUP BY sku, inbound_time UNION ALL "
    "SELECT sku, week_start, 'price', stock, price FROM (SELECT *, row_number() OVER (PARTITION BY sku, week_start ORDER BY sequence DESC) AS rn "
    "FROM ({weekly}) WHERE stock IS NOT NULL OR price IS NOT NULL) WHERE rn = 1"
).format(fact=q.SALES_FACT_SQL, con=CONTAINER_MERGE_SQL, weekly=WEEKLY_PRICE_VS_SALES_SQL)
