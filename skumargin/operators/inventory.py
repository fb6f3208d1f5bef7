"""Stock position: the inventory table and the stock reports built on it.

* ``inventory_table``: the inventory report, one row per SKU (last line
  wins), with the SKU's suggested freight attached.
* ``inventory_value_by_category``: units and cost value of stock per category.
* ``stock_cover``: days of stock left at the last 31 days' selling rate.
* ``dead_stock``: stocked SKUs that sold nothing in the last 90 days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.functions import cells
from skumargin.functions import cells_sql as q
from skumargin.operators.cleanse import latest_by_key
from skumargin.sources.sheets import ROW_NO

INVENTORY_TEXT = ("main_category", "subcategory", "brand")
INVENTORY_NUMBERS = ("grade_level", "estimated_months_to_sell", "daily_average_sales")


def inventory_lines(raw_inventory: DataFrame) -> DataFrame:
    """Cleaned lines of the inventory report, one per line with a SKU."""
    return raw_inventory.select(
        cells.sku_key("product_sku").alias("sku"),
        F.col(ROW_NO),
        *[cells.text(c).alias(c) for c in INVENTORY_TEXT],
        *[cells.number(c).alias(c) for c in INVENTORY_NUMBERS],
        cells.number("total_inventory_qty").alias("stock_on_hand"),
        cells.number("cogs").alias("cogs"),
    ).where(F.col("sku").isNotNull())


def inventory_table(raw_inventory: DataFrame, freight: DataFrame) -> DataFrame:
    """Inventory per SKU with the freight table's suggested freight."""
    last = latest_by_key(inventory_lines(raw_inventory), "sku").drop(ROW_NO)
    return last.join(freight.select("sku", "suggested_freight"), "sku", "left")


def inventory_value_by_category(inventory: DataFrame) -> DataFrame:
    """Per category: SKUs, stocked SKUs, units on hand and their cost value."""
    stock, cogs = F.col("stock_on_hand"), F.col("cogs")
    return (
        inventory.withColumn("category", F.coalesce("main_category", F.lit("-")))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("skus"),
            F.count(F.when(stock > 0, 1)).alias("stocked_skus"),
            F.coalesce(F.sum(stock), F.lit(0.0)).alias("units"),
            F.coalesce(F.sum(stock * cogs), F.lit(0.0)).alias("stock_value"),
            F.coalesce(F.sum(F.when(cogs.isNull(), stock)), F.lit(0.0)).alias("unvalued_units"),
        )
    )


def units_in_window(fact: DataFrame, days_back: int, positive_only: bool = False) -> DataFrame:
    """Per SKU, exact units over the data set's last ``days_back + 1`` dates."""
    end = fact.agg(F.max("sale_date")).scalar()
    rows = fact.where(F.col("sale_date").between(F.date_sub(end, days_back), end))
    if positive_only:
        rows = rows.where(F.col("sku_qty") > 0)
    return rows.groupBy("sku").agg(F.sum("sku_qty").alias("units"))


def stock_cover(inventory: DataFrame, fact: DataFrame) -> DataFrame:
    """Days current stock lasts at the rate sold over the last 31 days of the data."""
    units = units_in_window(fact, 30)
    joined = inventory.select("sku", "stock_on_hand").join(units, "sku", "left")
    units_31d = F.coalesce(F.col("units").cast("double"), F.lit(0.0))
    daily_rate = units_31d / 31.0
    return joined.select(
        "sku",
        "stock_on_hand",
        units_31d.alias("units_31d"),
        daily_rate.alias("daily_rate"),
        F.when(F.col("stock_on_hand").isNotNull() & (daily_rate > 0), F.col("stock_on_hand") / daily_rate).alias(
            "cover_days"
        ),
    )


def dead_stock(inventory: DataFrame, fact: DataFrame) -> DataFrame:
    """Stocked SKUs with no units sold in the last 90 days, and the cost tied up."""
    recent = units_in_window(fact, 89, positive_only=True).select("sku")
    last_sale = fact.where(F.col("sku_qty") > 0).groupBy("sku").agg(F.max("sale_date").alias("last_sale_date"))
    stocked = inventory.where(F.col("stock_on_hand") > 0).select("sku", "stock_on_hand", "cogs")
    return (
        stocked.join(recent, "sku", "left_anti")
        .join(last_sale, "sku", "left")
        .select(
            "sku",
            "stock_on_hand",
            "last_sale_date",
            "cogs",
            (F.col("stock_on_hand") * F.col("cogs")).alias("stock_value"),
        )
    )


# Reference SQL (DuckDB).

INVENTORY_LINES_SQL = (
    "SELECT {k} AS sku, row_no, {mc} AS main_category, {sc} AS subcategory, {br} AS brand, {gl} AS grade_level, "
    "{em} AS estimated_months_to_sell, {da} AS daily_average_sales, {st} AS stock_on_hand, {cg} AS cogs "
    "FROM inventory_report WHERE {k} IS NOT NULL"
).format(
    k=q.K("product_sku"),
    mc=q.T("main_category"),
    sc=q.T("subcategory"),
    br=q.T("brand"),
    gl=q.N("grade_level"),
    em=q.N("estimated_months_to_sell"),
    da=q.N("daily_average_sales"),
    st=q.N("total_inventory_qty"),
    cg=q.N("cogs"),
)


def inventory_table_sql(freight_table_sql: str) -> str:
    return (
        "SELECT l.sku, main_category, subcategory, brand, grade_level, estimated_months_to_sell, daily_average_sales, "
        "stock_on_hand, cogs, f.suggested_freight FROM (SELECT * FROM (SELECT *, row_number() OVER "
        "(PARTITION BY sku ORDER BY row_no DESC) rn FROM ({lines})) WHERE rn = 1) l LEFT JOIN ({f}) f ON l.sku = f.sku"
    ).format(lines=INVENTORY_LINES_SQL, f=freight_table_sql)
