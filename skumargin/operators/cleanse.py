"""Cleansing of the raw sheet exports into typed tables.

* ``sales_fact``: typed sales lines with exact decimal measures, the input of
  every sales report.
* ``clean_sales``: the same lines as exported, measures as doubles.
* ``rejected_sales``: the lines ``sales_fact`` drops, with the reason.
* ``latest_by_key``: one row per key from the line entered last.
* ``sku_master_table``: the product master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.constants import SALES_MEASURES
from skumargin.functions import cells
from skumargin.functions import cells_sql as q
from skumargin.sources.sheets import ROW_NO, fill_missing


def _typed_sales(raw: DataFrame, measure) -> DataFrame:
    """Sales lines with a SKU and a readable date, each measure cell read by ``measure``."""
    raw = fill_missing(raw, SALES_MEASURES, "0")
    typed = raw.select(
        F.col(ROW_NO),
        cells.parse_date("sale_date").alias("sale_date"),
        cells.text("platform_name").alias("platform"),
        cells.sku_key("sku_code").alias("sku"),
        *[measure(m).alias(m) for m in SALES_MEASURES],
    )
    return typed.where(F.col("sku").isNotNull() & F.col("sale_date").isNotNull())


def sales_fact(raw: DataFrame) -> DataFrame:
    """Sales lines with a SKU and a readable date; measures as exact decimals.

    Missing measure columns (older exports) read as 0. Repeated lines stay
    separate rows: each line is one sale as entered.
    """
    return _typed_sales(raw, cells.exact_or_zero)


def clean_sales(raw: DataFrame) -> DataFrame:
    """The typed sales fact table as written: measures as doubles."""
    return _typed_sales(raw, lambda m: cells.number(m, 0.0))


def with_sale_month(fact: DataFrame) -> DataFrame:
    """Adds the ``sale_month`` partition column (``yyyy-MM``)."""
    return fact.withColumn("sale_month", F.date_format("sale_date", "yyyy-MM"))


def rejected_sales(raw: DataFrame) -> DataFrame:
    """Sales lines without a SKU or a readable date, with the reason and raw cells."""
    sku = cells.sku_key("sku_code")
    sale_date = cells.parse_date("sale_date")
    reason = F.when(sku.isNull(), F.lit("missing_sku")).when(sale_date.isNull(), F.lit("bad_date"))
    return (
        raw.select(F.col(ROW_NO), reason.alias("reason"), F.col("sku_code"), F.col("sale_date"))
        .where(F.col("reason").isNotNull())
    )


def latest_by_key(df: DataFrame, key: str, order: str = ROW_NO) -> DataFrame:
    """One row per non-null ``key``: the whole row with the greatest ``order``.

    Written as an aggregate (``max_by`` of the row struct) rather than a
    window, so a key with many lines is combined map-side before the shuffle.
    Blank cells of the winning line stay blank.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_last"))
        .select(key, *["_last.{}".format(c) for c in others])
    )


def sku_master_lines(raw: DataFrame) -> DataFrame:
    """Cleaned lines of the SKU sheet, one per line with a SKU."""
    return raw.select(
        cells.sku_key("sku_master").alias("sku"),
        F.col(ROW_NO),
        cells.parse_date("first_arrival_date").alias("first_arrival_date"),
        cells.number("cogs").alias("cogs"),
        cells.number("grade").alias("grade"),
    ).where(F.col("sku").isNotNull())


def sku_master_table(raw: DataFrame) -> DataFrame:
    """Product master: per SKU the values of its last line on the SKU sheet."""
    return latest_by_key(sku_master_lines(raw), "sku").drop(ROW_NO)


# Reference SQL (DuckDB, over the raw sheet views) for the reports above.

CLEAN_SALES_SQL = (
    "SELECT row_no, sale_date, platform, sku, {} FROM ({})".format(
        ", ".join("CAST({0} AS DOUBLE) AS {0}".format(m) for m in q.MEASURES), q.SALES_FACT_SQL
    )
)

REJECTED_SALES_ROWS_SQL = (
    "SELECT row_no, CASE WHEN {k} IS NULL THEN 'missing_sku' ELSE 'bad_date' END AS reason, "
    "sku_code, sale_date FROM platform_sales WHERE {k} IS NULL OR {d} IS NULL"
).format(k=q.K("sku_code"), d=q.D("sale_date"))

SKU_MASTER_LINES_SQL = (
    "SELECT {k} AS sku, row_no, {d} AS first_arrival_date, {c} AS cogs, {g} AS grade "
    "FROM sku_sheet WHERE {k} IS NOT NULL"
).format(k=q.K("sku_master"), d=q.D("first_arrival_date"), c=q.N("cogs"), g=q.N("grade"))

SKU_MASTER_TABLE_SQL = (
    "SELECT sku, first_arrival_date, cogs, grade FROM ("
    "SELECT *, row_number() OVER (PARTITION BY sku ORDER BY row_no DESC) AS rn FROM ({})) WHERE rn = 1"
).format(SKU_MASTER_LINES_SQL)
