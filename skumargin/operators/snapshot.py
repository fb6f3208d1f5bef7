"""The product card per SKU and the flat sales export behind the dashboard."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.constants import PNL_MEASURES, WHITESPACE_CHARS
from skumargin.sources.sheets import ROW_NO


def sku_snapshot(universe: DataFrame, inventory: DataFrame, master: DataFrame, images: DataFrame,
                 first: DataFrame, latest: DataFrame) -> DataFrame:
    """Title, images, grade, stock, cost, arrivals, category and brand of every SKU.

    Grade comes from the inventory report unless blank or 0, then from the
    master; brand from the inventory report unless blank, then from the
    image sheet; cost from the inventory report, then the master.
    """
    i = inventory.selectExpr(
        "sku", "grade_level AS i_grade", "estimated_months_to_sell", "daily_average_sales", "stock_on_hand",
        "cogs AS i_cogs", "main_category AS category", "subcategory", "brand AS i_brand",
    )
    m = master.selectExpr("sku", "grade AS m_grade", "cogs AS m_cogs")
    p = images.selectExpr("sku", "title", "image_url", "image_urls", "brand AS p_brand")
    f = first.selectExpr("sku", "first_arrival")
    la = latest.selectExpr("sku", "latest_arrival AS last_arrival")
    joined = (
        universe.join(i, "sku", "left")
        .join(m, "sku", "left")
        .join(p, "sku", "left")
        .join(f, "sku", "left")
        .join(la, "sku", "left")
    )
    return joined.selectExpr(
        "sku",
        "coalesce(title, '') AS title",
        "coalesce(image_url, '') AS image_url",
        "coalesce(image_urls, CAST(array() AS ARRAY<STRING>)) AS image_urls",
        "coalesce(nullif(i_grade, 0D), m_grade) AS grade",
        "estimated_months_to_sell",
        "daily_average_sales",
        "stock_on_hand",
        "coalesce(i_cogs, m_cogs) AS cogs",
        "first_arrival",
        "last_arrival",
        "category",
        "subcategory",
        "coalesce(nullif(i_brand, ''), p_brand) AS brand",
    )


def only_skus(rows: DataFrame, skus: Iterable[str] | None) -> DataFrame:
    """The rows of the requested SKUs (all when None); the request is
    normalised like the data, so case and padding do not matter."""
    if skus is None:
        return rows
    return rows.where(F.col("sku").isin(sorted({s.strip(WHITESPACE_CHARS).upper() for s in skus if s and s.strip(WHITESPACE_CHARS)})))


def sales_detail(fact: DataFrame, skus: Iterable[str] | None = None) -> DataFrame:
    """Every cleaned sales line of the requested SKUs (see ``only_skus``)."""
    return only_skus(fact, skus).select(
        ROW_NO,
        "sku",
        "sale_date",
        F.coalesce(F.col("platform"), F.lit("")).alias("platform"),
        *[F.col(m).cast("double").alias(m) for m in PNL_MEASURES],
    )
