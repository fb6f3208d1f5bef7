"""The product list: catalog, search, SKU universe and data set health.

* ``sku_universe``: every SKU known to sales, master, inventory or images.
* ``sku_catalog``: every SKU of master, inventory or images with its display
  label, title and category.
* ``catalog_search``: the first matches of a text search in SKU order, plus
  the number of all matches.
* ``dataset_meta``: date span, product and sales-line counts, last update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skumargin.constants import CATALOG_SEARCH_LIMIT, WHITESPACE_CHARS


def sku_universe(*tables: DataFrame) -> DataFrame:
    """Distinct SKUs over the given tables (each has a ``sku`` column)."""
    skus = [t.select("sku") for t in tables]
    out = skus[0]
    for s in skus[1:]:
        out = out.unionByName(s)
    return out.where(F.col("sku").isNotNull()).distinct()


def sku_catalog(master: DataFrame, inventory: DataFrame, images: DataFrame) -> DataFrame:
    """Every SKU of the master, inventory and image tables with label, title and category."""
    keys = sku_universe(master, inventory, images)
    joined = keys.join(images.select("sku", "title"), "sku", "left").join(
        inventory.select("sku", "main_category"), "sku", "left"
    )
    title = F.coalesce(F.col("title"), F.lit(""))
    return joined.select(
        "sku",
        F.when(title != "", F.concat(F.col("sku"), F.lit(" - "), title)).otherwise(F.col("sku")).alias("label"),
        title.alias("title"),
        F.coalesce(F.col("main_category"), F.lit("")).alias("category"),
    )


def search_matches(catalog: DataFrame, query: str) -> DataFrame:
    """Catalog rows whose label contains the query text, ignoring case (plain
    substring: ``%`` and ``_`` are ordinary characters)."""
    needle = (query or "").strip(WHITESPACE_CHARS).lower()
    if not needle:
        return catalog
    return catalog.where(F.lower(F.col("label")).contains(F.lit(needle)))


def catalog_search(catalog: DataFrame, query: str, limit: int = CATALOG_SEARCH_LIMIT) -> DataFrame:
    """First ``limit`` matches in SKU order, numbered from 1, with the total match count.

    The limit is a per-partition top-k merged on one task (never a full
    sort); the total is a separate count over the matches.
    """
    matches = search_matches(catalog, query)
    total: Column = matches.agg(F.count(F.lit(1))).scalar()
    top = matches.orderBy("sku").limit(limit)
    position = F.row_number().over(Window.orderBy("sku")).cast("int")
    return top.select(
        position.alias("position"), "sku", "label", "title", "category", total.cast("bigint").alias("total")
    )


def dataset_meta(fact: DataFrame, catalog: DataFrame, last_update: Column | None = None) -> DataFrame:
    """One row: first and last sale date, catalog size, sales line count, last update (UTC)."""
    sales = fact.agg(
        F.min("sale_date").alias("data_start"),
        F.max("sale_date").alias("data_end"),
        F.count(F.lit(1)).alias("sales_rows"),
    )
    sku_count = catalog.agg(F.count(F.lit(1))).scalar()
    stamp = last_update if last_update is not None else F.current_timestamp()
    return sales.select(
        "data_start",
        "data_end",
        sku_count.cast("bigint").alias("sku_count"),
        F.col("sales_rows").cast("bigint").alias("sales_rows"),
        stamp.cast("timestamp").alias("last_update"),
    )
