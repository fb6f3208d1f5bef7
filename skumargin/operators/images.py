"""Listing images and listing numbers.

* ``product_images_table``: per SKU its title, brand, preferred image and the
  ordered distinct list of image links (last sheet line of a SKU wins).
* ``listing_to_sku``: every listing number of the image and price sheets with
  the SKU it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.functions import cells
from skumargin.functions import cells_sql as q
from skumargin.operators.cleanse import latest_by_key
from skumargin.sources.sheets import ROW_NO


def image_lines(raw_images: DataFrame) -> DataFrame:
    """Image sheet lines keyed by SKU (explicit SKU cell, else the listing number)."""
    return raw_images.select(
        cells.sku_or_listing("image_sku", "inventory_number").alias("sku"),
        F.col(ROW_NO),
        cells.text("auction_title").alias("title"),
        cells.text("brand").alias("brand"),
        F.col("white_bg_image"),
        F.col("picture_urls"),
    ).where(F.col("sku").isNotNull())


def product_images_table(raw_images: DataFrame) -> DataFrame:
    """Per SKU: title, brand, preferred image link and all image links in order."""
    last = latest_by_key(image_lines(raw_images), "sku")
    urls = cells.image_urls("white_bg_image", "picture_urls")
    return last.select("sku", "title", "brand", urls.alias("image_urls")).select(
        "sku", "title", "brand", F.get("image_urls", 0).alias("image_url"), "image_urls"
    )


def listing_to_sku(raw_images: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Distinct listing numbers of both sheets with the SKU each names."""
    listings = (
        raw_images.select(cells.text("inventory_number").alias("listing"))
        .unionByName(raw_prices.select(cells.text("c001").alias("listing")))
        .where(F.col("listing").isNotNull())
        .distinct()
    )
    return listings.select("listing", cells.listing_sku("listing").alias("sku"))


# Reference SQL (DuckDB).

LISTING_TO_SKU_SQL = (
    "SELECT listing, {l} AS sku FROM (SELECT DISTINCT listing FROM (SELECT {a} AS listing FROM image_sheet "
    "UNION ALL SELECT {b} AS listing FROM price_change) WHERE listing IS NOT NULL)"
).format(l=q.L("listing"), a=q.T("inventory_number"), b=q.T("c001"))
