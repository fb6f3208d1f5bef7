"""Every report as a function of ``(spark, root)``.

``root`` is a folder holding the sheet exports (``platform_sales.parquet``,
``sku_sheet.parquet``, ...). Each function returns a lazy DataFrame; nothing
runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumargin.constants import PERIOD_RECENT, PERIOD_YEAR
from skumargin.functions import cells
from skumargin.operators import (
    approx,
    arrivals,
    catalog,
    drivers,
    freight,
    images,
    inventory,
    models,
    pnl,
    prices,
    quality,
    snapshot,
    stock,
    trend,
    unreadable,
    whatif,
)
from skumargin.operators import cleanse
from skumargin.plans.workbook import Workbook
from skumargin.session import checkpoint_root
from skumargin.sources import versions


def _wb(spark: SparkSession, root: str) -> Workbook:
    return Workbook(spark, root)


# Cleansing and table builds.


def _written(table: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write a table as a new committed version under the shared checkpoint folder, and read it back."""
    spark = table.sparkSession
    table_dir = "{}/reports/{}".format(checkpoint_root(spark), name)
    version = versions.new_version(spark, table_dir)
    rows = table.hint("rebalance", partition_by) if partition_by else table
    path = versions.write_version(rows, table_dir, version, partition_by=partition_by)
    versions.commit(spark, table_dir, version)
    return spark.read.schema(table.schema).parquet(path)


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales table, written partitioned by sale month."""
    return _written(cleanse.with_sale_month(_wb(spark, root).clean_sales()), "sales", "sale_month").drop("sale_month")


def rejected_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rejected sales lines, written to a quarantine folder."""
    return _written(_wb(spark, root).rejected_sales(), "rejected_sales")


def sku_master_table(spark: SparkSession, root: str) -> DataFrame:
    return _wb(spark, root).sku_master()


def freight_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _wb(spark, root).freight_metrics()


def freight_table(spark: SparkSession, root: str) -> DataFrame:
    return _wb(spark, root).freight()


def inventory_table(spark: SparkSession, root: str) -> DataFrame:
    return _wb(spark, root).inventory()


def container_merge(spark: SparkSession, root: str) -> DataFrame:
    return _wb(spark, root).containers()


def arrived_containers(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.arrived_containers(_wb(spark, root).raw("arrival_sheet"))


def product_images_table(spark: SparkSession, root: str) -> DataFrame:
    return _wb(spark, root).images()


def listing_to_sku(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return images.listing_to_sku(wb.raw("image_sheet"), wb.raw("price_change"))


# Platform profit and loss.


def platform_pnl_lifetime(spark: SparkSession, root: str) -> DataFrame:
    return pnl.lifetime_platform_pnl(_wb(spark, root).sales_fact())


def platform_pnl_recent(spark: SparkSession, root: str) -> DataFrame:
    return pnl.single_period_pnl(_wb(spark, root).sales_fact(), PERIOD_RECENT)


def platform_pnl_year(spark: SparkSession, root: str) -> DataFrame:
    return pnl.single_period_pnl(_wb(spark, root).sales_fact(), PERIOD_YEAR)


def period_platform_pnl(spark: SparkSession, root: str) -> DataFrame:
    return pnl.period_platform_pnl(_wb(spark, root).sales_fact())


def range_platform_pnl(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return pnl.range_platform_pnl(_wb(spark, root).sales_fact(), start, end)


def period_summary(spark: SparkSession, root: str) -> DataFrame:
    return pnl.period_summary(_wb(spark, root).sales_fact())


def period_ranges(spark: SparkSession, root: str) -> DataFrame:
    return pnl.period_ranges(_wb(spark, root).sales_fact())


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return trend.monthly_trend(_wb(spark, root).sales_fact())


def sales_detail(spark: SparkSession, root: str, skus=None) -> DataFrame:
    return snapshot.sales_detail(_wb(spark, root).sales_fact(), skus)


def platform_monthly_pnl(spark: SparkSession, root: str) -> DataFrame:
    return pnl.platform_monthly_pnl(_wb(spark, root).sales_fact())


def profit_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return drivers.profit_change_drivers(wb.sales_fact(), wb.categories())


def freight_accuracy_by_platform(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return drivers.freight_accuracy(wb.sales_fact(), wb.suggested_freight())


def category_pnl(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return pnl.group_year_pnl(wb.sales_fact(), wb.categories(), "category")


def brand_pnl(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return pnl.group_year_pnl(wb.sales_fact(), wb.brands(), "brand")


def top_skus_by_profit(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return pnl.top_skus_by_profit(wb.sales_fact(), wb.categories(), "category")


def loss_making_skus(spark: SparkSession, root: str) -> DataFrame:
    return pnl.loss_making_skus(_wb(spark, root).sales_fact())


def platform_share(spark: SparkSession, root: str) -> DataFrame:
    return pnl.platform_share(_wb(spark, root).sales_fact())


def yoy_sku_growth(spark: SparkSession, root: str) -> DataFrame:
    return pnl.yoy_sku_growth(_wb(spark, root).sales_fact())


def new_sku_ramp(spark: SparkSession, root: str) -> DataFrame:
    return pnl.new_sku_ramp(_wb(spark, root).sales_fact())


def rolling_31d_sku_sales(spark: SparkSession, root: str) -> DataFrame:
    return trend.rolling_sku_sales(_wb(spark, root).sales_fact(), 31)


def sales_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return trend.sales_anomalies(_wb(spark, root).sales_fact())


# Prices.


def price_points(spark: SparkSession, root: str) -> DataFrame:
    return _wb(spark, root).price_points()


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """The merged price history, written as a table."""
    return _written(_wb(spark, root).price_history(), "price_history")


def price_moves(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_moves(_wb(spark, root).price_history())


def current_price(spark: SparkSession, root: str) -> DataFrame:
    return _wb(spark, root).current_price().drop("cogs")


def suggested_freight(spark: SparkSession, root: str) -> DataFrame:
    return _wb(spark, root).suggested_freight()


def price_test(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return whatif.price_test(wb.current_price(), wb.suggested_freight())


# Default what-if scenarios: the current state, a marketplace charging 15%
# commission, and free freight at a 30% commission.
DEFAULT_SCENARIOS = (
    {"scenario": "as_is", "price": None, "cogs": None, "freight": None, "commission": None},
    {"scenario": "commission_15", "price": None, "cogs": None, "freight": None, "commission": 15},
    {"scenario": "free_freight", "price": None, "cogs": None, "freight": 0.0, "commission": 0.3},
)


def price_scenarios(spark: SparkSession, root: str, scenarios=DEFAULT_SCENARIOS) -> DataFrame:
    wb = _wb(spark, root)
    tests = whatif.price_test(wb.current_price(), wb.suggested_freight())
    return whatif.price_scenarios(tests, scenarios)


def weekly_price_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return prices.weekly_price_vs_sales(wb.price_history(), wb.sales_fact())


def price_change_sales_lift(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    weekly = prices.weekly_price_vs_sales(wb.price_history(), wb.sales_fact())
    return prices.price_change_sales_lift(weekly, wb.sales_fact())


# Catalog and snapshot.


def sku_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _wb(spark, root).catalog()


def catalog_search(spark: SparkSession, root: str, q: str = "") -> DataFrame:
    return catalog.catalog_search(_wb(spark, root).catalog(), q)


def dataset_meta(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return catalog.dataset_meta(wb.sales_fact(), wb.catalog(), wb.last_update())


def latest_arrival(spark: SparkSession, root: str) -> DataFrame:
    return _wb(spark, root).latest_arrival()


def latest_arrival_pending_first(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.latest_arrival_pending_first(_wb(spark, root).containers())


def first_arrival(spark: SparkSession, root: str) -> DataFrame:
    return _wb(spark, root).first_arrival()


def sku_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _wb(spark, root).snapshot()


def arrival_to_first_sale(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return arrivals.arrival_to_first_sale(wb.first_arrival(), wb.sales_fact())


def sales_since_latest_arrival(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return arrivals.sales_since_latest_arrival(wb.latest_arrival(), wb.containers(), wb.sales_fact())


# Inventory.


def inventory_value_by_category(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_value_by_category(_wb(spark, root).inventory())


def stock_cover(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return inventory.stock_cover(wb.inventory(), wb.sales_fact())


def dead_stock(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return inventory.dead_stock(wb.inventory(), wb.sales_fact())


def freight_vs_actual_postage(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return freight.freight_vs_actual_postage(wb.suggested_freight(), wb.sales_fact())


# Data quality.


def cogs_disagreement(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return quality.cogs_disagreement(wb.inventory(), wb.sku_master())


def orphan_sales_skus(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return quality.orphan_sales_skus(wb.sales_fact(), wb.catalog())


def dimension_conflicts(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    image_lines = images.image_lines(wb.raw("image_sheet")).select(
        "sku",
        "row_no",
        "title",
        "brand",
        cells.text("white_bg_image").alias("white_bg_image"),
        cells.text("picture_urls").alias("picture_urls"),
    )
    return quality.dimension_conflicts(
        {
            "sku_sheet": cleanse.sku_master_lines(wb.raw("sku_sheet")),
            "inventory_report": inventory.inventory_lines(wb.raw("inventory_report")),
            "freight_sheet": freight.freight_lines(wb.raw("freight_sheet")),
            "image_sheet": image_lines,
        }
    )


def duplicate_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_sales_lines(_wb(spark, root).raw("platform_sales"))


def late_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_sales_rows(_wb(spark, root).sales_fact())


def sku_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.sku_spelling_variants(_wb(spark, root).raw("platform_sales"))


# Sketches.


def approx_distinct_skus_by_platform_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_skus_by_platform_month(_wb(spark, root).sales_fact())


def approx_unit_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return approx.approx_unit_price_quantiles(wb.sales_fact(), wb.categories(), "category")


def heavy_hitter_skus(spark: SparkSession, root: str) -> DataFrame:
    return approx.heavy_hitter_skus(_wb(spark, root).sales_fact())


# Models.


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    weekly = prices.weekly_price_vs_sales(wb.price_history(), wb.sales_fact())
    return models.price_elasticity(weekly, wb.categories(), "category")


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.demand_forecast(_wb(spark, root).sales_fact())


def sku_segments(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return models.sku_segments(wb.sales_fact(), wb.categories(), "category")


# Stock and sheet quality.


def stock_ageing(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return stock.stock_ageing(wb.inventory(), wb.containers(), wb.sales_fact())


def stock_reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    units = F.col("forecast_units_{}d".format(stock.HORIZON_DAYS)).alias("forecast_units")
    forecast = models.demand_forecast(wb.sales_fact(), horizon_days=stock.HORIZON_DAYS).select("sku", units)
    return stock.stock_reorder_plan(wb.inventory(), stock.order_lines(wb.raw("supplier_order_sheet")), wb.containers(), forecast)


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    wb = _wb(spark, root)
    return stock.supplier_scorecard(stock.order_lines(wb.raw("supplier_order_sheet")), wb.containers(), wb.sales_fact())


def platform_price_floor(spark: SparkSession, root: str, target_margin: float = 0.0) -> DataFrame:
    wb = _wb(spark, root)
    tests = whatif.price_test(wb.current_price(), wb.suggested_freight())
    return whatif.platform_price_floor(tests, pnl.single_period_pnl(wb.sales_fact(), PERIOD_YEAR), target_margin)


def unreadable_cells(spark: SparkSession, root: str) -> DataFrame:
    return unreadable.unreadable_cells(_wb(spark, root).raw)
