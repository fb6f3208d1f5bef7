"""A folder of sheet exports and the analytic tables derived from it.

``Workbook(spark, root)`` reads each export once per instance and builds each
derived table once per instance (as a lazy DataFrame). Reports that need
several tables share the same plan objects, so Spark can reuse shuffles
between them within one action.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skumargin.operators import arrivals, catalog, cleanse, freight, images, inventory, prices, snapshot
from skumargin.constants import ARRIVED_STATUS, SALES_MEASURES
from skumargin.functions import cells
from skumargin.session import read_in_small_parts, stored
from skumargin.sources import versions
from skumargin.sources.sheets import ROW_NO, read_grid_csv, read_sheet, sheet_path


class Workbook:
    """Sheet exports under ``root``: one ``<sheet>.parquet`` or ``<sheet>.csv`` per tab.

    A CSV export may be a file or a folder of files. The price sheet's CSV holds
    its two header rows and its data rows (``price_change.csv``).
    ``arrived_status`` is the status that counts as arrived on the live sheet.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", arrived_status: str = ARRIVED_STATUS):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.arrived_status = arrived_status
        self._memo: dict[str, DataFrame] = {}
        read_in_small_parts(spark)

    def _get(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def raw(self, name: str) -> DataFrame:
        """A sheet export as text cells."""
        if self.fmt == "csv" and name in ("price_change_head", "price_change") and "raw:" + name not in self._memo:
            head, rows = read_grid_csv(self.spark, sheet_path(self.root, "price_change", "csv"))
            self._memo |= {"raw:price_change_head": head, "raw:price_change": rows}
        return self._get("raw:" + name, lambda: read_sheet(self.spark, self.root, name, self.fmt))

    def last_update(self, names=("platform_sales", "sku_sheet", "inventory_report", "image_sheet")) -> Column:
        """Latest modification time of the given exports (a scalar subquery)."""
        return self._newest_file([sheet_path(self.root, name, self.fmt) for name in names])

    def _newest_file(self, paths: list[str]) -> Column:
        # A listing with one row per file; no file is opened.
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
        return files.agg(F.max("modificationTime")).scalar()

    # Cleaned tables.

    def sales_fact(self) -> DataFrame:
        return self._get("sales_fact", lambda: cleanse.sales_fact(self.raw("platform_sales")))

    def parse_sales_once(self) -> None:
        """Write the sales fact and take it from there, for reports that read it several times."""
        self._memo["sales_fact"] = stored(self.sales_fact(), "sales-fact")

    def clean_sales(self) -> DataFrame:
        return self._get("clean_sales", lambda: cleanse.clean_sales(self.raw("platform_sales")))

    def rejected_sales(self) -> DataFrame:
        return self._get("rejected_sales", lambda: cleanse.rejected_sales(self.raw("platform_sales")))

    def sku_master(self) -> DataFrame:
        return self._get("sku_master", lambda: cleanse.sku_master_table(self.raw("sku_sheet")))

    def freight_metrics(self) -> DataFrame:
        return self._get("freight_metrics", lambda: freight.freight_metrics(self.raw("platform_sales")))

    def freight(self) -> DataFrame:
        return self._get(
            "freight", lambda: freight.freight_table(self.raw("freight_sheet"), self.freight_metrics())
        )

    def use_freight(self, table: DataFrame) -> None:
        """Take the freight table from ``table``, where it has been written."""
        self._memo["freight"] = table

    def inventory(self) -> DataFrame:
        return self._get("inventory", lambda: inventory.inventory_table(self.raw("inventory_report"), self.freight()))

    def containers(self) -> DataFrame:
        return self._get(
            "containers",
            lambda: arrivals.container_merge(self.raw("container_report"), self.raw("arrival_sheet"), self.arrived_status),
        )

    def images(self) -> DataFrame:
        return self._get("images", lambda: images.product_images_table(self.raw("image_sheet")))

    def price_points(self) -> DataFrame:
        return self._get(
            "price_points", lambda: prices.price_points(self.raw("price_change_head"), self.raw("price_change"))
        )

    def price_history(self) -> DataFrame:
        return self._get(
            "price_history", lambda: prices.price_history(self.raw("price_change_head"), self.raw("price_change"))
        )

    # Derived per-SKU tables.

    def catalog(self) -> DataFrame:
        return self._get("catalog", lambda: catalog.sku_catalog(self.sku_master(), self.inventory(), self.images()))

    def universe(self) -> DataFrame:
        """Every SKU known to sales, master, inventory or images."""
        return self._get(
            "universe",
            lambda: catalog.sku_universe(self.sales_fact(), self.sku_master(), self.inventory(), self.images()),
        )

    def latest_arrival(self) -> DataFrame:
        return self._get("latest_arrival", lambda: arrivals.latest_arrival(self.containers()))

    def first_arrival(self) -> DataFrame:
        return self._get(
            "first_arrival",
            lambda: arrivals.first_arrival(self.universe(), self.sku_master(), self.containers()),
        )

    def cogs(self) -> DataFrame:
        return self._get("cogs", lambda: prices.sku_cogs(self.universe(), self.inventory(), self.sku_master()))

    def current_price(self) -> DataFrame:
        return self._get("current_price", lambda: prices.current_price(self.cogs(), self.price_history()))

    def suggested_freight(self) -> DataFrame:
        return self._get(
            "suggested_freight",
            lambda: freight.suggested_freight(self.universe(), self.freight(), self.inventory(), self.sales_fact()),
        )

    def snapshot(self) -> DataFrame:
        return self._get(
            "snapshot",
            lambda: snapshot.sku_snapshot(
                self.universe(),
                self.inventory(),
                self.sku_master(),
                self.images(),
                self.first_arrival(),
                self.latest_arrival(),
            ),
        )

    def categories(self) -> DataFrame:
        """SKU -> inventory main category."""
        return self.inventory().select("sku", F.col("main_category").alias("category"))

    def brands(self) -> DataFrame:
        """SKU -> brand shown on the product card."""
        return self.snapshot().select("sku", "brand")


class LoadedWorkbook(Workbook):
    """The tables written by ``load_tables``, served through the same methods.

    Load once, report many: cell parsing happens once in the load, and every
    report then reads typed, column-pruned Parquet; sales are partitioned by
    ``sale_month``, so date filters prune whole months. Reports that need raw
    export lines (duplicates, spellings, freight metrics over undated lines,
    the price sheet's raw points) are not available here.
    """

    def __init__(self, spark: SparkSession, out_dir: str, run_dir: str | None = None):
        """The latest committed load under ``out_dir``, or the load in ``run_dir``."""
        super().__init__(spark, out_dir)
        if run_dir is None:
            log = versions.commits(spark, out_dir)
            if not log:
                raise FileNotFoundError("no committed load under {}".format(out_dir))
            run_dir = versions.version_path(out_dir, log[-1]["version"])
        self.run_dir = run_dir

    def _table(self, name: str) -> DataFrame:
        return self._get("table:" + name, lambda: self.spark.read.parquet("{}/{}".format(self.run_dir, name)))

    def raw(self, name: str) -> DataFrame:
        raise ValueError("loaded tables keep no raw '{}' export; use Workbook on the exports".format(name))

    def last_update(self, names=("sales", "sku_master", "inventory", "product_images")) -> Column:
        return self._newest_file(["{}/{}".format(self.run_dir, name) for name in names])

    def clean_sales(self) -> DataFrame:
        return self._table("sales").drop("sale_month")

    def sales_fact(self) -> DataFrame:
        # Measures were written as doubles; reading them as decimals again
        # restores the exact amounts.
        return self._get(
            "sales_fact",
            lambda: self.clean_sales().select(
                ROW_NO, "sale_date", "platform", "sku",
                *[F.expr(cells.exact_sql(m)).alias(m) for m in SALES_MEASURES],
            ),
        )

    def rejected_sales(self) -> DataFrame:
        return self._get("rejected", lambda: self.spark.read.parquet(self.run_dir + "/quarantine/rejected_sales"))

    def sku_master(self) -> DataFrame:
        return self._table("sku_master")

    def freight(self) -> DataFrame:
        return self._table("freight")

    def inventory(self) -> DataFrame:
        return self._table("inventory")

    def containers(self) -> DataFrame:
        return self._table("container_report")

    def images(self) -> DataFrame:
        return self._table("product_images")

    def price_history(self) -> DataFrame:
        return self._table("price_history")
