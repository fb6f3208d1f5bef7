"""Data quality reports: lines to fix at the source.

* ``cogs_disagreement``: unit cost differs between inventory and master.
* ``orphan_sales_skus``: SKUs that sell but are in no product sheet.
* ``dimension_conflicts``: SKUs listed twice in a sheet with different values.
* ``duplicate_sales_lines``: sales lines pasted more than once.
* ``late_sales_rows``: sales lines entered out of date order.
* ``sku_spelling_variants``: one SKU typed in several spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skumargin.functions import cells, money
from skumargin.operators.pnl import NS_PARTS
from skumargin.sources.sheets import ROW_NO

COGS_TOLERANCE = 0.005


def cogs_disagreement(inventory: DataFrame, master: DataFrame, tolerance: float = COGS_TOLERANCE) -> DataFrame:
    """SKUs whose inventory unit cost differs from the master's by more than ``tolerance``."""
    i = inventory.select("sku", F.col("cogs").alias("inventory_cogs")).where(F.col("inventory_cogs").isNotNull())
    m = master.select("sku", F.col("cogs").alias("master_cogs")).where(F.col("master_cogs").isNotNull())
    diff = F.col("inventory_cogs") - F.col("master_cogs")
    return i.join(m, "sku").select("sku", "inventory_cogs", "master_cogs", diff.alias("diff")).where(
        F.abs(F.col("diff")) > tolerance
    )


def orphan_sales_skus(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """SKUs of the sales fact missing from the catalog, with their sales footprint."""
    sums = fact.groupBy("sku").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        money.dsum(money.net_sales(*NS_PARTS)).alias("ns"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    return sums.join(catalog.select("sku"), "sku", "left_anti").select(
        "sku",
        F.col("sales_rows").cast("bigint").alias("sales_rows"),
        F.col("ns").cast("double").alias("net_sales"),
        "first_sale",
        "last_sale",
    )


def conflicts(lines: DataFrame, source: str) -> DataFrame:
    """SKUs of one sheet with two or more lines whose cleaned values differ.

    ``lines`` holds ``sku``, ``row_no`` and the cleaned values. Lines are
    first counted per distinct value tuple (nulls equal), then per SKU.
    """
    values = [c for c in lines.columns if c not in ("sku", ROW_NO)]
    versions = lines.groupBy("sku", F.struct(*values).alias("v")).agg(
        F.count(F.lit(1)).alias("n"), F.max(ROW_NO).alias("last")
    )
    return (
        versions.groupBy("sku")
        .agg(
            F.sum("n").cast("bigint").alias("lines"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
            F.max("last").alias("kept_row_no"),
        )
        .where(F.col("distinct_versions") >= 2)
        .select(F.lit(source).alias("source"), "sku", "lines", "distinct_versions", "kept_row_no")
    )


def dimension_conflicts(sources: dict[str, DataFrame]) -> DataFrame:
    """Conflicting repeated lines of every dimension sheet, by source name."""
    parts = [conflicts(lines, name) for name, lines in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Groups of sales lines whose every cell but ``row_no`` is the same raw text.

    Lines are grouped by the SHA-256 digest of their cells, so a shuffle moves
    the digest, the SKU and the date of a line, and never its other cells.
    """
    cells_cols = [c for c in raw_sales.columns if c != ROW_NO]
    # Each cell goes in with its length, and a null as "-", so that no two different lines read the same.
    measured = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in cells_cols]
    digest = F.unhex(F.sha2(F.concat(*measured), 256)).alias("digest")
    groups = raw_sales.select(ROW_NO, "sku_code", "sale_date", digest).groupBy("digest", "sku_code", "sale_date").agg(
        F.min(ROW_NO).alias("first_row_no"), F.count(F.lit(1)).cast("bigint").alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select(
        "first_row_no",
        "copies",
        cells.sku_key("sku_code").alias("sku"),
        cells.parse_date("sale_date").alias("sale_date"),
    )


def late_sales_rows(fact: DataFrame, tolerance_days: int = 7, block_size: int = 1 << 20) -> DataFrame:
    """Sales lines dated more than ``tolerance_days`` before a line entered earlier.

    The running maximum of sale dates in entry order is a prefix scan over the
    whole table. It is computed in blocks of ``block_size`` consecutive row
    numbers: the maximum of all earlier blocks (a window over one row per
    block) combined with the running maximum inside the line's own block (a
    window over at most ``block_size`` lines). No task sees more than one
    block, and the blocks are independent of the data's skew.
    """
    lines = fact.select(ROW_NO, "sku", "sale_date").withColumn("block", F.floor(F.col(ROW_NO) / block_size))
    block_max = lines.groupBy("block").agg(F.max("sale_date").alias("block_max"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = block_max.select("block", F.max("block_max").over(earlier).alias("before_block"))
    in_block = Window.partitionBy("block").orderBy(ROW_NO).rowsBetween(Window.unboundedPreceding, -1)
    scanned = lines.withColumn("in_block", F.max("sale_date").over(in_block)).join(before_block, "block")
    seen = F.greatest("in_block", "before_block")
    late = scanned.select(ROW_NO, "sku", "sale_date", seen.alias("max_seen_date")).where(
        F.col("max_seen_date").isNotNull()
        & (F.col("sale_date") < F.date_sub("max_seen_date", tolerance_days))
    )
    return late.withColumn("days_late", F.datediff("max_seen_date", "sale_date").cast("int"))


def sku_spelling_variants(raw_sales: DataFrame) -> DataFrame:
    """SKUs typed in two or more raw spellings, with how often each form occurs."""
    spelled = raw_sales.select(cells.sku_key("sku_code").alias("sku"), F.col("sku_code").alias("raw")).where(
        F.col("sku").isNotNull()
    )
    per_form = spelled.groupBy("sku", "raw").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_form.groupBy("sku")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("variants"),
            F.sum("n").cast("bigint").alias("lines"),
            F.coalesce(F.sum(F.when(F.col("raw") == F.col("sku"), F.col("n"))), F.lit(0)).cast("bigint").alias(
                "canonical_lines"
            ),
        )
        .where(F.col("variants") >= 2)
    )
