"""Freight per unit: measured from sales postage, read from the freight sheet,
and chosen for pricing.

* ``freight_metrics``: per SKU, units shipped and average postage per unit
  over sales lines whose postage the business paid.
* ``freight_table``: the freight sheet, one row per SKU, blanks filled from
  the metrics and the suggested freight chosen.
* ``suggested_freight``: freight assumed in pricing, by order of sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.constants import PLATFORM_FBA, PLATFORM_FBM
from skumargin.functions import cells, money
from skumargin.functions import cells_sql as q
from skumargin.operators.cleanse import latest_by_key
from skumargin.sources.sheets import ROW_NO, has_columns

FREIGHT_METRICS_COLUMNS = ("sku_code", "platform_name", "sku_qty", "postage")


def freight_metrics(raw_sales: DataFrame) -> DataFrame:
    """Units and average postage per unit per SKU from sales lines.

    Uses lines with a SKU (whatever their date) whose postage is not 0 and
    whose platform is not Amazon-fulfilled (postage there is not ours). The
    average is null when the units sum to 0. Empty when the export lacks any
    of the SKU, platform, quantity or postage columns.
    """
    schema = "sku string, valid_qty double, avg_actual_freight double"
    if not has_columns(raw_sales, FREIGHT_METRICS_COLUMNS):
        return raw_sales.sparkSession.createDataFrame([], schema)
    postage = cells.exact_or_zero("postage")
    platform = cells.text("platform_name")
    lines = raw_sales.select(
        cells.sku_key("sku_code").alias("sku"),
        cells.exact_or_zero("sku_qty").alias("qty"),
        postage.alias("postage"),
        platform.alias("platform"),
    ).where(
        F.col("sku").isNotNull()
        & (F.col("postage") != 0)
        & ~F.col("platform").eqNullSafe(F.lit(PLATFORM_FBA))
    )
    sums = lines.groupBy("sku").agg(money.dsum("qty").alias("qty"), money.dsum("postage").alias("postage"))
    return sums.select(
        "sku",
        F.col("qty").cast("double").alias("valid_qty"),
        money.ratio("postage", "qty").alias("avg_actual_freight"),
    )


def freight_lines(raw_freight: DataFrame) -> DataFrame:
    """Cleaned lines of the freight sheet, one per line with a SKU."""
    return raw_freight.select(
        cells.sku_key("sku").alias("sku"),
        F.col(ROW_NO),
        cells.number("valid_qty").alias("valid_qty"),
        cells.number("avg_actual_freight").alias("avg_actual_freight"),
        cells.number("tool_calculation").alias("tool_calculation"),
        cells.number("suggested_freight").alias("suggested_freight"),
    ).where(F.col("sku").isNotNull())


def freight_table(raw_freight: DataFrame, metrics: DataFrame) -> DataFrame:
    """Freight sheet per SKU (last line wins), blank cells filled from sales metrics."""
    last = latest_by_key(freight_lines(raw_freight), "sku").drop(ROW_NO)
    m = metrics.select(
        "sku", F.col("valid_qty").alias("m_valid_qty"), F.col("avg_actual_freight").alias("m_avg")
    )
    joined = last.join(m, "sku", "left")
    valid_qty = F.coalesce(F.col("valid_qty"), F.col("m_valid_qty"))
    avg = F.coalesce(F.col("avg_actual_freight"), F.col("m_avg"))
    filled = joined.select(
        "sku",
        F.col("tool_calculation"),
        valid_qty.alias("valid_qty"),
        avg.alias("avg_actual_freight"),
        F.col("suggested_freight").alias("manual"),
    )
    return filled.select(
        "sku",
        "tool_calculation",
        "valid_qty",
        "avg_actual_freight",
        money.freight_rule("manual", "valid_qty", "avg_actual_freight", "tool_calculation").alias(
            "suggested_freight"
        ),
    )


def paid_postage(fact: DataFrame) -> DataFrame:
    """Per SKU, postage over the sales lines where it was paid and charged to
    the listing (postage not 0, not merchant-fulfilled Amazon)."""
    paid = fact.where(
        (F.col("postage") != 0) & ~F.col("platform").eqNullSafe(F.lit(PLATFORM_FBM))
    )
    return paid.groupBy("sku").agg(
        F.count(F.lit(1)).alias("paid_lines"), F.sum("postage").alias("postage_sum")
    ).select("sku", "paid_lines", money.ratio("postage_sum", "paid_lines").alias("mean_postage"))


def suggested_freight(universe: DataFrame, freight: DataFrame, inventory: DataFrame, fact: DataFrame) -> DataFrame:
    """Freight to assume per unit, for every SKU of ``universe``.

    Order of sources: the freight table's suggestion, the inventory report's
    copy, the mean paid postage over sales lines, else 0; ``basis`` names it.
    """
    f = freight.select("sku", F.col("suggested_freight").alias("f_freight"))
    i = inventory.select("sku", F.col("suggested_freight").alias("i_freight"))
    p = paid_postage(fact).select("sku", "mean_postage")
    joined = universe.join(f, "sku", "left").join(i, "sku", "left").join(p, "sku", "left")
    freight_value = F.coalesce("f_freight", "i_freight", "mean_postage", F.lit(0.0))
    basis = (
        F.when(F.col("f_freight").isNotNull(), F.lit("freight"))
        .when(F.col("i_freight").isNotNull(), F.lit("inventory"))
        .when(F.col("mean_postage").isNotNull(), F.lit("sales"))
        .otherwise(F.lit("none"))
    )
    return joined.select("sku", freight_value.alias("freight"), basis.alias("basis"))


def freight_vs_actual_postage(suggested: DataFrame, fact: DataFrame) -> DataFrame:
    """Freight estimates beside the postage actually paid per sales line."""
    estimates = suggested.where(F.col("basis").isin("freight", "inventory")).select(
        "sku", F.col("freight").alias("estimate")
    )
    joined = estimates.join(paid_postage(fact), "sku", "left")
    return joined.select(
        "sku",
        "estimate",
        F.coalesce(F.col("paid_lines"), F.lit(0)).cast("bigint").alias("paid_lines"),
        "mean_postage",
        (F.col("mean_postage") - F.col("estimate")).alias("gap"),
    )


# Reference SQL (DuckDB).

FREIGHT_METRICS_SQL = (
    "SELECT sku, CAST(sum(qty) AS DOUBLE) AS valid_qty, {r} AS avg_actual_freight FROM ("
    "SELECT {k} AS sku, {qty} AS qty, {post} AS postage, {plat} AS platform FROM platform_sales) "
    "WHERE sku IS NOT NULL AND postage <> 0 AND platform IS DISTINCT FROM '{fba}' GROUP BY sku"
).format(
    k=q.K("sku_code"),
    qty=q.N0("sku_qty"),
    post=q.N0("postage"),
    plat=q.T("platform_name"),
    fba=PLATFORM_FBA,
    r=q.RATIO("sum(postage)", "sum(qty)"),
)

FREIGHT_LINES_SQL = (
    "SELECT {k} AS sku, row_no, {vq} AS valid_qty, {avg} AS avg_actual_freight, {tool} AS tool_calculation, "
    "{sug} AS suggested_freight FROM freight_sheet WHERE {k} IS NOT NULL"
).format(
    k=q.K("sku"),
    vq=q.N("valid_qty"),
    avg=q.N("avg_actual_freight"),
    tool=q.N("tool_calculation"),
    sug=q.N("suggested_freight"),
)

FREIGHT_TABLE_SQL = (
    "WITH m AS ({m}), l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY row_no DESC) rn "
    "FROM ({lines})) WHERE rn = 1), f AS (SELECT l.sku, l.tool_calculation, coalesce(l.valid_qty, m.valid_qty) AS valid_qty, "
    "coalesce(l.avg_actual_freight, m.avg_actual_freight) AS avg_actual_freight, l.suggested_freight AS manual "
    "FROM l LEFT JOIN m ON l.sku = m.sku) "
    "SELECT sku, tool_calculation, valid_qty, avg_actual_freight, coalesce(manual, CASE WHEN coalesce(valid_qty, 0) > 5 "
    "AND avg_actual_freight IS NOT NULL THEN avg_actual_freight ELSE tool_calculation END) AS suggested_freight FROM f"
).format(m=FREIGHT_METRICS_SQL, lines=FREIGHT_LINES_SQL)
