"""Number and date cells that the import cannot read, counted per sheet column.

The import turns such a cell into 0 or nothing without a word. This profile
names the columns where that happens, with an example, so that the cells can be
fixed in the sheet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.constants import SALES_MEASURES
from skumargin.functions import cells
from skumargin.functions import cells_sql as q
from skumargin.operators.prices import point_specs

# The columns that the import reads as numbers or dates; those of the price
# sheet are named by its header rows.
NUMBER_COLUMNS = {
    "platform_sales": SALES_MEASURES,
    "sku_sheet": ("cogs", "grade"),
    "inventory_report": ("grade_level", "estimated_months_to_sell", "daily_average_sales", "total_inventory_qty", "cogs"),
    "freight_sheet": ("valid_qty", "avg_actual_freight", "tool_calculation", "suggested_freight"),
    "container_report": ("qty",),
    "arrival_sheet": ("qty",),
}
DATE_COLUMNS = {
    "platform_sales": ("sale_date",),
    "sku_sheet": ("first_arrival_date",),
    "container_report": ("inbound_time", "latest_batch_arrival_date"),
    "arrival_sheet": ("inbound_time", "latest_batch_arrival_date"),
}


def profile_sheet(lines: DataFrame, sheet: str, numbers: tuple[str, ...], dates: tuple[str, ...]) -> DataFrame:
    """One row per column: readable, blank and unreadable cells and one unreadable text.

    All columns are profiled in one pass: each line is turned into its cells,
    and cells are counted by column and unreadable text before the shuffle.
    """
    present = [(c, kind) for kind, columns in (("number", numbers), ("date", dates)) for c in columns if c in lines.columns]
    cell = "named_struct('column', {}, 'kind', '{}', 'cell', {})"
    long = lines.selectExpr("inline(array({}))".format(", ".join(cell.format(cells.sql_string(c), kind, cells.ident(c)) for c, kind in present)))
    readable = F.when(F.col("kind") == "date", cells.parse_date("cell").isNotNull()).otherwise(cells.number("cell").isNotNull())
    blank = cells.text("cell").isNull()
    long = long.select("column", blank.alias("blank"), F.when(~blank & ~readable, F.col("cell")).alias("bad"))
    texts = long.groupBy("column", "blank", "bad").agg(F.count(F.lit(1)).alias("n"))
    counts = texts.groupBy("column").agg(
        F.sum(F.when(~F.col("blank") & F.col("bad").isNull(), F.col("n"))).alias("readable_cells"),
        F.sum(F.when(F.col("blank"), F.col("n"))).alias("blank_cells"),
        F.sum(F.when(F.col("bad").isNotNull(), F.col("n"))).alias("unreadable_cells"),
        F.min("bad").alias("example"),
    )
    named = lines.sparkSession.createDataFrame([(sheet, c, kind) for c, kind in present], "sheet string, column string, kind string")
    numbers_of = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("readable_cells", "blank_cells", "unreadable_cells")]
    return named.join(counts, "column", "left").select("sheet", "column", "kind", *numbers_of, "example")


def unreadable_cells(raw: Callable[[str], DataFrame]) -> DataFrame:
    """The profile of every sheet that the import reads numbers or dates from;
    ``raw`` gives the lines of a sheet. All lines count, also repeated ones and
    those that the import drops."""
    specs = point_specs(raw("price_change_head"))
    priced = tuple(sorted({c for s in specs for c in (s.stock_column, s.price_column) if c is not None}))
    numbers = NUMBER_COLUMNS | ({"price_change": priced} if priced else {})
    out = None
    for sheet, columns in numbers.items():
        profile = profile_sheet(raw(sheet), sheet, columns, DATE_COLUMNS.get(sheet, ()))
        out = profile if out is None else out.unionByName(profile)
    return out


def _profile_sql() -> str:
    parts = []
    for sheet, numbers in NUMBER_COLUMNS.items():
        for column, kind, rule in [(c, "number", q.N) for c in numbers] + [(c, "date", q.D) for c in DATE_COLUMNS.get(sheet, ())]:
            bad = "{} IS NOT NULL AND {} IS NULL".format(q.T(column), rule(column))
            parts.append(
                "SELECT '{s}' AS sheet, '{c}' AS column, '{k}' AS kind, count(*) FILTER ({v} IS NOT NULL) AS readable_cells, "
                "count(*) FILTER ({t} IS NULL) AS blank_cells, count(*) FILTER ({b}) AS unreadable_cells, min({c}) FILTER ({b}) AS example "
                "FROM {s}".format(s=sheet, c=column, k=kind, v=rule(column), t=q.T(column), b=bad)
            )
    return " UNION ALL ".join(parts)


# Reference SQL (DuckDB) for the sheets with named columns.
UNREADABLE_CELLS_SQL = _profile_sql()
