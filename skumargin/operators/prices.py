"""The weekly price sheet: unpivot, merge, change flags and price effects.

The sheet is wide: two header rows (row 0 week dates, row 1 ``stock`` /
``price``), then one row per listing with a stock count and a price per week.
``price_points`` turns it long. The header is two rows whatever the data
size, so its column walk runs on the driver once; the data rows are then
unpivoted with one ``inline`` of an array of structs, inside the scan stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skumargin.constants import VAT_MULTIPLIER
from skumargin.functions import cells, money
from skumargin.operators.cleanse import latest_by_key
from skumargin.operators.pnl import NS_PARTS
from skumargin.sources.sheets import ROW_NO

FIRST_POINT_COLUMN = 5
LABEL_ROW, KIND_ROW = 0, 1


@dataclass(frozen=True)
class PointSpec:
    """One point of a sheet row: its label and the columns holding its values."""

    label: str
    stock_column: str | None
    price_column: str | None


def sheet_columns(head: DataFrame) -> list[str]:
    return sorted(c for c in head.columns if c != ROW_NO)


def header_cells(head: DataFrame) -> DataFrame:
    """The two header rows as long ``(row_no, column, value)``: row 0 cells as
    week labels, row 1 cells as lower-case kinds (``stock`` / ``price``)."""
    columns = sheet_columns(head)
    long = head.where(F.col(ROW_NO).isin(LABEL_ROW, KIND_ROW)).unpivot(ROW_NO, columns, "column", "cell")
    # Staged projections: the trimmed text, then its date, then the label.
    trimmed = long.select(ROW_NO, "column", cells.text("cell").alias("t"))
    dated = trimmed.withColumn("d", F.expr(cells.label_date_sql("t")))
    label = F.expr("CASE WHEN d IS NOT NULL THEN {} ELSE t END".format(cells.date_label_sql("d")))
    value = F.when(F.col(ROW_NO) == LABEL_ROW, label).otherwise(F.lower("t"))
    return dated.select(ROW_NO, "column", value.alias("value"))


def point_specs(head: DataFrame) -> list[PointSpec]:
    """Walk the two header rows into the list of points every data row holds.

    From the sixth column on: a labelled ``stock`` column takes the next
    column as its price when that column is marked ``price`` and in any case
    uses both; another labelled column is a price alone; an unlabelled column
    is skipped.
    """
    columns = sheet_columns(head)
    labels: dict[str, str | None] = {}
    kinds: dict[str, str | None] = {}
    for r in header_cells(head).collect():
        (labels if r[ROW_NO] == LABEL_ROW else kinds)[r["column"]] = r["value"]
    specs: list[PointSpec] = []
    i = FIRST_POINT_COLUMN
    while i < len(columns):
        label, kind = labels.get(columns[i]), kinds.get(columns[i])
        if label is not None and kind == "stock":
            nxt = columns[i + 1] if i + 1 < len(columns) else None
            price_col = nxt if nxt is not None and kinds.get(nxt) == "price" else None
            specs.append(PointSpec(label, columns[i], price_col))
            i += 2
        elif label is not None:
            specs.append(PointSpec(label, None, columns[i]))
            i += 1
        else:
            i += 1
    return specs


def _point_array_sql(specs: list[PointSpec]) -> str:
    """``array(named_struct(point_no, label, stock, price), ...)`` as SQL text,
    one struct per point, values taken from the parsed sheet columns."""

    def value(column: str | None) -> str:
        return cells.ident(column) if column is not None else "CAST(NULL AS DOUBLE)"

    return "array({})".format(
        ", ".join(
            "named_struct('point_no', {n}, 'label', {label}, 'stock', {stock}, 'price', {price})".format(
                n=n, label=cells.sql_string(s.label), stock=value(s.stock_column), price=value(s.price_column)
            )
            for n, s in enumerate(specs)
        )
    )


def keyed_rows(raw_rows: DataFrame) -> DataFrame:
    """Data rows with their SKU (explicit cell, else the listing number); rows without one dropped."""
    return raw_rows.withColumn("sku", cells.sku_or_listing("c000", "c001")).where(F.col("sku").isNotNull())


def _typed(rows: DataFrame, specs: list[PointSpec]) -> DataFrame:
    """The rows with the cells that ``specs`` name read as numbers."""
    used = sorted({c for s in specs for c in (s.stock_column, s.price_column) if c is not None})
    return rows.selectExpr(ROW_NO, "sku", *["{} AS {}".format(cells.number_sql(cells.ident(c)), cells.ident(c)) for c in used])


def unpivot(rows: DataFrame, specs: list[PointSpec]) -> DataFrame:
    if not specs:
        return rows.sparkSession.createDataFrame(
            [], "row_no bigint, sku string, point_no int, label string, stock double, price double"
        )
    return _typed(rows, specs).selectExpr(ROW_NO, "sku", "inline({})".format(_point_array_sql(specs)))


def price_points(head: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Labelled stock and price points of every sheet row, numbered from 0 per row."""
    return unpivot(keyed_rows(raw_rows), point_specs(head))


def merge_points(points: DataFrame) -> DataFrame:
    """Merge points of a SKU that share a label: first non-null stock and first
    non-null price in point order; merged points renumbered 0, 1, ... by the
    first position of their label."""
    def first_non_null(c: str):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("point_no")))

    merged = points.groupBy("sku", "label").agg(
        F.min("point_no").alias("first_no"),
        first_non_null("stock").alias("stock"),
        first_non_null("price").alias("price"),
    )
    order = Window.partitionBy("sku").orderBy("first_no")
    return merged.select(
        "sku",
        (F.row_number().over(order) - 1).cast("int").alias("sequence"),
        "label",
        "stock",
        "price",
    )


def price_history(head: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Per SKU, its ordered weekly history from its last sheet row.

    Points that share a label merge as in ``merge_points``. The header names them
    all, so they merge inside the row: no point is grouped or sorted.
    """
    weeks: dict[str, list[PointSpec]] = {}
    for spec in point_specs(head):
        weeks.setdefault(spec.label, []).append(spec)
    last_rows = latest_by_key(keyed_rows(raw_rows), "sku")
    if not weeks:
        return last_rows.sparkSession.createDataFrame([], "sku string, sequence int, label string, stock double, price double")

    def first_of(columns) -> str:
        return "coalesce({})".format(", ".join([*[cells.ident(c) for c in columns if c is not None], "CAST(NULL AS DOUBLE)"]))

    points = [
        "named_struct('sequence', {}, 'label', {}, 'stock', {}, 'price', {})".format(
            n, cells.sql_string(label), first_of(s.stock_column for s in specs), first_of(s.price_column for s in specs)
        )
        for n, (label, specs) in enumerate(weeks.items())
    ]
    return _typed(last_rows, [s for specs in weeks.values() for s in specs]).selectExpr("sku", "inline(array({}))".format(", ".join(points)))


def price_moves(history: DataFrame) -> DataFrame:
    """Each history point flagged against the point before it: a price rise is
    ``good``, a fall ``bad``; a stock rise is ``good`` (a fall is not flagged)."""
    order = Window.partitionBy("sku").orderBy("sequence")
    prev_price = F.lag("price").over(order)
    prev_stock = F.lag("stock").over(order)
    price_class = F.when(F.col("price") > prev_price, F.lit("good")).when(F.col("price") < prev_price, F.lit("bad"))
    stock_class = F.when(F.col("stock") > prev_stock, F.lit("good"))
    return history.select(
        "sku", "sequence", "label", "stock", "price", price_class.alias("price_class"), stock_class.alias("stock_class")
    )


def sku_cogs(universe: DataFrame, inventory: DataFrame, master: DataFrame) -> DataFrame:
    """Unit cost per SKU: the inventory report's, else the product master's."""
    return (
        universe.join(inventory.select("sku", F.col("cogs").alias("i_cogs")), "sku", "left")
        .join(master.select("sku", F.col("cogs").alias("m_cogs")), "sku", "left")
        .select("sku", F.coalesce("i_cogs", "m_cogs").alias("cogs"))
    )


def current_price(cogs: DataFrame, history: DataFrame) -> DataFrame:
    """Latest recorded price per SKU (a price of 0 counts), else cost plus VAT."""
    latest = history.groupBy("sku").agg(
        F.max_by(F.col("price"), F.when(F.col("price").isNotNull(), F.col("sequence"))).alias("hist_price")
    )
    joined = cogs.join(latest, "sku", "left")
    fallback = F.coalesce(F.col("cogs"), F.lit(0.0)) * F.lit(VAT_MULTIPLIER)
    return joined.select(
        "sku",
        F.coalesce(F.col("hist_price"), fallback).alias("current_price"),
        F.col("hist_price").isNotNull().alias("from_history"),
        "cogs",
    )


_WEEK_LABEL = r"^(\d{1,2}/\d{1,2}/\d{4}) \(\d+\)$"


def week_start(label_col: str = "label"):
    """Week start date of a ``d/m/yyyy (w)`` label, null for other labels."""
    return F.try_to_date(F.regexp_extract(F.col(label_col), _WEEK_LABEL, 1), "d/M/yyyy")


def daily_sku_sales(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sku", "sale_date").agg(
        money.dsum("sku_qty").alias("units"), F.sum(money.net_sales(*NS_PARTS)).alias("ns")
    )


def with_sales_near(points: DataFrame, date_col: str, fact: DataFrame, spans: dict[str, tuple[str, int, int]]) -> DataFrame:
    """Adds to each dated point of a SKU its sales around that date, 0 without any.

    ``spans`` gives each new column its measure (``units`` or ``ns``) and its
    first and last day, counted from the point's date. Points and daily sums
    lie in one row of dates per SKU, so no point is copied for each of its days
    and nothing is sent to every machine.
    """
    day = F.unix_date(F.col("sale_date"))
    daily = daily_sku_sales(fact).select("sku", day.alias("_day"), F.col("units").alias("_units"), F.col("ns").alias("_ns"))
    dated = points.withColumns({"_day": F.unix_date(date_col), "_point": F.lit(True)})
    dates = Window.partitionBy("sku").orderBy("_day")
    sums = {
        name: F.coalesce(F.sum("_" + measure).over(dates.rangeBetween(first, last)).cast("double"), F.lit(0.0))
        for name, (measure, first, last) in spans.items()
    }
    both = dated.unionByName(daily, allowMissingColumns=True)
    return both.withColumns(sums).where("_point").select(*points.columns, *spans)


def weekly_price_vs_sales(history: DataFrame, fact: DataFrame) -> DataFrame:
    """Each dated history week beside the SKU's units and net sales of that week."""
    weeks = history.select("sku", "sequence", week_start().alias("week_start"), "price", "stock").where(
        F.col("week_start").isNotNull()
    )
    return with_sales_near(weeks, "week_start", fact, {"units": ("units", 0, 6), "net_sales": ("ns", 0, 6)})


def price_change_sales_lift(weekly: DataFrame, fact: DataFrame, weeks: int = 4) -> DataFrame:
    """Units sold in the ``weeks`` weeks before and after each price change."""
    priced = weekly.where(F.col("price").isNotNull())
    prev = F.lag("price").over(Window.partitionBy("sku").orderBy("sequence"))
    changes = (
        priced.withColumn("old_price", prev)
        .where(F.col("old_price").isNotNull() & (F.col("price") != F.col("old_price")))
        .select("sku", "sequence", F.col("week_start").alias("change_date"), "old_price", F.col("price").alias("new_price"))
    )
    span = weeks * 7
    return with_sales_near(
        changes, "change_date", fact, {"units_before": ("units", -span, -1), "units_after": ("units", 0, span - 1)}
    )
