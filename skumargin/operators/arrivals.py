"""Container arrivals: the merged shipment table and per-SKU arrival dates.

* ``container_merge``: workbook shipment lines merged with the arrived lines
  of the live arrival sheet; a live line replaces the workbook line of the
  same shipment.
* ``arrived_containers``: arrival sheet lines that count as arrived.
* ``latest_arrival`` / ``latest_arrival_pending_first`` / ``first_arrival``.
* ``arrival_to_first_sale`` and ``sales_since_latest_arrival``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.constants import (
    ARRIVED_STATUS,
    NULL_INVOICE_ARRIVAL,
    NULL_INVOICE_WORKBOOK,
    SOURCE_ARRIVAL_SHEET,
    SOURCE_WORKBOOK,
)
from skumargin.functions import cells, money
from skumargin.functions import cells_sql as q
from skumargin.sources.sheets import ROW_NO

CONTAINER_COLUMNS = (
    "invoice_number",
    "sku",
    "inbound_time",
    "latest_batch_arrival_date",
    "qty",
    "product_type",
    "status",
    "source",
)


def container_lines(raw: DataFrame, source: str) -> DataFrame:
    """Cleaned lines of a container sheet, tagged with their source."""
    return raw.select(
        F.col(ROW_NO),
        cells.text("invoice_number").alias("invoice_number"),
        cells.sku_key("sku").alias("sku"),
        cells.parse_date("inbound_time").alias("inbound_time"),
        cells.parse_date("latest_batch_arrival_date").alias("latest_batch_arrival_date"),
        cells.number("qty").alias("qty"),
        cells.text("product_type").alias("product_type"),
        cells.text("status").alias("status"),
        F.lit(source).alias("source"),
    )


def _is_status(status_col, status: str):
    return F.lower(status_col) == F.lit(status.strip().lower())


def arrived_lines(raw_arrivals: DataFrame, status: str = ARRIVED_STATUS) -> DataFrame:
    lines = container_lines(raw_arrivals, SOURCE_ARRIVAL_SHEET)
    return lines.where(
        _is_status(F.col("status"), status) & F.col("sku").isNotNull() & F.col("inbound_time").isNotNull()
    )


def arrived_containers(raw_arrivals: DataFrame, status: str = ARRIVED_STATUS) -> DataFrame:
    """Arrival sheet lines with the given status (trimmed, any case), a SKU and an inbound date."""
    return arrived_lines(raw_arrivals, status).select(
        ROW_NO, "invoice_number", "sku", "inbound_time", "latest_batch_arrival_date", "qty"
    )


def merge_key_invoice():
    """Invoice part of the merge key: a null invoice stands in as its source's name."""
    return F.coalesce(
        F.col("invoice_number"),
        F.when(F.col("source") == SOURCE_WORKBOOK, F.lit(NULL_INVOICE_WORKBOOK)).otherwise(
            F.lit(NULL_INVOICE_ARRIVAL)
        ),
    )


MERGE_KEY = ("key_invoice", "sku", "inbound_time", "qty")


def with_merge_priority(lines: DataFrame) -> DataFrame:
    """Adds the merge key's invoice part and the priority that decides a key:
    arrival sheet over workbook, then the later line."""
    return lines.withColumn("key_invoice", merge_key_invoice()).withColumn(
        "priority", F.struct((F.col("source") == SOURCE_ARRIVAL_SHEET).alias("live"), F.col(ROW_NO))
    )


def merge_containers(lines: DataFrame, columns: Iterable[str] = CONTAINER_COLUMNS) -> DataFrame:
    """One row per merge key (invoice, SKU, inbound date, quantity; nulls equal),
    the highest-priority line winning. An aggregate, so repeated keys combine
    map-side."""
    columns = list(columns)
    keyed = with_merge_priority(lines)
    return (
        keyed.groupBy(*MERGE_KEY)
        .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("priority")).alias("_w"))
        .select(*["_w.{}".format(c) for c in columns])
    )


def container_merge(raw_workbook: DataFrame, raw_arrivals: DataFrame, status: str = ARRIVED_STATUS) -> DataFrame:
    """Workbook shipment lines merged with the live-sheet lines that have the given status."""
    workbook = container_lines(raw_workbook, SOURCE_WORKBOOK).where(F.col("sku").isNotNull())
    return merge_containers(workbook.unionByName(arrived_lines(raw_arrivals, status)))


def latest_arrival(containers: DataFrame) -> DataFrame:
    """Greatest inbound date per SKU; pending shipments do not hide dated ones.
    Falls back to the greatest batch date when no shipment has an inbound date."""
    return containers.groupBy("sku").agg(
        F.coalesce(F.max("inbound_time"), F.max("latest_batch_arrival_date")).alias("latest_arrival")
    )


def latest_arrival_pending_first(containers: DataFrame) -> DataFrame:
    """Latest arrival as a newest-first listing with pending shipments on top
    reports it: a pending shipment's batch date when the SKU has one."""
    pending = F.col("inbound_time").isNull()
    agg = containers.groupBy("sku").agg(
        F.max(pending).alias("has_pending"),
        F.max("inbound_time").alias("newest"),
        F.max(F.when(pending, F.col("latest_batch_arrival_date"))).alias("pending_batch"),
    )
    return agg.select(
        "sku",
        "has_pending",
        F.when(F.col("has_pending"), F.col("pending_batch")).otherwise(F.col("newest")).alias("latest_arrival"),
    )


def first_arrival(universe: DataFrame, master: DataFrame, containers: DataFrame) -> DataFrame:
    """First arrival per SKU: the product master's date, else the earliest inbound date."""
    earliest = containers.groupBy("sku").agg(F.min("inbound_time").alias("earliest"))
    skus = universe.unionByName(containers.select("sku")).distinct()
    joined = skus.join(master.select("sku", "first_arrival_date"), "sku", "left").join(earliest, "sku", "left")
    return joined.select(
        "sku",
        F.coalesce("first_arrival_date", "earliest").alias("first_arrival"),
        F.when(F.col("first_arrival_date").isNotNull(), F.lit("master"))
        .when(F.col("earliest").isNotNull(), F.lit("container"))
        .alias("basis"),
    )


def arrival_to_first_sale(first: DataFrame, fact: DataFrame) -> DataFrame:
    """Days from first arrival to first sale (negative when sales came first)."""
    first_sale = fact.groupBy("sku").agg(F.min("sale_date").alias("first_sale"))
    return (
        first.where(F.col("first_arrival").isNotNull())
        .join(first_sale, "sku", "left")
        .select(
            "sku",
            "first_arrival",
            "first_sale",
            F.datediff("first_sale", "first_arrival").cast("int").alias("days_to_first_sale"),
        )
    )


def sales_since_latest_arrival(latest: DataFrame, containers: DataFrame, fact: DataFrame) -> DataFrame:
    """Units and net sales sold on or after each SKU's latest arrival date."""
    arrived = latest.where(F.col("latest_arrival").isNotNull())
    qty = (
        containers.join(arrived, "sku")
        .where(F.col("inbound_time") == F.col("latest_arrival"))
        .groupBy("sku")
        .agg(F.sum("qty").alias("arrived_qty"))
    )
    # Lines are summed per SKU and day before the join, so the join sees
    # SKU-days rather than raw lines (a hot SKU stays small).
    daily = fact.groupBy("sku", "sale_date").agg(
        F.sum("sku_qty").alias("units"),
        F.sum(money.net_sales("sales_amt", "extra_freight", "promo_rebate")).alias("net_sales"),
    )
    sold = (
        daily.join(arrived, "sku")
        .where(F.col("sale_date") >= F.col("latest_arrival"))
        .groupBy("sku")
        .agg(F.sum("units").alias("units"), F.sum("net_sales").alias("net_sales"))
    )
    return (
        arrived.join(qty, "sku", "left")
        .join(sold, "sku", "left")
        .select(
            "sku",
            "latest_arrival",
            "arrived_qty",
            F.coalesce(F.col("units").cast("double"), F.lit(0.0)).alias("units"),
            F.coalesce(F.col("net_sales").cast("double"), F.lit(0.0)).alias("net_sales"),
        )
    )


# Reference SQL (DuckDB).


def _container_lines_sql(table: str, source: str) -> str:
    return (
        "SELECT row_no, {inv} AS invoice_number, {k} AS sku, {ib} AS inbound_time, {lb} AS latest_batch_arrival_date, "
        "{qty} AS qty, {pt} AS product_type, {st} AS status, '{src}' AS source FROM {t}"
    ).format(
        inv=q.T("invoice_number"),
        k=q.K("sku"),
        ib=q.D("inbound_time"),
        lb=q.D("latest_batch_arrival_date"),
        qty=q.N("qty"),
        pt=q.T("product_type"),
        st=q.T("status"),
        src=source,
        t=table,
    )


ARRIVED_LINES_SQL = (
    "SELECT * FROM ({}) WHERE lower(status) = 'arrived' AND sku IS NOT NULL AND inbound_time IS NOT NULL"
).format(_container_lines_sql("arrival_sheet", SOURCE_ARRIVAL_SHEET))

ARRIVED_CONTAINERS_SQL = (
    "SELECT row_no, invoice_number, sku, inbound_time, latest_batch_arrival_date, qty FROM ({})".format(
        ARRIVED_LINES_SQL
    )
)

CONTAINER_MERGE_SQL = (
    "SELECT invoice_number, sku, inbound_time, latest_batch_arrival_date, qty, product_type, status, source FROM ("
    "SELECT *, row_number() OVER (PARTITION BY coalesce(invoice_number, CASE WHEN source = '{wb}' THEN '{niw}' ELSE '{nia}' END), "
    "sku, inbound_time, qty ORDER BY CASE WHEN source = '{wb}' THEN 0 ELSE 1 END DESC, row_no DESC) AS rn FROM ("
    "SELECT * FROM ({wlines}) WHERE sku IS NOT NULL UNION ALL {alines})) WHERE rn = 1"
).format(
    wb=SOURCE_WORKBOOK,
    niw=NULL_INVOICE_WORKBOOK,
    nia=NULL_INVOICE_ARRIVAL,
    wlines=_container_lines_sql("container_report", SOURCE_WORKBOOK),
    alines=ARRIVED_LINES_SQL,
)

LATEST_ARRIVAL_SQL = (
    "SELECT sku, coalesce(max(inbound_time), max(latest_batch_arrival_date)) AS latest_arrival FROM ({}) GROUP BY sku"
).format(CONTAINER_MERGE_SQL)
