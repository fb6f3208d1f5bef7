"""Upserts by key as corrected dimension lines stream in.

* ``start_arrivals_upsert``: arrived lines of the live arrival sheet replace
  the container table row of their shipment (merge key as in the batch merge).
* ``start_master_upsert``: product master lines replace the row of their SKU,
  the line with the larger ``row_no`` winning even when its cells are blank.

Each trigger merges its lines with the table as it stands and publishes a new
committed version (``skumargin.sources.versions``). The tables keep every
row's ``row_no``, so the order in which lines arrive does not matter, a
replayed batch changes nothing, and rows from an earlier load stay. The stream
checkpoint holds the progress, so a restart resumes with no line lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from skumargin.operators.arrivals import (
    CONTAINER_COLUMNS,
    arrived_lines,
    merge_containers,
)
from skumargin.operators.cleanse import latest_by_key, sku_master_lines
from skumargin.sources import versions
from skumargin.sources.sheets import ROW_NO

CONTAINER_CELLS = ("invoice_number", "sku", "inbound_time", "latest_batch_arrival_date", "qty", "product_type", "status")
SKU_SHEET_CELLS = ("sku_master", "first_arrival_date", "cogs", "grade")


def text_schema(cells) -> StructType:
    return StructType([StructField(ROW_NO, LongType(), False)] + [StructField(c, StringType(), True) for c in cells])


def _finish(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_arrivals_upsert(spark: SparkSession, workbook_lines: DataFrame, landing_dir: str, out_dir: str,
                          checkpoint_dir: str, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Upsert streamed arrival lines into the container table at ``out_dir``.

    ``workbook_lines`` are the cleaned workbook container lines
    (``container_lines`` of the workbook sheet with a SKU).
    """
    reader = spark.readStream.schema(text_schema(CONTAINER_CELLS))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    columns = [ROW_NO, *CONTAINER_COLUMNS]

    def merge(batch: DataFrame, epoch: int) -> None:
        lines = workbook_lines.select(columns).union(batch.select(columns))
        if versions.commits(spark, out_dir):
            lines = lines.union(_with_row_no(versions.read_current(spark, out_dir)).select(columns))
        versions.publish(merge_containers(lines, columns), out_dir)

    return _finish(arrived_lines(reader.parquet(landing_dir)).writeStream.foreachBatch(merge), checkpoint_dir, available_now)


def _with_row_no(table: DataFrame) -> DataFrame:
    """Rows of a table that was loaded without line numbers count as the oldest."""
    return table if ROW_NO in table.columns else table.withColumn(ROW_NO, F.lit(-1).cast("bigint"))


def start_master_upsert(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Upsert streamed SKU sheet lines into the product master at ``out_dir``.

    The table keeps each row's ``row_no``, so a later line wins also over rows
    that were there before the stream; rows without one count as the oldest.
    """
    reader = spark.readStream.schema(text_schema(SKU_SHEET_CELLS))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = sku_master_lines(reader.parquet(landing_dir))
    values = [c for c in lines.columns if c not in ("sku", ROW_NO)]

    def merge(batch: DataFrame, epoch: int) -> None:
        table = batch.select("sku", ROW_NO, *values)
        if versions.commits(spark, out_dir):
            table = table.union(_with_row_no(versions.read_current(spark, out_dir)).select("sku", ROW_NO, *values))
        versions.publish(latest_by_key(table.withColumn("line", F.col(ROW_NO)), "sku", "line").drop("line"), out_dir)

    return _finish(lines.writeStream.foreachBatch(merge), checkpoint_dir, available_now)
