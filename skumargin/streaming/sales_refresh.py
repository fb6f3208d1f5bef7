"""Keep the sales table current as new sales sheet exports land.

New exports land as files in a landing folder (text cells plus ``row_no``).
A file-source stream picks them up; each micro-batch is cleaned, its rejected
lines quarantined, and only the sale months it touches are rewritten:
``current month rows ∪ lines with a new row_no``, written as a new version
holding just those months (``skumargin.sources.versions``).
Nothing is overwritten: readers take each month from its latest committed
version. Because a rewrite is keyed by ``row_no``, replaying a batch after a
failure gives the same months again rather than adding rows twice; the
stream's checkpoint records which files were consumed, so a restart resumes
after the last committed batch. Late lines with old dates simply touch old
months. No batch reads or writes any other month.

After each batch the data set health summary (date span, SKUs sold, line
count, last refresh) is published next to the table.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from skumargin.constants import SALES_MEASURES
from skumargin.operators.cleanse import clean_sales, rejected_sales, with_sale_month
from skumargin.sources import versions
from skumargin.sources.sheets import ROW_NO

SALES_CELLS = ("sale_date", "platform_name", "sku_code", *SALES_MEASURES)
SALES_EXPORT_SCHEMA = StructType(
    [StructField(ROW_NO, LongType(), False)] + [StructField(c, StringType(), True) for c in SALES_CELLS]
)


def read_sales(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The current sales table maintained by the refresh (None before the first batch)."""
    return versions.read_partitioned(spark, out_dir + "/sales", "sale_month")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Every rejected line quarantined so far, once per batch."""
    return versions.read_partitioned(spark, out_dir + "/quarantine", "batch")


def refresh_months(batch: DataFrame, out_dir: str, epoch_id: int, stream: str = "") -> None:
    """Merge one batch of raw sales lines into the month-partitioned sales table.

    Rejected lines are filed under ``stream`` and batch number: a replayed batch
    replaces its own lines and never those of another stream.
    """
    spark = batch.sparkSession
    table_dir = out_dir + "/sales"
    batch_name = "{}-{}".format(stream or "batch", epoch_id)
    rejected = rejected_sales(batch).withColumn("batch", F.lit(batch_name)).persist(StorageLevel.DISK_ONLY)
    # One row per line, each cell parsed once.
    fresh = with_sale_month(clean_sales(batch)).dropDuplicates([ROW_NO]).persist(StorageLevel.DISK_ONLY)
    try:
        if rejected.take(1):
            quarantine_version = versions.new_version(spark, out_dir + "/quarantine")
            versions.write_version(rejected, out_dir + "/quarantine", quarantine_version, partition_by="batch")
            versions.commit(spark, out_dir + "/quarantine", quarantine_version, full=False, partitions=[batch_name])

        months = sorted(r["sale_month"] for r in fresh.select("sale_month").distinct().collect())
        if months:
            current = versions.read_partitioned(spark, table_dir, "sale_month", months)
            merged = fresh if current is None else with_new_lines(current, fresh)
            merged = merged.hint("rebalance", "sale_month").sortWithinPartitions("sale_month", "sku")
            version = versions.new_version(spark, table_dir)
            path = versions.write_version(merged, table_dir, version, partition_by="sale_month")
            written = spark.read.parquet(path)
            months_now = written.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
                F.count(F.lit(1)).alias("n"), F.min("sale_date").cast("string").alias("first"), F.max("sale_date").cast("string").alias("last")
            )
            summary = {r["month"]: [r["n"], r["first"], r["last"]] for r in months_now.collect()}
            # A month all of whose lines stand in other months has no rows and no folder.
            versions.commit(spark, table_dir, version, full=False, partitions=sorted(summary), summary=summary)
            publish_meta(spark, out_dir, written)
    finally:
        rejected.unpersist()
        fresh.unpersist()


def with_new_lines(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """The rows of ``current`` and those lines of ``fresh`` that it lacks.

    A line that was replayed or sent again stays as it is in the table. Only the
    line numbers of the table are compared, so its rows are not grouped again.
    """
    known = current.select(F.col(ROW_NO).alias("_known"))
    new = fresh.join(known, F.col(ROW_NO).eqNullSafe(F.col("_known")), "left_anti")
    return current.withColumn("sale_month", F.date_format("sale_date", "yyyy-MM")).unionByName(new)


def publish_meta(spark: SparkSession, out_dir: str, written: DataFrame) -> None:
    """Refresh the health summary from the months' commit records and the list of SKUs sold so far."""
    skus = written.select("sku").distinct()
    if versions.commits(spark, out_dir + "/skus"):
        skus = skus.union(versions.read_current(spark, out_dir + "/skus")).distinct()
    versions.publish(skus, out_dir + "/skus")
    latest = versions.partition_versions(versions.commits(spark, out_dir + "/sales"))
    months = [record["summary"][month] for month, record in latest.items()]
    meta = versions.read_current(spark, out_dir + "/skus").agg(
        F.lit(min(m[1] for m in months)).cast("date").alias("data_start"),
        F.lit(max(m[2] for m in months)).cast("date").alias("data_end"),
        F.count(F.lit(1)).alias("sku_count"),
        F.lit(sum(m[0] for m in months)).cast("bigint").alias("sales_rows"),
        F.current_timestamp().alias("last_update"),
    )
    versions.publish(meta, out_dir + "/meta")


def start_sales_refresh(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the refresh stream from ``landing_dir`` into ``out_dir``.

    ``out_dir`` receives versioned ``sales`` (partitioned by ``sale_month``;
    read it with ``read_sales``), ``quarantine`` and ``meta``. With
    ``available_now`` the stream processes every file present and stops;
    otherwise it keeps running.
    """
    reader = spark.readStream.schema(SALES_EXPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(landing_dir)
    stream = hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:16]
    writer = source.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, epoch: refresh_months(batch, out_dir, epoch, stream)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
