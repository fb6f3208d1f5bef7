"""Incremental reports over streaming sales lines.

Both jobs keep exact running sums in Structured Streaming's state store
(one state row per SKU and platform, or per SKU and month), so each line is
counted exactly once across batches, stops and restarts: the checkpoint
holds the source offsets and the state. No watermark is set, because a late
line of any age must still update its month; the state is bounded by the
number of SKU-platform or SKU-month pairs, not by lines.

Each trigger hands the complete state (one row per pair) to a batch writer
that derives the report — totals, ratios, ranks, the latest-18-months cut —
and publishes it as a new committed version of the output table (read it
with ``skumargin.sources.versions.read_current``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skumargin.constants import PNL_MEASURES
from skumargin.functions import money
from skumargin.operators.cleanse import sales_fact
from skumargin.operators.pnl import NS_PARTS, platform_label, platform_pnl
from skumargin.operators.trend import finish_trend
from skumargin.sources import versions
from skumargin.streaming.sales_refresh import SALES_EXPORT_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless the
    session already names a state store provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SALES_EXPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return sales_fact(reader.parquet(landing_dir))


def _start(agg: DataFrame, finish, out_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda state, epoch: versions.publish(finish(state), out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_platform_pnl(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Maintain lifetime platform P&L per SKU in ``out_dir`` as lines stream in."""
    use_rocksdb_state(spark)
    fact = _stream(spark, landing_dir, files_per_batch).withColumn("platform", platform_label())
    state = fact.groupBy("sku", "platform").agg(*[F.sum(m).alias(m) for m in PNL_MEASURES])
    return _start(state, lambda s: platform_pnl(s), out_dir, checkpoint_dir, available_now)


def start_monthly_trend(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Maintain the per-SKU monthly trend in ``out_dir``; late lines update their month."""
    use_rocksdb_state(spark)
    fact = _stream(spark, landing_dir, files_per_batch)
    state = (
        fact.withColumn("month", F.date_format("sale_date", "yyyy-MM"))
        .groupBy("sku", "month")
        .agg(
            F.sum("sku_qty").alias("qty"),
            F.sum("sales_amt").alias("sales"),
            F.sum(money.net_sales(*NS_PARTS)).alias("net_sales"),
            F.sum("profit_incl_rn").alias("profit"),
        )
    )
    return _start(state, finish_trend, out_dir, checkpoint_dir, available_now)
