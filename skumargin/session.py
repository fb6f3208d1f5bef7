"""Spark session settings for the reports, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every report relies on: dates are calendar dates (UTC session so
# no time zone shifts them), adaptive execution re-plans joins and partition
# counts from runtime sizes, and skewed shuffle partitions are split.
REPORT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "skumargin", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with ``REPORT_CONF`` applied (``master`` only for local runs)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REPORT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write state, progress or intermediate tables put them under
    this folder. It must be set on the session: a machine-local default would
    not survive the loss of an executor host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table under the checkpoint folder and read it back, so that it is computed once."""
    path = "{}/{}-{}".format(checkpoint_root(table.sparkSession), name, uuid.uuid4().hex)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


PART_BYTES = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def read_in_small_parts(spark: SparkSession) -> None:
    """Let a task read 16 MB of a file or a shuffle, unless the session already names a size.

    Sheet cells pack so tightly that a part of Spark's default sizes, 128 MB and
    64 MB, holds millions of lines, and a task keeps a sum for nearly each of them.
    """
    for key in (PART_BYTES, SHUFFLE_BYTES):
        if not spark.conf.get(key, None):
            spark.conf.set(key, "16m")
