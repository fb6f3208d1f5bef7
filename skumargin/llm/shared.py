"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skumargin.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below spark.checkpoint.dir that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def with_id(rows: DataFrame, others: str) -> StructType:
    """The schema of an output that starts with the column `id` of `rows`, whatever its type."""
    return StructType([StructField("id", rows.schema["id"].dataType), *StructType.fromDDL(others)])


def stored(frame: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write a table once and read it back, so that a lost executor costs no recomputation."""
    path = new_folder(frame.sparkSession, name)
    frame.write.option("compression", codec).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


FILTER_BITS = 25


def likely_members(frame: DataFrame, keys: DataFrame, key: str, members: bool = True) -> DataFrame:
    """The rows of `frame` whose 64-bit key may stand in `keys` (or, if not members, the other rows).

    A bit array of fixed size keeps most rows that have no partner out of the
    shuffle of a later join. It passes every row with a partner and some
    others, more of them the more keys there are, so it never changes a join.
    """
    place = F.shiftrightunsigned(F.col(key), 64 - FILTER_BITS)
    words = keys.select(place.alias("p")).groupBy(F.shiftright("p", 3).alias("byte")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("p") % 8).cast("int"))).cast("short").alias("bits")).toArrow().to_pandas()
    table = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    table[words["byte"]] = words["bits"]
    shared = frame.sparkSession.sparkContext.broadcast(table)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            p = b.column(key).to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            found = (shared.value[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8)) & 1
            yield b.filter(pa.array(found == int(members)))

    return frame.mapInArrow(keep, frame.schema)


def most_frequent(counts: DataFrame, limit: int) -> pd.DataFrame:
    """The rows of `counts` (…, n) with the greatest n, in descending order; about `limit` of them at most.

    A quantile sets the least n, so the driver receives only the rows it returns.
    """
    total = counts.count()
    if total > limit:
        least = counts.agg(F.percentile_approx("n", 1 - limit / total, 10_000)).first()[0]
        counts = counts.where(F.col("n") > least)
    found = counts.toArrow().to_pandas()
    return found.sort_values(["n", found.columns[0]], ascending=[False, True], ignore_index=True)
