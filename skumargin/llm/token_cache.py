"""Token counts of whole texts, kept by content and tokenizer version so that no text is encoded twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumargin.llm.wordtokens import word_tokenizer

CACHE_SCHEMA = "digest binary, n_tokens long"


def cached_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every count stored for one tokenizer version; a digest may stand there more than once."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def token_counts(docs: DataFrame, tokenizer_path: str, cache_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, n_bytes (UTF-8) and n_tokens, without added special tokens.

    Texts are looked up by SHA-256 below `cache_dir`, in a folder named for the
    digest of the tokenizer file. Each distinct text that is missing there is
    encoded once and appended. A null text counts as empty; repeated rows each
    get a row; other columns are ignored. Two runs that append the same text at
    once leave two equal entries, which are read as one.
    """
    spark = docs.sparkSession
    folder = f"{cache_dir}/tokenizer={hashlib.sha256(Path(tokenizer_path).read_bytes()).hexdigest()[:32]}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for b in batches:
            counts = [c for _, c, _ in tokenizer.batches(b.column("text"), ids=False)]
            yield pa.record_batch([b.column("digest"), pa.array(np.concatenate(counts) if counts else [], pa.int64())], ["digest", "n_tokens"])

    misses = keyed.groupBy("digest").agg(F.first("text").alias("text")).join(cached_counts(spark, folder), "digest", "left_anti")
    misses.select("digest", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(folder)
    counts = cached_counts(spark, folder).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sized = keyed.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sized.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
