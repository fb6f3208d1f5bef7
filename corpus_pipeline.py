"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before
it kept. Tables beside the documents (labels, benchmark) come from sf_dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumargin.llm.jaccard import without_near_duplicates
from skumargin.llm.packing import pack
from skumargin.llm.queries import tokenizer
from skumargin.llm.repeats import remove_repeats
from skumargin.llm.shared import new_folder
from skumargin.llm.suffixes import contamination
from skumargin.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    return without_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with a Jaccard similarity of 0.8 over 5-word shingles."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes that stand at two places or more out of the texts; every document stays."""
    others = [F.col(c) for c in docs.columns if c != "text"]
    cut = remove_repeats(docs.select(F.struct(*others).alias("doc"), "text"), id_col="doc")
    whole = cut.select("doc.*", F.col("kept_text").alias("text"))
    if "n_chars" in docs.columns:
        whole = whole.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that share ten consecutive words with a benchmark item."""
    found = contamination(docs.select(F.struct("*").alias("doc"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="doc")
    return found.where("n_hit = 0").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 4096."""
    return pack(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of sf_dir, writing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
