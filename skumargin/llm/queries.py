"""Each operator over the tables of a corpus folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumargin.llm import jaccard, language, lines, neighbours, packing, repeats, suffixes, token_cache, token_files, url_rules
from skumargin.llm import toxicity as toxic
from skumargin.llm.shared import new_folder
from skumargin.session import checkpoint_root


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token ids and describe each document as read back."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, sf_dir, "documents"), path, tokenizer("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack(_table(spark, sf_dir, "documents"), tokenizer("word_bpe_49k.json"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens.

    Counts are kept below spark.checkpoint.dir, so later runs encode new texts only.
    """
    counts = token_cache.token_counts(_table(spark, sf_dir, "documents"), tokenizer("byte_bpe_50k.json"), f"{checkpoint_root(spark)}/token-cache")
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its words inside passages of ten or more words that benchmark items share, and those items."""
    found = suffixes.contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest_words", "longest_start")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that stand at two places or more."""
    return repeats.remove_repeats(_table(spark, sf_dir, "documents")).drop("kept_text")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the documents whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more."""
    found = jaccard.similar_documents(_table(spark, sf_dir, "documents"))
    return found.withColumn("n_shingles", F.col("n_shingles").cast("long"))


def _fold(fold: int):
    """Whether a document is in one of five folds, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == fold


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from the labels outside the held-out fold."""
    docs = _table(spark, sf_dir, "documents")
    scores = toxic.toxic_scores(docs, toxic.fit_toxicity(docs, _table(spark, sf_dir, "labels").where(~_fold(0))))
    return scores.select("doc_id", _fold(0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a language model that has not seen the held-out fold."""
    docs = _table(spark, sf_dir, "documents")
    scores = language.language_scores(docs, docs.where(~_fold(1)))
    return scores.select("doc_id", _fold(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: Hosts and folders whose pages the corpus takes or leaves out.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's url by the longest of URL_RULES that fits it."""
    return url_rules.judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link the embeddings with a cosine of 0.95 or more; the first of each group is kept."""
    found = neighbours.similar_vectors(_table(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the lines that an earlier document holds."""
    kept = lines.drop_repeated_lines(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
