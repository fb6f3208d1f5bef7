"""Token ids of a corpus in compressed files: Huffman-coded blocks in document order that decode on their own.

A file set has two Parquet tables: `codes` (token, bits), from which the
canonical codes follow, and `blocks`, each with the ids of whole documents,
its bits, and the bit count of every 64 ids, so that a reader can start there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skumargin.llm.huffman import Codebook, code_lengths
from skumargin.llm.packing import with_end
from skumargin.llm.shared import stored, with_id
from skumargin.llm.wordtokens import word_tokenizer

BLOCK = 1 << 19  # bytes of ids in a block; a longer document has a block of its own


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(id, ids): each document's ids with end_id, two bytes each (four for a vocabulary over 65,536)."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for b in batches:
            for first, counts, ids in tokenizer.batches(b.column("text")):
                width = ids.dtype.itemsize
                ids, ends = with_end(ids, counts, end_id)
                binary = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(np.r_[0, ends * width].astype(np.int32)), pa.py_buffer(ids.astype(f"<u{width}"))])
                yield pa.record_batch([b.column("id").slice(first, len(counts)), binary], ["id", "ids"])

    return rows.mapInArrow(encode, with_id(rows, "ids binary"))


def _ids(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return np.frombuffer(data.tobytes(), f"<u{width}"), np.diff(offsets) // width


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize whole texts and write them to `path` in ascending order of the id.

    A null text is its end token alone; rows with equal ids stand side by side;
    an empty table gives no blocks; other columns are ignored.
    """
    spark = docs.sparkSession
    width = word_tokenizer(tokenizer_path).ids.dtype.itemsize
    texts = stored(tokenized(docs, tokenizer_path, end_id, id_col, text_col), "ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for b in batches:
            more = np.bincount(_ids(b.column("ids"), width)[0], minlength=len(total))
            more[: len(total)] += total
            total = more
        token = np.flatnonzero(total)
        yield pa.record_batch([pa.array(token), pa.array(total[token])], ["token", "n"])

    counts = texts.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow().to_pandas()  # at most the vocabulary
    lengths = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 0, np.int64)
    lengths[counts["token"]] = code_lengths(counts["n"].to_numpy())
    counts["bits"] = lengths[counts["token"]]
    spark.createDataFrame(counts[["token", "bits"]], "token long, bits long").coalesce(1).write.parquet(f"{path}/codes")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, part, start = Codebook(lengths), TaskContext.get().partitionId(), 0
        for b in batches:
            sizes = np.diff(np.frombuffer(b.column("ids").buffers()[1], np.int32)[b.column("ids").offset :][: len(b) + 1])
            group = np.cumsum(sizes) // BLOCK
            for rows in np.split(np.arange(len(b)), np.flatnonzero(np.diff(group)) + 1):
                if len(rows):
                    ids, n = _ids(b.column("ids").slice(rows[0], len(rows)), width)
                    packed, bits = book.encode(ids)
                    yield pa.RecordBatch.from_pylist([{"part": part, "start": start, "ids": b.column("id").slice(rows[0], len(rows)).to_pylist(), "lengths": n.tolist(), "packed": packed, "bits": bits.astype("<u2").tobytes()}], schema=pa.schema([("part", pa.int32()), ("start", pa.int64()), ("ids", pa.list_(b.column("id").type)), ("lengths", pa.list_(pa.int64())), ("packed", pa.binary()), ("bits", pa.binary())]))
                    start += len(ids)

    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    kind = texts.schema["id"].dataType.simpleString()
    ordered.mapInArrow(blocks, f"part int, start long, ids array<{kind}>, lengths array<long>, packed binary, bits binary").write.option("compression", "zstd").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Decode every block: per document its id, the ids before it in the corpus, its count and the CRC-32 of its ids as 32-bit integers."""
    codes = spark.read.parquet(f"{path}/codes").toArrow().to_pandas()  # at most the vocabulary
    lengths = np.zeros(int(codes["token"].max()) + 1 if len(codes) else 0, np.int64)
    lengths[codes["token"]] = codes["bits"]
    blocks = spark.read.parquet(f"{path}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for b in batches:
            for i in range(len(b)):
                n = b.column("lengths")[i].values.to_numpy()
                ids = book.decode(b.column("packed")[i].as_py(), np.frombuffer(b.column("bits")[i].as_py(), "<u2"), int(n.sum()))
                raw, ends = memoryview(ids.astype("<u4").view(np.uint8)), np.cumsum(n)
                crc = [zlib.crc32(raw[4 * (e - k) : 4 * e]) for e, k in zip(ends.tolist(), n.tolist())]
                yield pa.record_batch([pa.array(np.full(len(n), b.column("part")[i].as_py()), pa.int32()), b.column("ids")[i].values, pa.array(b.column("start")[i].as_py() + ends - n), pa.array(n), pa.array(crc, pa.int64())], ["part", "id", "start", "n_tokens", "ids_crc32"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    rows = blocks.mapInArrow(decode, f"part int, id {kind}, start long, n_tokens long, ids_crc32 long")
    # one row for each written partition, so a single window and a broadcast are bounded by their number
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(before), "part").select(F.col("id").alias(id_col), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
