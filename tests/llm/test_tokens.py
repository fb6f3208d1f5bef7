"""Token counts, packed sequences and token files against the tokenizer library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus import frame
from skumargin.llm.huffman import Codebook, code_lengths
from skumargin.llm.packing import best_fit, pack
from skumargin.llm.queries import document_tokens
from skumargin.llm.shared import new_folder
from skumargin.llm.token_cache import cached_counts, token_counts
from skumargin.llm.token_files import read_token_files, write_token_files
from skumargin.session import checkpoint_root

# Made-up texts: white space of all kinds, marks, special strings, a very long word and text.
TEXTS = [None, "", " ", "  \n\t ", "a  b", " \n x", "x\u00a0 y", "\u3000 z", "é é.", "Don't. it's  'll", "<|endoftext|> a<|startoftext|>b", "<|ENDOFTEXT|>", "e \u0301x", "3.14,2", "a\x85 b", "ab" * 3000, "word Word, WORD. " * 5000, "same text", "same text"]
DOCS = [(7 * i % 101, t) for i, t in enumerate(TEXTS)] + [(500, "twice"), (500, "twice")]


def ids(name: str) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for _, t in DOCS], add_special_tokens=False)]


def test_token_counts_and_their_cache(spark):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), new_folder(spark, "cache")
    expected = sorted((i, len((t or "").encode()), len(x)) for (i, t), x in zip(DOCS, ids("byte_bpe_50k.json")))
    for _ in range(2):  # the second run finds every text in the cache
        assert sorted(map(tuple, token_counts(frame(spark, DOCS), path, cache).collect())) == expected
        (folder,) = spark.read.parquet(cache).select("tokenizer").distinct().collect()
        assert cached_counts(spark, f"{cache}/tokenizer={folder[0]}").count() == len({t or "" for _, t in DOCS})
    assert token_counts(frame(spark, []), path, new_folder(spark, "cache")).count() == 0


def test_a_second_count_of_the_same_corpus_encodes_nothing(spark):
    corpus, cache = new_folder(spark, "corpus"), f"{checkpoint_root(spark)}/token-cache"
    frame(spark, [*DOCS, (900, "a text of this test alone " * 500)]).write.parquet(f"{corpus}/documents.parquet")
    first = sorted(document_tokens(spark, corpus).collect())
    stored = spark.read.parquet(cache).count()
    assert sorted(document_tokens(spark, corpus).collect()) == first
    assert spark.read.parquet(cache).count() == stored
    assert [(r["n_tokens"], r["over_limit"]) for r in first if r["doc_id"] == 900] == [(3001, True)]


def test_token_files_round_trip(spark):
    path, start, expected = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 0, []
    for (i, _), x in sorted(zip(DOCS, ids("word_bpe_49k.json")), key=lambda d: d[0][0]):
        raw = np.array([*x, 2], "<u4")
        expected.append((i, start, len(raw), zlib.crc32(raw.tobytes())))
        start += len(raw)
    for docs, rows in ((DOCS, expected), ([], [])):
        files = new_folder(spark, "files")
        write_token_files(frame(spark, docs), files, path)
        assert sorted(map(tuple, read_token_files(spark, files).collect())) == rows


def test_packing_places_every_piece_once(spark):
    path, room = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 64
    got = pack(frame(spark, DOCS), path, room).toPandas().sort_values(["sequence_id", "offset"])
    expected = []
    for (i, _), x in zip(DOCS, ids("word_bpe_49k.json")):
        raw = np.array([*x, 1], "<u4")
        expected += [(i, k // room, k, len(raw[k : k + room]), zlib.crc32(raw[k : k + room].tobytes())) for k in range(0, len(raw), room)]
    assert sorted(got[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == sorted(expected)
    used = got.groupby("sequence_id")["length"]
    assert (got["offset"] == used.cumsum() - got["length"]).all() and used.sum().max() <= room
    assert used.ngroups <= -(-got["length"].sum() // room) + 1
    assert pack(frame(spark, []), path).count() == 0


def test_best_fit_takes_the_tightest_bin():
    lengths = np.random.default_rng(0).integers(1, 101, 400)
    number, offset = best_fit(lengths, 100)
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):  # the same rule, by looking at every bin
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room[room.index(min(fits))] -= lengths[i]
        else:
            room.append(100 - lengths[i])
    assert sorted(100 - np.bincount(number, lengths)) == sorted(room)
    assert (offset + lengths <= 100).all()


@pytest.mark.parametrize("counts", [[5], [1, 1], [2**40, 1, 1, 7], list(1.6 ** np.arange(60)), list(np.random.default_rng(1).integers(1, 9, 50_000))])
def test_huffman_codes_are_bounded_complete_and_reversible(counts):
    lengths = code_lengths(np.array(counts, dtype=np.int64))
    assert lengths.max() <= 16 and (2.0**-lengths).sum() <= 1
    ids = np.random.default_rng(2).integers(0, len(counts), 5001)
    book = Codebook(lengths)
    assert (book.decode(*book.encode(ids), len(ids)) == ids).all()
