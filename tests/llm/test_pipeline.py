"""The corpus pipeline over a small made-up folder."""

from __future__ import annotations

import random

import corpus_pipeline
from skumargin.llm.shared import new_folder


def test_stages_keep_columns_and_clean_documents(spark):
    rng, folder = random.Random(6), new_folder(spark, "corpus")
    words = ["".join(rng.choice(["ta", "ko", "mi", "re", "su"]) for _ in range(3)) for _ in range(300)]

    def text(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    passage, leak = text(60), text(14)
    docs = {i: text(80) for i in range(100)}
    docs |= {100 + i: text(40) + " grmblword grmblword " + text(40) for i in range(30)}  # stands for toxic text
    docs |= {200: docs[3], 201: docs[4] + " " + text(2), 202: text(30) + " " + passage, 203: passage + " " + text(30), 204: text(30) + " " + leak + " " + text(30)}
    spark.createDataFrame([(i, t, len(t)) for i, t in docs.items()], "doc_id long, text string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(100 <= i < 130)) for i in range(130)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        path = new_folder(spark, name)
        stage(spark, kept, folder).write.parquet(path)
        after = spark.read.parquet(path)
        seen.append({r["doc_id"]: r for r in after.collect()})
        if name != "packing":
            assert after.columns == kept.columns
        kept = after
    toxic, near, cut, clean, packed = seen
    assert set(toxic) == set(docs) - set(range(100, 130))
    assert set(near) == set(toxic) - {200, 201}
    assert set(cut) == set(near) and passage not in cut[202]["text"] and cut[7]["text"] == docs[7]
    assert cut[202]["n_chars"] == len(cut[202]["text"])
    assert set(clean) == set(cut) - {204} and set(packed) == set(clean)
    assert corpus_pipeline.run(spark, folder).count() == kept.count()
