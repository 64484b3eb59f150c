"""The pipeline drops junk, copies and leaks, masks personal data and packs what is left."""

import numpy as np

import corpus_pipeline
from tests.llm.cases import documents, odd_texts, prose


def test_decisions_take_effect(spark, scratch_dir):
    texts = [(i, " ".join(prose(i, 60))) for i in range(200)]
    junk = [(300 + i, " ".join(w + "###" for w in prose(i, 50))) for i in range(90)]
    copies = [(400 + i, texts[i][1].upper()) for i in range(0)] + [(500 + i, texts[i][1] + " end")
                                                                    for i in range(20)]
    item = " ".join(prose(999, 30))
    # The address is made up for the test.
    extra = [(600, " ".join(prose(600, 40)) + " " + item), (601, " ".join(prose(601, 40)) + " a@b.de")]
    docs = documents(spark, texts + junk + copies + extra + odd_texts()[:3])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1) for i, _ in texts] + [(i, 0) for i, _ in junk],
                          "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    kept = docs
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        kept = spark.read.parquet(f"{scratch_dir}/{number}")
        assert kept.columns == docs.columns
    rows = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert set(range(200)) | {601} <= set(rows)
    assert not set(rows) & {*range(300, 390), *range(500, 520), 600}
    assert rows[601].endswith("<EMAIL>")
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r["doc_id"] for r in packed} == set(rows)
    assert sum(len(np.frombuffer(r["ids"], "<u4")) for r in packed) == sum(r["length"] for r in packed)
