"""The documents here are made up for the test."""

import random

import corpus_pipeline

ITEM = "seven green parrots carried the broken lantern across the frozen lake before the first bell"


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch_dir):
    rng = random.Random(4)
    calm, vile = ([f"{kind}{i}ly" for i in range(400)] for kind in ("calm", "vile"))
    text = lambda words: " ".join(rng.choices(words, k=60))
    docs = [(i, text(vile if i % 5 == 0 else calm), "en", f"s{i % 3}") for i in range(600)]
    docs += [(1000 + i, docs[i][1] + " more", "en", "s1") for i in range(1, 5)] + [(2000, text(calm) + " " + ITEM + " " + text(calm), "en", "s1"), (None, None, None, None)]
    docs = [(i, t, lang, source, len(t or "")) for i, t, lang, source in docs]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(0, 600, 2)] + [(i, 0, 1) for i in range(5, 600, 10)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, rows, scratch_dir)
        assert left.columns == rows.columns, name
        rows = left
    assert {r.doc_id for r in rows.collect()} == {i for i in range(600) if i % 5}
    done = corpus_pipeline.run(spark, scratch_dir)
    assert done.columns == [*rows.columns, "shard"]
    assert {r.doc_id for r in done.collect()} <= {i for i in range(600) if i % 5}
