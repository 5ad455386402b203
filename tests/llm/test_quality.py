import random

from logweave.llm.quality import keep_good, score_quality

LABELS = "doc_id long, quality int, toxic int"


def _docs():
    """Made-up documents: good ones read like sentences, bad ones like noise, toxic ones hold words of their own."""
    rng = random.Random(2)
    good, bad, toxic = ([f"{k}{i}ly" for i in range(80)] for k in ("calm", "zzz", "vile"))
    rows, labels = [], []
    for i in range(900):
        kind = (good, good, bad, toxic)[i % 4]
        words = [rng.choice(good if rng.random() < 0.6 else kind) for _ in range(rng.randrange(20, 60))]
        rows.append((i, " ".join(words), "site" if i % 3 else "other", "en", "x"))
        if i % 2 or i % 8 == 0 or i % 8 == 2:
            labels.append((i, int(kind is not bad), int(kind is toxic)))
    return rows, labels


def test_good_documents_stay_and_others_go(spark):
    rows, labels = _docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality string")
    found = {r.doc_id: r for r in score_quality(docs, spark.createDataFrame(labels, LABELS)).collect()}
    right = sum(found[i].kept == (i % 4 < 2) for i in range(900))
    assert right / 900 > 0.97
    kept = keep_good(docs, spark.createDataFrame(labels, LABELS))
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in found.values())


def test_sparse_sites_are_drawn_to_the_share_of_all(spark):
    rows, labels = _docs()
    rows = [(i, t, "large" if i % 4 < 2 else "bad", "en", "x") for i, t, *_ in rows] + [(5000, rows[2][1], "tiny", "en", "x"), (5001, rows[6][1], "tiny", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality string")
    found = {r.doc_id: r for r in score_quality(docs, spark.createDataFrame(labels, LABELS)).collect()}
    assert found[2].host_share < found[5000].host_share < found[0].host_share


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, None), (2, 0, 1), (None, 1, 1), (5, None, 0), (7, 0, 0), (7, 0, 0)], LABELS)
    found = score_quality(odd_docs, labels).collect()
    assert len(found) == odd_docs.count()
    assert all(r.quality == 0 and not r.kept for r in found if r.doc_id in (2, 3, 4))
    assert sorted(r.doc_id or 0 for r in keep_good(odd_docs, labels.limit(0)).collect()) == [0, 1, 1, 1, 5, 6, 7, 8]
    assert score_quality(no_docs, labels).count() == keep_good(no_docs, labels).count() == 0
