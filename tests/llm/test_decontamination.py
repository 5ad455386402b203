import random
from collections import Counter

import numpy as np

from logweave.llm.decontamination import contaminated, drop_contaminated, item_blocks, run_blocks


def _shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def _plain(docs, items):
    """Every run of an item's length, compared one by one."""
    found = set()
    for doc_id, text in docs:
        words = (text or "").lower().split()
        for item_id, item in items:
            wanted = (item or "").lower().split()
            if not wanted:
                continue
            if len(wanted) < 5:
                if words == wanted:
                    found.add((doc_id, item_id))
                continue
            for s in range(max(1, len(words) - len(wanted) + 1)):
                a, b = _shingles(words[s:s + len(wanted)]), _shingles(wanted)
                if words and sum((a & b).values()) >= 0.75 * sum((a | b).values()):
                    found.add((doc_id, item_id))
                    break
    return found


def test_same_items_as_comparing_every_run(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(2000)}" for _ in range(n)]
    items = [(i, words(rng.choice([5, 12, 30, 60]))) for i in range(25)] + [(90, ["two", "words"]), (91, [])]
    docs = []
    for d in range(80):
        text = words(rng.choice([0, 10, 80]))
        for _ in range(rng.choice([0, 1, 2])):
            copy = list(rng.choice(items)[1])
            for _ in range(rng.choice([0, 0, 1, 3])):
                if copy:
                    copy[rng.randrange(len(copy))] = "changed"
            at = rng.randrange(len(text) + 1)
            text = text[:at] + copy + text[at:]
        docs.append((d, " ".join(text)))
    docs += [(90, "Two  WORDS"), (91, "two words more")]
    items = [(i, " ".join(w)) for i, w in items]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == _plain(docs, items)


def test_copies_with_another_end_are_found(spark):
    rng = random.Random(4)
    items = [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(46))) for i in range(60)]
    docs = [(i, " ".join(text.split()[:40] + ["more"] * 6)) for i, text in items]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == _plain(docs, items) == {(i, i) for i in range(60)}


def test_recall_near_the_threshold(spark):
    """Words replaced, added and left out at any place, up to the similarity at which a copy no longer counts."""
    rng = random.Random(9)
    items = [(i, " ".join(f"w{rng.randrange(20000)}" for _ in range(rng.choice([8, 15, 20, 40, 75, 120])))) for i in range(300)]
    docs = []
    for doc_id in range(1500):
        copy = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            at = rng.choice([0, len(copy) - 1, rng.randrange(len(copy))])
            copy[at:at + rng.choice([0, 1])] = [f"n{rng.randrange(10 ** 6)}"] * rng.choice([0, 1, 1])
            copy = copy or ["x"]
        around = [[f"a{rng.randrange(10 ** 6)}" for _ in range(rng.choice([0, 30]))] for _ in range(2)]
        docs.append((doc_id, " ".join(around[0] + copy + around[1])))
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    by_word = {}
    for i, text in items:
        for w in set(text.split()):
            by_word.setdefault(w, set()).add((i, text))
    expected = set()
    for doc in docs:
        shared = Counter(item for w in set(doc[1].split()) for item in by_word.get(w, ()))
        expected |= _plain([doc], [item for item, n in shared.items() if n > 4])
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert got <= expected and len(expected) > 700
    assert len(got) >= 0.99 * len(expected), (len(got), len(expected))


def test_unrelated_items_form_no_pairs():
    rng = np.random.default_rng(1)
    items, runs = (rng.integers(0, 1 << 63, (2000, 60)).astype(np.uint64) for _ in range(2))
    blocks = {b for words in items for b in item_blocks(words)}
    assert len(blocks) == 5 * 2000
    assert not blocks & {int(b) for words in runs for b in run_blocks(words, np.zeros(1, np.int64), 60)[0]}


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "small boats waited for the evening wind while children"), (1, None), (None, ""), (2, "one")],
                                  "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(odd_docs, items).collect()} == {(1, 1), (None, 1), (5, 2), (6, 2)}
    clean = drop_contaminated(odd_docs, items)
    assert clean.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 2, 3, 4, 7, 8]
    assert drop_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()
    assert contaminated(no_docs, items).count() == 0
