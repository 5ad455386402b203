import random

from logweave.llm.language import fit, identify_languages

# Invented languages that differ in their syllables.
SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["strü", "gen", "ach", "ber"], "xc": ["eau", "lle", "qui", "ment"]}


def _text(rng, lang):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(2, 5))) for _ in range(rng.randrange(3, 40)))


def test_held_out_documents_are_recognised(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang), lang, "x") for i in range(600) for lang in [rng.choice(list(SYLLABLES))]]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")).collect()
    right = [r.lang_pred == rows[r.doc_id][2] for r in found if r.held_out]
    assert len(right) > 100 and sum(right) / len(right) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_words_of_a_small_language_are_kept_beside_a_large_one(spark):
    rows = [(i, " ".join(f"big{chr(97 + (i * k) % 26)}{chr(97 + k)}" for k in range(20)) * 3, "large") for i in range(50)] + [(99, "kleinod", "small")]
    model = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_words=5)
    small = model.languages.index("small")
    assert len(model.tables[0][0]) == 6
    assert (model.tables[0][1][:, small] > model.tables[0][1][:, 1 - small]).sum() >= 1


def test_odd_rows(odd_docs, no_docs):
    found = identify_languages(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.lang_pred for r in found if r.doc_id in (2, 3, 4)} == {"und"}
    assert identify_languages(no_docs).count() == 0
    unlabelled = odd_docs.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert {r.lang_pred for r in identify_languages(unlabelled).collect()} == {"und"}
