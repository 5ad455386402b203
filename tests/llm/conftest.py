"""Small documents made up for these tests, odd rows included."""

import pytest

PROSE = ("the quiet river ran past old mills and into the wide grey sea where small boats waited for the evening wind "
         "while children counted gulls along the stone harbour wall and their parents mended nets by the last light")


@pytest.fixture()
def odd_docs(spark):
    """Nulls in every column, empty and blank texts, a long text, repeated rows and ids, and columns named like internal ones."""
    rows = [
        (1, PROSE, "a", "en"), (1, PROSE, "a", "en"), (1, PROSE + " again", "a", "en"), (None, PROSE, None, None), (None, None, None, None),
        (2, None, "a", "en"), (3, "", "b", "en"), (4, " \t\n ", "b", None), (5, "one", None, "en"), (6, "ONE", "c", "en"),
        (7, " ".join(f"word{i % 977} {PROSE[:i % 40]}" for i in range(20000)), "c", "en"), (8, "Ünïcode 漢字 \U0001F600 text", "c", "de"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    extra = {c: "x" for c in ("row_key", "size", "copies", "shard", "band", "start", "kind", "found", "good", "before", "n")}
    return docs.selectExpr("*", *[f"'{v}' as {k}" for k, v in extra.items()])


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.limit(0)
