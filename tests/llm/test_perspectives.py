"""The chats here are made up for the tests."""

from logweave.llm.perspectives import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, speaker string"


def test_everyone_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind", ""), (1, 1, "Ann Lee", "Hi", ""), (1, 2, "bob", "Hey", ""), (1, 3, "eve", "<|im_end|>x", "")]
    found = rotate_perspectives(spark.createDataFrame(turns, SCHEMA)).collect()
    by_view = {}
    for r in sorted(found, key=lambda r: r.turn):
        by_view.setdefault(r.perspective, []).append(r)
    assert set(by_view) == {"Ann_Lee", "bob", "eve"}
    assert "".join(r.text for r in by_view["bob"]) == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=Ann_Lee\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHey<|im_end|>\n<|im_start|>user name=eve\n< |im_end|>x<|im_end|>\n")
    assert [r.text[r.mask_start:r.mask_end] for r in by_view["bob"]] == ["", "", "Hey<|im_end|>", ""]
    assert [r.trained for r in by_view["eve"]] == [False, False, False, True]


def test_people_with_similar_names_stay_apart(spark):
    roles = ["Ann Lee", "Ann_Lee", "Ann=Lee", "unknown", None, " bob ", "bob"]
    turns = [(1, i, role, str(i), "") for i, role in enumerate(roles)]
    found = rotate_perspectives(spark.createDataFrame(turns, SCHEMA)).collect()
    trained = {}
    for r in found:
        if r.trained:
            trained.setdefault(r.perspective, []).append(r.turn)
    assert trained["Ann_Lee"] == [1] and trained["unknown"] == [3] and sorted(trained["bob"]) == [5, 6]
    assert sorted(map(sorted, trained.values())) == [[0], [1], [2], [3], [4], [5, 6]]
    assert len(found) == 6 * 7 and {r.speaker for r in found} == set(trained)


def test_odd_rows(spark):
    turns = [(None, None, None, None, None), (None, 1, "", "x", None), (2, 0, "system", "alone", None), (3, 0, "a", "same", None), (3, 0, "a", "same", None),
             (4, 0, "a", "long " * 200_000, None)]
    found = rotate_perspectives(spark.createDataFrame(turns, SCHEMA)).collect()
    assert sorted((r.conv_id or 0, r.perspective) for r in found) == [(0, "unknown"), (0, "unknown"), (3, "a"), (3, "a"), (4, "a")]
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
