"""Every address and number here is made up for the tests."""

import hashlib
import re

from logweave.llm.personal_data import find_personal_data

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _passes_luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def _plain(text):
    found = []
    for order, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and _passes_luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(span for _, _, span in sorted(found))


TEXTS = [
    "a@b.co_x@d.ef,g.h+i@j-k.l.m and @x.y or u@v", "1.2.3.4.5.6.7.8 256.1.1.1 010.020.030.0255 1.2.3", "4111 1111 1111 1111, 4111-1111-1111-1112",
    "+1 (555) 010-9999 +12 +49.30.5550100-", "\U0001F600 é 漢 x@y.zz 10.0.0.1", "0000000000000000 00 1", "@@..++", "a" * 50000 + "@b.c" + ".d" * 20000,
    "9" * 50000, "+" + "1-" * 30000, None, "", "x@y.zz" * 3000,
]


def test_fixed_forms_match_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        wanted = _plain(TEXTS[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(wanted.encode()).hexdigest(), row.doc_id
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(wanted.split(",")) * bool(wanted)
        assert set(filter(None, wanted.split(","))) <= set(row.spans.split(","))


def test_words_before_known_numbers_find_others(spark):
    rows = [(i, f"reach me, tel: +1 555 010 {1000 + i} or the office in room 1234") for i in range(12)]
    rows += [(50, "tel: 555-0100-77."), (51, "the office in room 5550100"), (52, "hotline 555-0100-88 here"), (53, "tel: tomorrow")]
    rows += [(60, "tel: 555-0199-11"), (61, "hotline 555-0199-11 now"), (62, "tel: 555-0199-22"), (63, "hotline 555-0199-22 now"),
             (64, "tel: 555-0199-33"), (65, "hotline 555-0199-33 now")]
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[50] == "phone:5:16"
    # Known values teach a second word, which then finds a value of its own.
    assert found[52] == "phone:8:19"
    assert found[51] == found[53] == ""
    assert found[0] == "phone:15:30"


def test_grouped_numbers_are_found_whole(spark):
    numbers = ["06 12 34 56 78", "12-34-56-78", "(0)20 7946 0958", "(020) 7946 0958", "12 34 5", "555-0100-77"]
    rows = [(i, f"tel: +1 555 010 {1000 + i}") for i in range(40)] + [(100 + i, f"tel: {n}, or write") for i, n in enumerate(numbers)]
    rows += [(200, "tel: 12 34 or write"), (201, "tel: 1 2 or 3 4 5 6")]
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[100 + i] for i in range(len(numbers))] == [f"phone:5:{5 + len(n)}" for n in numbers]
    assert found[200] == found[201] == ""


def test_long_chains_of_words_are_followed_to_the_end(spark):
    rows = [f"word0 +1 555 010 {1000 + i}" for i in range(32)]
    # Each word shares numbers with the next one, and fewer with the one after it.
    rows += [f"word{w + after} 555-0{w}00-{i}" for w, n in enumerate([20, 13, 8, 5, 3]) for i in range(n) for after in (0, 1)]
    rows += ["word5 555-0999-1"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.spans for r in found}[len(rows) - 1] == "phone:6:16"


def test_odd_rows(odd_docs, no_docs):
    found = find_personal_data(odd_docs).collect()
    assert len(found) == odd_docs.count() and all(r.spans == "" and r.n_card == 0 for r in found)
    assert find_personal_data(no_docs).count() == 0
