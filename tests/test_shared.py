"""Jobs over the shared tables against reference SQL, and the known hot-key figures."""

import pytest

from logweave.plans import shared
from tests.oracle import assert_same, duck

CASES = [
    ("events_hot_keys", shared.events_hot_keys, shared.EVENTS_HOT_KEYS_SQL),
    ("event_type_counts", shared.event_type_counts, shared.EVENT_TYPE_COUNTS_SQL),
    ("document_word_count", shared.document_word_count, shared.DOCUMENT_WORD_COUNT_SQL),
    ("orders_without_lineitems", shared.orders_without_lineitems, shared.ORDERS_WITHOUT_LINEITEMS_SQL),
    ("customer_nations", shared.customer_nations, shared.CUSTOMER_NATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_events_hot_keys_known_values(spark, sf0001):
    got = [(r.user_id, r.n) for r in shared.events_hot_keys(spark, sf0001).orderBy("rank").collect()]
    assert got == [(14, 88), (7, 75), (12, 73), (4, 71), (10, 71), (8, 69), (2, 68), (9, 67), (11, 66), (3, 65)]
