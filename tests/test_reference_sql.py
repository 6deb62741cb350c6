"""Every query that has reference SQL must return exactly what DuckDB returns
for that SQL over the same tables, on the small tables and on the odd ones
(nulls, repeated rows, repeated keys)."""

import pytest

from oracle import assert_same

from basketry.plans import  products, streams
from basketry.plans import modelling as modelling_plans




STREAMS = [
    (streams.web_activity_stream, streams.WEB_ACTIVITY_STREAM_SQL),
    (streams.incremental_transactions, streams.INCREMENTAL_TRANSACTIONS_SQL),
    (modelling_plans.new_product_buyers, modelling_plans.NEW_PRODUCT_BUYERS_SQL),
]


@pytest.mark.parametrize("query,sql", STREAMS, ids=[q.__name__ for q, _ in STREAMS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_streams_match_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)
