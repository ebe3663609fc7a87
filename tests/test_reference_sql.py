"""Every query with reference SQL agrees with DuckDB running that SQL.

Run on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys).
"""

import pytest

from compare import compare, duckdb_rows
from starlens.plans import queries as q
from starlens.plans.reference_sql import REFERENCE_SQL

QUERY_FUNCTIONS = {
    "month_floor": q.month_floor_query,
    "date_key": q.date_key_query,
    "date_from_key": q.date_from_key_query,
    "product_id_from_code": q.product_id_from_code_query,
    "product_code_from_id": q.product_code_from_id_query,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
# streaming queries run over landing files laid out by their own tests
@pytest.mark.parametrize("name", sorted(n for n in REFERENCE_SQL if not n.startswith("stream_")))
def test_query_matches_reference(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    fn = QUERY_FUNCTIONS.get(name) or getattr(q, name)
    problems = compare(fn(spark, data_dir), duckdb_rows(data_dir, REFERENCE_SQL[name]))
    assert not problems, "\n".join(problems)
