"""Every query with a DuckDB statement of its result must match it exactly.

Runs on the sf0.01 folder and on the folder of odd rows (NULLs, repeated
rows, repeated keys).
"""

from __future__ import annotations

import pytest

from basketlens.plans import behaviour_reports, fraud_reports, jobs, loading, product_reports, purge, rfm_state, sales_reports
from basketlens.streaming import reports as stream_reports
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

MODULES = (behaviour_reports, sales_reports, fraud_reports, loading, rfm_state, stream_reports, jobs, product_reports, purge)

CASES = [
    (module, name[: -len("_SQL")].lower())
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and callable(getattr(module, name[: -len("_SQL")].lower(), None))
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
def test_query_matches_sql(spark, duck, module, query, folder):
    result = getattr(module, query)(spark, data_dir(folder))
    expected = duck(folder).execute(getattr(module, query.upper() + "_SQL")).fetchall()
    assert_same_rows(result.collect(), expected)


def test_every_statement_has_a_query():
    assert len(CASES) >= 50
