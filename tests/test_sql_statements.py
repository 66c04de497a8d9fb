"""Every job with a DuckDB statement of its result agrees with it, on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

import pytest

from tests.helpers import compare, data_dir, rows_of_spark, run_sql
from tests.sql_cases import CASES

# Jobs whose row order is part of the result.
ORDERED = {"transaction_ids"}
# Large window expansions, compared on sf0.01 only.
HEAVY = {"expand_patterns", "stream_item_window_counts", "stream_dedup_item_counts", "stream_top_five"}

PARAMS = [("sf0.01", name) for name in sorted(CASES)] + [("odd", name) for name in sorted(CASES) if name not in HEAVY]


@pytest.mark.parametrize("scale,name", PARAMS)
def test_job_matches_sql(spark, scale, name):
    job, sql = CASES[name]
    folder = data_dir(scale)
    cols, expected = run_sql(folder, sql)
    df = job(spark, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    diff = compare(got, expected)
    assert diff is None, diff
    if name in ORDERED:
        assert [r[0] for r in got] == [r[0] for r in expected]
