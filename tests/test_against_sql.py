"""Every job with an expected-result SQL statement gives the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tradelens.plans import history, messages, outcomes, report, signals, trading
from tradelens.plans.expected_sql import jobs_with_sql, expected_sql

MODULES = (signals, messages, outcomes, report, history, trading)


def job(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if f is not None:
            return f
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", jobs_with_sql())
def test_job_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    cols, rows = duckdb_rows(tables, expected_sql(name))
    assert_same_rows(job(name)(spark, tables), cols, rows)
