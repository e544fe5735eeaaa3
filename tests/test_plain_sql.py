"""Every query with a plain SQL statement returns the same rows as the SQL run in DuckDB."""

import pytest

from parkledger import queries
from parkledger.sql import all_plain_sql
from parkledger.streaming import jobs as streaming_jobs

from .helpers import duckdb_rows, rows_of

STATEMENTS = all_plain_sql()
DATASETS = ("sf0.001", "odd")


def _query(name):
    return getattr(queries, name, None) or getattr(streaming_jobs, name)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_plain_sql(spark, data_root, name, dataset):
    folder = f"{data_root}/{dataset}"
    got = rows_of(_query(name)(spark, folder).collect())
    expected = duckdb_rows(folder, STATEMENTS[name])
    assert len(got) == len(expected)
    assert got == expected
