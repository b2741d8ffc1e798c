"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import duckdb
import pytest

from compare import diff
from conftest import data_dir
from pluvia import jobs
from pluvia.plans import reference_sql
from pluvia.sources.schemas import TABLES

STATEMENTS = reference_sql.all_queries()


# The regular sample, and a small copy with nulls, repeated rows and repeated keys.
SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def duck(request):
    con = duckdb.connect()
    base = data_dir(request.param)
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    yield request.param, con
    con.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, duck, name):
    scale, con = duck
    got = getattr(jobs, name)(spark, data_dir(scale)).toPandas()
    want = con.execute(STATEMENTS[name]).df()
    problem = diff(got, want)
    assert problem is None, f"{name} on {scale}: {problem}"
