"""Every report with a SQL statement of its result matches DuckDB on the sample tables."""

from __future__ import annotations

import os

import pytest

from tillroll.operators import (
    baskets, cleaning, concentration, customers, dimensions, marts, products, quality, reconciliation, returns,
)
from tillroll.plans import feeds, reports
from tillroll.sources import export_csv, landed, workbooks

from conftest import duck_over, same_rows, sample

MODULES = [cleaning, dimensions, marts, quality, concentration, customers, products, baskets, reconciliation,
           returns, export_csv, workbooks, landed]
JOBS = [reports, feeds]

CASES = []
for module in MODULES:
    for const, sql in vars(module).items():
        if const.endswith("_SQL") and not const.startswith("_"):
            name = const[:-4].lower()
            for jobs in JOBS:
                if hasattr(jobs, name):
                    CASES.append((name, getattr(jobs, name), sql))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, job, sql):
    root = sample(folder)
    if not os.path.exists(os.path.join(root, "invoice_lines.parquet")):
        pytest.skip(f"no {folder} tables")
    actual = job(spark, root)
    con = duck_over(root)
    expected = con.execute(sql)
    expected_cols = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert actual.columns == expected_cols
    assert same_rows(actual.collect(), expected_rows)
