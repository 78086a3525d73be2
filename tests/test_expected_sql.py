"""Jobs compared with their DuckDB statements on the small data sets."""

from __future__ import annotations

import duckdb
import pytest

from tillroll.plans import jobs
from tillroll.plans.expected_sql import expected_sql

RAW = ("raw_customers", "raw_products", "raw_orders", "raw_returns", "contract_rules")


def _duckdb(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(expected_sql()))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_duckdb(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    expected = _sorted(_duckdb(path, expected_sql()[name]))
    got = _sorted(getattr(jobs, name)(spark, path).collect())
    assert len(got) == len(expected)
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches[:3]
