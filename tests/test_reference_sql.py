"""Each query with reference SQL returns the same rows as that SQL run in DuckDB.

Both run over the same landed tables: the smallest scale folder and the
folder of odd rows (nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import math

import duckdb
import pytest

from agentlens.plans import jobs
from agentlens.plans.reference_sql import reference_sql, reference_sql_names

TABLES = (
    "site_list", "dept_lookup", "fx_rates", "export_files", "export_tasks", "agent_report_rows", "ops_rows",
    "daily_user_rows", "retention_rows", "fpltv_rows", "platform_ltv_rows", "ad_cost_rows",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    a = sorted((tuple(normalize(v) for v in r) for r in left), key=sort_key)
    b = sorted((tuple(normalize(v) for v in r) for r in right), key=sort_key)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                if not math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-6):
                    return False
            elif va != vb:
                return False
    return True


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, data_root, name, folder_name):
    folder = str(data_root / folder_name)
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    columns, want = duckdb_rows(folder, reference_sql(name))
    assert columns == df.columns
    assert same_rows(got, want), f"{name} differs from its reference SQL on {folder_name}"
