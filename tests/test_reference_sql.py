"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from ledgerloom.plans import ledger_jobs, matching_jobs, reference_sql, sheet_jobs

TABLES = ["ledger_lines", "sheet_rows", "upload_log", "clinics"]
CASES = [(name, family) for family in ("ledger", "sheet") for name in reference_sql.available(family)]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _job(name):
    for module in (ledger_jobs, sheet_jobs, matching_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,family", CASES)
def test_job_matches_reference(spark, data_root, folder, name, family):
    data = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet')")
    result = con.sql(reference_sql.statement(name, family))
    want = sorted((tuple(_norm(x) for x in r) for r in result.fetchall()), key=repr)
    df = _job(name)(spark, data)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    assert df.columns == result.columns
    assert got == want
