"""Each job with reference SQL gives the same rows as DuckDB over the raw tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from clinilake.plans import jobs
from clinilake.plans import sql

from .conftest import data_root

TABLES = ("patients", "encounters", "conditions", "medications", "procedures",
          "observations", "source_to_concept_map", "cohort_requests")


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _duck(folder, statement):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(statement).fetchall()
    con.close()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, folder, name):
    path = os.path.join(data_root(), folder)
    expected = _duck(path, sql.statement(name))
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, path)
                  .collect()), key=repr)
    assert got == expected
