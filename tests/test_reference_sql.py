"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from airtide.plans import analysis, feeds, loads, quality, reference_sql, tables, warehouse
from tests.conftest import norm_rows, scale_dir

MODULES = (quality, warehouse, feeds, tables, loads, analysis)
TABLES = ("locations", "weather_feed", "aqi_feed", "weather_hourly", "air_quality")


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request):
    root = scale_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_matches_reference_sql(spark, duck, name):
    root, con = duck
    got = job(name)(spark, root)
    expected = con.execute(reference_sql.ALL[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert [c.lower() for c in got.columns] == [c.lower() for c in cols]
    assert norm_rows(got.collect()) == norm_rows(expected)
