"""Marts that follow the raw tables day by day, and ids that depend on the rows alone."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from airtide.operators import upsert as up
from airtide.plans import warehouse
from airtide.plans.common import all_relations
from tests.conftest import norm_rows

CLOCK = dt.datetime(2026, 11, 9)
WEATHER = ("timestamp timestamp_ntz, city string, temperature double, humidity double, windspeed double, "
           "precipitation double, fetch_id bigint, position int")
AIR = "timestamp timestamp_ntz, city string, parameter string, location string, value double, unit string, fetch_id bigint"


def at(day: int, hour: int = 5) -> dt.datetime:
    return dt.datetime(2026, 11, day, hour)


def load(spark, wh, weather=(), air=()):
    rows = [(*r[:2], r[2], 1.0, 2.0, 0.0, r[3], 1) for r in weather]
    up.upsert_weather(spark, f"{wh}/raw/weather_hourly", spark.createDataFrame(rows, WEATHER), CLOCK)
    rows = [(*r[:2], "PM25", "S", r[2], "x", r[3]) for r in air]
    up.upsert_air_quality(spark, f"{wh}/raw/air_quality", spark.createDataFrame(rows, AIR), CLOCK)


def files(wh):
    """Data files of the marts by mart and day."""
    found = {}
    for folder, _, names in os.walk(f"{wh}/marts"):
        if "day=" in folder:
            mart, day = folder.split("/")[-2:]
            found[mart, day] = {n for n in names if n.endswith(".parquet")}
    return found


def check_marts(spark, wh, published):
    """The marts must equal those built from all raw rows."""
    full = all_relations(up.raw_view(spark, f"{wh}/raw/weather_hourly", up.WEATHER_TABLE),
                         up.raw_view(spark, f"{wh}/raw/air_quality", up.AIR_QUALITY_TABLE))
    for mart in warehouse.MARTS:
        assert published[mart].columns == full[mart].columns
        assert norm_rows(published[mart].collect()) == norm_rows(full[mart].collect())


def test_only_touched_days_are_written(spark, tmp_path):
    wh = str(tmp_path)
    load(spark, wh, [(at(d), "PORT", 1.0, 1) for d in (1, 2, 3)], [(at(d), "PORT", 5.0, 1) for d in (1, 2, 3)])
    check_marts(spark, wh, warehouse.refresh_marts(spark, wh))
    before = files(wh)
    assert len(before) == 9

    load(spark, wh, [(at(2), "PORT", 9.0, 2), (at(2, 6), "LAKE", 3.0, 2)])
    published = warehouse.refresh_marts(spark, wh)
    check_marts(spark, wh, published)
    after = files(wh)
    assert {day for (_, day), names in after.items() if names != before[_, day]} == {"day=2026-11-02"}
    warehouse.refresh_marts(spark, wh)
    assert files(wh) == after

    # The only reading of a day loses its value, so the day leaves the marts.
    load(spark, wh, [(at(3), "PORT", None, 3)], [(at(4), "PORT", 7.0, 3)])
    published = warehouse.refresh_marts(spark, wh)
    check_marts(spark, wh, published)
    assert {r.date.day for r in published["mart_daily_weather"].collect()} == {1, 2}


def test_interrupted_refresh_is_made_up_for(spark, tmp_path, monkeypatch):
    wh = str(tmp_path)
    load(spark, wh, [(at(1), "PORT", 1.0, 1)], [(at(1), "PORT", 5.0, 1)])
    warehouse.refresh_marts(spark, wh)
    load(spark, wh, [(at(1), "PORT", 8.0, 2)])
    with monkeypatch.context() as m:
        m.setattr(warehouse.marts, "mart_combined_daily", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.refresh_marts(spark, wh)
    load(spark, wh, [(at(2), "PORT", 2.0, 3)])
    check_marts(spark, wh, warehouse.refresh_marts(spark, wh))


def test_ids_are_dense_and_independent_of_the_session(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(up, "ROWS_PER_RANGE", 10)
    rows = [(at(1 + i % 5, i % 24), f"C{i}", 1.0, 1) for i in range(95)]
    ids, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        table = f"{tmp_path}/{partitions}"
        load(spark, table, rows)
        load(spark, table, rows)
        stored = up.raw_view(spark, f"{table}/raw/weather_hourly", up.WEATHER_TABLE).collect()
        ids.append({(r.timestamp, r.city): r.id for r in stored})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert ids[0] == ids[1] and sorted(ids[0].values()) == [*range(1, 96)]
