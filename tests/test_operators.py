"""Golden cases for the functions and operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airtide.functions import (
    haversine_distance,
    safe_add,
    safe_divide,
    safe_subtract,
    surrogate_key,
    url_host,
    url_parameter,
    url_path,
    width_bucket,
)
from airtide.operators import checks, ingest, marts, reshape, staging, suite
from airtide.schemas import FEED

T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


# Functions -------------------------------------------------------------------------------

def test_surrogate_key(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c"), ("a", "", "c")], "x string, y string, z string")
    keys = [r[0] for r in df.select(surrogate_key(["x", "y", "z"])).collect()]
    assert keys[0] == hashlib.md5(b"a-b-c").hexdigest() == "7b193b3d33184464106f41ddf733783b"
    assert keys[1] != keys[2]
    legacy = [r[0] for r in df.select(surrogate_key(["x", "y", "z"], null_text=None)).collect()]
    assert legacy[1] == legacy[2]


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(None, None, 2), (1, 2, 3), (None, None, None)], "a int, b int, c int")
    got = df.select(safe_add(["a", "b", "c"]), safe_subtract(["a", "b", "c"])).collect()
    assert [tuple(r) for r in got] == [(2, -2), (6, -4), (0, 0)]
    div = spark.createDataFrame([(6, 0), (10, 5), (None, 1), (7, 2)], "n int, d int")
    assert [r[0] for r in div.select(safe_divide("n", "d")).collect()] == [None, 2.0, None, 3.5]


def test_width_bucket(spark):
    df = spark.createDataFrame([(190000.0,), (400000.0,), (610000.0,), (200000.0,), (600000.0,)], "amount double")
    got = [r[0] for r in df.select(width_bucket("amount", 200000, 600000, 4)).collect()]
    assert got == [0, 3, 5, 1, 5]


def test_haversine(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    mi, km = one(df.select(haversine_distance("a", "b", "c", "d"), haversine_distance("a", "b", "c", "d", "km")))
    assert round(mi) == 267 and round(km) == 430
    with pytest.raises(ValueError):
        haversine_distance("a", "b", "c", "d", "ft")


def test_url_parts(spark):
    urls = [
        ("https://www.example.com:8080/a/b?x=1&latitude=4.5",),
        ("example.com/path/to",),
        ("android-app://com.example.app/open",),
        ("http://example.com/",),
        ("https://example.com/a/b#frag",),
        ("example.com?user_id=7",),
        ("https://api.example?next=/a/b&token=made-up",),
        ("example.com",),
        (None,),
    ]
    df = spark.createDataFrame(urls, "u string")
    got = [tuple(r) for r in df.select(url_host("u"), url_path("u"), url_parameter("u", "latitude"),
                                       url_parameter("u", "id")).collect()]
    assert got == [
        ("www.example.com:8080", "a/b", "4.5", None),
        ("example.com", "path/to", None, None),
        ("com.example.app", "open", None, None),
        ("example.com", "", None, None),
        ("example.com", "a/b#frag", None, None),
        ("example.com", "", None, "7"),
        ("api.example", "", None, None),
        ("example.com", "example.com", None, None),
        (None, None, None, None),
    ]


# Ingest ----------------------------------------------------------------------------------

def feed(spark, bodies, city="los-angeles", status=200):
    rows = [(i + 1, city, T0, T0, "u", status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED)


def test_flatten_hourly_edges(spark):
    ragged = ('{"hourly":{"time":["2023-01-01T00:00","2023-01-01T01:00","2023-01-01T02:00"],'
              '"temperature_2m":[15.5,"16.0",null],"relative_humidity_2m":[60.5,62.1,50],'
              '"windspeed_10m":[10.2,11.5],"precipitation":[0,"2.5",0]}}')
    missing = '{"hourly":{"time":["2023-01-01T00:00"],"temperature_2m":[1],"relative_humidity_2m":[1],"windspeed_10m":[1]}}'
    # Made-up error reply and HTML reply.
    err = '{"error":true,"reason":"bad request"}'
    flat = ingest.flatten_hourly(feed(spark, [ragged, missing, err, "<html>", None])).orderBy("position").collect()
    assert [(r.position, r.temperature, r.windspeed, r.precipitation) for r in flat] == [
        (1, 15.5, 10.2, 0.0), (2, 16.0, 11.5, 2.5)]


def test_clean_weather_drops_and_rejects(spark):
    body = ('{"hourly":{"time":["2023-01-01T00:00","2023-01-01T01:00","not a time","2023-01-01T03:00"],'
            '"temperature_2m":[15.5,NaN,3,1.005],"relative_humidity_2m":[null,1,1,1],'
            '"windspeed_10m":[1,1,1,1],"precipitation":[0,0,0,0]}}')
    flat = ingest.flatten_hourly(feed(spark, [body], city=" los-angeles "))
    clean = ingest.clean_weather(flat).orderBy("position").collect()
    assert [(r.position, r.city, r.temperature, r.humidity) for r in clean] == [
        (1, "LOS ANGELES", 15.5, None), (4, "LOS ANGELES", 1.01, 1.0)]
    rejects = ingest.weather_rejects(flat).collect()
    assert [(r.position, r.reasons) for r in rejects] == [(3, ["null_timestamp"])]


def test_flatten_and_clean_pollutants(spark):
    ok = ('{"status":"ok","data":{"idx":1,"city":{"geo":[1,2]},"iaqi":{"pm25":{"v":"-1"},"co":{"v":3},'
          '"pm10":{"v":0},"o3":{"v":"-"},"no2":{"v":NaN}},"time":{"s":"2023-01-01 05:00:00"}}}')
    t_sep = '{"status":"ok","data":{"iaqi":{"pm25":{"v":4}},"time":{"s":"2023-01-01T05:00:00"}}}'
    # Made-up error reply.
    err = '{"status":"error","data":"Unknown station"}'
    flat = ingest.flatten_pollutants(feed(spark, [ok, t_sep, err]))
    rows = {(r.fetch_id, r.pollutant_type): r for r in flat.collect()}
    assert set(rows) == {(1, "PM25"), (1, "PM10"), (1, "O3"), (1, "NO2"), (2, "PM25")}
    assert rows[(1, "PM25")].city_name == rows[(1, "PM25")].station_name == "LOS ANGELES"
    assert rows[(1, "O3")].value is None and rows[(1, "PM25")].value == -1.0
    clean = ingest.clean_air_quality(flat).collect()
    assert [(r.parameter, r.value) for r in clean] == [("PM10", 0.0)]
    empty = ingest.clean_air_quality(ingest.flatten_pollutants(feed(spark, [err])))
    assert empty.count() == 0 and empty.columns == list(ingest.AIR_QUALITY_READING_COLUMNS)


def test_air_quality_rejects_reasons(spark):
    df = spark.createDataFrame([(1, T0.replace(tzinfo=None), "", "x" * 201, "PM25", 1.0, "u")],
                               "fetch_id bigint, timestamp timestamp_ntz, city string, location string, "
                               "parameter string, value double, unit string")
    assert one(ingest.air_quality_rejects(df)).reasons == ["null_city", "location_too_long"]


def test_replies_must_match_their_form(spark):
    hour = ('{"hourly":{"time":["%s"],"temperature_2m":[1],"relative_humidity_2m":[1],"windspeed_10m":[1],'
            '"precipitation":[0]}}')
    # Made-up replies: one with HTML after the object, one whose time ends in a line break, one good.
    bodies = [hour % "2026-11-01T00:00" + " <html>", hour % "2026-11-01T01:00\\n", hour % "2026-11-01T02:00"]
    flat = ingest.flatten_hourly(feed(spark, bodies, city="\u00a0port-varden "), with_city_name=True)
    clean = ingest.clean_weather(flat).collect()
    assert [(r.fetch_id, r.city) for r in clean] == [(3, "PORT VARDEN")]
    numeric = '{"status":"ok","data":{"iaqi":{"pm25":{"v":4}},"time":{"s":1793491200}}}'
    assert ingest.flatten_pollutants(feed(spark, [numeric])).count() == 0


# Staging and marts -----------------------------------------------------------------------

def test_staging_and_marts(spark):
    h = dt.datetime(2026, 11, 1, 5)
    weather = spark.createDataFrame([
        (1, h, " calder reach", -0.12, None, 1.0, None),
        (2, h + dt.timedelta(hours=1), "CALDER REACH", -0.13, 50.0, 2.0, None),
        (3, h, "CALDER REACH", float("nan"), 1.0, 1.0, 1.0),
        (4, h + dt.timedelta(days=1), "LAKE", 1.0, 1.0, 1.0, 1.0),
    ], "id bigint, timestamp timestamp_ntz, city string, temperature double, humidity double, windspeed double, "
       "precipitation double")
    aq = spark.createDataFrame([
        (10, h, "CALDER REACH", "s", "o3", 1.005, "u"),
        (11, h, "CALDER REACH", "s", "PM25", -0.001, "u"),
        (12, h + dt.timedelta(days=1), "LAKE", "s", "PM25", 2.0, "u"),
    ], "id bigint, timestamp timestamp_ntz, city string, location string, parameter string, value double, unit string")
    sw, sa = staging.stg_weather(weather), staging.stg_air_quality(aq)
    assert sw.count() == 3 and sa.count() == 2
    assert one(sa.where("id = 10")).measurement_value == Decimal("1.01")
    dw, da = marts.mart_daily_weather(sw), marts.mart_daily_aqi(sa)
    calder = one(dw.where("city_name = 'CALDER REACH'"))
    assert calder.avg_temperature == Decimal("-0.13") and calder.total_precipitation is None
    assert calder.hourly_readings == 2 and calder.avg_humidity == Decimal("50.00")
    combined = marts.mart_combined_daily(dw, da).collect()
    assert len(combined) == dw.count() == 2
    by_city = {r.city_name: r for r in combined}
    assert by_city["CALDER REACH"].avg_pm25 is None and by_city["LAKE"].avg_pm25 == Decimal("2.00")
    order = [r.date for r in marts.latest_first(dw).collect()]
    assert order == sorted(order, reverse=True)


# Reshaping and utilities -----------------------------------------------------------------

def test_generate_series_and_date_spine(spark):
    assert [r[0] for r in reshape.generate_series(spark, 10).orderBy("generated_number").collect()] == list(range(1, 11))
    with pytest.raises(ValueError):
        reshape.generate_series(spark, 0)
    days = reshape.date_spine(spark, "day", dt.date(2018, 1, 1), dt.date(2018, 1, 10))
    assert days.count() == 9 and days.columns == ["date_day"]
    months = reshape.date_spine(spark, "month", dt.date(2018, 1, 31), dt.date(2018, 4, 1)).collect()
    assert len(months) == 3


def test_select_except_blank_to_null_unpivot(spark):
    df = spark.createDataFrame([("OZONE", "", 1), ("  ", None, 2)], "Station_Name string, unit string, idx int")
    assert reshape.select_except(df, ["IDX"]).columns == ["Station_Name", "unit"]
    assert reshape.select_except(df, [], prefix="raw_").columns == ["raw_Station_Name", "raw_unit", "raw_idx"]
    blanks = {r.idx: r for r in reshape.blank_to_null(df).collect()}
    assert blanks[1].unit is None and blanks[2].Station_Name == "  "
    hours = spark.createDataFrame(
        [(1, T0, 11.5, 80, "a"), (2, T0, None, 75, "b")],
        "id int, measured_at timestamp, temperature double, humidity int, loader string")
    long = reshape.unpivot(hours, exclude=["id", "MEASURED_AT"], remove=["loader"]).collect()
    assert len(long) == 4 and {r.value for r in long if r.field_name == "temperature"} == {"11.5", None}


def test_pivot_zero_fill(spark):
    df = spark.createDataFrame([("LAKE", "PM25"), ("LAKE", "O3"), ("LAKE", "PM25"), ("PORT", "PM25")],
                               "city string, code string")
    port = one(reshape.pivot(df, ["city"], "code", ["PM25", "O3"]).where("city = 'PORT'"))
    assert (port.PM25, port.O3) == (1, 0)
    named = reshape.pivot(df, ["city"], "code", ["Fine - PM", "10 um"], quote_identifiers=False)
    assert named.columns == ["city", "fine_pm", "_10_um"]


def test_deduplicate_and_latest(spark):
    df = spark.createDataFrame([("s1", 4.0, 1), ("s1", 5.0, 2), ("s2", 6.0, 1), (None, 7.0, 5)],
                               "station string, value double, fetch_id int")
    kept = {r.station: r.fetch_id for r in reshape.deduplicate(df, ["station"], ["fetch_id desc"]).collect()}
    assert kept == {"s1": 2, "s2": 1, None: 5}


def test_column_values(spark):
    df = spark.createDataFrame([("PM25", "LAKE"), ("O3", "LAKE"), ("NO2", "PORT"), ("PM25", "LAKE")],
                               "code string, city string")
    got = [r.value for r in reshape.column_values(df, "code", where="city = 'LAKE'").collect()]
    assert sorted(got) == ["O3", "PM25"]
    assert reshape.column_values(df, "code", max_records=1).count() == 1


def test_union_relations_and_pattern(spark):
    hours = spark.createDataFrame([(1, "LAKE", "12"), (2, "PORT", "calm")], "id int, city string, wind string")
    readings = spark.createDataFrame([(3, "O3", 7), (4, "PM25", 8), (5, None, None)], "id int, code string, wind int")
    u = reshape.union_relations([("hours", hours), ("readings", readings)])
    assert u.count() == 5 and dict(u.dtypes)["wind"] == "string"
    assert u.columns == ["_source_relation", "id", "city", "wind", "code"]
    with pytest.raises(ValueError):
        reshape.union_relations([("hours", hours)], include=["id"], exclude=["city"])
    for month in (8, 9):
        hours.withColumn("month", F.lit(month)).createOrReplaceTempView(f"hours_2026_{month}")
    assert reshape.union_by_pattern(spark, "HOURS_2026_%").count() == 4


def test_attach_scalar(spark):
    src = spark.createDataFrame([(dt.datetime(2017, 1, 1, 3), 1.5, 7, "s")], "d timestamp_ntz, f double, i int, s string")
    base = spark.range(2)
    for c in src.columns:
        vals = {r[c] for r in reshape.attach_scalar(base, src.select(c), c).collect()}
        assert vals == {src.first()[c]}
    empty = src.where("false").select("i")
    assert {r.x for r in reshape.attach_scalar(base, empty, "x", default=-1).collect()} == {-1}


# Checks ----------------------------------------------------------------------------------

def test_row_checks(spark):
    df = spark.createDataFrame([(-1, 1.0, 0.0, "a"), (11, 0.5, 0.5, " "), (None, float("nan"), 1.0, None)],
                               "id int, col_a double, col_b double, s string")
    assert checks.check_not_null(df, "id").count() == 1
    assert checks.check_accepted_range(df, "id", -1, 11).count() == 0
    assert checks.check_accepted_range(df, "id", 0, 10).count() == 2
    assert checks.check_accepted_range(df, "id", -1, 11, inclusive=False).count() == 2
    assert checks.check_expression(df, "col_a + col_b = 1").count() == 1
    assert checks.check_expression(df, ">= 0", column="col_a").count() == 0
    assert checks.check_not_empty_string(df, "s").count() == 1
    assert checks.check_not_empty_string(df, "s", trim_whitespace=False).count() == 0


def test_value_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a"), (None, "a"), (3, None)], "k int, v string")
    assert [tuple(r) for r in checks.check_unique(df, "k").collect()] == [(1, 2)]
    assert sorted(tuple(r) for r in checks.check_accepted_values(df, "v", ["a"]).collect()) == [("b", 1)]
    assert [r[0] for r in checks.check_not_accepted_values(df, "v", ["b", "z"]).collect()] == ["b"]
    dup = {(r.k, r.v): r.n_records for r in checks.check_unique_combination(df, ["k", "v"]).collect()}
    assert dup == {(None, "a"): 2}


def test_group_checks(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 1, None), (2, 1, 5), (2, 2, None), (3, None, None)],
                               "col_a int, field int, other int")
    assert {r.col_a for r in checks.check_at_least_one(df, "other", ["col_a"]).collect()} == {1, 3}
    assert checks.check_at_least_one(df.where("false"), "other").count() == 1
    const = {r.col_a: r.field for r in checks.check_not_constant(df, "field", ["col_a"]).collect()}
    assert const == {1: 1}
    assert checks.check_not_constant(df, "field").count() == 0
    share = {r.col_a: r.not_null_proportion for r in checks.check_not_null_proportion(df, "other", 0.5, 1.0, ["col_a"]).collect()}
    assert share == {1: 0.0, 3: 0.0}


def test_rowcount_checks(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "g int")
    b = spark.createDataFrame([(1,), (3,), (None,)], "g int")
    eq = {r.g: (r.count_a, r.count_b, r.diff_count) for r in checks.check_equal_rowcount(a, b, ["g"]).collect()}
    assert eq == {1: (2, 1, 1), 2: (1, 0, 1), 3: (0, 1, 1), None: (1, 1, 0)}
    total = one(checks.check_equal_rowcount(a, b))
    assert (total.count_a, total.count_b, total.diff_count) == (4, 3, 1)
    fewer = {r.g: r.row_count_delta for r in checks.check_fewer_rows_than(a, b, ["g"]).collect()}
    assert fewer == {1: 1, 2: 1, 3: 0, None: 1}


def test_equality_cardinality_relationships(spark):
    a = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "id int, s string")
    b = spark.createDataFrame([(1, None), (3, "y")], "id int, s string")
    diff = sorted((r.which_diff, r.id) for r in checks.check_equality(a, b).collect())
    assert diff == [("a_minus_b", 2), ("b_minus_a", 3)]
    assert checks.check_equality(a, a).count() == 0
    card = sorted((r.value_field, r.num_rows) for r in checks.check_cardinality_equality(a, "id", b, "id").collect())
    assert card == [(2, 2), (3, 1)]
    child = spark.createDataFrame([(1,), (4,), (4,), (None,)], "id int")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    assert checks.check_relationships(child, "id", parent, "id").count() == 2
    assert checks.check_relationships(child, "id", parent, "id", from_condition="id <> 4").count() == 0


def test_sequential_values(spark):
    df = spark.createDataFrame([(1, v) for v in (2, 4, 6, 8)] + [(2, v) for v in (1, 3, 7, 7)], "col_a int, v int")
    bad = sorted((r.col_a, r.v, r.previous_v) for r in checks.check_sequential_values(df, "v", 2, group_by=["col_a"]).collect())
    assert bad == [(2, 7, 3), (2, 7, 7)]
    hours = [dt.datetime(2026, 1, 1) + dt.timedelta(hours=h) for h in (0, 1, 2, 23, 24, 25, 27)]
    ts = spark.createDataFrame([(h,) for h in hours], "t timestamp_ntz")
    gaps = sorted((r.t, r.previous_t) for r in checks.check_sequential_values(ts, "t", 1, "hour").collect())
    assert gaps == [(hours[3], hours[2]), (hours[6], hours[5])]


def test_mutually_exclusive_ranges(spark):
    d = dt.date
    df = spark.createDataFrame([(1, d(2020, 1, 1), d(2020, 2, 1)), (1, d(2020, 2, 1), d(2020, 3, 1)),
                                (2, d(2020, 1, 1), d(2020, 2, 10)), (2, d(2020, 2, 1), d(2020, 2, 1)),
                                (3, d(2020, 1, 1), None)], "k int, lo date, hi date")
    bad = sorted((r.k, r.lower_bound) for r in checks.check_mutually_exclusive_ranges(
        df, "lo", "hi", ["k"]).collect())
    assert bad == [(2, d(2020, 1, 1)), (2, d(2020, 2, 1)), (3, d(2020, 1, 1))]
    zero_ok = checks.check_mutually_exclusive_ranges(df.where("k = 1"), "lo", "hi", ["k"], gaps="required")
    assert zero_ok.count() == 1
    closed = checks.check_mutually_exclusive_ranges(df.where("k = 1"), "lo", "hi", ["k"], gaps="not_allowed")
    assert closed.count() == 0


def test_recency(spark):
    now = dt.datetime(2026, 11, 2, 0, 0)
    df = spark.createDataFrame([("a", dt.datetime(2026, 11, 1, 0, 0)), ("b", dt.datetime(2026, 10, 31, 23, 0))],
                               "g string, t timestamp_ntz")
    nowc = F.lit(now).cast("timestamp_ntz")
    stale = [r.g for r in checks.check_recency(df, "t", "hour", 24, ["g"], now=nowc).collect()]
    assert stale == ["b"]
    assert checks.check_recency(df.where("false"), "t", "day", 1, now=nowc).count() == 0


def test_run_checks_thresholds(spark):
    df = spark.createDataFrame([(1, "PM25"), (None, "XX"), (None, "YY"), (None, "YY")], "v int, p string")
    cks = [suite.Check("not_null", "t", ("v",)), suite.Check("accepted_values", "t", ("p",), {"values": ("PM25",)}),
           suite.Check("not_null", "t", ("p",), warn_if="> 5", error_if="> 10"),
           suite.Check("unique_combination", "t", ("v",))]
    report = {r.check_name: (r.failures, r.should_warn, r.should_error) for r in suite.run_checks({"t": df}, cks).collect()}
    assert report == {"not_null_t_v": (3, True, True), "accepted_values_t_p": (2, True, True),
                      "not_null_t_p": (0, False, False), "unique_combination_t_v": (1, True, True)}
    assert len(suite.project_suite()) == 22


def test_parse_timestamp(spark):
    from airtide.functions import parse_timestamp
    df = spark.createDataFrame([("2026-10-18T01:00",), ("2026-10-18 01:00:00",), ("2026-02-30T01:00",), ("x",)], "t string")
    lenient = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    strict = [r[0] for r in df.select(parse_timestamp("t", strict=True)).collect()]
    assert lenient == [dt.datetime(2026, 10, 18, 1), None, None, None]
    assert strict == [None, dt.datetime(2026, 10, 18, 1), None, None]


def test_create_raw_tables_and_named_upserts(spark, tmp_path):
    from airtide.operators import upsert
    wh = str(tmp_path)
    assert upsert.create_raw_tables(spark, wh) == {"weather_hourly": True, "air_quality": True}
    assert upsert.create_raw_tables(spark, wh) == {"weather_hourly": False, "air_quality": False}
    ts = dt.datetime(2026, 11, 1, 5)
    batch = spark.createDataFrame([(ts, "X", None, "PM25", 3.0, "u", 9)],
                                  "timestamp timestamp_ntz, city string, location string, parameter string, "
                                  "value double, unit string, fetch_id bigint")
    clock = dt.datetime(2026, 12, 1)
    assert upsert.upsert_air_quality(spark, f"{wh}/raw/air_quality", batch, clock)["inserted"] == 1
    assert upsert.upsert_air_quality(spark, f"{wh}/raw/air_quality", batch, clock)["inserted"] == 0
    rows = upsert.raw_view(spark, f"{wh}/raw/air_quality", upsert.AIR_QUALITY_TABLE).collect()
    assert len(rows) == 1 and rows[0].id == 1 and rows[0].location is None


def test_column_values_default_and_fixed_city(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",)], "field string")
    assert [r.value for r in reshape.column_values(df, "field", default=["z"]).collect()] == ["a", "b"]
    empty = reshape.column_values(df.where("false"), "field", default=["z", "y"]).collect()
    assert sorted(r.value for r in empty) == ["y", "z"] and all(r.n_records is None for r in empty)
    body = ('{"hourly":{"time":["2023-01-01T00:00"],"temperature_2m":[1],"relative_humidity_2m":[1],'
            '"windspeed_10m":[1],"precipitation":[0]}}')
    flat = ingest.flatten_hourly(feed(spark, [body]))
    assert one(ingest.clean_weather(flat, city="new york")).city == "NEW YORK"


def test_assign_dense_ids_is_dense_and_unique(spark):
    from airtide.operators.upsert import _bucket, assign_dense_ids
    rows = spark.createDataFrame([(k, f"c{k % 3}") for k in range(500)] + [(None, "x")], "k int, city string")
    sizes = {r["b"]: r["n"] for r in rows.groupBy(_bucket(["k", "city"], 8).alias("b")).count()
             .withColumnRenamed("count", "n").collect()}
    first = {(r.k, r.city): r.id for r in assign_dense_ids(rows, ["k", "city"], 100, sizes, 8).collect()}
    assert sorted(first.values()) == list(range(101, 602))
    # The numbering depends on the data only, not on how the input is partitioned.
    again = {(r.k, r.city): r.id for r in assign_dense_ids(rows.repartition(5), ["k", "city"], 100, sizes, 8).collect()}
    assert again == first


def test_failure_counts(spark):
    a = spark.createDataFrame([(1,), (2,), (2,)], "id int")
    b = spark.createDataFrame([(1,), (3,)], "id int")
    assert one(checks.equality_failures(a, b)).failures == 2 + 1
    report = checks.check_equal_rowcount(a, b, ["id"])
    assert one(checks.failure_count(report, "diff_count")).failures == 0 + 2 + 1
    assert one(checks.failure_count(checks.check_not_null(a, "id"))).failures == 0


def test_union_override_where_and_recency_by_date(spark):
    a = spark.createDataFrame([(1, "7"), (2, "8")], "id int, n string")
    b = spark.createDataFrame([(3, 9)], "id int, n int")
    u = reshape.union_relations([("a", a), ("b", b)], column_override={"n": "bigint"}, where="id > 1",
                                source_column_name=None)
    assert u.columns == ["id", "n"] and dict(u.dtypes)["n"] == "bigint" and sorted(r.n for r in u.collect()) == [8, 9]
    df = spark.createDataFrame([("g", dt.datetime(2026, 11, 1, 23, 0))], "g string, t timestamp_ntz")
    now = F.lit(dt.datetime(2026, 11, 3, 1, 0)).cast("timestamp_ntz")
    assert checks.check_recency(df, "t", "day", 2, ["g"], now=now).count() == 0
    assert checks.check_recency(df, "t", "day", 1, ["g"], now=now, ignore_time_component=True).count() == 1
