"""Feed jobs against a plain-Python reading of the same replies (``json.loads``, loops)."""

from __future__ import annotations

import datetime as dt
import math
import re

import pyarrow.parquet as pq
import pytest

from airtide.plans import feeds
from tests.conftest import norm_rows, scale_dir

ARRAYS = ("time", "temperature_2m", "relative_humidity_2m", "windspeed_10m", "precipitation")
NUMBER = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
POLLUTANTS = ("pm25", "pm10", "o3", "no2")


def load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def parse(body):
    import json
    try:
        doc = json.loads(body)
    except Exception:
        return None
    return doc if isinstance(doc, dict) else None


def number(x, keep_nan):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        f = float(x)
        if math.isnan(f):
            return f if keep_nan else None
        return f if math.isfinite(f) else None
    if isinstance(x, str) and NUMBER.match(x):
        return float(x.strip())
    return None


def distinct(rows):
    seen, out = set(), []
    for r in rows:
        if r["fetch_id"] not in seen:
            seen.add(r["fetch_id"])
            out.append(r)
    return out


def slug_name(s):
    return s.replace("-", " ").strip().upper() if s is not None else None


def weather_hours(root):
    out = []
    for r in distinct(x for x in load(root, "weather_feed") if x["http_status"] == 200):
        doc = parse(r["body"]) if r["body"] else None
        hourly = doc.get("hourly") if doc else None
        if not isinstance(hourly, dict):
            continue
        arrays = [hourly.get(a) for a in ARRAYS]
        if any(not isinstance(a, list) for a in arrays):
            continue
        for i in range(min(len(a) for a in arrays)):
            t = arrays[0][i]
            out.append((r["fetch_id"], r["city"], i + 1, t if isinstance(t, str) or t is None else str(t),
                        *[number(a[i], False) for a in arrays[1:]]))
    return out


def parse_time(t):
    if t is None or not re.match(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?$", t):
        return None
    try:
        return dt.datetime.fromisoformat(t)
    except ValueError:
        return None


def r2(x):
    if x is None:
        return None
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def weather_readings(root):
    good, bad = [], []
    for fid, city, pos, t, temp, hum, wind, prec in weather_hours(root):
        if temp is None:
            continue
        ts, name = parse_time(t), slug_name(city)
        reasons = [x for x, hit in (("null_timestamp", ts is None), ("null_city", not name),
                                    ("city_too_long", name is not None and len(name) > 100)) if hit]
        if reasons:
            bad.append((fid, pos, city, t, tuple(reasons)))
        else:
            good.append((fid, pos, ts, name, r2(temp), r2(hum), r2(wind), r2(prec)))
    return good, bad


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return scale_dir(request.param)


def test_flatten_weather_payloads(spark, root):
    assert norm_rows(feeds.flatten_weather_payloads(spark, root).collect()) == norm_rows(weather_hours(root))


def test_clean_weather_readings_and_rejects(spark, root):
    good, bad = weather_readings(root)
    assert norm_rows(feeds.clean_weather_readings(spark, root).collect()) == norm_rows(good)
    assert norm_rows(feeds.weather_rejects(spark, root).collect()) == norm_rows(bad)


def pollutant_rows(root):
    out = []
    for r in distinct(x for x in load(root, "aqi_feed") if x["http_status"] == 200):
        doc = parse(r["body"]) if r["body"] else None
        if not doc or doc.get("status") != "ok" or not isinstance(doc.get("data"), dict):
            continue
        data = doc["data"]
        tm = data.get("time") if isinstance(data.get("time"), dict) else {}
        if tm.get("s") is None:
            continue
        city = slug_name(r["city"])
        cinfo = data.get("city") if isinstance(data.get("city"), dict) else {}
        station = cinfo.get("name") if cinfo.get("name") is not None else city
        iaqi = data.get("iaqi") if isinstance(data.get("iaqi"), dict) else {}
        for k in POLLUTANTS:
            v = iaqi.get(k).get("v") if isinstance(iaqi.get(k), dict) else None
            if v is None:
                continue
            out.append((r["fetch_id"], tm["s"], number(v, True), k.upper(), city, station, "µg/m³"))
    return out


def test_flatten_pollutant_payloads(spark, root):
    got = feeds.flatten_pollutant_payloads(spark, root).collect()
    assert norm_rows(got) == norm_rows(pollutant_rows(root))


def aq_clean(root):
    out = []
    for fid, t, v, pt, city, station, unit in pollutant_rows(root):
        ok = t is not None and re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", t)
        try:
            ts = dt.datetime.fromisoformat(t) if ok else None
        except ValueError:
            ts = None
        if ts is None or v is None or math.isnan(v) or v < 0:
            continue
        out.append((fid, ts, city.strip().upper(), station.strip() if station is not None else None,
                    pt.strip().upper(), v, unit))
    return out


def test_clean_air_quality_readings(spark, root):
    assert norm_rows(feeds.clean_air_quality_readings(spark, root).collect()) == norm_rows(aq_clean(root))


def test_air_quality_rejects(spark, root):
    expected = []
    for fid, ts, city, loc, par, v, unit in aq_clean(root):
        reasons = [x for x, hit in (("null_city", not city), ("city_too_long", city is not None and len(city) > 100),
                                    ("location_too_long", loc is not None and len(loc) > 200),
                                    ("parameter_too_long", par is not None and len(par) > 50),
                                    ("unit_too_long", unit is not None and len(unit) > 20)) if hit]
        if reasons:
            expected.append((fid, par, city, loc, tuple(reasons)))
    assert norm_rows(feeds.air_quality_rejects(spark, root).collect()) == norm_rows(expected)


def payload_reason(feed, r):
    if r["http_status"] != 200:
        return "http_error"
    if not r["body"]:
        return "no_body"
    doc = parse(r["body"])
    if doc is None:
        return "malformed_body"
    if feed == "weather_feed":
        hourly = doc.get("hourly") if isinstance(doc.get("hourly"), dict) else {}
        return "missing_array" if any(not isinstance(hourly.get(a), list) for a in ARRAYS) else None
    if doc.get("status") != "ok":
        return "error_status"
    data = doc.get("data") if isinstance(doc.get("data"), dict) else {}
    tm = data.get("time") if isinstance(data.get("time"), dict) else {}
    if tm.get("s") is None:
        return "missing_time"
    iaqi = data.get("iaqi") if isinstance(data.get("iaqi"), dict) else {}
    if not any(isinstance(iaqi.get(k), dict) and iaqi[k].get("v") is not None for k in POLLUTANTS):
        return "no_readings"
    return None


def test_payload_rejects(spark, root):
    expected = []
    for feed in ("weather_feed", "aqi_feed"):
        for r in distinct(load(root, feed)):
            reason = payload_reason(feed, r)
            if reason:
                expected.append((feed, r["fetch_id"], r["city"], r["http_status"], reason))
    assert norm_rows(feeds.payload_rejects(spark, root).collect()) == norm_rows(expected)


def test_api_failure_rates(spark, root):
    counts = {}
    for feed in ("weather_feed", "aqi_feed"):
        for r in distinct(load(root, feed)):
            day = r["requested_at"].astimezone(dt.timezone.utc).date()
            doc = parse(r["body"]) if r["body"] else None
            failed = r["http_status"] != 200 or doc is None or (feed == "aqi_feed" and doc.get("status") != "ok")
            n, f = counts.get((feed, day), (0, 0))
            counts[(feed, day)] = (n + 1, f + int(failed))
    expected = [(feed, day, n, f, f / n) for (feed, day), (n, f) in counts.items()]
    assert norm_rows(feeds.api_failure_rates(spark, root).collect()) == norm_rows(expected)


def test_forecast_revision_spread(spark, root):
    good, _ = weather_readings(root)
    per_fetch = {}
    for fid, pos, ts, city, temp, *_ in good:
        key = (city, ts, fid)
        if key not in per_fetch or pos > per_fetch[key][0]:
            per_fetch[key] = (pos, temp)
    series = {}
    for (city, ts, fid), (_, temp) in per_fetch.items():
        series.setdefault((city, ts), []).append((fid, temp))
    expected = []
    for (city, ts), vals in series.items():
        if len(vals) >= 2:
            vals.sort()
            expected.append((city, ts, len(vals), vals[0][1], vals[-1][1], vals[-1][1] - vals[0][1]))
    assert norm_rows(feeds.forecast_revision_spread(spark, root).collect()) == norm_rows(expected)


def test_hour_offsets(spark, root):
    longest = 0
    for r in load(root, "weather_feed"):
        doc = parse(r["body"]) if r["body"] else None
        hourly = doc.get("hourly") if doc else None
        if isinstance(hourly, dict) and isinstance(hourly.get("time"), list):
            longest = max(longest, len(hourly["time"]))
    got = [r[0] for r in feeds.hour_offsets(spark, root).collect()]
    assert sorted(got) == list(range(1, longest + 1))


def test_station_distance_from_city(spark, root):
    best = {}
    for r in load(root, "aqi_feed"):
        doc = parse(r["body"]) if r["body"] and r["http_status"] == 200 else None
        if not doc or doc.get("status") != "ok" or not isinstance(doc.get("data"), dict):
            continue
        data = doc["data"]
        geo = (data.get("city") or {}).get("geo") if isinstance(data.get("city"), dict) else None
        if data.get("idx") is None or not isinstance(geo, list) or len(geo) != 2:
            continue
        lat, lon = number(geo[0], False), number(geo[1], False)
        if lat is None or lon is None:
            continue
        if data["idx"] not in best or r["fetch_id"] > best[data["idx"]][0]:
            best[data["idx"]] = (r["fetch_id"], r["city"].strip().lower().replace(" ", "-"), lat, lon)
    centres = {}
    for loc in sorted(load(root, "locations"), key=lambda x: x["location_id"]):
        centres.setdefault(loc["slug"], (loc["latitude"], loc["longitude"]))
    expected = []
    for idx, (_, slug, lat, lon) in best.items():
        if slug in centres:
            clat, clon = centres[slug]
            p1, p2 = math.radians(lat), math.radians(clat)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(clon - lon) / 2) ** 2
            expected.append((idx, slug, 2 * 3961 * math.asin(math.sqrt(h)) * 1.60934))
    assert norm_rows(feeds.station_distance_from_city(spark, root).collect()) == norm_rows(expected)


def test_feed_hour_coverage(spark, root):
    good, _ = weather_readings(root)
    days = {}
    for fid, pos, ts, city, *_ in good:
        fetches, hours = days.setdefault((city, dt.datetime.combine(ts.date(), dt.time())), (set(), set()))
        fetches.add(fid)
        hours.add(ts)
    expected = [(city, day, len(f), len(h), len(h) >= 24) for (city, day), (f, h) in days.items()]
    assert norm_rows(feeds.feed_hour_coverage(spark, root).collect()) == norm_rows(expected)
