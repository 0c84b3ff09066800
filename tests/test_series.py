"""Filled weather series, station comparison and the daily index against plain computations with exact fractions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest

from airtide.plans import series
from airtide.plans.common import staged_air_quality, staged_weather
from tests.conftest import scale_dir

HOUR = dt.timedelta(hours=1)
SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def mean(values):
    return sum(values, Fraction(0)) / len(values)


@SCALES
def test_filled_hours(spark, scale):
    root, rows = scale_dir(scale), defaultdict(dict)
    for r in sorted(staged_weather(spark, root).collect(), key=lambda r: r.id):
        rows[r.city_name][r.measured_at.replace(minute=0, second=0, microsecond=0)] = (
            r.temperature_celsius, r.humidity_pct, r.windspeed_kmh, r.precipitation_mm)
    want = {}
    for city, read in rows.items():
        hours = [min(read) + k * HOUR for k in range((max(read) - min(read)) // HOUR + 1)]
        out = {h: [*read.get(h, [None] * 4), []] for h in hours}
        for m, name in enumerate(series.INTERPOLATED):
            known = [(k, Fraction(out[h][m])) for k, h in enumerate(hours) if out[h][m] is not None]
            for (i, a), (j, b) in zip(known, known[1:]):
                for k in range(i + 1, j):
                    exact = 100 * (a + (b - a) * Fraction(k - i, j - i))
                    cents = floor(abs(exact) + Fraction(1, 2)) * (1 if exact >= 0 else -1)
                    out[hours[k]][m] = Decimal(cents) / 100
                    out[hours[k]][4].append(name)
        want |= {(city, h): tuple(v) for h, v in out.items()}
    found = series.fill_weather_gaps(spark, root).collect()
    assert len(found) == len(want) and {(r[0], r[1]): tuple(r[2:]) for r in found} == want
    assert any(v[4] for v in want.values())


@SCALES
def test_stations_against_their_neighbours(spark, scale):
    root, at = scale_dir(scale), defaultdict(lambda: defaultdict(list))
    for r in staged_air_quality(spark, root).where("pollutant_type IS NOT NULL AND unit IS NOT NULL").collect():
        at[r.city_name, r.pollutant_type, r.unit, r.measured_at][r.station_name].append(Fraction(r.measurement_value))
    pairs = defaultdict(list)
    for (city, code, unit, _), stations in at.items():
        means = {s: mean(v) for s, v in stations.items()}
        for s, own in means.items():
            if len(means) > 1:
                pairs[city, s, code, unit].append((own, (sum(means.values()) - own) / (len(means) - 1)))
    found = {tuple(r[:4]): tuple(r[4:]) for r in series.station_bias(spark, root).collect()}
    assert found.keys() == pairs.keys() and found
    for key, values in pairs.items():
        own, peers = (mean(v) for v in zip(*values))
        assert found[key][0] == len(values)
        assert found[key][1:3] == pytest.approx((float(own), float(peers)))
        assert found[key][3] == (pytest.approx(float(own / peers)) if peers else None)


@SCALES
def test_daily_index(spark, scale):
    root, stations = scale_dir(scale), defaultdict(list)
    factor = {"O3": Fraction(196, 100), "NO2": Fraction(188, 100)}
    for r in staged_air_quality(spark, root).collect():
        code, value = r.pollutant_type, Fraction(r.measurement_value)
        if code in series.BAND_ENDS and (r.unit == "µg/m³" or r.unit == "ppb" and code in factor):
            value /= factor.get(code, 1) if r.unit != "ppb" else 1
            stations[code, r.city_name, r.station_name].append((r.measured_at, value))
    amounts = defaultdict(list)
    for (code, city, station), read in stations.items():
        read.sort()
        days, first = defaultdict(list), 0
        for k, (t, value) in enumerate(read):
            if code == "O3":
                while read[first][0] <= t - 8 * HOUR:
                    first += 1
                value = mean([v for at, v in read[first:k + 40] if at <= t])
            days[t.date()].append(value)
        for day, values in days.items():
            amounts[day, city].append((code, max(values) if code in factor else mean(values)))
    want = {}
    for key, found in amounts.items():
        best = (-1, "")
        for code in ("PM25", "PM10", "O3", "NO2"):
            for amount in (a for c, a in found if c == code):
                cut, low = floor(amount * (10 if code == "PM25" else 1)), 0
                for (i, j), high in zip(series.INDEX_BANDS, series.BAND_ENDS[code]):
                    index = j
                    if cut <= high:
                        index = floor(i + Fraction((j - i) * (cut - low), high - low) + Fraction(1, 2))
                        break
                    low = high + 1
                if index > best[0]:
                    best = (index, code)
        want[key] = best
    found = series.daily_aqi_index(spark, root).collect()
    assert len(found) == len(want) and {(r.date.date(), r.city_name): (r.aqi, r.main_pollutant) for r in found} == want
