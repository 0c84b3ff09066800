"""Requesting the two web services and landing their replies as feed rows.

Request URLs are built with column expressions from the city registry; the
requests themselves run on the executors with ``mapInArrow``, one Arrow
batch of locations at a time, so the registry never passes through the
Spark driver. ``fetch`` is injectable (``fetch(url) -> (status, body)``)
for tests and for environments without network access. Every reply,
failures included, becomes one feed row with its HTTP status; access
tokens are masked in the landed URL.

Requests are side effects: a task that is retried after an executor loss
asks again, and its rows get new fetch ids. Write the returned frame once
(to the landing folder) and read that copy, rather than evaluating it twice;
the loads keep the newest fetch per key, so a repeated reply is harmless.
"""

from __future__ import annotations

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.schemas import FEED

Fetch = Callable[[str], tuple]

# The request code runs in Python workers; shipping this module with the task
# means executors need no separate install of the package to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tasks that share the requests of one run.
REQUEST_TASKS = 32
# Hourly variables requested from the forecast service, in request order.
HOURLY_VARIABLES = "temperature_2m,relative_humidity_2m,windspeed_10m,precipitation"


def http_fetch(url: str, timeout: float = 30.0) -> tuple[int, str | None]:
    """GET ``url``; an HTTP error keeps its status and body, a network failure gives status 0."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            return r.status, r.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace") if e.fp else None
    except (OSError, http.client.HTTPException):  # no answer, or one that was cut off
        return 0, None


def _land(requests: DataFrame, fetch: Fetch | None, mask: str | None = None, tasks: int = REQUEST_TASKS) -> DataFrame:
    """Run the requests (columns city, url) in so many tasks and return feed rows.

    A fetch id holds the request's microsecond, later than the task's previous one, and the task's number.
    """
    fetch = fetch or http_fetch

    def run(batches):
        task, last = TaskContext.get().partitionId() % 4096, 0
        for batch in batches:
            cities = batch.column("city").to_pylist()
            urls = batch.column("url").to_pylist()
            out = {k: [] for k in FEED.fieldNames()}
            for city, url in zip(cities, urls):
                requested = max(time.time(), (last + 1) / 1_000_000)
                last = int(requested * 1_000_000)
                status, body = fetch(url)
                landed = time.time()
                out["fetch_id"].append(last * 4096 + task)
                out["city"].append(city)
                out["requested_at"].append(int(requested * 1_000_000))
                out["landed_at"].append(int(landed * 1_000_000))
                out["request_url"].append(url.replace(mask, "***") if mask else url)
                out["http_status"].append(int(status) if status is not None else None)
                out["body"].append(body)
            yield pa.RecordBatch.from_arrays([
                pa.array(out["fetch_id"], pa.int64()), pa.array(out["city"], pa.string()),
                pa.array(out["requested_at"], pa.timestamp("us", tz="UTC")),
                pa.array(out["landed_at"], pa.timestamp("us", tz="UTC")),
                pa.array(out["request_url"], pa.string()), pa.array(out["http_status"], pa.int32()),
                pa.array(out["body"], pa.string()),
            ], names=FEED.fieldNames())

    return requests.repartition(tasks).mapInArrow(run, FEED)


def weather_request_url(base_url: str, past_days: int = 7, forecast_days: int = 7) -> Column:
    """Forecast request for a registry row: its coordinates and zone, hourly variables, past and forecast days."""
    return F.concat(
        F.lit(f"{base_url}?latitude="), F.format_number("latitude", 4).cast("string"),
        F.lit("&longitude="), F.format_number("longitude", 4).cast("string"),
        F.lit(f"&hourly={HOURLY_VARIABLES}&timezone="), F.url_encode("timezone"),
        F.lit(f"&past_days={past_days}&forecast_days={forecast_days}"),
    )


def read_weather_api(spark: SparkSession, locations: DataFrame, base_url: str, past_days: int = 7,
                     fetch: Fetch | None = None, forecast_days: int = 7) -> DataFrame:
    """Request the past and forecast hourly weather of every registered location; land each reply."""
    requests = locations.select(F.col("slug").alias("city"),
                                weather_request_url(base_url, past_days, forecast_days).alias("url"))
    return _land(requests, fetch)


def read_aqi_api(spark: SparkSession, locations: DataFrame, base_url: str, token: str | None,
                 fetch: Fetch | None = None) -> DataFrame:
    """Request current air quality for every registered city slug; land each reply or failure.

    Without a token nothing is requested. The token is masked in the landed URL.
    """
    if not token:
        return spark.createDataFrame([], FEED)
    slugs = locations.select(F.col("slug").alias("city")).distinct()
    requests = slugs.select("city", F.concat(F.lit(f"{base_url.rstrip('/')}/"), F.col("city"),
                                             F.lit(f"/?token={token}")).alias("url"))
    return _land(requests, fetch, mask=token)
