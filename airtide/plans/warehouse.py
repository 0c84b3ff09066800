"""Staging views, daily marts, serving order, smoke reports and the check suite.

Each function takes ``(spark, root)`` where ``root`` holds the raw tables
``weather_hourly`` and ``air_quality``; publishing jobs also take an
optional ``warehouse`` folder.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from airtide.operators import checks, marts, staging, suite
from airtide.operators.upsert import (
    AIR_QUALITY_TABLE,
    DAY,
    WEATHER_TABLE,
    days_to_publish,
    file_exists,
    mark_published,
    raw_view,
    read_raw,
    touch,
    write_days,
)
from airtide.plans.common import (
    air_quality_raw,
    all_relations,
    staged_air_quality,
    staged_weather,
    warehouse_or_fresh,
    weather_raw,
)
from airtide.sources.tables import materialize_table, path_exists, table_path


MARTS = ("mart_daily_weather", "mart_daily_aqi", "mart_combined_daily")
#: Empty file in the folder of a mart that is stored by day and was written to the end.
BY_DAY = "_by_day"


def stg_weather(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    """Publish the weather staging view (evaluated on every read) and return it."""
    return staging.publish_weather(spark, table_path(root, "weather_hourly"), loaded_at)


def stg_air_quality(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    """Publish the air-quality staging view (evaluated on every read) and return it."""
    return staging.publish_air_quality(spark, table_path(root, "air_quality"), loaded_at)


def _publish(spark: SparkSession, df: DataFrame, warehouse: str | None, name: str) -> DataFrame:
    wh = warehouse_or_fresh(spark, warehouse, "marts")
    return materialize_table(df, f"{wh}/marts/{name}")


def mart_daily_weather(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the daily weather mart in full and return the written table."""
    return _publish(spark, marts.mart_daily_weather(staged_weather(spark, root)), warehouse, "mart_daily_weather")


def mart_daily_aqi(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the daily air-quality mart in full and return the written table."""
    return _publish(spark, marts.mart_daily_aqi(staged_air_quality(spark, root)), warehouse, "mart_daily_aqi")


def publish_marts(relations: dict[str, DataFrame], warehouse: str) -> dict[str, DataFrame]:
    """Rewrite the three marts below ``warehouse``; returns the relations with the marts read from what was written."""
    published = dict(relations)
    for name in ("mart_daily_weather", "mart_daily_aqi"):
        published[name] = materialize_table(relations[name], f"{warehouse}/marts/{name}")
    # The combined mart joins the two written marts rather than aggregating the staging views again.
    combined = marts.mart_combined_daily(published["mart_daily_weather"], published["mart_daily_aqi"])
    published["mart_combined_daily"] = materialize_table(combined, f"{warehouse}/marts/mart_combined_daily")
    return published


def read_mart(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A mart as written in a warehouse, whether or not it is stored by day."""
    return spark.read.parquet(f"{warehouse}/marts/{name}").drop(DAY)


def _write_by_day(mart: DataFrame, path: str, days: list[dt.date] | None) -> DataFrame:
    """Write a mart partitioned by day, all of it or only the given days, and return a scan of these."""
    spark, stored = mart.sparkSession, mart.withColumn(DAY, F.col("date").cast("date"))
    written = spark.read.schema(stored.schema)
    if days is None:
        stored.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(path)
        touch(spark, f"{path}/{BY_DAY}")
        return written.parquet(path).drop(DAY)
    write_days(stored, path)
    # A day that has lost all its rows isn't among those written, so it is emptied by itself.
    for day in set(days) - {r[0] for r in stored.select(DAY).distinct().collect()}:
        if file_exists(spark, f"{path}/{DAY}={day}"):
            spark.createDataFrame([], mart.schema).write.mode("overwrite").parquet(f"{path}/{DAY}={day}")
    return written.parquet(path).where(F.col(DAY).isin(days)).drop(DAY)


def refresh_marts(spark: SparkSession, warehouse: str, loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Bring the marts of a warehouse up to date with its raw tables; returns the staging views and the marts.

    Only days that loads have touched since the last refresh are read and written. A warehouse whose marts aren't
    stored by day gets them written in full. An interrupted refresh is made up for by the next one.
    """
    tables = {f"{warehouse}/raw/weather_hourly": WEATHER_TABLE, f"{warehouse}/raw/air_quality": AIR_QUALITY_TABLE}
    pending = {path: days_to_publish(spark, path) for path in tables}
    by_day = all(file_exists(spark, f"{warehouse}/marts/{m}/{BY_DAY}") for m in MARTS)
    days = sorted(set().union(*[touched for _, touched in pending.values()])) if by_day else None

    def relations(days: list[dt.date] | None) -> dict[str, DataFrame]:
        raw = [read_raw(spark, path, layout) for path, layout in tables.items()]
        raw = raw if days is None else [df.where(F.col(DAY).isin(days)) for df in raw]
        return all_relations(*[df.select(*layout.columns) for df, layout in zip(raw, tables.values())], loaded_at)

    if days != []:
        built = relations(days)
        # The combined mart joins the two written marts rather than aggregating the staging views again.
        daily = [_write_by_day(built[m], f"{warehouse}/marts/{m}", days) for m in ("mart_daily_weather", "mart_daily_aqi")]
        _write_by_day(marts.mart_combined_daily(*daily), f"{warehouse}/marts/mart_combined_daily", days)
        for path, (load, _) in pending.items():
            mark_published(spark, path, load)
    return relations(None) | {m: read_mart(spark, warehouse, m) for m in MARTS}


def published_relations(spark: SparkSession, warehouse: str) -> dict[str, DataFrame] | None:
    """Staging over the raw tables of a warehouse, with its marts as written; None before its first daily run."""
    raw, written = f"{warehouse}/raw", {m: f"{warehouse}/marts/{m}" for m in MARTS}
    if not all(path_exists(spark, p) for p in (f"{raw}/weather_hourly", f"{raw}/air_quality", *written.values())):
        return None
    relations = all_relations(raw_view(spark, f"{raw}/weather_hourly", WEATHER_TABLE),
                              raw_view(spark, f"{raw}/air_quality", AIR_QUALITY_TABLE))
    return relations | {m: read_mart(spark, warehouse, m) for m in MARTS}


def combined_daily(spark: SparkSession, root: str) -> DataFrame:
    """The combined daily mart as a lazy frame (weather days with their PM2.5 figures)."""
    daily = marts.mart_daily_weather(staged_weather(spark, root))
    pm25 = marts.daily_pollutant(staged_air_quality(spark, root), "PM25")
    return marts.mart_combined_daily(daily, pm25)


def mart_combined_daily(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the combined daily mart in full and return the written table."""
    return _publish(spark, combined_daily(spark, root), warehouse, "mart_combined_daily")


def station_daily_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Daily air quality per station and pollutant, to see when one station moves its city's daily average.

    A missing station name and an empty one are groups of their own.
    """
    daily = marts.mart_daily_aqi(staged_air_quality(spark, root), by=("station_name",))
    return daily.select("date", "city_name", "station_name", "pollutant_type", "avg_value", "max_value", "min_value",
                        "reading_count")


def serve_latest_first(spark: SparkSession, root: str) -> DataFrame:
    """The daily air-quality mart newest day first, pollutants then cities alphabetically."""
    mart = marts.mart_daily_aqi(staged_air_quality(spark, root))
    return marts.latest_first(mart, then_by=("pollutant_type", "city_name"))


def current_city_conditions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Each city's latest combined-mart day: the dashboard's current view.

    With a ``warehouse`` the mart written there is read; without one it is made from the raw tables.
    """
    combined = read_mart(spark, warehouse, "mart_combined_daily") if warehouse else combined_daily(spark, root)
    return marts.current_conditions(combined)


_COUNT_SCHEMA = T.StructType([
    T.StructField("relation", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("status", T.StringType()),
])


def table_row_counts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Row count and status (populated, empty, error) of the raw tables, staging views and marts.

    The counts run as one job; a relation that is missing or unreadable is
    reported as 'error' without stopping the report. With a ``warehouse``
    the marts are counted as written there.
    """
    weather, air = lambda: staged_weather(spark, root), lambda: staged_air_quality(spark, root)
    # Every relation reads only the raw tables that it is made from.
    builders = {
        "weather_hourly": lambda: weather_raw(spark, root),
        "air_quality": lambda: air_quality_raw(spark, root),
        "stg_weather": weather,
        "stg_air_quality": air,
        "mart_daily_weather": lambda: marts.mart_daily_weather(weather()),
        "mart_daily_aqi": lambda: marts.mart_daily_aqi(air()),
        "mart_combined_daily": lambda: combined_daily(spark, root),
    }
    if warehouse:
        builders |= {m: partial(read_mart, spark, warehouse, m) for m in MARTS}

    frames, counts = {}, {}
    for name, build in builders.items():
        try:
            frames[name] = build().agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("relation"), "n")
        except AnalysisException:
            counts[name] = None
    if frames:
        union = None
        for f in frames.values():
            union = f if union is None else union.unionByName(f)
        try:
            counts.update({r["relation"]: r["n"] for r in union.collect()})
        except Exception:
            for name, f in frames.items():
                try:
                    counts[name] = f.first()["n"]
                except Exception:
                    counts[name] = None
    rows = [(n, counts.get(n), "error" if counts.get(n) is None else ("populated" if counts[n] > 0 else "empty"))
            for n in builders]
    return spark.createDataFrame(rows, _COUNT_SCHEMA)


class TooFewRows(RuntimeError):
    """A gate found a table with fewer rows than required; ``report`` has every table's name, count and result."""

    def __init__(self, message: str, report: list[tuple[str, int, bool]]) -> None:
        super().__init__(message)
        self.report = report


_GATE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def gate_tables(spark: SparkSession, tables: dict[str, DataFrame], min_rows: int = 1) -> DataFrame:
    """Count every row of each table (one job), return the report, raise when one has too few."""
    union = None
    for name, df in tables.items():
        f = checks.check_min_rows(df, min_rows).select(F.lit(name).alias("table_name"), "row_count", "passed")
        union = f if union is None else union.unionByName(f)
    rows = [(r["table_name"], r["row_count"], r["passed"]) for r in union.collect()]
    report = spark.createDataFrame(rows, _GATE_SCHEMA)
    if not all(passed for _, _, passed in rows):
        counts = ", ".join(f"{name}: {n}" for name, n, _ in rows)
        raise TooFewRows(f"a table has fewer than {min_rows} row(s); {counts}", rows)
    return report


def raw_tables_have_rows(spark: SparkSession, root: str, min_rows: int = 1) -> DataFrame:
    """Gate before transforms: both whole raw tables must hold at least ``min_rows`` rows."""
    return gate_tables(spark, {"weather_hourly": weather_raw(spark, root),
                               "air_quality": air_quality_raw(spark, root)}, min_rows)


def run_quality_checks(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run the project's 22-check suite over staging and marts; write and return the report.

    A ``warehouse`` that a daily run has filled is checked itself, its marts as written. Otherwise the checks run
    over the raw tables of ``root``.
    """
    relations = warehouse and published_relations(spark, warehouse.rstrip("/"))
    relations = relations or all_relations(weather_raw(spark, root), air_quality_raw(spark, root))
    report = suite.run_checks(relations, suite.project_suite())
    wh = warehouse_or_fresh(spark, warehouse, "checks")
    return materialize_table(report, f"{wh}/reports/check_results")
