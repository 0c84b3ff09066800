"""One-off repair of stored history: one spelling per name, one row per reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.functions import normalize_slug, trim_whitespace
from airtide.operators import staging
from airtide.plans.common import air_quality_raw, all_relations, warehouse_or_fresh, weather_raw
from airtide.plans.warehouse import publish_marts
from airtide.sources.tables import materialize_table, table_path


def merge_readings(rows: DataFrame, keys: list[str], usable: str) -> DataFrame:
    """One whole row per key: the highest id among rows that ``usable`` holds for, else the highest id."""
    rest = [c for c in rows.columns if c not in keys and c != "id"]
    best = rows.groupBy(*keys).agg(F.max(F.struct(F.expr(usable).alias("usable"), "id", *rest)).alias("r"))
    return best.select(*[F.col(c) if c in keys else F.col("r")[c].alias(c) for c in rows.columns])


def repaired_weather(raw: DataFrame) -> DataFrame:
    """Raw weather with normalized cities and one row per (timestamp, city)."""
    return merge_readings(raw.withColumn("city", normalize_slug("city")), ["timestamp", "city"], staging.WEATHER_ROWS)


def repaired_air_quality(raw: DataFrame) -> DataFrame:
    """Raw air quality with normalized names and one row per (timestamp, city, parameter, location).

    Rows without a parameter or location cannot be told apart, so each of them stays.
    """
    rows = raw.withColumns({"city": normalize_slug("city"), "parameter": F.upper(trim_whitespace("parameter")),
                            "location": trim_whitespace("location")})
    named = (F.coalesce("parameter", F.lit("")) != "") & (F.coalesce("location", F.lit("")) != "")
    merged = merge_readings(rows.where(named), ["timestamp", "city", "parameter", "location"], staging.AIR_QUALITY_ROWS)
    return merged.unionByName(rows.where(~named))


def repair_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write both repaired raw tables, rebuild the three marts from them and return the combined mart.

    The tables go to ``<warehouse>/repaired``, which can serve as the root of every other job; the given ones stay as
    they are. Repairing a repaired root changes nothing.
    """
    wh = warehouse_or_fresh(spark, warehouse, "repair")
    weather = materialize_table(repaired_weather(weather_raw(spark, root)), table_path(f"{wh}/repaired", "weather_hourly"))
    air = materialize_table(repaired_air_quality(air_quality_raw(spark, root)), table_path(f"{wh}/repaired", "air_quality"))
    return publish_marts(all_relations(weather, air), wh)["mart_combined_daily"]
