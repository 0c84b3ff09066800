"""Keyed upsert into a raw table stored as Parquet partitioned by day.

Parquet has no ``MERGE``. The upsert therefore:

1. reduces the batch to one row per key, the newest by its version
   (fetch order), with a partial aggregation that is safe for hot keys;
2. reads only the day partitions the batch touches (partition pruning);
3. full-outer-joins them with the batch on the key (NULL-safe when asked);
4. writes the merged days to a scratch folder in the shared checkpoint
   area, which cuts the lineage and keeps the read of the table apart from
   its overwrite;
5. gives new keys dense ids above the table's id high-water mark, in ranges
   by a hash of the key, as many as the new rows need, so no task numbers more
   than its share; the mark is raised before the rows are written, so ids are
   never handed out twice;
6. leaves a mark for each touched day, from which ``days_to_publish`` tells what
   has to be built anew from the table, also after an interrupted run;
7. overwrites just those day partitions (dynamic partition overwrite); the
   files of every other day stay as they are.

Each stored row keeps the version of the reading that last wrote it in a
``_version`` column. A batch row replaces a stored one only when it is at
least as new, so a late-landing older reply never overwrites a newer
reading, and replaying a batch changes nothing. Rows adopted from an
existing table have no version and are replaced by any batch reading.

The table assumes a single writer at a time; the overwrite is atomic per
partition, not across partitions. If it fails, the scratch copy of the
merged days is kept (and named in the error) so the days can be restored.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtide.schemas import AIR_QUALITY, WEATHER_HOURLY
from airtide.sources.tables import fresh_dir, remove_own_dir

DAY = "day"
VERSION = "_version"
NEW = "_new"
#: New rows that one task numbers.
ROWS_PER_RANGE = 500_000
#: Empty file in a table's folder that says its creation has ended.
CREATED = "_created"


@dataclass(frozen=True)
class RawTable:
    """A raw table's layout: stored columns, natural key, updated measures and version fields."""

    schema: T.StructType
    keys: tuple[str, ...]
    update_cols: tuple[str, ...]
    version: tuple[str, ...]
    null_safe: bool
    time_col: str = "timestamp"

    @property
    def version_type(self) -> T.StructType:
        return T.StructType([T.StructField(v, T.LongType() if v == "fetch_id" else T.IntegerType(), True)
                             for v in self.version])

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [
            T.StructField(VERSION, self.version_type, True),
            T.StructField(DAY, T.DateType(), True),
        ])

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# Weather: one row per (timestamp, city); the newest fetch, then the later position in it, wins.
WEATHER_TABLE = RawTable(
    WEATHER_HOURLY, ("timestamp", "city"), ("temperature", "humidity", "windspeed", "precipitation"),
    ("fetch_id", "position"), null_safe=False,
)
# Air quality: key (timestamp, city, parameter, location), NULL equal to NULL; the newest fetch wins.
AIR_QUALITY_TABLE = RawTable(
    AIR_QUALITY, ("timestamp", "city", "parameter", "location"), ("value", "unit"),
    ("fetch_id",), null_safe=True,
)


def file_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. It is there or not, never half written."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def read_raw(spark: SparkSession, path: str, layout: RawTable) -> DataFrame:
    """All stored rows, including the version and day columns."""
    return spark.read.schema(layout.stored_schema).parquet(path)


def raw_view(spark: SparkSession, path: str, layout: RawTable) -> DataFrame:
    """The table as users see it: its declared columns only."""
    return read_raw(spark, path, layout).select(*layout.columns)


def write_days(df: DataFrame, path: str) -> None:
    """Overwrite the day partitions present in ``df``.

    The rebalance hint lets adaptive execution size the write tasks by day:
    small days are merged into few files and a very large day is split, so
    the file layout stays even whatever the batch looks like.
    """
    (df.hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(path))


def create_raw_table(spark: SparkSession, path: str, layout: RawTable, adopt: DataFrame | None = None) -> bool:
    """Create the day-partitioned table if it does not exist; return True when it was created.

    ``adopt`` optionally loads the rows of an existing unmanaged table (same
    columns) into it, without versions. An existing table is left alone. A
    table counts as existing once its creation has ended: what a killed one
    left behind is written again, day by day.
    """
    if any(file_exists(spark, f"{path}/{mark}") for mark in (CREATED, "_SUCCESS")):
        return False
    rows = adopt if adopt is not None else spark.createDataFrame([], layout.schema)
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in layout.schema.fields])
    stored = rows.withColumn(VERSION, F.lit(None).cast(layout.version_type)).withColumn(
        DAY, F.col(layout.time_col).cast("date")
    )
    write_days(stored, path)
    touch(spark, f"{path}/{CREATED}")
    return True


def ntz_literal(clock: dt.datetime) -> Column:
    """A wall-clock literal of type ``timestamp_ntz``, unaffected by any time zone."""
    return F.lit(clock.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


_DEFAULTS = {T.StringType: "", T.TimestampNTZType: "1970-01-01 00:00:00", T.DateType: "1970-01-01"}


def with_join_keys(df: DataFrame, layout: RawTable) -> DataFrame:
    """Add the columns the table is joined on.

    For NULL-safe keys each key becomes a (value, is-null) pair that is never
    NULL, so NULL matches NULL with a plain equi-join. Grouping the batch by
    the same pairs lets the join reuse the grouping's partitioning instead of
    shuffling the batch a second time.
    """
    if not layout.null_safe:
        return df
    cols = []
    for i, f in enumerate(f for f in layout.schema.fields if f.name in layout.keys):
        default = F.lit(_DEFAULTS.get(type(f.dataType), 0)).cast(f.dataType)
        cols += [F.coalesce(F.col(f.name), default).alias(f"_jk{i}"), F.col(f.name).isNull().alias(f"_jn{i}")]
    return df.select("*", *cols)


def join_key_names(layout: RawTable) -> list[str]:
    if not layout.null_safe:
        return list(layout.keys)
    n = len(layout.keys)
    return [c for i in range(n) for c in (f"_jk{i}", f"_jn{i}")]


def newest_per_key(batch: DataFrame, layout: RawTable) -> DataFrame:
    """One batch row per key: the one with the greatest version. Runs as a partial aggregation."""
    version = F.struct(*[F.col(v) for v in layout.version])
    keyed = with_join_keys(batch, layout)
    group = join_key_names(layout)
    carried = [k for k in layout.keys if k not in group]
    payload = F.struct(*[F.col(c) for c in carried + list(layout.update_cols)], version.alias(VERSION))
    best = keyed.groupBy(*group).agg(F.max_by(payload, version).alias("w"))
    return best.select(*group, *[F.col("w")[c].alias(c) for c in carried + list(layout.update_cols)],
                       F.col("w")[VERSION].alias(VERSION))


def _bucket(keys, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def assign_dense_ids(rows: DataFrame, keys, base: int, sizes: dict[int, int], buckets: int,
                     id_col: str = "id") -> DataFrame:
    """Number rows base+1, base+2, ... without a global sort.

    Rows are spread over ``buckets`` by a hash of their (unique) key and
    numbered inside each bucket by key order; ``sizes`` (bucket to row
    count, at most ``buckets`` entries) gives each bucket its starting
    offset. The numbering depends only on the data.
    """
    offsets, running = [], 0
    for b in range(buckets):
        offsets.append(running)
        running += sizes.get(b, 0)
    start = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_bucket") + 1)
    ordered = Window.partitionBy("_bucket").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    numbered = rows.withColumn("_bucket", _bucket(keys, buckets)).withColumn("_rn", F.row_number().over(ordered))
    return numbered.withColumn(id_col, F.lit(base) + start + F.col("_rn")).drop("_bucket", "_rn")


HIGH_WATER = "_id_high_water"


def _read_high_water(spark: SparkSession, path: str, layout: RawTable) -> int:
    """Largest id ever handed out; kept beside the table so loads need not scan every id.

    Each mark is an empty file named by its number, so an interrupted load leaves a whole mark or none.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{HIGH_WATER}/*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    marks = [int(name) for name in (f.getPath().getName() for f in found) if name.isdigit()]
    return max(marks) if marks else read_raw(spark, path, layout).agg(F.max("id")).first()[0] or 0


def _write_high_water(spark: SparkSession, path: str, value: int) -> None:
    touch(spark, f"{path}/{HIGH_WATER}/{value}")


TOUCHED, PUBLISHED = "_touched", "_published"


def _marks(spark: SparkSession, path: str, kind: str) -> list[str]:
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}/*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [f.getPath().getName() for f in found]


def _mark_days(spark: SparkSession, path: str, days: list[dt.date]) -> None:
    """Leave one empty file per touched day, named by the load's number and the day."""
    load = 1 + max((int(m.split("_")[0]) for m in _marks(spark, path, TOUCHED)), default=0)
    for day in days:
        touch(spark, f"{path}/{TOUCHED}/{load}_{day.isoformat()}")


def days_to_publish(spark: SparkSession, path: str) -> tuple[int, set[dt.date]]:
    """Number of the table's last load, and the days touched since ``mark_published`` was last called."""
    done = max(map(int, _marks(spark, path, PUBLISHED)), default=0)
    marks = [m.split("_") for m in _marks(spark, path, TOUCHED)]
    return max([done, *[int(n) for n, _ in marks]]), {dt.date.fromisoformat(day) for n, day in marks if int(n) > done}


def mark_published(spark: SparkSession, path: str, load: int) -> None:
    """Note that everything built from the table reflects its loads up to this one."""
    touch(spark, f"{path}/{PUBLISHED}/{load}")


def upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    layout: RawTable,
    run_clock: dt.datetime,
) -> dict:
    """Merge ``batch`` (key, update and version columns) into the table at ``path``.

    Returns counts of touched days, updated and inserted rows.
    """
    create_raw_table(spark, path, layout)
    winners = newest_per_key(batch, layout).withColumn(DAY, F.col(layout.time_col).cast("date"))

    # The touched days are a short list (one entry per calendar day in the batch).
    days = [r[0] for r in batch.select(F.col(layout.time_col).cast("date")).distinct().collect()]
    if not days:
        return {"days": 0, "updated": 0, "inserted": 0}

    target = with_join_keys(read_raw(spark, path, layout).where(F.col(DAY).isin(days)), layout)
    t, b = target.alias("t"), winners.alias("b")
    joined = t.join(b, [F.col(f"t.{k}") == F.col(f"b.{k}") for k in join_key_names(layout)], "full_outer")

    # Every stored and every batch row has a day, so its presence marks the side.
    in_t = F.col(f"t.{DAY}").isNotNull()
    in_b = F.col(f"b.{DAY}").isNotNull()
    newer = in_b & (F.col(f"t.{VERSION}").isNull() | (F.col(f"b.{VERSION}") >= F.col(f"t.{VERSION}")))
    take_b = ~in_t | (in_t & newer)

    def pick(c: str) -> Column:
        if c in layout.update_cols:
            return F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
        if c in layout.keys:
            return F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c)
        if c == "created_at":
            return F.when(in_t, F.col("t.created_at")).otherwise(ntz_literal(run_clock)).alias(c)
        return F.col(f"t.{c}").alias(c)

    merged = joined.select(
        *[pick(c) for c in layout.columns],
        F.when(take_b, F.col(f"b.{VERSION}")).otherwise(F.col(f"t.{VERSION}")).alias(VERSION),
        F.when(in_t, F.col(f"t.{DAY}")).otherwise(F.col(f"b.{DAY}")).alias(DAY),
        (~in_t).alias(NEW),
        (in_t & take_b).alias("_updated"),
    )

    scratch = fresh_dir(spark, "upsert")
    merged.write.mode("errorifexists").parquet(scratch)
    staged = spark.read.parquet(scratch)
    inserted, updated = staged.agg(F.count_if(NEW), F.count_if("_updated")).first()
    out = staged.where(~F.col(NEW)).drop(NEW, "_updated")
    if inserted:
        buckets = -(-inserted // ROWS_PER_RANGE)
        sizes = {0: inserted} if buckets == 1 else dict(
            staged.where(NEW).groupBy(_bucket(layout.keys, buckets)).count().collect())
        base = _read_high_water(spark, path, layout)
        # Reserve the ids before writing rows: a failed write leaves a gap, never a duplicate.
        _write_high_water(spark, path, base + inserted)
        new = assign_dense_ids(staged.where(F.col(NEW)).drop("id", NEW, "_updated"), layout.keys, base,
                               sizes, buckets)
        out = out.unionByName(new)
    _mark_days(spark, path, days)
    try:
        write_days(out.select(*layout.stored_schema.fieldNames()), path)
    except Exception as e:
        raise RuntimeError(f"overwriting the touched days of {path} failed; merged days kept at {scratch}") from e
    # Only after the overwrite succeeded: until then the scratch copy holds the merged days.
    remove_own_dir(spark, scratch)
    return {"days": len(days), "updated": updated, "inserted": inserted}


def create_raw_tables(spark: SparkSession, warehouse: str, adopt_root: str | None = None) -> dict[str, bool]:
    """Create both raw tables under ``<warehouse>/raw`` if absent, optionally adopting existing rows.

    Returns, per table, whether it was created by this call.
    """
    created = {}
    for name, layout in (("weather_hourly", WEATHER_TABLE), ("air_quality", AIR_QUALITY_TABLE)):
        adopt = spark.read.parquet(f"{adopt_root.rstrip('/')}/{name}.parquet") if adopt_root else None
        created[name] = create_raw_table(spark, f"{warehouse.rstrip('/')}/raw/{name}", layout, adopt)
    return created


def upsert_weather(spark: SparkSession, path: str, batch: DataFrame, run_clock: dt.datetime) -> dict:
    """Upsert cleaned weather readings (with fetch_id and position) on (timestamp, city)."""
    return upsert(spark, path, batch, WEATHER_TABLE, run_clock)


def upsert_air_quality(spark: SparkSession, path: str, batch: DataFrame, run_clock: dt.datetime) -> dict:
    """Upsert cleaned air-quality readings (with fetch_id) on (timestamp, city, parameter, location), NULL-safe."""
    return upsert(spark, path, batch, AIR_QUALITY_TABLE, run_clock)
