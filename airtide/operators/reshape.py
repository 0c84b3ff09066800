"""General table utilities: projections, reshaping, unions, deduplication and spines.

All of them are lazy DataFrame transformations; none collects data.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _lower_set(names) -> set[str]:
    return {n.lower() for n in ([names] if isinstance(names, str) else names)}


def select_except(df: DataFrame, exclude=(), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but those excluded (case-insensitively), in table order, optionally renamed."""
    skip = _lower_set(exclude)
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in skip])


def blank_to_null(df: DataFrame, cols=None) -> DataFrame:
    """Empty strings become NULL in the given (default: all string) columns; nothing is trimmed."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    chosen = strings if cols is None else set(cols) & strings
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in chosen else F.col(c) for c in df.columns])


def unpivot(df: DataFrame, cast_to: str = "string", exclude=(), remove=(), field_name: str = "field_name",
            value_name: str = "value") -> DataFrame:
    """Columns to rows: one row per (identifier row, unpivoted column); NULL values are kept.

    ``exclude`` columns stay as identifiers and ``remove`` columns are
    dropped, both matched case-insensitively. Values are cast to ``cast_to``.
    """
    keep, drop = _lower_set(exclude), _lower_set(remove)
    ids = [c for c in df.columns if c.lower() in keep]
    values = [c for c in df.columns if c.lower() not in keep and c.lower() not in drop]
    typed = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in values])
    return typed.unpivot(ids, values, field_name, value_name)


def _slug(text: str) -> str:
    """A safe column name: lower-case words of ASCII letters and digits, joined by underscores."""
    words = re.split("[ -]+", text.lower())
    name = "_".join("".join(c for c in w if c == "_" or c.isascii() and c.isalnum()) for w in words)
    return f"_{name}" if name[:1].isdigit() else name


def pivot(df: DataFrame, group_by, column: str, values, agg: str = "sum", cmp: str = "=", prefix: str = "",
          suffix: str = "", then_value=1, else_value=0, quote_identifiers: bool = True,
          distinct: bool = False) -> DataFrame:
    """One conditional aggregate per listed value.

    An absent value aggregates ``else_value`` for every row, so with the
    defaults it counts 0, never NULL (Spark's native pivot would give NULL).
    ``distinct`` aggregates distinct cell values (it changes sum and count only).
    """
    c = F.col(column)
    ops = {"=": c.__eq__, "!=": c.__ne__, "<>": c.__ne__, "<": c.__lt__, "<=": c.__le__, ">": c.__gt__, ">=": c.__ge__}
    fns = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg, "count": F.count}
    outs = []
    for v in values:
        cell = F.when(ops[cmp](F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        name = f"{prefix}{v}{suffix}"
        if distinct and agg in ("sum", "count"):
            aggregate = (F.sum_distinct if agg == "sum" else F.count_distinct)(cell)
        else:
            aggregate = fns[agg](cell)
        outs.append(aggregate.alias(name if quote_identifiers else _slug(name)))
    return df.groupBy(*group_by).agg(*outs)


def _order_cols(order_by) -> list[Column]:
    items = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    out = []
    for o in items:
        if isinstance(o, Column):
            out.append(o)
            continue
        parts = o.strip().split()
        col = F.col(parts[0])
        desc = len(parts) > 1 and parts[1].lower() == "desc"
        out.append(col.desc_nulls_last() if desc else col.asc_nulls_first())
    return out


def deduplicate(df: DataFrame, partition_by, order_by) -> DataFrame:
    """The first row of each partition in the given order.

    Planned as a window with a group limit of one: Spark keeps only the
    leading row per key inside each input partition before the shuffle, so
    a hot key moves one row per partition, not all its rows.
    """
    w = Window.partitionBy(*partition_by).orderBy(*_order_cols(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def column_values(df: DataFrame, column: str, order_by: str = "count desc", max_records: int | None = None,
                  where=None, default=None) -> DataFrame:
    """Distinct values with their row counts (``value``, ``n_records``), most frequent first.

    Ties are broken by the value ascending (NULL last); ``max_records``
    limits the report. ``default`` (a list of values) is returned, with
    NULL counts, when there is no value at all; the test is an EXISTS
    subquery, so nothing runs until the result is read.
    """
    src = df if where is None else df.where(F.expr(where) if isinstance(where, str) else where)
    counted = src.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records"))
    key = F.col("n_records").desc() if order_by.startswith("count") and order_by.endswith("desc") else (
        F.col("n_records").asc() if order_by.startswith("count") else F.col("value").asc_nulls_last())
    if default is not None:
        vtype = counted.schema["value"].dataType
        fallback = df.sparkSession.createDataFrame([(v,) for v in default], T.StructType([T.StructField("value", vtype)]))
        fallback = fallback.withColumn("n_records", F.lit(None).cast("bigint")).where(~counted.exists())
        counted = counted.unionByName(fallback)
    ordered = counted.orderBy(key, F.col("value").asc_nulls_last())
    return ordered.limit(max_records) if max_records else ordered


def union_relations(named, column_override=None, include=(), exclude=(),
                    source_column_name: str | None = "_source_relation", where=None) -> DataFrame:
    """UNION ALL by column name over the superset of columns.

    ``named`` is a sequence of (name, DataFrame). Columns appear in the order
    first seen; a column missing from a relation is NULL there; a column's
    type is the first one seen unless ``column_override`` maps it to another.
    Every input is cast explicitly before the union, so text never widens to
    a number. Passing both ``include`` and ``exclude`` is an error.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    inc, exc = _lower_set(include), _lower_set(exclude)
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for _, df in named:
        for f in df.schema.fields:
            k = f.name.lower()
            if (inc and k not in inc) or k in exc or k in types:
                continue
            order.append(f.name)
            types[k] = f.dataType
    if not order:
        raise ValueError("no columns selected")
    parts = []
    for name, df in named:
        have = {c.lower(): c for c in df.columns}
        cols = []
        if source_column_name:
            cols.append(F.lit(name).alias(source_column_name))
        for c in order:
            k = c.lower()
            t = override.get(k, types[k])
            cols.append((F.col(f"`{have[k]}`") if k in have else F.lit(None)).cast(t).alias(c))
        src = df if where is None else df.where(F.expr(where) if isinstance(where, str) else where)
        parts.append(src.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def relations_by_pattern(spark: SparkSession, table_pattern: str, exclude: str = "", database: str | None = None):
    """(name, DataFrame) of catalog tables and views whose name matches a LIKE pattern, case-insensitively."""
    def like(p: str) -> re.Pattern:
        return re.compile("^" + "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in p) + "$",
                          re.IGNORECASE)
    want, skip = like(table_pattern), like(exclude) if exclude else None
    names = sorted({t.name for t in spark.catalog.listTables(database)
                    if want.match(t.name) and not (skip and skip.match(t.name))})
    return [(n, spark.table(n if database is None else f"{database}.{n}")) for n in names]


def union_by_pattern(spark: SparkSession, table_pattern: str, exclude: str = "", database: str | None = None,
                     source_column_name: str = "_source_relation") -> DataFrame:
    """All matching relations read as one table by column name, each row tagged with its source."""
    named = relations_by_pattern(spark, table_pattern, exclude, database)
    if not named:
        raise ValueError(f"no relation matches {table_pattern!r}")
    return union_relations(named, source_column_name=source_column_name)


def attach_scalar(df: DataFrame, query: DataFrame, name: str, default=None) -> DataFrame:
    """Add the first column of the query's first row as a column of every row.

    The value stays inside the plan as a scalar subquery that Spark runs once.
    When the query returns no row, ``default`` is used; a NULL value stays NULL.
    """
    first = query.select(F.struct(F.lit(True).alias("present"), F.col(f"`{query.columns[0]}`").alias("v"))).limit(1)
    s = first.scalar()
    value = F.when(s["present"].isNull(), F.lit(default)).otherwise(s["v"])
    return df.withColumn(name, value)


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Column ``generated_number`` holding 1..upper_bound, split across the cluster."""
    if upper_bound is None or upper_bound <= 0:
        raise ValueError(f"upper_bound must be positive, not {upper_bound!r}")
    return spark.range(1, upper_bound + 1).withColumnRenamed("id", "generated_number")


_STEP = {"second": dt.timedelta(seconds=1), "minute": dt.timedelta(minutes=1), "hour": dt.timedelta(hours=1),
         "day": dt.timedelta(days=1), "week": dt.timedelta(weeks=1)}


def _periods(datepart: str, start: dt.datetime, end: dt.datetime) -> int:
    if datepart in _STEP:
        return max(0, -(-(end - start) // _STEP[datepart]))
    months = (end.year - start.year) * 12 + end.month - start.month + 1
    per = {"month": 1, "quarter": 3, "year": 12}[datepart]
    return max(0, months // per + 1)


def date_spine(spark: SparkSession, datepart: str, start_date, end_date) -> DataFrame:
    """One wall-clock timestamp per period from ``start_date`` (included) to ``end_date`` (excluded).

    Column ``date_<datepart>``. Rows come from ``spark.range``, so a long
    spine is generated in parallel.
    """
    datepart = datepart.lower()
    start = start_date if isinstance(start_date, dt.datetime) else dt.datetime.combine(start_date, dt.time())
    end = end_date if isinstance(end_date, dt.datetime) else dt.datetime.combine(end_date, dt.time())
    n = _periods(datepart, start, end)
    begin = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    end_lit = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    unit = datepart.upper()
    spine = spark.range(n).select(F.timestamp_add(unit, F.col("id"), begin).alias(f"date_{datepart}"))
    return spine.where(F.col(f"date_{datepart}") < end_lit)
