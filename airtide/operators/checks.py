"""Data-quality checks.

Each check returns a DataFrame of violations; its failure count is the row
count of that frame unless the docstring says otherwise. A predicate that
evaluates to NULL is not a violation. Every check takes an optional
``where`` (SQL text or Column) that scopes the input.

Grouped checks use algebraic aggregates only (count, min, max, count_if),
so Spark pre-aggregates before the shuffle and a very large group does not
land whole in one task. The two ordered checks (sequential values and
mutually exclusive ranges) cut each series into buckets of its ordering
value, apply their window inside a bucket, and join in the neighbouring
bucket's boundary value. These boundary values are passed on in the same way,
over groups of buckets, so neither a big series nor an ungrouped table, nor all
of its boundaries, come together in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _scope(df: DataFrame, where) -> DataFrame:
    if where is None:
        return df
    return df.where(F.expr(where) if isinstance(where, str) else where)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on same-named key columns where NULL equals NULL; keeps one copy of each key."""
    keys = list(keys)
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    joined = l.join(r, cond, how)
    key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) if how in ("full_outer", "right")
                else F.col(f"_l.{k}").alias(k) for k in keys]
    rest = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    if how not in ("left_anti", "left_semi"):
        rest += [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest)


# Row-level checks --------------------------------------------------------------------------

def check_not_null(df: DataFrame, column: str, where=None) -> DataFrame:
    """Rows whose column is NULL."""
    return _scope(df, where).where(F.col(column).isNull())


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True,
                         where=None) -> DataFrame:
    """Rows outside the bounds; either bound may be omitted. NULL values pass."""
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")
    c = F.col(column)
    outside = []
    if min_value is not None:
        outside.append(c < F.lit(min_value) if inclusive else c <= F.lit(min_value))
    if max_value is not None:
        outside.append(c > F.lit(max_value) if inclusive else c >= F.lit(max_value))
    return _scope(df, where).where(reduce(lambda a, b: a | b, outside))


def check_expression(df: DataFrame, expression: str, column: str | None = None, where=None) -> DataFrame:
    """Rows where the SQL predicate is false (NULL passes).

    With ``column``, the expression is a suffix such as ``'>= 0'`` applied to it.
    """
    predicate = F.expr(f"`{column}` {expression}" if column else expression)
    return _scope(df, where).where(~predicate)


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True, where=None) -> DataFrame:
    """Rows whose text is empty, after trimming spaces when asked. NULL passes."""
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return _scope(df, where).where(c == "")


# Value-level checks ------------------------------------------------------------------------

def check_unique(df: DataFrame, column: str, where=None) -> DataFrame:
    """Each non-NULL value seen more than once: (unique_field, n_records)."""
    counted = _scope(df, where).where(F.col(column).isNotNull()).groupBy(F.col(column).alias("unique_field")).agg(
        F.count(F.lit(1)).alias("n_records"))
    return counted.where(F.col("n_records") > 1)


def check_accepted_values(df: DataFrame, column: str, values, quote: bool = True, where=None) -> DataFrame:
    """Each distinct non-NULL value outside the list: (value_field, n_records). Failures = rows."""
    c = F.col(column)
    allowed = [str(v) for v in values] if quote else list(values)
    bad = _scope(df, where).where(c.isNotNull() & ~c.isin(allowed))
    return bad.groupBy(c.alias("value_field")).agg(F.count(F.lit(1)).alias("n_records"))


def check_not_accepted_values(df: DataFrame, column: str, values, where=None) -> DataFrame:
    """Each distinct value that is on the deny list: (value_field). NULL is never reported."""
    c = F.col(column)
    return _scope(df, where).where(c.isin(list(values))).select(c.alias("value_field")).distinct()


def check_unique_combination(df: DataFrame, columns, where=None) -> DataFrame:
    """Each key tuple stored more than once, with n_records. NULLs group together and can fail."""
    counted = _scope(df, where).groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
    return counted.where(F.col("n_records") > 1)


# Group-level checks ------------------------------------------------------------------------

def check_at_least_one(df: DataFrame, column: str, group_by=(), where=None) -> DataFrame:
    """Groups (or the whole table) with no non-NULL value of the column.

    Every group is tested; an empty ungrouped table fails. Only the
    grouping and checked columns are read.
    """
    counted = _scope(df, where).groupBy(*group_by).agg(F.count(F.col(column)).alias("_n"))
    return counted.where(F.col("_n") == 0).select(*group_by) if group_by else counted.where(F.col("_n") == 0)


def check_not_constant(df: DataFrame, column: str, group_by=(), where=None) -> DataFrame:
    """Groups with exactly one distinct non-NULL value, reported with that value.

    Exactly one distinct value means min = max over a non-empty set, which
    needs no distinct aggregation. An all-NULL group passes.
    """
    c = F.col(column)
    stats = _scope(df, where).groupBy(*group_by).agg(
        F.count(c).alias("_n"), F.min(c).alias("_lo"), F.max(c).alias("_hi"))
    return stats.where((F.col("_n") > 0) & (F.col("_lo") == F.col("_hi"))).select(
        *group_by, F.col("_lo").alias(column))


def check_not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0, group_by=(),
                              where=None) -> DataFrame:
    """Groups whose share of non-NULL values lies outside [at_least, at_most]."""
    share = _scope(df, where).groupBy(*group_by).agg(
        F.try_divide(F.count(F.col(column)), F.count(F.lit(1))).cast("double").alias("not_null_proportion"))
    p = F.col("not_null_proportion")
    return share.where((p < F.lit(at_least)) | (p > F.lit(at_most)))


def check_min_rows(df: DataFrame, min_rows: int = 1) -> DataFrame:
    """One row (row_count, passed) for the whole frame."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "passed", F.col("row_count") >= F.lit(min_rows))


def _group_counts(df: DataFrame, group_by, name: str) -> DataFrame:
    return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(name))


def _paired_counts(a: DataFrame, b: DataFrame, group_by) -> DataFrame:
    ca, cb = _group_counts(a, group_by, "count_a"), _group_counts(b, group_by, "count_b")
    if group_by:
        paired = null_safe_join(ca, cb, group_by, "full_outer")
    else:
        paired = ca.unionByName(cb, allowMissingColumns=True).agg(
            F.max("count_a").alias("count_a"), F.max("count_b").alias("count_b"))
    return paired.fillna(0, ["count_a", "count_b"])


def check_equal_rowcount(a: DataFrame, b: DataFrame, group_by=()) -> DataFrame:
    """Every group with both counts and their absolute difference; a missing side counts 0.

    Failures = the sum of ``diff_count``.
    """
    paired = _paired_counts(a, b, group_by)
    return paired.select(*group_by, "count_a", "count_b",
                         F.abs(F.col("count_a") - F.col("count_b")).alias("diff_count"))


def check_fewer_rows_than(a: DataFrame, b: DataFrame, group_by=()) -> DataFrame:
    """Every group with ``row_count_delta``: the excess when a > b, 1 when equal, else 0.

    Failures = the sum of ``row_count_delta``.
    """
    paired = _paired_counts(a, b, group_by)
    ca, cb = F.col("count_a"), F.col("count_b")
    delta = F.when(ca > cb, ca - cb).when(ca == cb, F.lit(1)).otherwise(F.lit(0))
    return paired.select(*group_by, "count_a", "count_b", delta.cast("bigint").alias("row_count_delta"))


def check_equality(a: DataFrame, b: DataFrame, compare_columns=None) -> DataFrame:
    """Symmetric set difference of the projected rows, tagged ``which_diff``; NULLs compare equal.

    Failures = these rows plus |count(a) - count(b)| (see ``equality_failures``).
    """
    cols = list(compare_columns) if compare_columns else list(a.columns)
    pa, pb = a.select(*cols), b.select(*cols)
    a_minus_b = pa.subtract(pb).select(F.lit("a_minus_b").alias("which_diff"), *cols)
    b_minus_a = pb.subtract(pa).select(F.lit("b_minus_a").alias("which_diff"), *cols)
    return a_minus_b.unionByName(b_minus_a)


def equality_failures(a: DataFrame, b: DataFrame, compare_columns=None) -> DataFrame:
    """One row: the equality check's failure count, differing rows plus |count(a) - count(b)|."""
    diff = check_equality(a, b, compare_columns).agg(F.count(F.lit(1)).alias("n"))
    na, nb = a.agg(F.count(F.lit(1))).scalar(), b.agg(F.count(F.lit(1))).scalar()
    return diff.select((F.col("n") + F.abs(na - nb)).alias("failures"))


def failure_count(violations: DataFrame, column: str | None = None) -> DataFrame:
    """One row: a check's failure count, its violation rows, or the sum of ``column`` (row-count checks)."""
    total = F.coalesce(F.sum(column), F.lit(0)) if column else F.count(F.lit(1))
    return violations.agg(total.cast("bigint").alias("failures"))


def check_cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """(value_field, num_rows) pairs found on one side only; NULL counts as a value."""
    ca = a.groupBy(F.col(column).alias("value_field")).agg(F.count(F.lit(1)).alias("num_rows"))
    cb = b.groupBy(F.col(field).alias("value_field")).agg(F.count(F.lit(1)).alias("num_rows"))
    return ca.subtract(cb).unionByName(cb.subtract(ca))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str, from_condition=None,
                        to_condition=None) -> DataFrame:
    """Child rows whose non-NULL key has no parent, after filtering both sides; duplicates kept.

    A left anti join against the distinct parent keys: adaptive execution
    broadcasts them when their measured size is small and otherwise splits
    a skewed child key across tasks; nothing is collected.
    """
    kids = _scope(child, from_condition).where(F.col(column).isNotNull())
    keys = _scope(parent, to_condition).select(F.col(field).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()).distinct()
    return kids.join(keys, kids[column] == keys["_parent_key"], "left_anti")


def check_recency(df: DataFrame, field: str, datepart: str, interval: int, group_by=(), now=None,
                  ignore_time_component: bool = False, where=None) -> DataFrame:
    """Groups whose latest value is older than ``now`` minus the interval, with ``most_recent``.

    ``now`` is a Column (for example a scalar subquery), a literal or None
    for the current timestamp. An empty table passes.
    """
    now_col = F.current_timestamp() if now is None else (now if isinstance(now, Column) else F.lit(now))
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), now_col)
    latest = _scope(df, where).groupBy(*group_by).agg(F.max(field).alias("most_recent"))
    recent = F.col("most_recent")
    if ignore_time_component:
        recent, threshold = recent.cast("date"), threshold.cast("date")
    return latest.where(recent < threshold)


# Ordered checks ----------------------------------------------------------------------------

def _default_bucket(value: Column, dtype: T.DataType, step) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return value.cast("date")
    width = abs(step) * 1024 if step else 1024
    return F.floor(value / F.lit(width))


#: Buckets, in order, whose boundary values are passed on together.
BUCKETS_TOGETHER = 10_000


def _passed_on(edges: DataFrame, keys, bucket: str, edge: str, back: bool = False) -> DataFrame:
    """For each bucket of a series the ``edge`` of the bucket before it, or with ``back`` of the one after it.

    Takes one row per (keys, bucket). Groups of buckets hand theirs on to the next group, so one task sees the
    boundaries of one group, or one boundary of every group.
    """
    dtype = edges.schema[bucket].dataType
    place = F.unix_date(bucket) if isinstance(dtype, T.DateType) else F.col(bucket)
    group = F.floor(place / F.lit(BUCKETS_TOGETHER)) if isinstance(dtype, (T.DateType, T.NumericType)) else F.lit(0)
    edges = edges.select(*keys, bucket, edge, group.alias("_group"))
    neighbour, outermost = (F.lead, F.min_by) if back else (F.lag, F.max_by)
    inside = Window.partitionBy(*keys, "_group").orderBy(bucket)
    between = Window.partitionBy(*keys).orderBy("_group")
    ends = edges.groupBy(*keys, "_group").agg(outermost(edge, bucket).alias(edge)).select(
        *keys, "_group", neighbour(edge).over(between).alias("_beyond"))
    inner = edges.withColumn("_near", neighbour(edge).over(inside))
    return null_safe_join(inner, ends, [*keys, "_group"], "left").select(
        *keys, bucket, F.coalesce("_near", "_beyond").alias("_near"))


def _prev_in_order(rows: DataFrame, keys, value: str, bucket: str) -> DataFrame:
    """Add ``_prev``, the previous value in (keys) order, computed bucket by bucket."""
    inner = Window.partitionBy(*keys, bucket).orderBy(F.col(value))
    with_prev = rows.withColumn("_prev", F.lag(value).over(inner))
    tails = with_prev.where(F.col("_prev").isNotNull())
    before = _passed_on(rows.groupBy(*keys, bucket).agg(F.max(value).alias("_last")), keys, bucket, "_last")
    heads = null_safe_join(with_prev.where(F.col("_prev").isNull()).drop("_prev"), before, [*keys, bucket], "left")
    return tails.unionByName(heads.withColumnRenamed("_near", "_prev"))


def check_sequential_values(df: DataFrame, column: str, interval=1, datepart: str | None = None, group_by=(),
                            bucket: Column | None = None, where=None) -> DataFrame:
    """Rows whose value is not their predecessor's plus the interval, within each group.

    The predecessor is the previous row in value order; the first row of a
    group passes, and a repeated value fails (its predecessor equals it).
    Output: group columns, the value and ``previous_<column>``.
    """
    scoped = _scope(df, where).where(F.col(column).isNotNull())
    dtype = scoped.schema[column].dataType
    b = bucket if bucket is not None else _default_bucket(F.col(column), dtype, None if datepart else interval)
    rows = scoped.select(*group_by, column, b.alias("_bucket"))
    ordered = _prev_in_order(rows, list(group_by), column, "_bucket")
    prev = F.col("_prev")
    expected = F.timestamp_add(datepart.upper(), F.lit(interval), prev) if datepart else prev + F.lit(interval)
    return ordered.where(prev.isNotNull() & (F.col(column) != expected)).select(
        *group_by, column, prev.alias(f"previous_{column}"))


def check_mutually_exclusive_ranges(df: DataFrame, lower, upper, partition_by=(), gaps: str = "allowed",
                                    zero_length_range_allowed: bool = False, bucket: Column | None = None,
                                    where=None) -> DataFrame:
    """Ranges that are empty or reversed, or that break the rule against the next range.

    Within each partition, ranges are ordered by (lower, upper). A range
    fails when ``lower < upper`` is false (``<=`` with zero-length ranges
    allowed) or a bound is NULL, or when a next range exists and its lower
    bound breaks the gap rule: ``upper <= next`` for 'allowed', ``=`` for
    'not_allowed', ``<`` for 'required'. Output: partition columns,
    lower_bound, upper_bound.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    keys = list(partition_by)
    ranges = _scope(df, where).select(*keys, _c(lower).alias("lower_bound"), _c(upper).alias("upper_bound"))
    dtype = ranges.schema["lower_bound"].dataType
    b = bucket if bucket is not None else _default_bucket(F.col("lower_bound"), dtype, 1)
    chained = ranges.where(F.col("lower_bound").isNotNull()).withColumn("_bucket", b)

    inner = Window.partitionBy(*keys, "_bucket").orderBy("lower_bound", "upper_bound")
    with_next = chained.withColumn("_next", F.lead("lower_bound").over(inner))
    after = _passed_on(chained.groupBy(*keys, "_bucket").agg(F.min("lower_bound").alias("_first")), keys, "_bucket", "_first",
                       back=True)
    lasts = null_safe_join(with_next.where(F.col("_next").isNull()).drop("_next"), after, [*keys, "_bucket"], "left")
    ordered = with_next.where(F.col("_next").isNotNull()).unionByName(lasts.withColumnRenamed("_near", "_next"))

    lo, hi, nxt = F.col("lower_bound"), F.col("upper_bound"), F.col("_next")
    proper = (lo <= hi) if zero_length_range_allowed else (lo < hi)
    fits = {"allowed": hi <= nxt, "not_allowed": hi == nxt, "required": hi < nxt}[gaps]
    bad = ~F.coalesce(proper, F.lit(False)) | (nxt.isNotNull() & ~F.coalesce(fits, F.lit(True)))
    failing = ordered.where(bad).select(*keys, "lower_bound", "upper_bound")
    no_lower = ranges.where(F.col("lower_bound").isNull()).select(*keys, "lower_bound", "upper_bound")
    return failing.unionByName(no_lower)
