"""URL filters with dated lists: each capture is judged by the list entries in force when it was fetched.

A list is kept as a journal of dated changes, ``add`` or ``remove`` of a key. Successive changes of one key become
validity intervals, and a capture meets them in an as-of join on the keys its address falls under.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host without user name, port and a final dot; null without one."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def address_keys(url: Column) -> Column:
    """Every key that an address falls under: the host, its parent domains, and the host with each folder of the path.

    ``https://a.b.example/x/y.html`` gives ``a.b.example``, ``b.example``, ``example``, ``a.b.example/x/`` and
    ``a.b.example/x/y.html``. Query and fragment play no part. An address without a host has no keys.
    """
    host = host_of(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]*/([^?#]*)", 1)
    parts = F.split(path, "/")
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(
        host, F.lit("/"), F.array_join(F.slice(parts, 1, i), "/"), F.when(i < F.size(parts), "/").otherwise("")))
    return F.when(host.isNull(), F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(domains, paths)))


def validity(changes: DataFrame) -> DataFrame:
    """Intervals during which each key is listed, from ``key``, ``action`` and ``changed_at``.

    Rows: ``key`` and ``periods``, an array of structs of ``since`` and ``until`` in time order; ``until`` is
    exclusive and null while the entry stands. Adding a listed key or removing an absent one changes nothing; if a
    key is added and removed at the same instant, it is removed. Rows with a null are left out. A key's periods
    lie in one row, so their number is that of its own changes, not of the captures it meets.
    """
    changes = changes.where("key is not null and changed_at is not null and action in ('add', 'remove')")
    instants = changes.groupBy("key", "changed_at").agg(F.min(F.col("action") == "add").alias("listed"))
    steps = F.array_sort(F.collect_list(F.struct("changed_at", "listed")))
    periods = F.transform("steps", lambda s, i: F.struct(
        s["listed"].alias("listed"), s["changed_at"].alias("since"), F.get("steps", i + 1)["changed_at"].alias("until")))
    return instants.groupBy("key").agg(steps.alias("steps")).select(
        "key", F.transform(F.filter(periods, lambda p: p["listed"]),
                           lambda p: F.struct(p["since"].alias("since"), p["until"].alias("until"))).alias("periods"))


def listed_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """For each capture of ``capture_id``, ``url`` and ``fetched_at``, whether its address was listed at that time.

    Returns ``capture_id``, ``blocked`` and ``blocked_by``, the longest key that applied, or null. Captures without
    a host or a time are never blocked. Captures that repeat an id count as one: blocked if any of them is.
    """
    keys = captures.select("capture_id", "fetched_at", F.explode_outer(address_keys(F.col("url"))).alias("key"))
    met = keys.join(validity(changes), "key", "left")
    in_force = F.exists("periods", lambda p: (p["since"] <= F.col("fetched_at")) & (
        p["until"].isNull() | (F.col("fetched_at") < p["until"])))
    hit = F.when(in_force, F.struct(F.length("key").alias("length"), "key"))
    return met.groupBy("capture_id").agg(F.max(hit).alias("hit")).select(
        "capture_id", F.col("hit").isNotNull().alias("blocked"), F.col("hit.key").alias("blocked_by"))
