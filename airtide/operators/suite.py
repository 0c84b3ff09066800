"""Running a suite of checks as one Spark job.

A check is declared as data (``Check``). Row-level checks on the same
relation (not_null, accepted_range, expression, accepted_values) are fused
into a single aggregation per relation, so each relation is scanned once
however many of its columns are checked. Checks that need their own
grouping (unique_combination) run as their own aggregation. All results are
unioned into one report frame: check_name, relation, failures, should_warn,
should_error. Failures are reported, never raised.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.schemas import ACCEPTED_POLLUTANTS


@dataclass(frozen=True)
class Check:
    """One declared check. ``kind`` is not_null, accepted_values, accepted_range,
    expression or unique_combination."""

    kind: str
    relation: str
    columns: tuple[str, ...]
    params: dict = field(default_factory=dict, hash=False, compare=False)
    warn_if: str = "!= 0"
    error_if: str = "!= 0"

    @property
    def name(self) -> str:
        return "_".join([self.kind, self.relation, *self.columns])


ROW_LEVEL = {"not_null", "accepted_range", "expression", "accepted_values"}


def _violation(check: Check) -> Column:
    """Predicate that is true exactly for a violating row; NULL predicates never violate."""
    c = F.col(check.columns[0]) if check.columns else None
    p = check.params
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted_range":
        inclusive = p.get("inclusive", True)
        parts = []
        if p.get("min_value") is not None:
            parts.append(c < F.lit(p["min_value"]) if inclusive else c <= F.lit(p["min_value"]))
        if p.get("max_value") is not None:
            parts.append(c > F.lit(p["max_value"]) if inclusive else c >= F.lit(p["max_value"]))
        return F.coalesce(reduce(lambda a, b: a | b, parts), F.lit(False))
    if check.kind == "expression":
        return F.coalesce(~F.expr(p["expression"]), F.lit(False))
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(p["values"]))
    raise ValueError(f"not a row-level check: {check.kind}")


def _failures(check: Check) -> Column:
    bad = _violation(check)
    if check.kind == "accepted_values":
        return F.count_distinct(F.when(bad, F.col(check.columns[0])))
    return F.count_if(bad)


def _report_rows(checks, failures: list[Column]) -> list[Column]:
    return [F.struct(F.lit(ch.name).alias("check_name"), F.lit(ch.relation).alias("relation"),
                     f.cast("bigint").alias("failures"), F.lit(ch.warn_if).alias("_w"), F.lit(ch.error_if).alias("_e"))
            for ch, f in zip(checks, failures)]


def run_checks(relations: dict[str, DataFrame], checks) -> DataFrame:
    """Evaluate ``checks`` over the named relations and return the report."""
    parts = []
    by_relation: dict[str, list[Check]] = {}
    for ch in checks:
        if ch.relation not in relations:
            raise KeyError(f"no relation named {ch.relation!r}")
        if ch.kind in ROW_LEVEL:
            by_relation.setdefault(ch.relation, []).append(ch)
        elif ch.kind == "unique_combination":
            counted = relations[ch.relation].groupBy(*ch.columns).agg(F.count(F.lit(1)).alias("_n"))
            agg = counted.agg(F.count_if(F.col("_n") > 1).alias("_f"))
            parts.append(agg.select(F.inline(F.array(*_report_rows([ch], [F.col("_f")])))))
        else:
            raise ValueError(f"unknown check kind {ch.kind!r}")
    for rel, group in by_relation.items():
        fused = relations[rel].agg(*[_failures(ch).alias(f"_f{i}") for i, ch in enumerate(group)])
        parts.append(fused.select(F.inline(F.array(*_report_rows(group, [F.col(f"_f{i}") for i in range(len(group))])))))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    # Thresholds are comparisons such as '!= 0' or '> 10' applied to the failure count.
    return report.select(
        "check_name", "relation", "failures",
        _threshold_flags("_w").alias("should_warn"), _threshold_flags("_e").alias("should_error"),
    )


def _threshold_flags(col: str) -> Column:
    # Each threshold text is evaluated per row; the supported forms are '<op> <number>'.
    f = F.col("failures")
    t = F.col(col)
    op = F.regexp_extract(t, r"^\s*(!=|<>|==|>=|<=|=|>|<)", 1)
    n = F.regexp_extract(t, r"(-?\d+)\s*$", 1).cast("bigint")
    return (F.when(op.isin("!=", "<>"), f != n).when(op.isin("=", "=="), f == n).when(op == ">", f > n)
            .when(op == ">=", f >= n).when(op == "<", f < n).when(op == "<=", f <= n))


def _not_null(relation: str, *columns: str) -> list[Check]:
    return [Check("not_null", relation, (c,)) for c in columns]


def project_suite() -> list[Check]:
    """The project's 22 checks over the two staging views and the three marts."""
    checks = []
    checks += _not_null("stg_weather", "measured_at", "city_name", "temperature_celsius", "humidity_pct")
    checks += _not_null("stg_air_quality", "measured_at", "city_name", "pollutant_type", "measurement_value")
    checks += [Check("accepted_values", "stg_air_quality", ("pollutant_type",), {"values": ACCEPTED_POLLUTANTS})]
    checks += _not_null("mart_daily_weather", "date", "city_name", "avg_temperature", "avg_humidity")
    checks += [Check("unique_combination", "mart_daily_weather", ("date", "city_name"))]
    checks += [Check("accepted_range", "mart_daily_weather", ("avg_humidity",), {"min_value": 0, "max_value": 100})]
    checks += _not_null("mart_daily_aqi", "date", "pollutant_type", "avg_value")
    checks += [Check("accepted_values", "mart_daily_aqi", ("pollutant_type",), {"values": ACCEPTED_POLLUTANTS})]
    checks += [Check("accepted_range", "mart_daily_aqi", ("avg_value",), {"min_value": 0})]
    checks += _not_null("mart_combined_daily", "date", "city_name")
    return checks
