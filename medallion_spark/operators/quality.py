"""Data-quality checks.

Every check returns a lazy DataFrame of rows ``(check, observed, baseline, ratio,
status)`` with status ``PASS``, ``WARN`` or ``FAIL``; fields a check does not use are
null.  Row rules over one table share a single aggregation pass, and only the small
report is ever collected, by ``enforce``.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion_spark.functions.formatting import ratio_rounded

log = logging.getLogger(__name__)

CHECK_SCHEMA = T.StructType([
    T.StructField("check", T.StringType(), False),
    T.StructField("observed", T.LongType(), True),
    T.StructField("baseline", T.LongType(), True),
    T.StructField("ratio", T.DoubleType(), True),
    T.StructField("status", T.StringType(), False),
])
CHECK_COLUMNS = [f.name for f in CHECK_SCHEMA.fields]


class QualityError(RuntimeError):
    """Raised by ``enforce`` when a report holds a failed check."""

    def __init__(self, failures: list[dict]):
        self.failures = failures
        names = ", ".join(f"{f.get('layer', '')}:{f['check']}".lstrip(":") for f in failures)
        super().__init__(f"quality checks failed: {names}")


def _row(check: str, observed: Column, status: Column, baseline: Column | None = None,
         ratio: Column | None = None) -> list[Column]:
    return [
        F.lit(check).alias("check"),
        observed.cast("long").alias("observed"),
        (baseline if baseline is not None else F.lit(None)).cast("long").alias("baseline"),
        (ratio if ratio is not None else F.lit(None)).cast("double").alias("ratio"),
        status.alias("status"),
    ]


def _fail_if(condition: Column) -> Column:
    return F.when(condition, F.lit("FAIL")).otherwise(F.lit("PASS"))


def _warn_if(condition: Column) -> Column:
    return F.when(condition, F.lit("WARN")).otherwise(F.lit("PASS"))


@dataclass(frozen=True)
class RowRule:
    """A per-row predicate counted in one shared pass: rows where ``violates`` is true
    (null counts as not violating) make the check WARN or FAIL."""

    name: str
    violates: Column
    severity: str = "FAIL"


def row_rules(df: DataFrame, rules: list[RowRule]) -> DataFrame:
    """Evaluate several row rules in a single aggregation over ``df``."""
    counted = df.agg(*[F.count_if(F.coalesce(r.violates, F.lit(False))).alias(f"_r{i}")
                       for i, r in enumerate(rules)])
    rows = []
    for i, r in enumerate(rules):
        observed = F.col(f"_r{i}")
        status = _fail_if(observed > 0) if r.severity == "FAIL" else _warn_if(observed > 0)
        rows.append(F.struct(*_row(r.name, observed, status)))
    return counted.select(F.explode(F.array(*rows)).alias("_c")).select("_c.*")


def keyed_rules(df: DataFrame, key: str, rules: list[RowRule], not_empty: str | None = None,
                duplicates: str | None = None, primary_key: str | None = None) -> DataFrame:
    """Row rules plus key checks of one table in a single pass.

    Rows are counted per ``key`` value together with each rule's violations (the
    partial aggregate runs before the shuffle, so a hot key is one row per task); a
    second, one-row aggregation then yields: ``not_empty`` (FAIL on no rows),
    ``duplicates`` (surplus rows over distinct keys, null one value; WARN),
    ``primary_key`` (null keys plus keys on several rows; FAIL) and every rule.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.coalesce(r.violates, F.lit(False))).alias(f"_r{i}") for i, r in enumerate(rules)],
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_surplus"),
        (F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
         + F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1))).alias("_pk"),
        *[F.coalesce(F.sum(f"_r{i}"), F.lit(0)).alias(f"_r{i}") for i in range(len(rules))],
    )
    rows = []
    if not_empty:
        rows.append(F.struct(*_row(not_empty, F.col("_rows"), _fail_if(F.col("_rows") == 0))))
    if duplicates:
        rows.append(F.struct(*_row(duplicates, F.col("_surplus"), _warn_if(F.col("_surplus") > 0))))
    for i, r in enumerate(rules):
        observed = F.col(f"_r{i}")
        status = _fail_if(observed > 0) if r.severity == "FAIL" else _warn_if(observed > 0)
        rows.append(F.struct(*_row(r.name, observed, status)))
    if primary_key:
        rows.append(F.struct(*_row(primary_key, F.col("_pk"), _fail_if(F.col("_pk") > 0))))
    return totals.select(F.explode(F.array(*rows)).alias("_c")).select("_c.*")


def positive_rule(column: str, name: str = "positive_price") -> RowRule:
    return RowRule(name, F.col(column) <= 0)


def non_negative_rule(column: str, name: str = "non_negative_rooms") -> RowRule:
    return RowRule(name, F.col(column) < 0)


def year_range_rule(column: str, low: int = 1900, as_of: dt.date | None = None,
                    name: str = "build_year_range") -> RowRule:
    """Allowed years run from ``low`` to the year after ``as_of`` (default today)."""
    year = F.year(F.lit(as_of)) if as_of is not None else F.year(F.current_date())
    return RowRule(name, (F.col(column) < low) | (F.col(column) > year + 1))


def not_null_rule(column: str) -> RowRule:
    return RowRule(f"not_null:{column}", F.col(column).isNull())


def check_not_empty(df: DataFrame, name: str = "not_empty") -> DataFrame:
    """FAIL when ``df`` has no rows."""
    n = F.count(F.lit(1))
    return df.agg(*_row(name, n, _fail_if(n == 0)))


def check_positive(df: DataFrame, column: str = "price_usd", name: str = "positive_price") -> DataFrame:
    """FAIL when any value is zero or below."""
    return row_rules(df, [positive_rule(column, name)])


def check_non_negative(df: DataFrame, column: str = "rooms", name: str = "non_negative_rooms") -> DataFrame:
    """FAIL when any value is below zero; zero and null pass."""
    return row_rules(df, [non_negative_rule(column, name)])


def check_year_range(df: DataFrame, column: str = "build_year", low: int = 1900,
                     as_of: dt.date | None = None, name: str = "build_year_range") -> DataFrame:
    """FAIL when a year lies outside ``low`` .. year(as_of) + 1; null passes."""
    return row_rules(df, [year_range_rule(column, low, as_of, name)])


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """One ``not_null:<column>`` row per column, all counted in one pass."""
    return row_rules(df, [not_null_rule(c) for c in columns])


def _key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    # Grouping treats null as one value; the partial aggregate runs before the shuffle.
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def check_duplicates(df: DataFrame, key: str | list[str] = "listing_id",
                     name: str = "duplicate_ids") -> DataFrame:
    """Surplus rows over distinct key values (null is one value): WARN above 0."""
    keys = [key] if isinstance(key, str) else key
    surplus = F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))
    return _key_counts(df, keys).agg(*_row(name, surplus, _warn_if(surplus > 0)))


def check_primary_key(df: DataFrame, key: str = "listing_id", name: str | None = None) -> DataFrame:
    """Rows with a null key plus key values held by more than one row: FAIL above 0."""
    counts = _key_counts(df, [key])
    observed = (F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
                + F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)))
    return counts.agg(*_row(name or f"primary_key:{key}", observed, _fail_if(observed > 0)))


def check_natural_key(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Key values (null equal to null) held by more than one row; baseline is the
    row count.  FAIL above 0."""
    counts = _key_counts(df, keys)
    observed = F.count_if(F.col("_n") > 1)
    return counts.agg(*_row(name, observed, _fail_if(observed > 0), baseline=F.sum("_n")))


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str, name: str,
                      parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null key has no parent row; baseline is the child row count.

    Child keys are counted first (one row per key value, so a hot key cannot skew the
    join), parent keys are reduced to distinct values, and the two small sides meet in
    a left join.
    """
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    children = child.groupBy(F.col(key).alias("_ck")).agg(F.count(F.lit(1)).alias("_n"))
    joined = children.join(parents, F.col("_ck") == F.col("_pk"), "left")
    orphans = F.coalesce(F.sum(F.when(F.col("_ck").isNotNull() & F.col("_pk").isNull(), F.col("_n"))), F.lit(0))
    return joined.agg(*_row(name, orphans, _fail_if(orphans > 0),
                            baseline=F.coalesce(F.sum("_n"), F.lit(0))))


def check_row_counts(source: DataFrame, target: DataFrame, name: str = "row_count") -> DataFrame:
    """observed = target rows, baseline = source rows; any difference fails."""
    s = source.agg(F.count(F.lit(1)).alias("_s"))
    t = target.agg(F.count(F.lit(1)).alias("_t"))
    return t.crossJoin(s).select(*_row(name, F.col("_t"), _fail_if(F.col("_t") != F.col("_s")),
                                       baseline=F.col("_s")))


def check_dimension_ratio(dimension: DataFrame, fact: DataFrame, max_ratio: float = 0.5,
                          name: str = "dimension_ratio") -> DataFrame:
    """FAIL when the fact is empty or dimension rows / fact rows exceeds ``max_ratio``;
    the reported ratio is rounded to three places."""
    d = dimension.agg(F.count(F.lit(1)).alias("_d"))
    f = fact.agg(F.count(F.lit(1)).alias("_f"))
    exceeds = F.col("_d").cast("decimal(20,0)") > F.lit(max_ratio).cast("decimal(20,10)") * F.col("_f")
    status = _fail_if((F.col("_f") == 0) | exceeds)
    return d.crossJoin(f).select(*_row(name, F.col("_d"), status, baseline=F.col("_f"),
                                       ratio=ratio_rounded(F.col("_d"), F.col("_f"))))


def combine(checks: list[DataFrame], layer: str | None = None) -> DataFrame:
    """Union check results, optionally tagging them with a ``layer`` column first."""
    out = checks[0].select(*CHECK_COLUMNS)
    for c in checks[1:]:
        out = out.unionByName(c.select(*CHECK_COLUMNS))
    if layer is not None:
        out = out.select(F.lit(layer).alias("layer"), *CHECK_COLUMNS)
    return out


def quality_report(layers: dict[str, list[DataFrame]]) -> DataFrame:
    """All checks of all layers as one DataFrame with a leading ``layer`` column."""
    parts = [combine(checks, layer) for layer, checks in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce(report: DataFrame, report_only: Collection[str] = ()) -> list[dict]:
    """Collect a (small) report, and raise QualityError if any status is FAIL.

    Every check is evaluated and logged before raising, so one failure never hides another.
    Checks named in ``report_only`` never raise.
    """
    rows = [r.asDict() for r in report.collect()]
    for r in rows:
        log.log(logging.INFO if r["status"] == "PASS" else logging.WARNING, "check %s", r)
    failures = [r for r in rows if r["status"] == "FAIL" and r["check"] not in report_only]
    if failures:
        raise QualityError(failures)
    return rows
