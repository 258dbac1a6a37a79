"""Data-quality checks as DataFrames of failures, and gates that stop a run.

Checks that look at one row (not-null, accepted values) are counted while a
table is written (:func:`write_checked`), or by one aggregate per table.  All
uniqueness and relationship checks of a suite share one grouped count: the
keys of every table meet, tagged with their role, in a single shuffle, where a
hot key costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

ERROR, WARN = "error", "warn"

RESULT_COLUMNS = ["model", "column_name", "test", "severity", "failures", "success"]


@dataclass
class TableTests:
    """Declared tests of one table."""

    model: str
    unique: list[tuple[str, str]] = field(default_factory=list)
    not_null: list[tuple[str, str]] = field(default_factory=list)
    accepted: list[tuple[str, list, str]] = field(default_factory=list)
    relationships: list[tuple[str, str, str, str]] = field(default_factory=list)


def unique_failures(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-NULL ``col`` value occurs more than once, counted."""
    dup = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failures"))


def outside(col: Column, values: list) -> Column:
    """A non-NULL value outside the accepted list (exact, case-sensitive)."""
    return col.isNotNull() & ~col.isin(values)


def orphan_rows(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows with a non-NULL key that matches no parent key."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    kids = child.where(F.col(col).isNotNull())
    return kids.join(keys, kids[col] == keys["_parent_key"], "left_anti")


# Failures of a test by model, column and test name.
Failures = dict[tuple[str, str, str], int]


def row_level(tests: TableTests) -> dict[tuple[str, str, str], Column]:
    """Aggregates that count the failures of the tests that look at one row."""
    counts = {(tests.model, col, "not_null"): F.count_if(F.col(col).isNull()) for col, _ in tests.not_null}
    for col, values, _ in tests.accepted:
        counts[tests.model, col, "accepted_values"] = F.count_if(outside(F.col(col), values))
    return counts


def write_checked(df: DataFrame, path: str, tests: TableTests | None = None) -> Failures:
    """Write ``df`` to ``path`` as Parquet, replacing what was there, and count its row-level failures on the way."""
    counts = row_level(tests) if tests else {}
    if not counts:
        df.write.mode("overwrite").parquet(path)
        return {}
    seen = Observation()
    df.observe(seen, *[count.alias(f"c{i}") for i, count in enumerate(counts.values())]).write.mode("overwrite").parquet(path)
    return {test: int(seen.get[f"c{i}"]) for i, test in enumerate(counts)}


def key_failures(tables: dict[str, DataFrame], suite: list[TableTests]) -> DataFrame:
    """One row with the failures of every uniqueness and relationship test, in one column each.

    Columns are named ``model.column.test``.  A key column and the columns that
    refer to it form a domain.  Each table gives its keys once, with their domain
    and role; counts per key and role then answer all tests of the domain:
    uniqueness fails for rows of a key that occurs more than once, a relationship
    for rows of a key that its parent lacks.  NULL keys pass.
    """
    domains: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for t in suite:
        for col, _ in t.unique:
            domains.setdefault((t.model, col), [(t.model, col)])
        for col, parent, parent_col, _ in t.relationships:
            domains.setdefault((parent, parent_col), [(parent, parent_col)]).append((t.model, col))
    keys: dict[str, list[Column]] = {}
    for number, roles in enumerate(domains.values()):
        for role, (model, col) in enumerate(roles):
            key = F.struct(F.lit(number).alias("domain"), F.lit(role).alias("role"), F.col(col).cast("string").alias("key"))
            keys.setdefault(model, []).append(key)
    rows = None
    for model, own in keys.items():
        part = tables[model].select(F.inline(F.array(*own)))
        rows = part if rows is None else rows.unionByName(part)
    most = max(map(len, domains.values()))
    per_key = rows.where("key is not null").groupBy("domain", "key").agg(
        *[F.count_if(F.col("role") == role).alias(f"n{role}") for role in range(most)]
    )
    failures = []
    for number, (parent, roles) in enumerate(domains.items()):
        own = F.col("domain") == number
        if any(parent == (t.model, col) for t in suite for col, _ in t.unique):
            failures.append(F.sum(F.when(own & (F.col("n0") > 1), F.col("n0"))).alias(".".join([*parent, "unique"])))
        for role, child in enumerate(roles[1:], start=1):
            orphans = F.sum(F.when(own & (F.col("n0") == 0), F.col(f"n{role}")))
            failures.append(orphans.alias(".".join([*child, "relationships"])))
    return per_key.agg(*failures)


def run_suite(tables: dict[str, DataFrame], suite: list[TableTests], counted: Failures | None = None) -> DataFrame:
    """One result row per declared test; row-level failures in ``counted`` are not counted again."""
    counted = counted or {}
    found = key_failures(tables, suite)
    for t in suite:
        missing = {test: count for test, count in row_level(t).items() if test not in counted}
        if missing:
            # Both sides are one row of totals.
            found = found.crossJoin(tables[t.model].agg(*[count.alias(".".join(test)) for test, count in missing.items()]))
    results = []
    for t in suite:
        declared = [(col, "not_null", sev) for col, sev in t.not_null] + [(col, "accepted_values", sev) for col, _, sev in t.accepted]
        declared += [(col, "unique", sev) for col, sev in t.unique] + [(col, "relationships", sev) for col, _, _, sev in t.relationships]
        for col, test, sev in declared:
            name = (t.model, col, test)
            failures = F.lit(counted[name]) if name in counted else F.coalesce(F.col(f"`{'.'.join(name)}`"), F.lit(0))
            values = {"model": F.lit(t.model), "column_name": F.lit(col), "test": F.lit(test), "severity": F.lit(sev)}
            results.append(F.struct(*[v.alias(k) for k, v in values.items()], failures.cast("bigint").alias("failures")))
    return found.select(F.inline(F.array(*results))).withColumn("success", F.col("failures") == 0)


def check_row(name: str, severity: str, unexpected: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(severity).alias("severity"),
        (unexpected == 0).alias("success"),
        unexpected.cast("bigint").alias("unexpected_count"),
    )


def suite_summary(results: DataFrame, suite: str) -> DataFrame:
    """One row: checks evaluated and passed, failed errors and warnings, overall success."""
    ok = F.col("success")
    sev = F.col("severity")
    return results.agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(ok).alias("successful"),
        F.count_if(~ok & (sev == ERROR)).alias("failed_errors"),
        F.count_if(~ok & (sev == WARN)).alias("failed_warnings"),
    ).select(
        F.lit(suite).alias("suite"),
        (F.col("failed_errors") == 0).alias("success"),
        "evaluated",
        "successful",
        "failed_errors",
        "failed_warnings",
    )


class CheckFailed(RuntimeError):
    """A gate found failed error-severity checks."""

    def __init__(self, suite: str, failed: list[str]) -> None:
        super().__init__(f"check suite '{suite}' failed: {', '.join(failed)}")
        self.suite = suite
        self.failed = failed


def gate(results: DataFrame, suite: str, name_cols: tuple[str, ...] = ("check_name",)) -> DataFrame:
    """Raise :class:`CheckFailed` naming failed error checks; else return the summary.

    Only the failed error rows (a handful at most) are collected.
    """
    failed = results.where(~F.col("success") & (F.col("severity") == ERROR))
    names = [".".join(str(r[c]) for c in name_cols) for r in failed.select(*name_cols).collect()]
    if names:
        raise CheckFailed(suite, sorted(names))
    return suite_summary(results, suite)
