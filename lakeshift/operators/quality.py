"""Data-quality expectations, column profiles, checksums and table-to-table parity.

Every profile is one aggregation over one scan of its table: row counts, NULL counts, distinct
counts and the checksum are computed together, so checking a table costs a single pass however
many columns are checked.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ExpectationFailed(RuntimeError):
    """Raised by :func:`expect_or_fail` when any named expectation does not hold."""


# ---------------------------------------------------------------------------------------------
# Row expectations


def expect_or_drop(df: DataFrame, rules: Mapping[str, Column], name: str = "expectations"
                   ) -> tuple[DataFrame, Observation]:
    """Drop rows violating any named predicate; a NULL predicate counts as a violation.

    Returns the kept rows and an :class:`Observation` that, once the result has been written or
    collected, holds ``rows`` and ``dropped_<rule>`` per rule. Works on streams as well, where the
    counts appear in the query's progress under ``name``.
    """
    oks = {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(~ok).alias(f"dropped_{k}") for k, ok in oks.items()]
    observed = df.observe(obs, *metrics)
    keep = None
    for ok in oks.values():
        keep = ok if keep is None else (keep & ok)
    return observed.filter(keep), obs


def expect_or_drop_stream(df: DataFrame, rules: Mapping[str, Column],
                          name: str = "expectations") -> DataFrame:
    """Streaming form of :func:`expect_or_drop`; counts appear in the progress as ``name``."""
    oks = {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(~ok).alias(f"dropped_{k}") for k, ok in oks.items()]
    keep = None
    for ok in oks.values():
        keep = ok if keep is None else (keep & ok)
    return df.observe(name, *metrics).filter(keep)


def expect_or_fail_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Fail the query at the first row violating a named predicate (NULL counts as a violation).

    Row by row, so it works on streams too: the micro-batch fails and the stream stops with the
    rule's name in the error, before anything of that batch is committed.
    """
    out = df
    for name, rule in rules.items():
        ok = F.coalesce(rule, F.lit(False))
        out = out.filter(F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.lit(f"expectation {name} failed"))).cast("boolean"))
    return out


@dataclass(frozen=True)
class Expectation:
    """A named check: an aggregate ``observed`` over a table and a predicate on its value."""

    name: str
    observed: Column
    passes: "callable"


def expectation_report(checks: list[tuple[DataFrame, list[Expectation]]],
                       order: list[str] | None = None) -> DataFrame:
    """Evaluate expectations into rows ``(expectation, observed, passed)``.

    Each checked DataFrame is scanned once: all its expectations are one aggregation. Rows come
    out in ``order`` (expectation names) when given, else in the order listed.
    """
    names = order or [e.name for _, exps in checks for e in exps]
    pos = {n: i for i, n in enumerate(names)}
    parts = []
    for df, exps in checks:
        aggs = [e.observed.cast("bigint").alias(f"o{i}") for i, e in enumerate(exps)]
        one = df.agg(*aggs)
        rows = []
        for i, e in enumerate(exps):
            obs = F.col(f"o{i}")
            rows.append(F.struct(F.lit(pos[e.name]).alias("pos"),
                                 F.lit(e.name).alias("expectation"), obs.alias("observed"),
                                 F.coalesce(e.passes(obs), F.lit(False)).alias("passed")))
        parts.append(one.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("pos").drop("pos")


def expect_or_fail(report: DataFrame) -> DataFrame:
    """Raise :class:`ExpectationFailed` naming every failed expectation; else return the report.

    The report is a handful of rows (one per expectation), so reading it back is cheap.
    """
    failed = [r["expectation"] for r in report.filter(~F.col("passed")).select("expectation")
              .collect()]
    if failed:
        raise ExpectationFailed("expectations failed: " + ", ".join(failed))
    return report


# ---------------------------------------------------------------------------------------------
# Column profiles


def _stack(one_row: DataFrame, rows: list[list[Column]], names: list[str]) -> DataFrame:
    """Turn one wide row into ``len(rows)`` rows by exploding an array of structs."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows]
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_counts(df: DataFrame, cols: list[str] | None = None, marker: str | None = "NA"
                ) -> DataFrame:
    """Per column: rows, NULLs and (string columns) values exactly equal to ``marker``.

    One aggregation; the wide row is then stacked into one row per column.
    """
    cols = cols or df.columns
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if marker is not None and types[c] == "string":
            aggs.append(F.count_if(F.col(c) == F.lit(marker)).alias(f"m{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        na = F.col(f"m{i}") if (marker is not None and types[c] == "string") \
            else F.lit(None).cast("bigint")
        rows.append([F.lit(c), F.col("rows"), F.col(f"n{i}"), na])
    return _stack(one, rows, ["column_name", "rows", "nulls", "na_text"])


def profile(df: DataFrame, distinct_cols: Mapping[str, str], range_cols: Mapping[str, tuple]
            ) -> DataFrame:
    """One row: ``rows``, exact distinct non-null counts and min/max, in one aggregation.

    ``distinct_cols`` maps output name to column; ``range_cols`` maps column to the
    (min name, max name) pair.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_distinct(F.col(c)).alias(n) for n, c in distinct_cols.items()]
    for c, (lo, hi) in range_cols.items():
        aggs += [F.min(c).alias(lo), F.max(c).alias(hi)]
    return df.agg(*aggs)


# ---------------------------------------------------------------------------------------------
# Checksums and baselines


def row_crc(df: DataFrame) -> Column:
    """Unsigned CRC-32 of each row's compact JSON object of its non-null fields, in column order."""
    return F.crc32(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                             {"ignoreNullFields": "true"}))


def checksum_expr(df: DataFrame) -> Column:
    """MD5 hex of the decimal text of the sum of row CRCs; NULL for an empty table.

    The sum is a DECIMAL(38,0), so it cannot overflow however many rows are summed, and it is
    independent of row order and partitioning.
    """
    total = F.sum(row_crc(df).cast("decimal(38,0)"))
    return F.md5(total.cast("string"))


def table_checksum(df: DataFrame) -> DataFrame:
    """One-row DataFrame with the order-independent ``checksum`` of ``df``."""
    return df.agg(checksum_expr(df).alias("checksum"))


def null_rate_map(df: DataFrame) -> Column:
    """Aggregate: map of every column to its NULL fraction (NULL values for an empty table)."""
    parts = []
    total = F.count(F.lit(1))
    for c in df.columns:
        parts += [F.lit(c), F.try_divide(F.count_if(F.col(f"`{c}`").isNull()), total)]
    if not parts:
        return F.create_map().cast(T.MapType(T.StringType(), T.DoubleType()))
    return F.create_map(*parts)


def capture_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row ``(table_name, row_count, null_rates, checksum)`` from a single scan of ``df``."""
    return df.agg(F.lit(table_name).alias("table_name"),
                  F.count(F.lit(1)).alias("row_count"),
                  null_rate_map(df).alias("null_rates"),
                  checksum_expr(df).alias("checksum"))


def compare_baseline(profiles: DataFrame, baseline: DataFrame, row_count_tol: int = 0,
                     null_rate_tol: float = 0.0) -> DataFrame:
    """Check table profiles against a captured baseline.

    ``profiles`` has ``(table_name, row_count, null_rates, checksum)``; ``baseline`` has
    ``(table_name, row_count, null_rates, checksum, row_count_tol, null_rate_tol)``. Only captured
    fields are checked; a table's own tolerances beat the global ones. A table without a baseline
    row, or whose baseline captures nothing, is ``not_evaluated``.
    """
    b = baseline.dropDuplicates(["table_name"]).select(
        "table_name",
        F.col("row_count").alias("b_rows"),
        F.col("null_rates").alias("b_rates"),
        F.col("checksum").alias("b_checksum"),
        F.coalesce(F.col("row_count_tol"), F.lit(row_count_tol)).alias("rtol"),
        F.coalesce(F.col("null_rate_tol"), F.lit(null_rate_tol)).alias("ntol"),
        F.lit(True).alias("has_baseline"),
    )
    j = profiles.join(b, "table_name", "left")
    has = F.coalesce(F.col("has_baseline"), F.lit(False))
    row_ok = F.when(has & F.col("b_rows").isNotNull(),
                    F.abs(F.col("row_count") - F.col("b_rows")) <= F.col("rtol"))
    keys = F.coalesce(F.map_keys(F.col("b_rates")), F.array().cast("array<string>"))
    failed = F.array_sort(F.filter(keys, lambda k: F.coalesce(
        F.abs(F.col("null_rates")[k] - F.col("b_rates")[k]) > F.col("ntol"),
        F.lit(True))))
    failed = F.when(has, failed)
    sum_ok = F.when(has & F.col("b_checksum").isNotNull(),
                    F.coalesce(F.col("checksum") == F.col("b_checksum"), F.lit(False)))
    n_rate_checks = F.when(has, F.size(keys)).otherwise(0)
    evaluated = row_ok.isNotNull() | sum_ok.isNotNull() | (n_rate_checks > 0)
    all_pass = F.coalesce(row_ok, F.lit(True)) & F.coalesce(sum_ok, F.lit(True)) & \
        (F.coalesce(F.size(failed), F.lit(0)) == 0)
    result = F.when(~evaluated, "not_evaluated").when(all_pass, "pass").otherwise("fail")
    return j.select("table_name", F.col("row_count").alias("rows"),
                    row_ok.alias("row_count_ok"), failed.alias("failed_null_rates"),
                    sum_ok.alias("checksum_ok"), result.alias("result"))


def overall_parity(report: DataFrame) -> DataFrame:
    """``fail`` if any table fails, ``pass`` if any was evaluated, else ``not_evaluated``."""
    return report.agg(
        F.when(F.bool_or(F.col("result") == "fail"), "fail")
        .when(F.bool_or(F.col("result") == "pass"), "pass")
        .otherwise("not_evaluated").alias("parity"))


def row_count_parity(df: DataFrame, expected: int, tol: int = 0) -> DataFrame:
    """OK when the row count is within ``tol`` of ``expected``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "ok", F.abs(F.col("rows") - F.lit(expected)) <= F.lit(tol))


def null_rate_parity(df: DataFrame, expected: Mapping[str, float], tol: float = 0.0
                     ) -> DataFrame:
    """Per expected column: actual NULL fraction and whether it is within ``tol``.

    An empty table gives a NULL rate, which fails; a column missing from ``df`` fails.
    """
    total = F.count(F.lit(1))
    present = set(df.columns)
    aggs = [F.try_divide(F.count_if(F.col(f"`{c}`").isNull()), total).alias(f"r{i}")
            if c in present else F.lit(None).cast("double").alias(f"r{i}")
            for i, c in enumerate(expected)]
    one = df.agg(*aggs) if aggs else df.agg(total.alias("_"))
    rows = [[F.lit(c), F.col(f"r{i}"), F.coalesce(F.abs(F.col(f"r{i}") - F.lit(v)) <= tol,
                                                   F.lit(False))]
            for i, (c, v) in enumerate(expected.items())]
    return _stack(one, rows, ["column_name", "null_rate", "ok"])


# ---------------------------------------------------------------------------------------------
# Bag differences between two versions of a table

_CHUNK = 1 << 16


def replicate(df: DataFrame, count_col: str) -> DataFrame:
    """Emit each row ``count_col`` times, then drop that column.

    The expansion is two-level: a row first becomes one row per block of up to 65,536 copies,
    and only then are the copies of each block generated, so no task ever builds an array as
    long as a hot row's count; memory stays bounded by the block size.
    """
    n = F.col(count_col)
    blocks = df.filter(n > 0).withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                        F.ceil(n / _CHUNK).cast("bigint") - 1)))
    size = F.least(F.lit(_CHUNK).cast("bigint"), n - F.col("_blk") * _CHUNK)
    out = blocks.withColumn("_one", F.explode(F.sequence(F.lit(1).cast("bigint"), size)))
    return out.drop("_blk", "_one", count_col)


def _tally(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per distinct row (NULLs equal): occurrences in ``old`` (``_a``) and ``new`` (``_b``).

    One shuffle over both inputs; partial aggregation collapses repeated rows before it.
    """
    cols = old.columns
    tagged = (old.select(*cols, F.lit(1).alias("_s"))
              .unionByName(new.select(*cols, F.lit(-1).alias("_s"))))
    return tagged.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.count_if(F.col("_s") == 1).alias("_a"), F.count_if(F.col("_s") == -1).alias("_b"))


def missing_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Bag difference ``old - new``: a row seen a times in old and b in new appears max(0, a-b)."""
    t = _tally(old, new).withColumn("_n", F.col("_a") - F.col("_b")).filter(F.col("_n") > 0)
    return replicate(t.drop("_a", "_b"), "_n")


def table_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Symmetric bag difference with ``side`` 'old' or 'new' marking where the surplus lies."""
    t = _tally(old, new).withColumn("_n", F.abs(F.col("_a") - F.col("_b"))) \
        .filter(F.col("_n") > 0)
    t = t.withColumn("side", F.when(F.col("_a") > F.col("_b"), "old").otherwise("new"))
    out = replicate(t.drop("_a", "_b"), "_n")
    return out.select("side", *[f"`{c}`" for c in old.columns])


def ab_parity(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: row counts, schema equality, symmetric-difference size and the parity verdict."""
    same_schema = [(f.name, f.dataType) for f in old.schema.fields] == \
        [(f.name, f.dataType) for f in new.schema.fields]
    if same_schema:
        t = _tally(old, new).agg(
            F.sum("_a").cast("bigint").alias("old_rows"),
            F.sum("_b").cast("bigint").alias("new_rows"),
            F.sum(F.abs(F.col("_a") - F.col("_b"))).cast("bigint").alias("diff_rows"))
        t = t.select(F.coalesce("old_rows", F.lit(0)).cast("bigint").alias("old_rows"),
                     F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"),
                     F.coalesce("diff_rows", F.lit(0)).cast("bigint").alias("diff_rows"))
    else:
        o = old.agg(F.count(F.lit(1)).alias("old_rows"))
        n = new.agg(F.count(F.lit(1)).alias("new_rows"))
        t = o.crossJoin(n).withColumn("diff_rows", F.col("old_rows") + F.col("new_rows"))
    return t.select("old_rows", "new_rows", F.lit(same_schema).alias("schemas_equal"),
                    "diff_rows",
                    ((F.col("old_rows") == F.col("new_rows")) & F.lit(same_schema)
                     & (F.col("diff_rows") == 0)).alias("parity"))


def value_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Every value that differs between rows of ``old`` and ``new`` with equal ``keys``.

    One row per key and differing column, with both values as text; NULL equals NULL, and rows in one
    version only are left out. Keys should identify a row; of different rows with one key the greatest
    counts. Each version is shuffled once, by its keys.
    """
    values = [c for c in old.columns if c not in keys]

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.max(F.struct(*values)).alias(name))

    both = rows(old, "_old").join(rows(new, "_new"), keys)
    changes = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.struct(
        F.lit(c).alias("column_name"), F.col(f"_old.{c}").cast("string").alias("old_value"),
        F.col(f"_new.{c}").cast("string").alias("new_value"))) for c in values]
    return both.select(*keys, F.inline(F.array_compact(F.array(*changes))))


def null_count_compare(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per column (and ``'*'`` for rows): NULL counts in both versions and whether they agree."""
    cols = old.columns

    def counts(df: DataFrame, tag: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("c_star")]
        aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(cols)]
        one = df.agg(*aggs)
        rows = [[F.lit(c), F.col(f"c{i}")] for i, c in enumerate(cols)]
        rows.append([F.lit("*"), F.col("c_star")])
        return _stack(one, rows, ["column_name", tag])

    j = counts(old, "old_count").join(counts(new, "new_count"), "column_name", "full")
    return j.select("column_name", "old_count", "new_count",
                    (F.col("old_count") == F.col("new_count")).alias("equal"))
