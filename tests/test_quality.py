"""Checksums, baselines, expectations and bag differences."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import zlib

import pytest
from pyspark.sql import functions as F

from lakeshift.operators import quality as q

SCHEMA = "station string, zone bigint, day date, rate double, tags map<string,string>"
# Made-up rows for the test: NULLs, a repeated row, Unicode text and a map column.
ROWS = [
    ("Main St", 1, dt.date(2024, 1, 2), 1.5, {"a": "x"}),
    ("Main St", 1, dt.date(2024, 1, 2), 1.5, {"a": "x"}),
    ("Brücke – Nord", None, dt.date(2025, 12, 31), None, None),
    (None, 3, None, 0.25, {}),
]


def _python_checksum(rows, names):
    total = 0
    for r in rows:
        obj = {}
        for n, v in zip(names, r):
            if v is None:
                continue
            obj[n] = v.isoformat() if isinstance(v, dt.date) else v
        text = json.dumps(obj, separators=(",", ":"), ensure_ascii=False)
        total += zlib.crc32(text.encode("utf-8"))
    return hashlib.md5(str(total).encode()).hexdigest() if rows else None


def test_value_changes_swap(spark):
    old = spark.createDataFrame([("a", 1, None, "x "), ("a", 1, None, "x "), ("b", 1, 5, "y"), ("c", 1, 7, "z")], "k string, d int, n long, t string")
    new = spark.createDataFrame([("a", 1, 3, "x"), ("b", 1, 5, "y"), ("d", 1, 7, "z")], "k string, d int, n long, t string")
    found = sorted(tuple(r) for r in q.value_changes(old, new, ["k", "d"]).collect())
    assert found == [("a", 1, "n", None, "3"), ("a", 1, "t", "x ", "x")]
    back = q.value_changes(new, old, ["k", "d"]).collect()
    assert sorted((*r[:3], r.new_value, r.old_value) for r in back) == found


def test_checksum_matches_python(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = q.table_checksum(df).first()["checksum"]
    assert got == _python_checksum(ROWS, df.columns)


def test_checksum_ignores_order_and_partitioning(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    a = q.table_checksum(df).first()[0]
    b = q.table_checksum(df.repartition(3).orderBy(F.rand(7))).first()[0]
    assert a == b
    renamed = df.withColumnRenamed("zone", "zone_id")
    assert q.table_checksum(renamed).first()[0] != a
    reordered = df.select("zone", "station", "day", "rate", "tags")
    assert q.table_checksum(reordered).first()[0] != a


def test_checksum_empty_is_null(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert q.table_checksum(df).first()[0] is None
    prof = q.capture_profile(df, "t").first()
    assert prof["row_count"] == 0 and prof["checksum"] is None
    assert all(v is None for v in prof["null_rates"].values())


def test_capture_profile(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    p = q.capture_profile(df, "t").first()
    assert p["row_count"] == 4
    assert p["null_rates"] == {"station": 0.25, "zone": 0.25, "day": 0.25, "rate": 0.25,
                               "tags": 0.25}


def _profiles(spark, rows, rates):
    return spark.createDataFrame([("t", rows, rates, None)],
                                 "table_name string, row_count bigint, "
                                 "null_rates map<string,double>, checksum string")


BASE = "table_name string, row_count bigint, null_rates map<string,double>, checksum string, " \
       "row_count_tol bigint, null_rate_tol double"


@pytest.mark.parametrize("rows,rates,base,expect", [
    (100, {"a": 0.0, "b": 0.01}, ("t", 100, {"a": 0.0, "b": 0.01}, None, None, None), "pass"),
    (101, {"a": 0.0, "b": 0.01}, ("t", 100, {"a": 0.0, "b": 0.01}, None, None, None), "fail"),
    (100, {"a": 0.0, "b": 0.2}, ("t", 100, {"a": 0.0, "b": 0.01}, None, None, None), "fail"),
    (103, {"a": 0.0}, ("t", 100, {"a": 0.0}, None, 5, None), "pass"),
    (100, {"a": 0.0}, ("other", 100, {"a": 0.0}, None, None, None), "not_evaluated"),
    (100, {"a": 0.0}, ("t", None, None, None, None, None), "not_evaluated"),
    (100, {"a": 0.0}, ("t", None, {"missing": 0.0}, None, None, None), "fail"),
])
def test_compare_baseline_cases(spark, rows, rates, base, expect):
    report = q.compare_baseline(_profiles(spark, rows, rates),
                                spark.createDataFrame([base], BASE)).first()
    assert report["result"] == expect


def test_overall_parity(spark):
    def overall(states):
        df = spark.createDataFrame([(s,) for s in states], "result string")
        return q.overall_parity(df).first()[0]
    assert overall(["pass", "fail", "not_evaluated"]) == "fail"
    assert overall(["pass", "not_evaluated"]) == "pass"
    assert overall(["not_evaluated"]) == "not_evaluated"


def test_expectations_report_and_failure(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    report = q.expectation_report([(df, [
        q.Expectation("rows", F.count(F.lit(1)), lambda o: o == 3),
        q.Expectation("no_nulls", F.count_if(F.col("x").isNull()), lambda o: o == 0)])])
    rows = [tuple(r) for r in report.collect()]
    assert rows == [("rows", 3, True), ("no_nulls", 1, False)]
    with pytest.raises(q.ExpectationFailed, match="no_nulls"):
        q.expect_or_fail(report)


def test_expect_or_drop_counts(spark):
    df = spark.createDataFrame([("a",), ("ArrTime",), (None,), ("b",)], "ArrTime string")
    kept, obs = q.expect_or_drop(df, {"remove_header": F.col("ArrTime") != "ArrTime"})
    assert sorted(r[0] for r in kept.collect()) == ["a", "b"]
    assert obs.get == {"rows": 4, "dropped_remove_header": 2}


DIFF = "k string, v bigint"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_bag_differences(spark):
    # Made-up versions of one table: repeats, NULL keys and a row that changed.
    old = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), (None, 2), ("c", 3)], DIFF)
    new = spark.createDataFrame([("a", 1), (None, 2), (None, 2), ("c", 4)], DIFF)
    missing = _rows(q.missing_rows(old, new))
    assert missing == [("a", 1), ("a", 1), ("c", 3)]
    assert missing == _rows(old.exceptAll(new))
    diff = _rows(q.table_diff(old, new))
    want = [("new", None, 2), ("new", "c", 4), ("old", "a", 1), ("old", "a", 1), ("old", "c", 3)]
    assert diff == sorted(want, key=lambda r: tuple(str(x) for x in r))
    assert diff == _rows(old.exceptAll(new).selectExpr("'old' AS side", "*").unionByName(
        new.exceptAll(old).selectExpr("'new' AS side", "*")))
    v = q.ab_parity(old, new).first()
    assert (v["old_rows"], v["new_rows"], v["schemas_equal"], v["diff_rows"], v["parity"]) == \
        (5, 4, True, 5, False)
    same = q.ab_parity(old, old).first()
    assert same["parity"] is True and same["diff_rows"] == 0


def test_replicate_large_counts_in_blocks(spark):
    df = spark.createDataFrame([("x", 70000), ("y", 1), ("z", 0)], "k string, n bigint")
    out = q.replicate(df, "n").groupBy("k").count()
    assert {r["k"]: r["count"] for r in out.collect()} == {"x": 70000, "y": 1}


def test_null_counts_and_compare(spark):
    old = spark.createDataFrame([("a", None), (None, "NA")], "p string, q string")
    new = spark.createDataFrame([("a", "x")], "p string, q string")
    nc = {r["column_name"]: (r["rows"], r["nulls"], r["na_text"])
          for r in q.null_counts(old).collect()}
    assert nc == {"p": (2, 1, 0), "q": (2, 1, 1)}
    cmp = {r["column_name"]: (r["old_count"], r["new_count"], r["equal"])
           for r in q.null_count_compare(old, new).collect()}
    assert cmp == {"p": (1, 0, False), "q": (1, 0, False), "*": (2, 1, False)}


def test_row_count_and_null_rate_parity(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (3, "y"), (4, None)], "a int, b string")
    r = q.row_count_parity(df, 5, tol=1).first()
    assert (r["rows"], r["ok"]) == (4, True)
    assert q.row_count_parity(df, 6).first()["ok"] is False
    rates = {x["column_name"]: (x["null_rate"], x["ok"]) for x in
             q.null_rate_parity(df, {"a": 0.0, "b": 0.4, "c": 0.0}, tol=0.05).collect()}
    assert rates == {"a": (0.0, True), "b": (0.5, False), "c": (None, False)}
    empty = q.null_rate_parity(df.filter("false"), {"a": 0.0}).first()
    assert empty["null_rate"] is None and empty["ok"] is False


@pytest.mark.parametrize("table", ["ridership", "carriers", "bundle_jobs", "eval_results",
                                   "flights"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_checksum_of_given_tables_matches_python(spark, data_root, folder, table):
    df = spark.read.parquet(f"{data_root}/{folder}/{table}.parquet")
    rows = [tuple(r) for r in df.collect()]
    assert q.table_checksum(df).first()[0] == _python_checksum(rows, df.columns)


def test_expect_or_fail_rows(spark):
    good = spark.createDataFrame([("a",), ("b",)], "ArrTime string")
    rule = {"remove_header": F.col("ArrTime") != "ArrTime"}
    assert q.expect_or_fail_rows(good, rule).count() == 2
    bad = spark.createDataFrame([("a",), ("ArrTime",)], "ArrTime string")
    with pytest.raises(Exception, match="expectation remove_header failed"):
        q.expect_or_fail_rows(bad, rule).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_baseline_parity_check_against_python(spark, data_root, folder):
    from lakeshift.plans import parity
    d = f"{data_root}/{folder}"
    got = {r["table_name"]: (r["rows"], r["row_count_ok"], r["failed_null_rates"],
                             r["checksum_ok"], r["result"])
           for r in parity.baseline_parity_check(spark, d).collect()}
    base = {}
    for r in spark.read.parquet(f"{d}/table_baselines.parquet").collect():
        base.setdefault(r["table_name"], r)
    want = {}
    for t in parity.PARITY_TABLES:
        df = spark.read.parquet(f"{d}/{t}.parquet")
        rows = [tuple(r) for r in df.collect()]
        n = len(rows)
        rates = {c: (sum(1 for r in rows if r[i] is None) / n if n else None)
                 for i, c in enumerate(df.columns)}
        b = base.get(t)
        if b is None:
            want[t] = (n, None, None, None, "not_evaluated")
            continue
        rtol = b["row_count_tol"] if b["row_count_tol"] is not None else 0
        ntol = b["null_rate_tol"] if b["null_rate_tol"] is not None else 0.0
        row_ok = None if b["row_count"] is None else abs(n - b["row_count"]) <= rtol
        failed = sorted(c for c, v in (b["null_rates"] or {}).items()
                        if rates.get(c) is None or abs(rates[c] - v) > ntol)
        sum_ok = None if b["checksum"] is None else \
            b["checksum"] == _python_checksum(rows, df.columns)
        checks = [x for x in (row_ok, sum_ok) if x is not None]
        evaluated = bool(checks) or bool(b["null_rates"])
        ok = all(checks) and not failed
        want[t] = (n, row_ok, failed, sum_ok,
                   "not_evaluated" if not evaluated else ("pass" if ok else "fail"))
    assert got == want
