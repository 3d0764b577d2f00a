"""Flight classification, ingest, expectations, copies and safe conversions."""

from __future__ import annotations

import os
from itertools import product

import pytest
from pyspark.sql import functions as F

from lakeshift.functions.legacy import with_legacy_semantics
from lakeshift.functions.numbers import integer_text, safe_div, wrap_to_smallint
from lakeshift.operators import flights as fl
from lakeshift.operators.quality import ExpectationFailed
from lakeshift.plans import flights as jobs
from lakeshift.sources.flights import FLIGHT_SCHEMA

CAUSES = "WeatherDelay string, NASDelay string, SecurityDelay string, " \
         "LateAircraftDelay string, IsArrDelayed string, IsDepDelayed string"

# Every combination of a few values in the four cause columns and the two flags.
COMBINATIONS = list(product(*[(None, "NA", "na", "12")] * 4, *[(None, "YES", "Yes", "NO")] * 2))
CAUSE_NAMES = [c.split()[0] for c in CAUSES.split(", ")][:4]


def delay_class(*values):
    """The first cause that is recorded, else whether a flag says that the flight was late."""
    recorded = [name for name, value in zip(CAUSE_NAMES, values) if value not in (None, "NA")]
    return recorded[0] if recorded else "UncategorizedDelay" if "YES" in values[4:] else None


def test_delay_classes(spark):
    found = fl.classify_delay(spark.createDataFrame(COMBINATIONS, CAUSES)).collect()
    assert len(found) == 4**6
    assert all(r["delay_type"] == delay_class(*r[:6]) for r in found)


def test_header_rows_have_a_delay_class(spark):
    names = tuple(c.split()[0] for c in CAUSES.split(", "))
    assert fl.classify_delay(spark.createDataFrame([names], CAUSES)).first()["delay_type"] == names[0]


def test_recorded_cause_filter(spark):
    kept = fl.with_recorded_cause(spark.createDataFrame(COMBINATIONS, CAUSES)).count()
    assert kept == sum(1 for c in COMBINATIONS if any(v not in (None, "NA") for v in c[:4]))


def test_batch_ingest_and_validation(spark, data_root):
    d = os.path.join(data_root, "odd")
    out = jobs.flights_batch_ingest(spark, d)
    raw = spark.read.parquet(f"{d}/flights.parquet")
    assert out.count() == raw.count()
    assert out.select(F.count_distinct("last_updated_time")).first()[0] == 1
    assert out.filter(F.col("source_file").isNull()).count() == 0
    assert out.select("source_file").first()[0].endswith("flights.parquet")
    report = jobs.flights_ingest_validation(spark, d).first()
    assert report["matches"] is True and report["source_rows"] == report["target_rows"]


def test_expectations_report_then_fail(spark, data_root):
    d = os.path.join(data_root, "odd")
    report = {r["expectation"]: (r["observed"], r["passed"])
              for r in jobs.flights_expectations(spark, d, expected_rows=1000, report_only=True).collect()}
    assert list(report) == ["keep_all_rows", "null_ids_removed", "valid_count", "valid_type",
                            "last_updated_time_not_null"]
    assert report["valid_type"] == (0, True)
    assert report["last_updated_time_not_null"] == (0, True)
    with pytest.raises(ExpectationFailed):
        jobs.flights_expectations(spark, d, expected_rows=1000)


def test_sample_copy_created_once(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    spark.sql("CREATE SCHEMA IF NOT EXISTS sample_test")
    spark.sql("DROP TABLE IF EXISTS sample_test.copy")
    first = jobs.flights_sample_copy(spark, d, n=25, target="sample_test.copy")
    rows = sorted(tuple(r) for r in first.collect())
    assert len(rows) == 25
    again = jobs.flights_sample_copy(spark, d, n=50, target="sample_test.copy")
    assert sorted(tuple(r) for r in again.collect()) == rows
    source = spark.read.parquet(f"{d}/flights.parquet")
    assert first.exceptAll(source).count() == 0


def test_header_quarantine_accounts_for_every_row(spark, data_root):
    d = os.path.join(data_root, "odd")
    r = jobs.flights_header_quarantine(spark, d).first()
    assert r["rows_in"] == r["rows_kept"] + r["rows_dropped"]
    assert r["rows_in"] == spark.read.parquet(f"{d}/flights.parquet").count()


def test_integer_text_and_division(spark):
    # Made-up field values for the test.
    vals = [" 12 ", "-7", "+3", "NA", "", "12.5", "1e3", "99999999999", None, "0"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(integer_text("v")).collect()]
    assert got == [12, -7, 3, None, None, None, None, None, None, 0]
    pairs = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (7, 0), (None, 3), (0, 5)],
                                  "a bigint, b bigint")
    got = [r[0] for r in pairs.select(safe_div("a", "b")).collect()]
    assert got == [3, -3, -3, None, None, 0]


def test_legacy_cast_matches_wrap_around(spark):
    df = spark.createDataFrame([(70000,), (-70000,), (32767,), (32768,), (1 << 40,)], "v bigint")
    lenient = with_legacy_semantics(df, {"c": F.col("v").cast("smallint")})
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    got = [(r["c"], r["w"]) for r in lenient.withColumn("w", wrap_to_smallint("v")).collect()]
    assert all(c == w for c, w in got)
    assert got[0][0] == 4464


def test_fixed_schema_has_31_nullable_columns():
    assert len(FLIGHT_SCHEMA.fields) == 31
    assert all(f.nullable for f in FLIGHT_SCHEMA.fields)


def test_delay_summary_laws(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    s = jobs.flights_delay_summary(spark, d)
    agg = s.agg(F.sum("flights"), F.min(F.col("flights") - F.col("delayed_flights")),
                F.min("delayed_flights")).first()
    raw = spark.read.parquet(f"{d}/flights.parquet").filter(fl.header_passes()).count()
    assert agg[0] == raw and agg[1] >= 0 and agg[2] >= 0


def test_relational_helpers_and_dates(spark):
    from lakeshift.functions.dates import safe_date, safe_epoch
    from lakeshift.operators import relational as rel
    fact = spark.createDataFrame([("a",), ("a",), ("b",), ("z",), (None,)], "k string")
    dim = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C")], "code string, name string")
    got = {r["name"]: r["count"] for r in
           rel.count_by_dimension(fact, dim, "k", "code", "name").collect()}
    assert got == {"A": 2, "B": 1}
    notes = spark.createDataFrame([("a", "note")], "k string, note string")
    ann = {r["k"]: (r["count"], r["note"]) for r in rel.annotate_counts(fact, notes, "k").collect()}
    assert ann == {"a": (2, "note"), "b": (1, None), "z": (1, None), None: (1, None)}
    texts = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("N/A",), (None,)], "t string")
    got = [r[0] for r in texts.select(safe_date("t", "yyyy-MM-dd")).collect()]
    import datetime as dt
    assert got == [dt.date(2024, 2, 29), None, None, None]
    assert texts.select(safe_epoch("t")).first()[0] is not None


def test_quarantine_tables_hold_the_split(spark, data_root):
    import tempfile
    d = os.path.join(data_root, "odd")
    raw = jobs.raw_flights(spark, d)
    folder = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "flights")
    clean, quarantine, m = jobs.quarantine_headers(raw, folder, spark, "quarantine_test")
    kept, dropped = spark.read.table(clean), spark.read.table(quarantine)
    assert kept.count() == m["rows_kept"] and dropped.count() == m["rows_in"] - m["rows_kept"]
    assert kept.filter(~fl.header_passes()).count() == 0
    assert dropped.filter(fl.header_passes()).count() == 0
    assert sorted(kept.columns) == sorted(raw.columns)


SPILLS = """
import glob, json, sys
from pyspark.sql import SparkSession
from lakeshift.plans.flights import quarantine_headers
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.warehouse.dir", sys.argv[1] + "/warehouse")
         .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", sys.argv[1]).config("spark.eventLog.rolling.enabled", "false").config("spark.eventLog.compress", "false")
         .config("spark.shuffle.spill.numElementsForceSpillThreshold", "10").getOrCreate())
raw = spark.range(0, 100, 1, 2).selectExpr("id", "if(id % 3 = 0, 'ArrTime', string(id)) AS ArrTime")
print(quarantine_headers(raw, sys.argv[1] + "/flights", spark, "quarantine")[2]["rows_kept"])
spark.stop()
events = [json.loads(line) for line in open(glob.glob(sys.argv[1] + "/local-*")[0])]
print("spilled", sum(e["Task Metrics"]["Memory Bytes Spilled"] for e in events if e["Event"] == "SparkListenerTaskEnd"))
"""


def test_quarantine_does_not_sort_rows():
    """A session that spills every sort of more than ten rows spills nothing."""
    import subprocess
    import sys
    import tempfile
    run = subprocess.run([sys.executable, "-c", SPILLS, tempfile.mkdtemp(prefix="quarantine-")], capture_output=True, text=True,
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert run.stdout.split() == ["66", "spilled", "0"], run.stdout + run.stderr[-2000:]


def test_integer_and_decimal_text_against_python(spark):
    import random
    import re
    from decimal import Decimal
    from lakeshift.functions.numbers import decimal_text
    rng = random.Random(7)
    alphabet = " \t+-0123456789.eNA"
    vals = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    vals += ["2147483647", "2147483648", "-2147483648", "-2147483649", "007", "+0", "-0"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = df.select("v", integer_text("v").alias("i"),
                    decimal_text("v", "decimal(38,9)").alias("d")).collect()

    def as_int(v):
        m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", v)
        if not m:
            return None
        n = int(m.group(1))
        return n if -2**31 <= n < 2**31 else None

    def as_dec(v):
        m = re.fullmatch(r"\s*([+-]?[0-9]+(\.[0-9]+)?)\s*", v)
        return Decimal(m.group(1)) if m else None

    for r in got:
        assert r["i"] == as_int(r["v"]), r["v"]
        want = as_dec(r["v"])
        assert (r["d"] is None and want is None) or r["d"] == want, r["v"]
