"""Readers and writers: JSON round trip, CSV with header, whole-text files, tables, pandas."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from lakeshift.sources import frames, tables
from lakeshift.sources.flights import FLIGHT_COLUMN_NAMES, read_flight_files


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="sources-")


def test_json_round_trip(spark):
    df = spark.createDataFrame([(1, "a", {"k": "v"}, ["x"]), (2, None, None, [])],
                               "id long, s string, m map<string,string>, a array<string>")
    path = os.path.join(_scratch(), "out")
    tables.write_json(df, path)
    back = tables.read_json(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_csv_with_header_and_text(spark):
    d = _scratch()
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write("station,total\nMain,10\nNorth,\n")
    df = tables.read_files(spark, os.path.join(d, "a.csv"), "csv")
    assert dict(df.dtypes) == {"station": "string", "total": "int"}
    assert sorted(tuple(r) for r in df.collect()) == [("Main", 10), ("North", None)]
    whole = tables.read_text(spark, os.path.join(d, "a.csv")).collect()
    assert len(whole) == 1 and whole[0]["value"].startswith("station,total")
    assert whole[0]["path"].endswith("a.csv")


def test_flight_csv_keeps_header_rows(spark):
    d = _scratch()
    with open(os.path.join(d, "f.csv"), "w") as f:
        f.write(",".join(FLIGHT_COLUMN_NAMES) + "\n")
        f.write(",".join(["2020"] + ["1"] * 30) + "\n")
    df = read_flight_files(spark, d, "csv", with_source=True)
    rows = df.collect()
    assert len(rows) == 2
    header = [r for r in rows if r["Year"] is None][0]
    assert header["ArrTime"] == "ArrTime" and header["FlightNum"] is None
    assert all(r["source_file"].endswith("f.csv") for r in rows)


def test_write_table_modes_and_partitions(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS sources_test")
    spark.sql("DROP TABLE IF EXISTS sources_test.t")
    df = spark.createDataFrame([(1, "x"), (2, "y")], "id int, part string")
    tables.write_table(df, "sources_test.t", mode="overwrite", partition_by=["part"])
    tables.write_table(df, "sources_test.t", mode="append", partition_by=["part"])
    assert tables.read_table(spark, "sources_test.t").count() == 4
    tables.write_table(df.limit(1), "sources_test.t", mode="overwrite")
    assert tables.read_table(spark, "sources_test.t").count() == 1


def test_pandas_conversions(spark):
    pdf = pd.DataFrame({"line": ["A", "B", "A"], "boardings": [1, 2, 3]})
    df = frames.from_pandas(spark, pdf)
    ps = frames.as_pandas_api(df)
    means = ps.groupby("line")["boardings"].mean().sort_index().to_pandas()
    assert means.to_dict() == {"A": 2.0, "B": 2.0}
    assert len(frames.to_pandas(df, 3)) == 3
    with pytest.raises(ValueError):
        frames.to_pandas(df, 2)


def test_command_line_runner(spark, sf001):
    from lakeshift.__main__ import find_job, main
    out = os.path.join(_scratch(), "profile")
    assert main(["flights_profile", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
    with pytest.raises(SystemExit):
        find_job("no_such_job")
