"""Flight stream ingest and summary refresh: equal to the batch job, across a restart."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshift.operators import flights as fl
from lakeshift.sources.flights import FLIGHT_COLUMN_NAMES, read_flight_files
from lakeshift.sources.tables import read_table, replace_table
from lakeshift.streaming import flights as stream
from lakeshift.streaming.flights import counted_ingest_stream, ingest_stream, run_counts, summary_stream


def _flight(year, carrier, num, arr_time, weather, nas, arr_flag, dep_flag):
    row = {c: "NA" for c in FLIGHT_COLUMN_NAMES}
    row.update({"Year": year, "Month": 1, "DayofMonth": 2, "DayOfWeek": 3, "CRSDepTime": 900,
                "CRSArrTime": 1100, "FlightNum": num, "CRSElapsedTime": 120, "Cancelled": 0,
                "Diverted": 0, "UniqueCarrier": carrier, "ArrTime": arr_time,
                "WeatherDelay": weather, "NASDelay": nas, "IsArrDelayed": arr_flag,
                "IsDepDelayed": dep_flag})
    return [row[c] for c in FLIGHT_COLUMN_NAMES]


def _land(folder, name, rows):
    """Write a landing file the way the source system does: a header line, then the rows."""
    with open(os.path.join(folder, name), "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(FLIGHT_COLUMN_NAMES)
        w.writerows(rows)


# Made-up flights for the test: every delay class, a NULL arrival time and repeated rows.
FILE_1 = [_flight(2020, "AA", 1, "1010", "0", "NA", "NO", "NO"),
          _flight(2020, "AA", 2, "1010", "NA", "5", "NO", "NO"),
          _flight(2021, "BB", 3, "1010", "NA", "NA", "YES", "NO"),
          _flight(2021, "BB", 3, "1010", "NA", "NA", "YES", "NO")]
FILE_2 = [_flight(2021, "BB", 4, "", "NA", "NA", "NO", "NO"),
          _flight(2022, "CC", 5, "1200", "NA", "NA", "NO", "YES")]
FILE_3 = [_flight(2020, "AA", 6, "1300", "NA", "NA", "NO", "NO"),
          _flight(2022, "CC", 7, "1400", "na", "NA", "NO", "NO")]


def _batch(spark, landing):
    raw = read_flight_files(spark, landing, fmt="csv").filter(fl.header_passes())
    return fl.classify_delay(raw)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*FLIGHT_COLUMN_NAMES, "delay_type")
                  .na.fill("<null>").collect())


def _summary(df):
    return sorted(tuple(r) for r in df.select("UniqueCarrier", "Year", "flights",
                                              "delayed_flights").collect())


def test_stream_equals_batch_across_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _land(landing, "f1.csv", FILE_1)
    _land(landing, "f2.csv", FILE_2)
    schema = os.path.basename(root).replace("-", "_")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    table, summary = f"{schema}.flights_stream", f"{schema}.flights_summary"
    cp_ingest, cp_summary = os.path.join(root, "cp_ingest"), os.path.join(root, "cp_summary")

    ingest_stream(spark, landing, table, cp_ingest, fmt="csv", max_files_per_trigger=1).awaitTermination()
    summary_stream(spark, table, summary, cp_summary).awaitTermination()
    assert _rows(spark.read.table(table)) == _rows(_batch(spark, landing))
    assert _summary(read_table(spark, summary)) == _summary(fl.delay_summary(_batch(spark, landing)))

    _land(landing, "f3.csv", FILE_3)
    ingest_stream(spark, landing, table, cp_ingest, fmt="csv").awaitTermination()
    summary_stream(spark, table, summary, cp_summary).awaitTermination()
    streamed = spark.read.table(table)
    assert _rows(streamed) == _rows(_batch(spark, landing))
    assert streamed.filter(F.col("last_updated_time").isNull()).count() == 0
    assert _summary(read_table(spark, summary)) == _summary(fl.delay_summary(_batch(spark, landing)))

    # A rerun with nothing new adds nothing.
    ingest_stream(spark, landing, table, cp_ingest, fmt="csv").awaitTermination()
    assert spark.read.table(table).count() == len(_rows(_batch(spark, landing)))


@pytest.mark.parametrize("lost", ["rows", "counts"])
def test_counted_stream_survives_a_crash(spark, monkeypatch, lost):
    root = tempfile.mkdtemp(prefix="counted-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _land(landing, "f1.csv", FILE_1)
    _land(landing, "f2.csv", FILE_2)
    schema = os.path.basename(root).replace("-", "_")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    table, counts, checkpoint = f"{schema}.flights", f"{schema}.counts", os.path.join(root, "cp")
    replace_batch = stream._replace_batch

    def crash_in_second_batch(rows, name, key, batch_id):
        if batch_id == 1 and name == (table if lost == "rows" else counts):
            raise RuntimeError("made-up crash")
        replace_batch(rows, name, key, batch_id)

    def run(**options):
        counted_ingest_stream(spark, landing, table, counts, checkpoint, fmt="csv", **options).awaitTermination()
        return sorted(tuple(r) for r in run_counts(read_table(spark, counts), checkpoint).collect())

    monkeypatch.setattr(stream, "_replace_batch", crash_in_second_batch)
    with pytest.raises(Exception, match="made-up crash"):
        run(max_files_per_trigger=1)
    monkeypatch.setattr(stream, "_replace_batch", replace_batch)
    _land(landing, "f3.csv", FILE_3)
    found = run(max_files_per_trigger=1)
    assert [r[0] for r in found] == [1, 2] and found[0][2] in (3, 5)  # the file of the first micro-batch
    assert (sum(r[2] for r in found), sum(r[3] for r in found)) == (11, 4)  # three header lines and a NULL arrival time
    assert _rows(read_table(spark, table)) == _rows(_batch(spark, landing))
    assert run() == [*found, (3, "remove_header", 0, 0)]
    # Another stream into the same tables leaves these rows alone.
    counted_ingest_stream(spark, landing, table, counts, os.path.join(root, "cp2"), fmt="csv").awaitTermination()
    assert read_table(spark, table).count() == 2 * len(_rows(_batch(spark, landing)))
    assert sorted(tuple(r) for r in run_counts(read_table(spark, counts), checkpoint).collect())[:2] == found


def test_replaced_table_is_always_whole(spark):
    schema = os.path.basename(tempfile.mkdtemp(prefix="replaced-")).replace("-", "_")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    name = f"{schema}.t"
    replace_table(spark.range(5), name)
    before = spark.read.table(name)
    replace_table(spark.range(7), name)
    assert (before.count(), spark.read.table(name).count()) == (5, 7)
    with pytest.raises(Exception):
        replace_table(spark.range(9).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("id")), name)
    assert spark.read.table(name).count() == 7


def test_stream_fails_on_a_violated_expectation(spark):
    from lakeshift.operators.quality import expect_or_fail_rows
    from lakeshift.sources.flights import stream_flight_files
    root = tempfile.mkdtemp(prefix="stream-fail-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _land(landing, "f1.csv", FILE_1)
    checked = expect_or_fail_rows(stream_flight_files(spark, landing, "csv"),
                                  {"remove_header": fl.header_passes()})
    q = (checked.writeStream.format("noop").option("checkpointLocation",
                                                   os.path.join(root, "cp"))
         .trigger(availableNow=True).start())
    with pytest.raises(Exception, match="remove_header"):
        q.awaitTermination()


def test_batch_ingest_of_csv_landing_files(spark):
    from lakeshift.plans.flights import ingest_flights
    root = tempfile.mkdtemp(prefix="batch-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _land(landing, "f1.csv", FILE_1)
    _land(landing, "f2.csv", FILE_2)
    name = ingest_flights(spark, landing, "spark_catalog", "batch_csv_test", mode="overwrite")
    out = read_table(spark, name)
    first = out.count()
    assert first == len(FILE_1) + len(FILE_2) + 2  # header lines are kept
    headers = out.filter(F.col("Year").isNull())
    assert headers.count() == 2
    assert {r["delay_type"] for r in headers.collect()} == {"WeatherDelay"}
    assert {r["source_file"].rsplit("/", 1)[-1] for r in out.collect()} == {"f1.csv", "f2.csv"}
    again = ingest_flights(spark, landing, "spark_catalog", "batch_csv_test", mode="append")
    assert read_table(spark, again).count() == 2 * first


def test_jobs_with_given_tables(spark, sf001):
    from lakeshift.plans import flights as jobs
    root = tempfile.mkdtemp(prefix="targets-")
    schema = os.path.basename(root).replace("-", "_")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    names = dict(table=f"{schema}.flights", checkpoint=os.path.join(root, "cp"), expectations_table=f"{schema}.drops")
    once = jobs.flights_stream_ingest(spark, sf001, **names).count()
    assert once > 0 and jobs.flights_stream_ingest(spark, sf001, **names).count() == once
    assert spark.read.table(f"{schema}.drops").select("batch_id").distinct().count() >= 1
    summary = jobs.flights_delay_summary(spark, sf001, table=f"{schema}.summary").count()
    assert jobs.flights_delay_summary(spark, sf001, table=f"{schema}.summary").count() == summary
