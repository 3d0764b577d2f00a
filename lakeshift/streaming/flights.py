"""Streaming flight ingest and a summary kept current while files land.

The ingest stream reads the landing folder incrementally (files already present included),
drops header rows by the ``remove_header`` expectation, classifies delays, stamps the micro-batch time and
appends to a table. Its checkpoint records which files were committed, so a stop and restart neither loses
nor repeats a file. The counted form also keeps how many rows each run dropped.

The summary stream reads that table as a stream and keeps a running count per carrier and year
in Spark's state store; after every micro-batch it replaces the summary table with the full,
current aggregate. State holds one row per carrier-year group, not per flight.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshift.operators import flights as fl
from lakeshift.operators.quality import expect_or_drop, expect_or_drop_stream
from lakeshift.sources.flights import FLIGHT_COLUMNS, stream_flight_files
from lakeshift.sources.storage import remove_own_folder
from lakeshift.sources.tables import replace_table

# What marks the rows and the counts of one micro-batch of one stream.
BATCH_KEY = "stream string, batch_id bigint"


def ingest_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  fmt: str = "csv", available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the flight ingest stream into ``table``; returns the running query."""
    raw = stream_flight_files(spark, landing, fmt, max_files_per_trigger)
    kept = expect_or_drop_stream(raw, {"remove_header": fl.header_passes()},
                                 name="remove_header")
    out = fl.classify_delay(kept).withColumn("last_updated_time", F.current_timestamp())
    writer = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="10 seconds")
    return writer.toTable(table)


def stream_key(checkpoint: str) -> str:
    """A short name for the stream that keeps its progress in ``checkpoint``."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def _replace_batch(rows: DataFrame, table: str, stream: str, batch_id: int) -> None:
    """Make ``rows`` the only ones of this micro-batch in ``table``."""
    rows.createOrReplaceTempView("_micro_batch")
    rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (stream = '{stream}', batch_id = {batch_id}) "
                          "SELECT * FROM _micro_batch")


def counted_ingest_stream(spark: SparkSession, landing: str, table: str, counts: str, checkpoint: str, fmt: str = "csv",
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the flight ingest into ``table``, with the rows that ``remove_header`` dropped in ``counts``.

    Both tables are partitioned by stream and micro-batch, and a micro-batch first replaces its rows, then its
    counts. So one that is repeated after a failure leaves each of them once, and every count stands before the
    checkpoint moves on. A run is one call of this function; it counts from 1 for every checkpoint and is
    listed also when it finds nothing new.
    """
    columns = ", ".join(f"{name} {kind}" for name, kind in FLIGHT_COLUMNS)
    for name, schema in ((table, f"{columns}, delay_type string, last_updated_time timestamp"),
                         (counts, "run bigint, expectation string, rows_in bigint, rows_dropped bigint")):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}, {BATCH_KEY}) USING parquet PARTITIONED BY (stream, batch_id)")
    stream = stream_key(checkpoint)
    run = (spark.read.table(counts).filter(F.col("stream") == stream).agg(F.max("run")).first()[0] or 0) + 1

    def count(rows_in: int, dropped: int, batch_id: int) -> None:
        row = spark.createDataFrame([(run, "remove_header", rows_in, dropped)], "run long, expectation string, rows_in long, rows_dropped long")
        _replace_batch(row.coalesce(1), counts, stream, batch_id)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        kept, seen = expect_or_drop(batch, {"remove_header": fl.header_passes()}, "remove_header")
        _replace_batch(fl.classify_delay(kept).withColumn("last_updated_time", F.current_timestamp()), table, stream, batch_id)
        count(seen.get["rows"], seen.get["dropped_remove_header"], batch_id)

    count(0, 0, -run)  # the run itself
    writer = stream_flight_files(spark, landing, fmt, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(ingest).start()


def run_counts(counts: DataFrame, checkpoint: str) -> DataFrame:
    """Rows read and dropped per run and expectation of the stream with this ``checkpoint``."""
    own = counts.filter(F.col("stream") == stream_key(checkpoint))
    return own.groupBy("run", "expectation").agg(F.sum("rows_in").alias("rows_in"), F.sum("rows_dropped").alias("rows_dropped"))


def summary_stream(spark: SparkSession, source_table: str, summary_table: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep ``summary_table`` equal to the carrier-year delay summary of ``source_table``.

    Readers always find a whole summary. The one before the current one stays for those still reading it;
    older ones of this run are removed.
    """
    flights = spark.readStream.table(source_table)
    summary = fl.delay_summary(flights)

    versions = []

    def replace(batch: DataFrame, _batch_id: int) -> None:
        versions.append(replace_table(batch, summary_table))
        if len(versions) > 2:
            remove_own_folder(spark, versions.pop(0))

    writer = (summary.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(replace))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="10 seconds")
    return writer.start()
