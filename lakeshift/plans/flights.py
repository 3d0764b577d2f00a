"""Flight jobs over a folder of landed flight files and a carriers table.

Each job takes the session and the folder holding ``flights`` and ``carriers`` (one Parquet file
or folder per table) and returns its result as a DataFrame. Jobs that write tables put them in a
fresh schema of the session catalog, so reruns never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.dates import date_from_parts, iso_weekday
from lakeshift.functions.numbers import integer_text, narrow_integer, safe_div, safe_divide
from lakeshift.operators import flights as fl
from lakeshift.operators import quality as q
from lakeshift.operators.relational import lookup
from lakeshift.sources.flights import FLIGHT_COLUMN_NAMES, FLIGHT_COLUMNS, read_flight_files
from lakeshift.sources.storage import run_folder, run_schema
from lakeshift.sources.tables import (ensure_schema, insert_typed, load, qualified, read_table,
                                      replace_table, sample_table, write_table)

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _flights_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/flights.parquet"


def raw_flights(spark: SparkSession, data_dir: str, with_source: bool = False) -> DataFrame:
    """Landed flight rows read with the fixed schema (the landing files here are Parquet)."""
    return read_flight_files(spark, _flights_path(data_dir), fmt="parquet",
                             with_source=with_source)


# ---------------------------------------------------------------------------------------------
# Batch ingest, validation and expectations


def ingest_flights(spark: SparkSession, landing: str, catalog: str, schema: str,
                   mode: str = "overwrite", fmt: str = "csv", table: str = "flights") -> str:
    """Batch job: read landed files with the fixed schema, classify delays, stamp audit columns
    and write ``catalog.schema.table`` (append or overwrite), creating the schema if missing.

    Returns the qualified table name.
    """
    ensure_schema(spark, catalog, schema)
    raw = read_flight_files(spark, landing, fmt=fmt)
    out = fl.add_audit_columns(fl.classify_delay(raw), source=F.col("_metadata.file_path"))
    name = qualified(catalog, schema, table)
    write_table(out, name, mode=mode)
    return name


def flights_batch_ingest(spark: SparkSession, data_dir: str, catalog: str = "spark_catalog",
                         schema: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Ingest the landed flights into a managed table and return its contents."""
    schema = schema or run_schema("flights")
    name = ingest_flights(spark, _flights_path(data_dir), catalog, schema, mode, fmt="parquet")
    return spark.read.table(name)


def validate_ingest(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare a written flights table with an independent re-read of its landing files."""
    s = source.agg(F.count(F.lit(1)).alias("source_rows"),
                   F.count_if(F.col("DepTime").isNull()).alias("source_null_deptime"))
    t = target.agg(F.count(F.lit(1)).alias("target_rows"),
                   F.count_if(F.col("DepTime").isNull()).alias("target_null_deptime"),
                   F.count_distinct("DepTime").alias("target_distinct_deptime"))
    j = s.crossJoin(t)
    return j.select("source_rows", "target_rows", "source_null_deptime", "target_null_deptime",
                    "target_distinct_deptime",
                    ((F.col("source_rows") == F.col("target_rows"))
                     & (F.col("source_null_deptime") == F.col("target_null_deptime")))
                    .alias("matches"))


class ValidationFailed(RuntimeError):
    """The written table does not match its landing files."""


def flights_ingest_validation(spark: SparkSession, data_dir: str, fail: bool = True
                              ) -> DataFrame:
    """Ingest, re-read the same files independently and compare; fail when they disagree."""
    name = ingest_flights(spark, _flights_path(data_dir), "spark_catalog",
                          run_schema("validate"), fmt="parquet")
    report = validate_ingest(raw_flights(spark, data_dir), spark.read.table(name))
    if fail and not report.first()["matches"]:
        raise ValidationFailed("flights table does not match its landing files")
    return report


def flight_expectations(ingested: DataFrame, summary: DataFrame, expected_rows: int) -> DataFrame:
    """The flight job's five named expectations over the ingested table and its summary."""
    valid_types = F.col("delay_type").isin(*fl.DELAY_TYPES)
    row_checks = [
        q.Expectation("keep_all_rows", F.count(F.lit(1)), lambda o: o == expected_rows),
        q.Expectation("null_ids_removed", F.count_if(F.col("FlightNum").isNull()),
                      lambda o: o == 0),
        q.Expectation("valid_type",
                      F.count_if(F.col("delay_type").isNotNull() & ~valid_types),
                      lambda o: o == 0),
        q.Expectation("last_updated_time_not_null",
                      F.count_if(F.col("last_updated_time").isNull()), lambda o: o == 0),
    ]
    summary_checks = [
        q.Expectation("valid_count", F.count("UniqueCarrier"), lambda o: o > 0),
    ]
    return q.expectation_report(
        [(ingested, row_checks), (summary, summary_checks)],
        order=["keep_all_rows", "null_ids_removed", "valid_count", "valid_type",
               "last_updated_time_not_null"])


def flights_expectations(spark: SparkSession, data_dir: str, expected_rows: int | None = None,
                         report_only: bool = False) -> DataFrame:
    """Evaluate the flight expectations, write the report, then fail if any fails.

    The report is written before failing so a failed run leaves its evidence behind. By default the job
    expects as many rows as a fresh read of the landing files finds without header rows.
    """
    if expected_rows is None:
        expected_rows = raw_flights(spark, data_dir).filter(fl.header_passes()).count()
    ingested = fl.flight_pipeline(raw_flights(spark, data_dir).filter(fl.header_passes()))
    summary = fl.delay_summary(ingested)
    report = flight_expectations(ingested, summary, expected_rows)
    schema = run_schema("expectations")
    ensure_schema(spark, "spark_catalog", schema)
    name = qualified("spark_catalog", schema, "flight_expectations")
    write_table(report, name)
    report = spark.read.table(name)
    return report if report_only else q.expect_or_fail(report)


def flights_expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of the flight expectations, whether they hold or not."""
    return flights_expectations(spark, data_dir, report_only=True)


# ---------------------------------------------------------------------------------------------
# Header quarantine


def quarantine_headers(raw: DataFrame, folder: str, spark: SparkSession, schema: str
                       ) -> tuple[str, str, dict]:
    """Split rows by the ``remove_header`` expectation into a clean and a quarantine table.

    One scan and one write: rows are written once, partitioned by the expectation's outcome,
    and the two tables are registered over the two partition folders. Every task keeps a file
    open for each outcome, so rows are not sorted by it first. Row counts are observed during the
    write.
    """
    flagged = raw.withColumn("remove_header_passed", fl.header_passes())
    obs = F.count_if(F.col("remove_header_passed"))
    observation = Observation("remove_header")
    flagged = flagged.observe(observation, F.count(F.lit(1)).alias("rows_in"),
                              obs.alias("rows_kept"))
    open_files = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "3")  # with as many files open, a task would sort the rest of its rows
    try:
        flagged.write.mode("overwrite").partitionBy("remove_header_passed").parquet(folder)
    finally:
        spark.conf.set(OPEN_FILES, open_files)
    ensure_schema(spark, "spark_catalog", schema)
    clean = qualified("spark_catalog", schema, "flights_clean")
    quarantine = qualified("spark_catalog", schema, "flights_quarantine")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in raw.schema.fields)
    spark.sql(f"CREATE TABLE {clean} ({ddl}) USING parquet "
              f"LOCATION '{folder}/remove_header_passed=true'")
    spark.sql(f"CREATE TABLE {quarantine} ({ddl}) USING parquet "
              f"LOCATION '{folder}/remove_header_passed=false'")
    return clean, quarantine, observation.get


def flights_header_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``remove_header`` with drop-on-violation and account for kept and dropped rows."""
    folder = run_folder(spark, "header_quarantine")
    _, _, m = quarantine_headers(raw_flights(spark, data_dir), folder, spark,
                                 run_schema("quarantine"))
    rows_in, kept = int(m["rows_in"]), int(m["rows_kept"])
    return spark.createDataFrame([(rows_in, kept, rows_in - kept)],
                                 "rows_in bigint, rows_kept bigint, rows_dropped bigint")


# ---------------------------------------------------------------------------------------------
# Classification, summaries and carrier reports


def flights_delay_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight row with its delay class."""
    return fl.classify_delay(raw_flights(spark, data_dir))


def flights_with_recorded_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights where a delay cause is recorded."""
    return fl.with_recorded_cause(raw_flights(spark, data_dir))


def delay_summary_table(flights: DataFrame, name: str) -> DataFrame:
    """Write the carrier-year summary, replacing the table's previous contents in one step."""
    replace_table(fl.delay_summary(flights), name)
    return flights.sparkSession.read.table(name)


def flights_delay_summary(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Per carrier and year, flights and delayed flights over rows passing the header check.

    Replaces the contents of ``table``; a run without one writes a new table.
    """
    ingested = raw_flights(spark, data_dir).filter(fl.header_passes())
    return delay_summary_table(ingested, table or _new_table(spark, "summary", "flights_summary"))


def flights_select_where(spark: SparkSession, data_dir: str, carrier: str = "V8",
                         year_from: int = 2020, year_to: int = 2022) -> DataFrame:
    """Carrier, flight number, airports and arrival delay for one carrier in a year range.

    Both predicates reach the Parquet scan as pushed filters.
    """
    df = raw_flights(spark, data_dir)
    return (df.filter((F.col("UniqueCarrier") == carrier)
                      & F.col("Year").between(year_from, year_to))
            .select("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin",
                    "Dest", "ArrDelay"))


def flights_count_by_carrier_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per carrier description (inner join on code)."""
    return fl.count_by_carrier_name(raw_flights(spark, data_dir), load(spark, data_dir, "carriers"))


def flights_counts_with_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per carrier code with the carrier description, when known."""
    return fl.counts_with_carrier(raw_flights(spark, data_dir), load(spark, data_dir, "carriers"))


def flights_with_carrier_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every classified flight with its carrier description (left join on the exact code).

    The carrier list is tiny, so Spark broadcasts it from its measured size; with a large
    dimension the same plan becomes a shuffle join.
    """
    flights = fl.classify_delay(raw_flights(spark, data_dir))
    carriers = load(spark, data_dir, "carriers").select("Code", "Description")
    return lookup(flights, carriers, "UniqueCarrier", "Code").drop("Code")


def carrier_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier description: total, delayed, and mean arrival delay; largest first."""
    return fl.carrier_delay_report(raw_flights(spark, data_dir),
                                   load(spark, data_dir, "carriers"))


# ---------------------------------------------------------------------------------------------
# Safe conversions


# Numeric text columns of the flight files that become integers.
NUMERIC_TEXT_COLUMNS = ["DepTime", "ArrTime", "ActualElapsedTime", "AirTime", "ArrDelay",
                        "DepDelay", "Distance", "TaxiIn", "TaxiOut"]


def flights_safe_numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric text columns as integers; malformed or out-of-range values become NULL."""
    df = raw_flights(spark, data_dir)
    return df.select("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum",
                     *[integer_text(c).alias(c) for c in NUMERIC_TEXT_COLUMNS])


def flights_strict_numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict variant: under ANSI mode the first malformed value fails the job."""
    df = raw_flights(spark, data_dir)
    return df.select("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum",
                     *[F.trim(F.col(c)).cast("int").alias(c) for c in NUMERIC_TEXT_COLUMNS])


def flights_safe_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar date from year, month and day (NULL when invalid) and a day-of-week check."""
    df = raw_flights(spark, data_dir)
    date = date_from_parts("Year", "Month", "DayofMonth")
    iso_dow = iso_weekday("flight_date")
    return (df.select("Year", "Month", "DayofMonth", "DayOfWeek", "UniqueCarrier", "FlightNum",
                      date.alias("flight_date"))
            .withColumn("dow_matches", F.col("DayOfWeek") == iso_dow))


def flights_safe_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air speed and taxi ratio per flight; zero, missing or malformed divisors give NULL."""
    df = raw_flights(spark, data_dir)
    dist, air = integer_text("Distance", "bigint"), integer_text("AirTime", "bigint")
    tin, tout = integer_text("TaxiIn", "bigint"), integer_text("TaxiOut", "bigint")
    return df.select("UniqueCarrier", "FlightNum", "Distance", "AirTime", "TaxiIn", "TaxiOut",
                     safe_divide(dist.cast("double") * 60, air).alias("speed_mph"),
                     safe_div(tout, tin).alias("taxi_ratio"))


# Target schema of the narrow typed copy of the flights table.
TYPED_TARGET = "FlightNum int, Year smallint, Distance smallint, ArrDelay smallint, " \
               "DepDelay smallint, UniqueCarrier string"


def flights_typed_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert flights by position into an existing table of narrower types.

    Integers that do not fit and malformed text become NULL instead of failing the insert.
    """
    schema = run_schema("typed")
    ensure_schema(spark, "spark_catalog", schema)
    name = qualified("spark_catalog", schema, "flights_typed")
    spark.sql(f"CREATE TABLE {name} ({TYPED_TARGET}) USING parquet")
    df = raw_flights(spark, data_dir)
    rows = df.select(F.col("FlightNum"), F.col("Year").try_cast("smallint"),
                     narrow_integer("Distance"), narrow_integer("ArrDelay"),
                     narrow_integer("DepDelay"), F.col("UniqueCarrier"))
    insert_typed(rows, name, overwrite=True)
    return spark.read.table(name)


def flights_sample_copy(spark: SparkSession, data_dir: str, n: int = 1000,
                        target: str | None = None) -> DataFrame:
    """A test copy with at most ``n`` flight rows, created only if it does not exist."""
    if target is None:
        schema = run_schema("sample")
        ensure_schema(spark, "spark_catalog", schema)
        target = qualified("spark_catalog", schema, "flights_sample")
    return sample_table(spark, raw_flights(spark, data_dir), target, n)


def flights_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs and literal 'NA' markers per flights column, in one scan."""
    return q.null_counts(raw_flights(spark, data_dir), FLIGHT_COLUMN_NAMES)


def flights_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, exact distinct carriers, airports and tails, and year range."""
    return q.profile(raw_flights(spark, data_dir),
                     {"carriers": "UniqueCarrier", "origins": "Origin", "destinations": "Dest",
                      "tails": "TailNum"},
                     {"Year": ("min_year", "max_year")})


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

DELAY_TYPE_SQL = """CASE
  WHEN WeatherDelay IS NOT NULL AND WeatherDelay <> 'NA' THEN 'WeatherDelay'
  WHEN NASDelay IS NOT NULL AND NASDelay <> 'NA' THEN 'NASDelay'
  WHEN SecurityDelay IS NOT NULL AND SecurityDelay <> 'NA' THEN 'SecurityDelay'
  WHEN LateAircraftDelay IS NOT NULL AND LateAircraftDelay <> 'NA' THEN 'LateAircraftDelay'
  WHEN IsArrDelayed = 'YES' OR IsDepDelayed = 'YES' THEN 'UncategorizedDelay'
END"""

DELAY_CLASSIFICATION_SQL = f"SELECT *, {DELAY_TYPE_SQL} AS delay_type FROM flights"

RECORDED_CAUSE_SQL = """SELECT * FROM flights WHERE
  (WeatherDelay IS NOT NULL AND WeatherDelay <> 'NA') OR (NASDelay IS NOT NULL AND NASDelay <> 'NA')
  OR (SecurityDelay IS NOT NULL AND SecurityDelay <> 'NA')
  OR (LateAircraftDelay IS NOT NULL AND LateAircraftDelay <> 'NA')"""

DELAY_SUMMARY_SQL = f"""SELECT UniqueCarrier, Year, count(*) AS flights,
  count({DELAY_TYPE_SQL}) AS delayed_flights
FROM flights WHERE ArrTime IS NOT NULL AND ArrTime <> 'ArrTime'
GROUP BY UniqueCarrier, Year"""

SELECT_WHERE_SQL = """SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, ArrDelay
FROM flights WHERE UniqueCarrier = 'V8' AND Year BETWEEN 2020 AND 2022"""

COUNT_BY_CARRIER_NAME_SQL = """SELECT c.Description, count(*) AS flights
FROM flights f JOIN carriers c ON f.UniqueCarrier = c.Code GROUP BY c.Description"""

WITH_CARRIER_NAME_SQL = f"""SELECT f.*, {DELAY_TYPE_SQL} AS delay_type, c.Description
FROM flights f LEFT JOIN carriers c ON f.UniqueCarrier = c.Code"""

COUNTS_WITH_CARRIER_SQL = """WITH n AS (SELECT UniqueCarrier, count(*) AS flights FROM flights
  GROUP BY UniqueCarrier)
SELECT n.UniqueCarrier, n.flights, c.Description FROM n LEFT JOIN carriers c
  ON n.UniqueCarrier = c.Code"""

CARRIER_DELAY_REPORT_SQL = f"""WITH f AS (
  SELECT *, {DELAY_TYPE_SQL} AS delay_type,
    TRY_CAST(NULLIF(regexp_extract(ArrDelay, '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$', 1), '')
      AS DECIMAL(38,9)) AS d
  FROM flights WHERE ArrTime IS NOT NULL AND ArrTime <> 'ArrTime')
SELECT c.Description, count(*) AS total_flights, count(delay_type) AS delayed_flights,
  CAST(round(avg(d), 2) AS DOUBLE) AS avg_arrival_delay
FROM f LEFT JOIN carriers c ON f.UniqueCarrier = c.Code
GROUP BY c.Description ORDER BY total_flights DESC"""

_INT_SQL = "TRY_CAST(NULLIF(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS {t})"

SAFE_NUMERIC_CAST_SQL = "SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, " + ", ".join(
    _INT_SQL.format(c=c, t="INTEGER") + f" AS {c}" for c in NUMERIC_TEXT_COLUMNS) + " FROM flights"

SAFE_DATES_SQL = """WITH d AS (SELECT Year, Month, DayofMonth, DayOfWeek, UniqueCarrier, FlightNum,
  TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS flight_date FROM flights)
SELECT *, DayOfWeek = isodow(flight_date) AS dow_matches FROM d"""

SAFE_DIVISION_SQL = """WITH v AS (SELECT UniqueCarrier, FlightNum, Distance, AirTime, TaxiIn, TaxiOut,
  """ + _INT_SQL.format(c="Distance", t="BIGINT") + """ AS dist,
  """ + _INT_SQL.format(c="AirTime", t="BIGINT") + """ AS air,
  """ + _INT_SQL.format(c="TaxiIn", t="BIGINT") + """ AS tin,
  """ + _INT_SQL.format(c="TaxiOut", t="BIGINT") + """ AS tout FROM flights)
SELECT UniqueCarrier, FlightNum, Distance, AirTime, TaxiIn, TaxiOut,
  CASE WHEN air <> 0 THEN CAST(dist * 60 AS DOUBLE) / air END AS speed_mph,
  CASE WHEN tin <> 0 THEN CAST(trunc(tout / tin) AS BIGINT) END AS taxi_ratio FROM v"""

TYPED_INSERT_SQL = """SELECT FlightNum, TRY_CAST(Year AS SMALLINT) AS Year,
  """ + _INT_SQL.format(c="Distance", t="SMALLINT") + """ AS Distance,
  """ + _INT_SQL.format(c="ArrDelay", t="SMALLINT") + """ AS ArrDelay,
  """ + _INT_SQL.format(c="DepDelay", t="SMALLINT") + """ AS DepDelay, UniqueCarrier FROM flights"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    + (f"count(*) FILTER (WHERE {c} = 'NA')" if t == "string" else "CAST(NULL AS BIGINT)")
    + " AS na_text FROM flights"
    for c, t in FLIGHT_COLUMNS)

PROFILE_SQL = """SELECT count(*) AS rows, count(DISTINCT UniqueCarrier) AS carriers,
  count(DISTINCT Origin) AS origins, count(DISTINCT Dest) AS destinations,
  count(DISTINCT TailNum) AS tails, min(Year) AS min_year, max(Year) AS max_year FROM flights"""

HEADER_QUARANTINE_SQL = """SELECT count(*) AS rows_in,
  count(*) FILTER (WHERE ArrTime IS NOT NULL AND ArrTime <> 'ArrTime') AS rows_kept,
  count(*) FILTER (WHERE ArrTime IS NULL OR ArrTime = 'ArrTime') AS rows_dropped FROM flights"""


# ---------------------------------------------------------------------------------------------
# Streaming jobs


def _new_table(spark: SparkSession, job: str, name: str) -> str:
    """The name of a table in a new schema, for a run that was given none."""
    schema = run_schema(job)
    ensure_schema(spark, "spark_catalog", schema)
    return qualified("spark_catalog", schema, name)


def _counted_run(spark: SparkSession, data_dir: str, table: str | None, checkpoint: str | None, counts: str | None
                 ) -> tuple[DataFrame, DataFrame]:
    """The streamed flights and the counts per run, after one more run of the stream."""
    from lakeshift.streaming.flights import counted_ingest_stream, run_counts
    table = table or _new_table(spark, "stream_ingest", "flights_stream")
    counts = counts or _new_table(spark, "stream_ingest", "flights_stream_expectations")
    checkpoint = checkpoint or run_folder(spark, "stream_ingest")
    counted_ingest_stream(spark, _flights_path(data_dir), table, counts, checkpoint, fmt="parquet").awaitTermination()
    return (read_table(spark, table).drop("stream", "batch_id"), run_counts(read_table(spark, counts), checkpoint))


def flights_stream_ingest(spark: SparkSession, data_dir: str, table: str | None = None,
                          checkpoint: str | None = None,
                          expectations_table: str | None = None) -> DataFrame:
    """Stream the landed flight files into ``table`` until all present files are consumed.

    With the same tables and checkpoint, a later call adds only files that landed since. The number of rows
    that ``remove_header`` dropped goes to ``expectations_table``.
    """
    return _counted_run(spark, data_dir, table, checkpoint, expectations_table)[0]


def flights_stream_expectations(spark: SparkSession, data_dir: str, table: str | None = None,
                                checkpoint: str | None = None, expectations_table: str | None = None) -> DataFrame:
    """Run the flight stream and return how many rows each run so far read and dropped."""
    return _counted_run(spark, data_dir, table, checkpoint, expectations_table)[1]


def flights_summary_refresh(spark: SparkSession, data_dir: str, table: str | None = None,
                            summary: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream flights into ``table`` and keep the carrier-year ``summary`` current behind it.

    With the same tables and checkpoint folder, a later call resumes where this one stopped.
    """
    from lakeshift.streaming.flights import ingest_stream, summary_stream
    table = table or _new_table(spark, "summary_refresh", "flights_stream")
    summary = summary or _new_table(spark, "summary_refresh", "flights_summary")
    checkpoint = checkpoint or run_folder(spark, "summary_refresh")
    ingest_stream(spark, _flights_path(data_dir), table, f"{checkpoint}/ingest",
                  fmt="parquet").awaitTermination()
    summary_stream(spark, table, summary, f"{checkpoint}/summary").awaitTermination()
    return read_table(spark, summary)

INGEST_VALIDATION_SQL = """SELECT count(*) AS source_rows, count(*) AS target_rows,
  count(*) - count(DepTime) AS source_null_deptime, count(*) - count(DepTime) AS target_null_deptime,
  count(DISTINCT DepTime) AS target_distinct_deptime, true AS matches FROM flights"""

EXPECTATIONS_SQL = f"""WITH f AS (SELECT *, {DELAY_TYPE_SQL} AS delay_type FROM flights
  WHERE ArrTime IS NOT NULL AND ArrTime <> 'ArrTime'),
s AS (SELECT UniqueCarrier, Year FROM f GROUP BY UniqueCarrier, Year)
SELECT 'keep_all_rows' AS expectation, (SELECT count(*) FROM f) AS observed,
  true AS passed
UNION ALL SELECT 'null_ids_removed', (SELECT count(*) FROM f WHERE FlightNum IS NULL),
  (SELECT count(*) FROM f WHERE FlightNum IS NULL) = 0
UNION ALL SELECT 'valid_count', (SELECT count(UniqueCarrier) FROM s),
  (SELECT count(UniqueCarrier) FROM s) > 0
UNION ALL SELECT 'valid_type', (SELECT count(*) FROM f WHERE delay_type IS NOT NULL AND delay_type
  NOT IN ('WeatherDelay', 'NASDelay', 'SecurityDelay', 'LateAircraftDelay',
  'UncategorizedDelay')), true
UNION ALL SELECT 'last_updated_time_not_null', 0, true"""
