"""Ridership jobs: daily boardings per station, their calendar features and statistics.

Each job takes the session and the folder holding the ``ridership`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.numbers import wrap_to_smallint
from lakeshift.operators import quality as q
from lakeshift.operators import ridership as rd
from lakeshift.sources.storage import run_schema
from lakeshift.sources.tables import ensure_schema, load, qualified

# Explicit schema of the managed ridership table, in column order.
RIDERSHIP_DDL = ("station string, skytrain_line string, municipality string, zone bigint, "
                 "date date, total_boardings bigint, adult_boardings bigint, "
                 "concession_boardings bigint, monthly_pass_boardings bigint, "
                 "daypass_boardings bigint, year bigint, month bigint, day_of_week bigint, "
                 "day_type string")

# The five boardings counts of a ridership row.
BOARDINGS = ["total_boardings", "adult_boardings", "concession_boardings",
             "monthly_pass_boardings", "daypass_boardings"]


def ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily station ridership table."""
    return load(spark, data_dir, "ridership")


def ridership_calendar_features(spark: SparkSession, data_dir: str,
                                table: str | None = None) -> DataFrame:
    """Load ridership into a managed table with an explicit schema plus calendar features."""
    if table is None:
        schema = run_schema("ridership")
        ensure_schema(spark, "spark_catalog", schema)
        table = qualified("spark_catalog", schema, "ridership")
    if not spark.catalog.tableExists(table.replace("`", "")):
        spark.sql(f"CREATE TABLE {table} ({RIDERSHIP_DDL}) USING parquet")
    rd.calendar_features(ridership(spark, data_dir)).write.insertInto(table, overwrite=True)
    return spark.read.table(table)


def ridership_line_daytype_stats(spark: SparkSession, data_dir: str, from_year: int = 2024
                                 ) -> DataFrame:
    """Per line and weekday/weekend: count, mean and exact median of daily totals (recent years)."""
    df = ridership(spark, data_dir).filter(F.col("date") >= F.make_date(
        F.lit(from_year), F.lit(1), F.lit(1)))
    df = rd.calendar_features(df).filter(F.col("skytrain_line").isNotNull())
    return rd.group_stats(df, ["skytrain_line", "day_type"], "total_boardings")


def ridership_station_year_average(spark: SparkSession, data_dir: str, from_year: int = 2023
                                   ) -> DataFrame:
    """Per station, line and year: rounded mean daily boardings and day rows; highest first."""
    df = ridership(spark, data_dir).filter(F.col("date") >= F.make_date(
        F.lit(from_year), F.lit(1), F.lit(1)))
    df = df.withColumn("year", F.year("date"))
    return rd.period_average(df, ["station", "skytrain_line", "year"], "total_boardings",
                             out="avg_daily_boardings", count_name="days")


def ridership_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total boardings per calendar year."""
    df = ridership(spark, data_dir).withColumn("year", F.year("date"))
    return rd.group_total(df, ["year"], "total_boardings", "total_boardings")


def ridership_line_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily total boardings per line."""
    return rd.group_mean(ridership(spark, data_dir), ["skytrain_line"], "total_boardings",
                         "mean_boardings")


def ridership_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact distinct stations, lines and municipalities, and the date range."""
    return q.profile(ridership(spark, data_dir),
                     {"stations": "station", "lines": "skytrain_line",
                      "municipalities": "municipality"},
                     {"date": ("first_date", "last_date")})


def ridership_top_stations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` line-station pairs with the highest mean daily total boardings."""
    return rd.top_groups(ridership(spark, data_dir), ["skytrain_line", "station"],
                         "total_boardings", k, "mean_boardings")


def ridership_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by station, date, then the remaining columns."""
    df = ridership(spark, data_dir)
    order = ["station", "date"] + [c for c in df.columns if c not in ("station", "date")]
    return rd.preview(df, n, order)


def ridership_legacy_cast_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a lenient SMALLINT cast of boardings differs from the safe NULL-on-overflow cast.

    Only overflowing values differ, so cells are filtered to those first. The lenient result is
    computed with integer arithmetic (the low 16 bits as two's complement), which is what a
    cast with ANSI mode off gives (see ``with_legacy_semantics``) without touching the
    session's settings while other queries run.
    """
    df = ridership(spark, data_dir)
    cells = df.select("station", "date", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in BOARDINGS
    ])).alias("cell")).select("station", "date", "cell.*")
    over = cells.filter(~F.col("value").between(-32768, 32767))
    return over.select("station", "date", "column_name", "value",
                       wrap_to_smallint("value").alias("legacy"),
                       F.col("value").try_cast("smallint").alias("safe"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

_CAL = """year(date) AS year, month(date) AS month, isodow(date) - 1 AS day_of_week,
  CASE WHEN isodow(date) - 1 IN (5, 6) THEN 'weekend' WHEN date IS NOT NULL THEN 'weekday' END
  AS day_type"""

CALENDAR_FEATURES_SQL = f"SELECT *, {_CAL} FROM ridership"

LINE_DAYTYPE_STATS_SQL = f"""WITH r AS (SELECT *, {_CAL} FROM ridership
  WHERE date >= DATE '2024-01-01' AND skytrain_line IS NOT NULL)
SELECT skytrain_line, day_type, count(total_boardings) AS count,
  round_even(avg(total_boardings), 0) AS mean,
  round_even(median(total_boardings), 0) AS median
FROM r GROUP BY skytrain_line, day_type"""

STATION_YEAR_AVERAGE_SQL = """SELECT station, skytrain_line, CAST(year(date) AS INTEGER) AS year,
  round(avg(total_boardings), 0) AS avg_daily_boardings, count(*) AS days
FROM ridership WHERE date >= DATE '2023-01-01'
GROUP BY station, skytrain_line, year(date) ORDER BY avg_daily_boardings DESC"""

YEARLY_TOTALS_SQL = """SELECT CAST(year(date) AS INTEGER) AS year,
  sum(total_boardings) AS total_boardings FROM ridership GROUP BY year(date)"""

LINE_MEANS_SQL = """SELECT skytrain_line, avg(total_boardings) AS mean_boardings
FROM ridership GROUP BY skytrain_line"""

PROFILE_SQL = """SELECT count(*) AS rows, count(DISTINCT station) AS stations,
  count(DISTINCT skytrain_line) AS lines, count(DISTINCT municipality) AS municipalities,
  min(date) AS first_date, max(date) AS last_date FROM ridership"""

TOP_STATIONS_SQL = """WITH g AS (SELECT skytrain_line, station, avg(total_boardings) AS mean_boardings
  FROM ridership GROUP BY skytrain_line, station HAVING count(total_boardings) > 0)
SELECT CAST(row_number() OVER (ORDER BY mean_boardings DESC, skytrain_line NULLS FIRST,
  station NULLS FIRST) AS INTEGER) AS rank, skytrain_line, station, mean_boardings
FROM g ORDER BY rank LIMIT 20"""

PREVIEW_SQL = """SELECT CAST(row_number() OVER (ORDER BY station NULLS FIRST, date NULLS FIRST,
  skytrain_line NULLS FIRST, municipality NULLS FIRST, zone NULLS FIRST,
  total_boardings NULLS FIRST, adult_boardings NULLS FIRST, concession_boardings NULLS FIRST,
  monthly_pass_boardings NULLS FIRST, daypass_boardings NULLS FIRST) AS INTEGER) AS rank, *
FROM ridership ORDER BY rank LIMIT 10"""

LEGACY_CAST_COMPARE_SQL = " UNION ALL ".join(
    f"""SELECT station, date, '{c}' AS column_name, {c} AS value,
  CAST(CASE WHEN ({c} % 65536 + 65536) % 65536 >= 32768 THEN ({c} % 65536 + 65536) % 65536 - 65536
    ELSE ({c} % 65536 + 65536) % 65536 END AS SMALLINT) AS legacy,
  TRY_CAST({c} AS SMALLINT) AS safe
FROM ridership WHERE {c} NOT BETWEEN -32768 AND 32767""" for c in BOARDINGS)


def ridership_line_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-by-line matrix of mean daily total boardings; NULL where a line did not run.

    One column per line (its name), besides ``year``; lines are found from the data.
    """
    df = ridership(spark, data_dir).withColumn("year", F.year("date"))
    lines = [r[0] for r in df.select("skytrain_line").distinct().orderBy("skytrain_line")
             .collect() if r[0] is not None]
    return rd.pivot_mean(df, "year", "skytrain_line", "total_boardings", lines).orderBy("year")
