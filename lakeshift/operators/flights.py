"""Flight delay classification, audit stamping, header expectation and carrier reports.

All operators are plain projections, filters and aggregations, so they work unchanged on batch
and streaming DataFrames and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.numbers import decimal_text, mean_half_up

# The delay-cause columns in the order the classifier checks them.
CAUSE_COLUMNS = ["WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]
# Every value delay_type may take besides NULL.
DELAY_TYPES = CAUSE_COLUMNS + ["UncategorizedDelay"]
# The text that marks a missing value in the landed files.
MISSING = "NA"


def cause_recorded(name: str, missing: str = MISSING) -> Column:
    """A cause counts as recorded when it is non-null and not exactly the missing marker."""
    return F.col(name).isNotNull() & (F.col(name) != F.lit(missing))


def delay_type() -> Column:
    """The first recorded cause, else ``UncategorizedDelay`` when a delayed flag is ``'YES'``."""
    expr = None
    for name in CAUSE_COLUMNS:
        cond = cause_recorded(name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    flagged = (F.col("IsArrDelayed") == "YES") | (F.col("IsDepDelayed") == "YES")
    return expr.when(flagged, F.lit("UncategorizedDelay"))


def classify_delay(df: DataFrame) -> DataFrame:
    """Add ``delay_type`` to every flight row."""
    return df.withColumn("delay_type", delay_type())


def with_recorded_cause(df: DataFrame, cols: list[str] = CAUSE_COLUMNS,
                        missing: str = MISSING) -> DataFrame:
    """Keep rows where any cause column holds something other than the missing marker."""
    cond = None
    for name in cols:
        c = cause_recorded(name, missing)
        cond = c if cond is None else (cond | c)
    return df.filter(cond)


def add_audit_columns(df: DataFrame, include_time: bool = True,
                      source: Column | None = None) -> DataFrame:
    """Stamp ``last_updated_time`` (or ``last_updated_date``) and, when given, ``source_file``."""
    if include_time:
        df = df.withColumn("last_updated_time", F.current_timestamp())
    else:
        df = df.withColumn("last_updated_date", F.current_date())
    if source is not None:
        df = df.withColumn("source_file", source)
    return df


def header_passes() -> Column:
    """The ``remove_header`` expectation: ArrTime is present and is not its own column name.

    Written as two simple predicates so both reach the Parquet scan; for a NULL ArrTime the
    conjunction is false, not NULL.
    """
    return F.col("ArrTime").isNotNull() & (F.col("ArrTime") != F.lit("ArrTime"))


def flight_pipeline(raw: DataFrame) -> DataFrame:
    """Classify delays and stamp the processing time, as chained table functions."""
    return raw.transform(classify_delay).transform(add_audit_columns)


def delay_summary(flights: DataFrame) -> DataFrame:
    """Per carrier and year: flights and flights with a delay class.

    Partial aggregation runs before the shuffle, so a carrier holding a large share of the rows
    sends one partial row per task, not its rows.
    """
    if "delay_type" not in flights.columns:
        flights = classify_delay(flights)
    return (flights.groupBy("UniqueCarrier", "Year")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count("delay_type").alias("delayed_flights")))


def counts_by_code(flights: DataFrame) -> DataFrame:
    """Flights per carrier code (NULL codes form a group)."""
    return flights.groupBy("UniqueCarrier").agg(F.count(F.lit(1)).alias("flights"))


def count_by_carrier_name(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Inner join on carrier code, then flights per carrier description.

    Counting per code first shrinks the fact side to one row per code before the join, so the
    join and the second aggregation see a handful of rows whatever the flight volume.
    """
    per_code = counts_by_code(flights).filter(F.col("UniqueCarrier").isNotNull())
    joined = per_code.join(carriers, per_code["UniqueCarrier"] == carriers["Code"], "inner")
    return joined.groupBy("Description").agg(F.sum("flights").cast("bigint").alias("flights"))


def counts_with_carrier(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flights per code, left-joined to the carrier description."""
    per_code = counts_by_code(flights)
    joined = per_code.join(carriers, per_code["UniqueCarrier"] == carriers["Code"], "left")
    return joined.select("UniqueCarrier", "flights", "Description")


def carrier_delay_report(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per carrier description: total flights, delayed flights and mean arrival delay (2 places).

    Header rows are dropped first. Flights are pre-aggregated per code (count, delayed count,
    delay sum and count), joined to carriers, then re-aggregated per description, so the mean
    is exact and no flight row crosses the join. A mean is NULL when its sum has over 20 digits.
    """
    clean = classify_delay(flights.filter(header_passes())) \
        .withColumn("_delay", decimal_text("ArrDelay", "decimal(38,18)"))
    per_code = clean.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("delay_type").alias("d"),
        F.try_sum("_delay").alias("s"),
        F.count("_delay").alias("k"),
    )
    joined = per_code.join(carriers, per_code["UniqueCarrier"] == carriers["Code"], "left")
    out = joined.groupBy("Description").agg(
        F.sum("n").cast("bigint").alias("total_flights"),
        F.sum("d").cast("bigint").alias("delayed_flights"),
        F.try_sum("s").alias("s"),
        F.sum("k").alias("k"),
    )
    return (out.select("Description", "total_flights", "delayed_flights",
                       mean_half_up("s", "k").alias("avg_arrival_delay"))
            .orderBy(F.col("total_flights").desc(), F.col("Description").asc_nulls_first()))
