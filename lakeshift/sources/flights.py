"""Flight landing files: the fixed 31-column schema, batch and stream readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.sources.storage import stream_location

# Flight record columns in file order, as (name, type); every column is nullable.
FLIGHT_COLUMNS = [
    ("Year", "int"), ("Month", "int"), ("DayofMonth", "int"), ("DayOfWeek", "int"),
    ("DepTime", "string"), ("CRSDepTime", "int"), ("ArrTime", "string"), ("CRSArrTime", "int"),
    ("UniqueCarrier", "string"), ("FlightNum", "int"), ("TailNum", "string"),
    ("ActualElapsedTime", "string"), ("CRSElapsedTime", "int"), ("AirTime", "string"),
    ("ArrDelay", "string"), ("DepDelay", "string"), ("Origin", "string"), ("Dest", "string"),
    ("Distance", "string"), ("TaxiIn", "string"), ("TaxiOut", "string"), ("Cancelled", "int"),
    ("CancellationCode", "string"), ("Diverted", "int"), ("CarrierDelay", "string"),
    ("WeatherDelay", "string"), ("NASDelay", "string"), ("SecurityDelay", "string"),
    ("LateAircraftDelay", "string"), ("IsArrDelayed", "string"), ("IsDepDelayed", "string"),
]

_TYPES = {"int": T.IntegerType(), "string": T.StringType()}

FLIGHT_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in FLIGHT_COLUMNS])

FLIGHT_COLUMN_NAMES = [n for n, _ in FLIGHT_COLUMNS]


def read_flight_files(spark: SparkSession, path: str, fmt: str = "csv",
                      with_source: bool = False) -> DataFrame:
    """Read landed flight files with the fixed schema; headers are not skipped.

    With CSV the header option stays off, so each file's header line becomes a row whose
    integer columns are NULL. ``path`` may be a file, a folder or a glob. With ``with_source``
    the row's file is kept in ``source_file`` (taken from the scan, so it resolves per file).
    """
    reader = spark.read.schema(FLIGHT_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", False)
    df = reader.load(path)
    if with_source:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


def stream_flight_files(spark: SparkSession, path: str, fmt: str = "csv",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Incrementally read flight files as they land; files already present are included.

    ``path`` is the landing folder (or a single landed file, watched through its folder).
    """
    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(FLIGHT_SCHEMA).format(fmt)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if fmt == "csv":
        reader = reader.option("header", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
