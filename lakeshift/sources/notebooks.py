"""Reading an exported workspace tree into the ``(path, content)`` source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators.notebooks import SOURCE_EXTENSIONS

_EXT = r"(?i)\.(" + "|".join(SOURCE_EXTENSIONS) + r")$"


def read_sources(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Notebook and script files under ``root`` (any depth), and the files Spark skips.

    Returns ``(sources, skipped)``: ``sources`` has ``path, content, format`` for every file
    whose name ends in a notebook or script extension (any case), empty files included;
    ``skipped`` lists such files whose name, or a folder on whose path, starts with ``_`` or
    ``.``, which Spark's file listing leaves out.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select(F.col("path"), F.decode("content", "UTF-8").alias("content")))
    listing = list_files(spark, root).filter(F.col("path").rlike(_EXT))
    # Spark's file readers produce no row for an empty file; add them from the listing.
    empty = listing.filter(~F.col("hidden") & (F.col("length") == 0)) \
        .select("path", F.lit("").alias("content"))
    found = files.filter(F.col("path").rlike(_EXT)).unionByName(empty)
    sources = found.select("path", "content",
                           F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).alias("format"))
    skipped = listing.filter("hidden").select(
        "path", F.lit("hidden or underscore-prefixed name").alias("reason"))
    return sources, skipped


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, length, hidden)`` of every file under ``root``, from the file system's own
    recursive listing (names and sizes only). ``hidden``: a name on the path starts with ``_``
    or ``.``, which Spark's readers skip."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base_uri = fs.makeQualified(base).toString().rstrip("/")
    it = fs.listFiles(base, True)
    rows = []
    while it.hasNext():
        status = it.next()
        p = status.getPath().toString()
        rel = p[len(base_uri):] if p.startswith(base_uri) else p
        hidden = any(x.startswith(("_", ".")) for x in rel.split("/") if x)
        rows.append((p, int(status.getLen()), hidden))
    return spark.createDataFrame(rows, "path string, length bigint, hidden boolean")
