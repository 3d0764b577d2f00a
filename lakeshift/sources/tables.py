"""Readers and writers for tables, files and JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.sources.storage import run_folder


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``data_dir`` (one file or folder per table)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_files(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read CSV with a header and inferred types, or any self-describing format (Parquet, ORC, JSON)."""
    if fmt == "csv":
        return spark.read.csv(path, header=True, inferSchema=True)
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by name, refreshing its file listing first (another session, such
    as a stream's batch writer, may have replaced its files)."""
    spark.catalog.refreshTable(name)
    return spark.read.table(name)


def read_text(spark: SparkSession, paths, whole: bool = True) -> DataFrame:
    """One row per file (``whole``) or per line, with the file it came from in ``path``."""
    df = spark.read.text(paths, wholetext=whole)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value"))


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              multi_line: bool = False) -> DataFrame:
    """Read JSON documents (``multi_line``) or JSON lines, with an explicit schema when given."""
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as JSON lines; one file per partition, so the write stays parallel."""
    df.write.mode(mode).json(path)


def ensure_schema(spark: SparkSession, catalog: str, schema: str) -> None:
    """Create ``catalog.schema`` when it is missing."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {qualified(catalog, schema)}")


def qualified(*parts: str) -> str:
    """Back-quoted multi-part name."""
    return ".".join(f"`{p}`" for p in parts if p)


def write_table(df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Append to or overwrite a managed table, creating it when missing."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    if mode == "overwrite":
        # Readers planned before the overwrite must not keep the replaced file listing.
        df.sparkSession.catalog.refreshTable(name)


def replace_table(df: DataFrame, name: str) -> str:
    """Replace the contents of table ``name`` in one step, creating it when missing.

    The rows are first written to a folder of their own, then the table switches to it by one change in
    the catalog. A reader sees the old or the new contents, never neither; one that started before goes on
    with the old files, which stay. A failed write leaves the table as it is. Returns the new folder.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "tables")
    df.write.parquet(folder)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    else:
        spark.catalog.createTable(name, path=folder, source="parquet")
    spark.catalog.refreshTable(name)
    return folder


def sample_table(spark: SparkSession, source: DataFrame, target: str, n: int = 1000) -> DataFrame:
    """Create ``target`` holding at most ``n`` rows of ``source`` unless it already exists.

    ``limit`` runs a local limit in every task and one global limit over at most
    ``n * tasks`` rows, so the cost does not grow with the source.
    """
    if not spark.catalog.tableExists(target):
        write_table(source.limit(n), target, mode="errorifexists")
    return spark.read.table(target)


def insert_typed(df: DataFrame, table: str, overwrite: bool = True) -> None:
    """Insert into an existing table by position; values are cast to the table's column types.

    The caller supplies the conversion (safe or strict) in ``df``; this only casts by position so
    narrow types such as SMALLINT are respected.
    """
    target = df.sparkSession.read.table(table).schema
    cols = [F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)]
    df.select(*cols).write.insertInto(table, overwrite=overwrite)
