"""Where jobs keep the files they write: tables, stream checkpoints and review copies.

Jobs never invent a machine-local folder. They write under the shared folder the session names
in ``spark.checkpoint.dir``, the folder every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the session names for checkpoints; an error when it names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/lakeshift/{job}/{uuid.uuid4().hex}"


def run_schema(job: str) -> str:
    """A fresh, valid database name for the tables of one run of ``job``."""
    return f"{job}_{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder (survives executor loss)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/lakeshift/checkpoints")
    return df.checkpoint(eager=True)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder (through the cluster's file system, as Spark sees it)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run got from :func:`run_folder` and no longer needs."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream source needs a folder: a single file becomes its folder plus a name filter."""
    if is_directory(spark, path):
        return path, None
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder, name
