"""Small column and table helpers shared by the corpus jobs."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.sources.storage import remove_own_folder, run_folder

WORD = r"[^\x20\x09-\x0D]+"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Number of words of `text`; none for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written as Parquet under the shared folder and read back.

    Later stages start from the files, so losing an executor repeats only the running stage. What the
    query shuffled is freed once the table is written, instead of filling the executors' disks until
    the session's next garbage collection.
    """
    return _written(df, run_folder(df.sparkSession, job))


@contextmanager
def stored_meanwhile(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """`df` like :func:`stored`, for a `with` block only: its files are removed after the block, so what is
    needed later is stored within it."""
    path = run_folder(df.sparkSession, job)
    try:
        yield _written(df, path)
    finally:
        remove_own_folder(df.sparkSession, path)


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
