"""General relational building blocks used by the domain jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, cols: Sequence[str], predicate: Column) -> DataFrame:
    """Projection with a filter; the predicate and the projection reach the scan."""
    return df.filter(predicate).select(*cols)


def count_by_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                       label: str, out: str = "count") -> DataFrame:
    """Inner join of a fact to a dimension, counted per dimension label.

    The fact is counted per key before the join, so only one row per key crosses it.
    """
    per_key = fact.groupBy(fact_key).agg(F.count(F.lit(1)).alias("_n")) \
        .filter(F.col(fact_key).isNotNull())
    j = per_key.join(dim, per_key[fact_key] == dim[dim_key], "inner")
    return j.groupBy(label).agg(F.sum("_n").cast("bigint").alias(out))


def annotate_counts(fact: DataFrame, notes: DataFrame, key: str, out: str = "count"
                    ) -> DataFrame:
    """Rows per key, left-joined to the notes of that key (keys without notes keep NULLs)."""
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return per_key.join(notes, key, "left")


def lookup(df: DataFrame, dim: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join to a dimension. Spark broadcasts the dimension when its measured size is under
    the broadcast threshold and shuffles both sides otherwise."""
    return df.join(dim, df[left_key] == dim[right_key], "left")


def explode_rows(df: DataFrame, array: Column | str, alias: str, *keep) -> DataFrame:
    """One row per element of ``array``, keeping the columns ``keep``.

    ``explode_outer`` plus a NULL filter instead of ``explode``: for ``explode`` the optimizer
    infers a non-empty-array filter and pushes it below the projections that build the array,
    which would compute the array twice.
    """
    return df.select(*keep, F.explode_outer(array).alias(alias)) \
        .filter(F.col(alias).isNotNull())
