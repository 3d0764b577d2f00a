"""Daily series statistics: calendar features, grouped statistics, top-k, previews and pivots.

Grouped statistics use Spark's partial aggregation, so a station or line holding a large share of
the rows contributes one partial row per task to the shuffle. Top-k and previews use an ordered
limit, which Spark runs as a per-task top-k followed by a merge of at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``year``, ``month``, ``day_of_week`` (Monday = 0) and ``day_type`` (weekend on 5, 6).

    All four are NULL when the date is NULL.
    """
    d = F.col(date_col)
    dow = F.weekday(d).cast("bigint")
    return df.select(
        "*",
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        dow.alias("day_of_week"),
        F.when(dow.isin(5, 6), "weekend").when(dow.isNotNull(), "weekday").alias("day_type"),
    )


def group_stats(df: DataFrame, keys: Sequence[str], value: str, places: int = 0) -> DataFrame:
    """Per group: non-null ``count``, ``mean`` and exact ``median`` rounded half to even.

    The median comes from a value histogram instead of gathering each group's values: rows are
    first counted per (group, value), which spreads even a group holding a large share of the
    rows over many tasks, then a running count over each group's distinct values (a sorted,
    spillable window) finds the middle one or two values. Groups whose values are all NULL keep
    a row with count 0 and NULL statistics.
    """
    v = F.col(value)
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    c = F.when(F.col(value).isNotNull(), F.col("_c")).otherwise(0)
    running = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    h = hist.select(*keys, value, c.alias("_c"),
                    F.sum(c).over(running).alias("_cum"), F.sum(c).over(whole).alias("_n"))
    n = F.col("_n")
    # 1-based positions of the middle value(s): equal for an odd count, adjacent for an even one.
    lo = ((n + 1) - F.pmod(n + 1, F.lit(2))) / 2
    hi = (n - F.pmod(n, F.lit(2))) / 2 + 1

    def at(k: Column) -> Column:
        return F.max(F.when((F.col("_c") > 0) & (F.col("_cum") - F.col("_c") < k)
                            & (k <= F.col("_cum")), v))

    out = h.groupBy(*keys).agg(
        F.sum("_c").alias("count"),
        F.sum(v.cast("double") * F.col("_c")).alias("_s"),
        at(lo).alias("_lo"), at(hi).alias("_hi"))
    mean = F.when(F.col("count") > 0, F.col("_s") / F.col("count"))
    median = ((F.col("_lo").cast("decimal(38,1)") + F.col("_hi")) / 2).cast("double")
    return out.select(*keys, F.col("count").cast("bigint").alias("count"),
                      F.bround(mean, places).alias("mean"), F.bround(median, places)
                      .alias("median"))


def period_average(df: DataFrame, keys: Sequence[str], value: str, places: int = 0,
                   out: str = "avg_value", count_name: str = "days") -> DataFrame:
    """Per group: the mean rounded half away from zero and the number of rows; highest first."""
    return (df.groupBy(*keys)
            .agg(F.round(F.avg(value), places).alias(out), F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(out).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]))


def group_total(df: DataFrame, keys: Sequence[str | Column], value: str,
                out: str = "total") -> DataFrame:
    """Sum of non-null values per group (NULL when all are NULL)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(out))


def group_mean(df: DataFrame, keys: Sequence[str], value: str, out: str = "mean") -> DataFrame:
    """Mean of non-null values per group (NULL when none)."""
    return df.groupBy(*keys).agg(F.avg(value).alias(out))


def top_groups(df: DataFrame, keys: Sequence[str], value: str, k: int = 20,
               out: str = "mean") -> DataFrame:
    """The ``k`` groups with the highest mean, ranked 1..k; keys break ties in ascending order.

    Groups without a value are left out.
    """
    means = group_mean(df, keys, value, out).filter(F.col(out).isNotNull())
    order = [F.col(out).desc()] + [F.col(c).asc_nulls_first() for c in keys]
    top = means.orderBy(*order).limit(k)
    # The window sees at most k rows, so a single partition here is bounded.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *keys, out)


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a stated ascending order (NULLs first), numbered by ``rank``."""
    order = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *df.columns)


def pivot_mean(df: DataFrame, index: str, column: str, value: str,
               values: Sequence | None = None) -> DataFrame:
    """Matrix of means, ``index`` by ``column``; missing cells are NULL."""
    g = df.groupBy(index)
    p = g.pivot(column, list(values)) if values is not None else g.pivot(column)
    return p.avg(value)
