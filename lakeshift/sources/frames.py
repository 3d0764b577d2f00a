"""Moving between pandas, Spark and the pandas API on Spark."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_pandas(spark: SparkSession, pdf: pd.DataFrame, schema: T.StructType | str | None = None
                ) -> DataFrame:
    """A Spark DataFrame from a local pandas frame (Arrow transfer when enabled)."""
    return spark.createDataFrame(pdf, schema=schema)


def as_pandas_api(df: DataFrame, index_col: str | list[str] | None = None):
    """The same data as a distributed pandas-on-Spark frame; the index becomes key columns."""
    return df.pandas_api(index_col=index_col)


def to_pandas(df: DataFrame, max_rows: int) -> pd.DataFrame:
    """Collect a small result to pandas, refusing results larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).toPandas()
    if len(rows) > max_rows:
        raise ValueError(f"result has more than {max_rows} rows; aggregate before collecting")
    return rows
