"""Lenient (pre-ANSI) semantics for casts and arithmetic, scoped to one projection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def with_legacy_semantics(df: DataFrame, exprs: Mapping[str, Column],
                          extra_conf: Mapping[str, str] | None = None) -> DataFrame:
    """Add ``exprs`` to ``df`` with ANSI mode off, then restore the session's settings.

    Spark fixes a cast's evaluation mode when the plan is analysed, so the returned DataFrame
    keeps the lenient behaviour (overflow wraps, malformed text is NULL) after the setting is
    restored. ``extra_conf`` can switch further legacy flags (for example the date parser) in
    the same scope.
    """
    spark = df.sparkSession
    conf = {"spark.sql.ansi.enabled": "false", **(extra_conf or {})}
    saved = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        out = df.withColumns(dict(exprs))
        out.schema  # analyse now, while the lenient settings are in force
        return out
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
