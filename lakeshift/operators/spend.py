"""Spend alerts over billing records of interactive notebook compute."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _wall_clock(t: dt.datetime):
    """A time-zone-free timestamp literal (usage times carry no zone)."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def spend_alerts(usage: DataFrame, as_of: dt.datetime, days: int = 7,
                 threshold: float = 1000.0) -> DataFrame:
    """Per user and workspace over ``(as_of - days, as_of]``: spend, units and notebooks used,
    kept when spend is strictly above ``threshold``.

    Records delivered twice share a ``record_id`` and are identical, so they are removed by a
    hash-based distinct over the columns the alert needs (partial distinct before the shuffle,
    no sort). The time filter runs first and reaches the scan; the per-user totals then use
    partial aggregation, so a heavy user adds one partial row per task. Money is summed as a
    decimal so the result does not depend on row order.
    """
    start = as_of - dt.timedelta(days=days)
    window = usage.filter((F.col("ts") > _wall_clock(start)) & (F.col("ts") <= _wall_clock(as_of)))
    once = window.select("record_id", "user_email", "workspace_id", "notebook_path", "units",
                         "cost").distinct()
    money = "decimal(38,12)"
    totals = once.groupBy("user_email", "workspace_id").agg(
        F.sum(F.col("cost").cast(money)).alias("cost_d"),
        F.sum(F.col("units").cast(money)).alias("units_d"),
        F.array_sort(F.collect_set("notebook_path")).alias("paths"),
    )
    return (totals.filter(F.col("cost_d") > F.lit(threshold))
            .select("user_email", "workspace_id", F.col("cost_d").cast("double").alias("cost"),
                    F.col("units_d").cast("double").alias("units"),
                    F.size("paths").cast("bigint").alias("notebooks"), "paths"))


def overrun_episodes(usage: DataFrame, days: int = 7, threshold: float = 1000.0) -> DataFrame:
    """Per user and workspace, the unbroken runs of midnights at which ``spend_alerts`` would list them.

    A cost counts at the first midnight from its time on and stops counting ``days`` midnights later.
    So the spend only changes on those days: their changes are summed per day before they are shuffled
    by user, and a running total gives the spend from one change to the next. No day without a change
    is ever generated.
    """
    pair = ["user_email", "workspace_id"]
    once = usage.filter("cost IS NOT NULL").select("record_id", *pair, "ts", "cost").distinct()
    day = F.to_date("ts")
    first = F.when(F.col("ts") == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))
    cost = F.col("cost").cast("decimal(38,12)")
    moves = once.select(*pair, F.inline(F.array(F.struct(first.alias("day"), cost.alias("change")),
                                                F.struct(F.date_add(first, days).alias("day"), (-cost).alias("change")))))
    daily = moves.groupBy(*pair, "day").agg(F.sum("change").alias("change"))
    order = Window.partitionBy(*pair).orderBy("day")
    spans = daily.select(*pair, "day", F.sum("change").over(order).alias("spend"), F.lead("day").over(order).alias("until"))
    spans = spans.withColumn("over", F.col("spend") > F.lit(threshold))
    spans = spans.withColumn("episode", F.count_if(~F.col("over")).over(order)).filter("over")
    return spans.groupBy(*pair, "episode").agg(
        F.min("day").alias("first_day"), F.date_sub(F.max("until"), 1).alias("last_day"),
        F.sum(F.date_diff("until", "day")).cast("bigint").alias("days"),
        F.max("spend").cast("double").alias("peak_cost")).drop("episode")


def alert_notices(alerts: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """One notice per alert row: recipient, subject and a plain-text body."""
    body = F.format_string(
        "Your notebook compute in workspace %s cost %.2f over the %d days to %s "
        "(%.1f units, %d notebooks): %s",
        F.col("workspace_id").cast("string"), F.col("cost"), F.lit(days),
        F.lit(as_of.isoformat(sep=" ")), F.col("units"), F.col("notebooks"),
        F.array_join("paths", ", "))
    return alerts.select(F.col("user_email").alias("to"),
                         F.lit("High notebook spend").alias("subject"), body.alias("body"))


def deliver_notices(notices: DataFrame, outbox: str) -> None:
    """Deliver notices by writing them, one JSON line each, to the mail outbox folder.

    A mail relay picks the files up; writing is parallel and idempotent per run folder.
    """
    notices.write.mode("errorifexists").json(outbox)
