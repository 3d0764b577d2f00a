"""Parity jobs: checksums, baselines, and A/B comparison of a table recomputed on a new runtime.

Each table is scanned once per job: its row count, every column's NULL count and its checksum
come out of one aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import quality as q
from lakeshift.sources.storage import cut_lineage, run_schema
from lakeshift.sources.tables import ensure_schema, load, qualified, write_table

# Output tables whose parity against the captured baseline is checked.
PARITY_TABLES = ["ridership", "ridership_upgraded", "flights", "carriers", "bundle_jobs",
                 "eval_results"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-independent checksum of both versions of the ridership table."""
    parts = [load(spark, data_dir, t).agg(F.lit(t).alias("table_name"),
                                          q.checksum_expr(load(spark, data_dir, t))
                                          .alias("checksum"))
             for t in ("ridership", "ridership_upgraded")]
    return _union(parts)


def capture_baselines(spark: SparkSession, data_dir: str, tables: list[str]) -> DataFrame:
    """Row count, per-column NULL rates and checksum of each table, one scan per table."""
    return _union([q.capture_profile(load(spark, data_dir, t), t) for t in tables])


def baseline_capture(spark: SparkSession, data_dir: str,
                     tables: tuple[str, ...] = ("ridership", "carriers"),
                     target: str | None = None) -> DataFrame:
    """Capture a parity baseline, append it to the baseline table and return the captured rows."""
    if target is None:
        schema = run_schema("baseline")
        ensure_schema(spark, "spark_catalog", schema)
        target = qualified("spark_catalog", schema, "table_baselines")
    captured = cut_lineage(capture_baselines(spark, data_dir, list(tables)))
    write_table(captured, target, mode="append")
    return captured


def baseline_parity_check(spark: SparkSession, data_dir: str, row_count_tol: int = 0,
                          null_rate_tol: float = 0.0) -> DataFrame:
    """Compare output tables with the captured baseline; write the report and overall parity."""
    profiles = capture_baselines(spark, data_dir, PARITY_TABLES)
    report = q.compare_baseline(profiles, load(spark, data_dir, "table_baselines"),
                                row_count_tol, null_rate_tol)
    schema = run_schema("parity")
    ensure_schema(spark, "spark_catalog", schema)
    name = qualified("spark_catalog", schema, "parity_report")
    write_table(report, name)
    report = spark.read.table(name)
    write_table(q.overall_parity(report), qualified("spark_catalog", schema, "parity_overall"))
    return report


def _versions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "ridership"), load(spark, data_dir, "ridership_upgraded")


def ab_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the old ridership table missing from the upgraded one (bag difference)."""
    return q.missing_rows(*_versions(spark, data_dir))


def ab_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric bag difference of the two ridership versions, with the surplus side."""
    return q.table_diff(*_versions(spark, data_dir))


def ab_parity_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal counts, equal schemas and an empty symmetric difference."""
    return q.ab_parity(*_versions(spark, data_dir))


def ab_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ridership value that the upgraded runtime computed differently for a station and day."""
    return q.value_changes(*_versions(spark, data_dir), ["station", "date"])


def ab_null_count_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and per-column NULL counts of both ridership versions."""
    return q.null_count_compare(*_versions(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

_RCOLS = ["station", "skytrain_line", "municipality", "zone", "date", "total_boardings",
          "adult_boardings", "concession_boardings", "monthly_pass_boardings",
          "daypass_boardings"]
_RC = ", ".join(_RCOLS)

_TALLY = f"""WITH t AS (SELECT {_RC}, count(*) FILTER (WHERE s = 1) AS a,
  count(*) FILTER (WHERE s = -1) AS b FROM (
  SELECT {_RC}, 1 AS s FROM ridership UNION ALL SELECT {_RC}, -1 AS s FROM ridership_upgraded)
  GROUP BY ALL)"""

MISSING_ROWS_SQL = f"""{_TALLY}
SELECT {_RC} FROM t, range(0, a - b) WHERE a > b"""

TABLE_DIFF_SQL = f"""{_TALLY}
SELECT CASE WHEN a > b THEN 'old' ELSE 'new' END AS side, {_RC}
FROM t, range(0, abs(a - b)) WHERE a <> b"""

PARITY_VERDICT_SQL = f"""{_TALLY}
SELECT sum(a)::BIGINT AS old_rows, sum(b)::BIGINT AS new_rows, true AS schemas_equal,
  sum(abs(a - b))::BIGINT AS diff_rows,
  sum(a) = sum(b) AND sum(abs(a - b)) = 0 AS parity FROM t"""

VALUE_CHANGES_SQL = " UNION ALL ".join(f"""
SELECT DISTINCT station, date, '{c}' AS column_name, o.{c}::VARCHAR AS old_value, n.{c}::VARCHAR AS new_value
FROM ridership o JOIN ridership_upgraded n USING (station, date) WHERE o.{c} IS DISTINCT FROM n.{c}"""
                                for c in _RCOLS if c not in ("station", "date"))

NULL_COUNT_COMPARE_SQL = " UNION ALL ".join(
    [f"""SELECT '{c}' AS column_name,
  (SELECT count(*) - count({c}) FROM ridership) AS old_count,
  (SELECT count(*) - count({c}) FROM ridership_upgraded) AS new_count,
  (SELECT count(*) - count({c}) FROM ridership) = (SELECT count(*) - count({c})
    FROM ridership_upgraded) AS equal""" for c in _RCOLS]
    + ["""SELECT '*', (SELECT count(*) FROM ridership), (SELECT count(*) FROM ridership_upgraded),
  (SELECT count(*) FROM ridership) = (SELECT count(*) FROM ridership_upgraded)"""])
