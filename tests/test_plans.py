"""Physical-plan properties: no Python on executors outside model calls, filters and column
pruning at the scan, partial aggregation before shuffles."""

from __future__ import annotations

import pytest

from lakeshift.operators import spend
from lakeshift.plans import catalog, evaluation, flights, migration, notebooks, parity, ridership
from lakeshift.sources.tables import load

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

JOBS = [
    flights.flights_delay_classification, flights.carrier_delay_report,
    flights.flights_safe_numeric_cast, flights.flights_null_counts, flights.flights_profile,
    ridership.ridership_line_daytype_stats, ridership.ridership_top_stations,
    ridership.ridership_legacy_cast_compare, parity.ab_table_diff, parity.table_checksum,
    catalog.location_prefix_coverage, catalog.direct_read_mode, catalog.federation_summary,
    catalog.job_policy_violations, evaluation.eval_summary, evaluation.eval_grading_prompts,
    notebooks.notebook_ansi_sites, notebooks.notebook_changed_lines,
    notebooks.notebook_remap_by_path_mapping, notebooks.notebook_readiness_summary,
    migration.migration_change_coverage, migration.migration_execution_coverage,
]


def _plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_on_executors(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(flights.flights_select_where(spark, sf001))
    assert "PushedFilters: [IsNotNull(UniqueCarrier), IsNotNull(Year), EqualTo(UniqueCarrier," \
        in plan
    assert "ReadSchema: struct<Year:int,Month:int,DayofMonth:int,UniqueCarrier:string," \
        "FlightNum:int,ArrDelay:string,Origin:string,Dest:string>" in plan
    summary = _plan(flights.flights_delay_classification(spark, sf001).filter(
        "ArrTime IS NOT NULL AND ArrTime <> 'ArrTime'").groupBy("UniqueCarrier").count())
    assert "Not(EqualTo(ArrTime,ArrTime))" in summary


def test_aggregations_are_partial_before_the_shuffle(spark, sf001):
    plan = _plan(flights.carrier_delay_report(spark, sf001))
    assert plan.count("partial_count") >= 1
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_spend_filter_reaches_the_scan(spark, sf001):
    plan = _plan(spend.spend_alerts(load(spark, sf001, "usage_records"), evaluation.SPEND_AS_OF))
    assert "GreaterThan(ts," in plan and "LessThanOrEqual(ts," in plan
