"""Jobs whose result SQL can state exactly, compared with that SQL run in DuckDB over the same
tables, at sf0.01 and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from lakeshift.plans import catalog, evaluation, flights, notebooks, parity, ridership

CASES = [
    (flights.flights_delay_summary, flights.DELAY_SUMMARY_SQL),
    (flights.flights_delay_classification, flights.DELAY_CLASSIFICATION_SQL),
    (flights.flights_with_recorded_cause, flights.RECORDED_CAUSE_SQL),
    (flights.flights_select_where, flights.SELECT_WHERE_SQL),
    (flights.flights_header_quarantine, flights.HEADER_QUARANTINE_SQL),
    (flights.carrier_delay_report, flights.CARRIER_DELAY_REPORT_SQL),
    (flights.flights_with_carrier_name, flights.WITH_CARRIER_NAME_SQL),
    (flights.flights_count_by_carrier_name, flights.COUNT_BY_CARRIER_NAME_SQL),
    (flights.flights_counts_with_carrier, flights.COUNTS_WITH_CARRIER_SQL),
    (flights.flights_safe_numeric_cast, flights.SAFE_NUMERIC_CAST_SQL),
    (flights.flights_safe_dates, flights.SAFE_DATES_SQL),
    (flights.flights_safe_division, flights.SAFE_DIVISION_SQL),
    (flights.flights_typed_insert, flights.TYPED_INSERT_SQL),
    (flights.flights_null_counts, flights.NULL_COUNTS_SQL),
    (flights.flights_profile, flights.PROFILE_SQL),
    (flights.flights_summary_refresh, flights.DELAY_SUMMARY_SQL),
    (ridership.ridership_calendar_features, ridership.CALENDAR_FEATURES_SQL),
    (ridership.ridership_line_daytype_stats, ridership.LINE_DAYTYPE_STATS_SQL),
    (ridership.ridership_station_year_average, ridership.STATION_YEAR_AVERAGE_SQL),
    (ridership.ridership_yearly_totals, ridership.YEARLY_TOTALS_SQL),
    (ridership.ridership_line_means, ridership.LINE_MEANS_SQL),
    (ridership.ridership_profile, ridership.PROFILE_SQL),
    (ridership.ridership_top_stations, ridership.TOP_STATIONS_SQL),
    (ridership.ridership_preview, ridership.PREVIEW_SQL),
    (ridership.ridership_legacy_cast_compare, ridership.LEGACY_CAST_COMPARE_SQL),
    (parity.ab_missing_rows, parity.MISSING_ROWS_SQL),
    (parity.ab_table_diff, parity.TABLE_DIFF_SQL),
    (parity.ab_parity_verdict, parity.PARITY_VERDICT_SQL),
    (parity.ab_value_changes, parity.VALUE_CHANGES_SQL),
    (parity.ab_null_count_compare, parity.NULL_COUNT_COMPARE_SQL),
    (catalog.storage_uri_parts, catalog.STORAGE_URI_PARTS_SQL),
    (catalog.location_prefix_coverage, catalog.PREFIX_COVERAGE_SQL),
    (catalog.blob_endpoint_audit, catalog.BLOB_ENDPOINT_AUDIT_SQL),
    (catalog.federation_summary, catalog.FEDERATION_SUMMARY_SQL),
    (catalog.direct_read_mode, catalog.DIRECT_READ_MODE_SQL),
    (catalog.catalog_sync_checks, catalog.SYNC_CHECKS_SQL),
    (catalog.catalog_metadata_checks, catalog.METADATA_CHECKS_SQL),
    (catalog.catalog_integration_impact, catalog.INTEGRATION_IMPACT_SQL),
    (catalog.path_matched_mapping, catalog.PATH_MATCHED_MAPPING_SQL),
    (catalog.job_policy_violations, catalog.POLICY_VIOLATIONS_SQL),
    (catalog.job_policy_report, catalog.POLICY_GATE_SQL),
    (evaluation.spend_alerts, evaluation.SPEND_ALERTS_SQL),
    (evaluation.spend_overrun_episodes, evaluation.OVERRUN_EPISODES_SQL),
    (evaluation.eval_grade_parse, evaluation.GRADE_PARSE_SQL),
    (evaluation.eval_summary, evaluation.SUMMARY_SQL),
    (evaluation.eval_score_bands, evaluation.SCORE_BANDS_SQL),
    (evaluation.eval_grading_prompts, evaluation.GRADING_PROMPTS_SQL),
    (notebooks.notebook_sources_ingest, notebooks.SOURCES_INGEST_SQL),
    (flights.flights_ingest_validation, flights.INGEST_VALIDATION_SQL),
    (flights.flights_expectation_report, flights.EXPECTATIONS_SQL),
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(sql, folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    df = job(spark, d)
    cols, want = _duck(sql, d)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert _sorted(df.collect()) == _sorted(want)
