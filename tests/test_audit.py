"""Catalog, storage and policy audits on made-up inventories that hit every branch."""

from __future__ import annotations

from lakeshift.operators import audit

TABLES = ("full_name string, catalog string, schema_name string, table_name string, "
          "provider string, location string, metadata_location string, metadata_text string, "
          "metadata_error string, read_error string, catalog_sync_name string, "
          "auto_refresh_status string")

D = "abfss://c1@acct1.dfs.core.windows.net"
B = "abfss://c2@acct2.blob.core.windows.net"
# Made-up inventory rows for the test; one of each kind of reference and failure.
ROWS = [
    ("x.s.dfs", "x", "s", "dfs", "iceberg", f"{D}/t/dfs", f"{D}/t/dfs/m.json",
     '{"status":"success","files":["abfss://c1@acct1.dfs.core.windows.net/d/1.parquet"]}',
     None, None, "sync", "ok"),
    ("x.s.blob", "x", "s", "blob", "ICEBERG", f"{B}/t/blob", f"{B}/t/blob/m.json",
     '{"status": "success", "f": "abfss://c2@acct2.blob.core.windows.net/d"}', None, None,
     "", "ok"),
    ("x.s.mixed", "x", "s", "mixed", "iceberg", f"{D}/t/mixed", f"{D}/t/mixed/m.json",
     '"@acct1.blob.core.windows.net" "@acct1.dfs.core.windows.net"', None, "boom", "s",
     "ERROR: invalid token"),
    ("x.s.rel", "x", "s", "rel", "delta", f"{D}/t/rel", "s3://bucket/other/m.json",
     '{"files":["data/1.parquet"]}', None, None, None, "INVALID"),
    ("x.s.unread", "x", "s", "unread", "iceberg", f"{D}/t/un read", f"{D}/t/un read/m.json",
     None, "no metadata", None, "s", None),
    ("x.information_schema.t", "x", "INFORMATION_SCHEMA", "t", None, None, None, None, None,
     None, None, None),
]
LOCS = [("dfs_root", f"{D}/"), ("blob_root", "abfss://c2@acct2.blob.core.windows.net/t"),
        ("deep", f"{D}/t/dfs/deeper"), ("nothing", None)]


def _df(spark):
    return (spark.createDataFrame(ROWS, TABLES),
            spark.createDataFrame(LOCS, "name string, url string"))


def test_endpoint_audit(spark):
    t, l = _df(spark)
    got = {r["full_name"]: (r["data_file_endpoint"], r["affected"], r["blob_covered"],
                            r["resolved"]) for r in audit.endpoint_audit(t, l).collect()}
    assert got == {
        "x.s.dfs": ("dfs", False, None, None),
        "x.s.blob": ("blob", True, True, True),
        "x.s.mixed": ("mixed", True, False, False),
        "x.s.unread": ("unreadable", False, None, None),
    }
    keyed = {r["full_name"]: r["resolved"]
             for r in audit.endpoint_audit(t, l, ["acct1"]).collect()}
    assert keyed["x.s.mixed"] is True


def test_prefix_coverage(spark):
    t, l = _df(spark)
    got = {(r["prefix"], r["variant"]): (r["status"], r["matching"])
           for r in audit.prefix_coverage(t, l).collect()}
    assert got[(f"{D}/", "as_is")] == ("PASS", ["deep", "dfs_root"])
    assert got[("abfss://c1@acct1.blob.core.windows.net/", "blob_twin")] == ("WARN", [])
    assert got[(f"{B}/", "as_is")] == ("PASS", ["blob_root"])
    assert len(got) == 3


def test_read_mode_reasons(spark):
    t, l = _df(spark)
    got = {r["full_name"]: (r["mode"], r["reasons"]) for r in audit.read_mode(t, l).collect()}
    assert got["x.s.dfs"] == ("direct", [])
    assert got["x.s.blob"] == ("fallback", ["blob_endpoint"])
    assert got["x.s.rel"] == ("fallback", ["not_iceberg", "metadata_outside_table_path"])
    assert got["x.s.unread"] == ("fallback", ["bad_uri_characters"])
    assert got["x.information_schema.t"] == (
        "fallback", ["not_iceberg", "metadata_outside_table_path", "unsupported_scheme",
                     "unauthorized_path"])


def test_sync_and_metadata_checks(spark):
    t, _ = _df(spark)
    sync = {r["full_name"]: r["status"] for r in audit.sync_checks(t).collect()}
    assert sync == {"x.s.dfs": "PASS", "x.s.blob": "FAIL_NO_SYNC", "x.s.mixed": "FAIL_SYNC_ERROR",
                    "x.s.rel": "FAIL_NO_SYNC", "x.s.unread": "PASS"}
    meta = {r["full_name"]: r["status"] for r in audit.metadata_checks(t).collect()}
    assert meta["x.s.dfs"] == "PASS" and meta["x.s.blob"] == "FAIL"
    assert meta["x.s.unread"] == "FAIL"


def test_federation_summary(spark):
    t, l = _df(spark)
    s = audit.federation_summary(t, audit.endpoint_audit(t, l)).first()
    assert (s["schemas"], s["tables"], s["readable"], s["metadata_failed"], s["affected"],
            s["unresolved"], s["to_fix"], s["passed"]) == (1, 5, 4, 1, 2, 1, ["acct1/c1"], False)


def test_policy(spark):
    # Made-up bundle jobs for the test.
    jobs = spark.createDataFrame(
        [("flights_ok", None, {"owner": "a"}), ("bad", "Flights_x", None),
         ("empty", "", {}), ("spaced", " flights_y", {"env": "dev"}),
         ("bad", "Flights_x", None)],
        "job_key string, name string, tags map<string,string>")
    v = sorted((r["job_key"], r["level"]) for r in audit.policy_violations(jobs).collect())
    assert v == [("bad", "deny"), ("bad", "warn"), ("empty", "deny"), ("spaced", "deny")]
    msg = {(r["job_key"], r["level"]): r["message"] for r in
           audit.policy_violations(jobs).collect()}
    assert msg[("bad", "deny")] == \
        "job 'bad' must have a name starting with 'flights_' (got 'Flights_x')"
    gate = audit.policy_gate(jobs, audit.policy_violations(jobs)).first()
    assert (gate["jobs"], gate["denies"], gate["warns"], gate["passed"]) == (4, 3, 1, False)


def test_status_rules(spark):
    integ = spark.createDataFrame([("a", "ICEBERG_REST", "true"), ("b", "OTHER", "true"),
                                   ("c", "ICEBERG_REST", "false"), ("d", None, None)],
                                  "name string, type string, enabled string")
    props = spark.createDataFrame(
        [("a", "ENABLED", "false"), ("a", "CATALOG_SOURCE", "GLUE"),
         ("a", "REST_AUTHENTICATION", "TYPE=BEARER"), ("a", "REST_CONFIG", "uri=/api"),
         ("a", "REST_CONFIG", "uri=/api/2.1/unity-catalog/iceberg-rest"), ("a", "OTHER", "x")],
        "integration string, property string, property_value string")
    vols = spark.createDataFrame([("v1", "false"), ("v2", "true")],
                                 "name string, allow_writes string")
    got = [r["status"] for r in audit.integration_checks(integ, props, vols).collect()]
    assert got == ["PASS", "WARN", "FAIL", "PASS", "FAIL", "FAIL", "WARN", "FAIL", "PASS",
                   "PASS", "WARN", "PASS"]


def test_match_by_path(spark):
    t = spark.createDataFrame(
        [("hive_metastore.A.t", "hive_metastore", "s", "t", None, "/p/1", None, None, None,
          None, None, None),
         ("lakehouse.a.T", "lakehouse", "s", "t", None, "/p/1", None, None, None, None, None,
          None),
         ("lakehouse.a.t2", "lakehouse", "s", "t2", None, "/p/1/", None, None, None, None, None,
          None)], TABLES)
    got = [tuple(r) for r in audit.match_by_path(t).collect()]
    assert got == [("hive_metastore.a.t", "lakehouse.a.t", "/p/1")]


def test_policy_gate_blocks_deployment(spark, sf001):
    import pytest
    from lakeshift.plans import catalog
    gate = catalog.job_policy_report(spark, sf001).first()
    if not gate["passed"]:
        with pytest.raises(catalog.DeploymentBlocked):
            catalog.job_policy_gate(spark, sf001)
