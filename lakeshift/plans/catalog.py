"""Catalog federation, storage coverage and deployment-policy jobs over inventory tables.

Each job takes the session and the folder holding ``catalog_tables``, ``storage_locations`` and
``bundle_jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.operators import audit
from lakeshift.sources.tables import load

# The federated catalog the storage checks look at.
FEDERATED_CATALOG = "ext_iceberg"


def federated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rows of the federated catalog, repeated identical rows once."""
    return audit.dedupe_scope(load(spark, data_dir, "catalog_tables"), FEDERATED_CATALOG)


def storage_uri_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root prefix, container, account and endpoint of each federated table's metadata URI."""
    return audit.storage_uri_parts(federated_tables(spark, data_dir))


def location_prefix_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether external locations cover every storage root, as written and as its blob twin."""
    return audit.prefix_coverage(federated_tables(spark, data_dir),
                                 load(spark, data_dir, "storage_locations"))


def blob_endpoint_audit(spark: SparkSession, data_dir: str,
                        keyed_accounts: tuple[str, ...] = ()) -> DataFrame:
    """Per federated table: data-file endpoint class, blob impact and whether it is resolved."""
    return audit.endpoint_audit(federated_tables(spark, data_dir),
                                load(spark, data_dir, "storage_locations"), keyed_accounts)


def federation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health summary of the federated catalog."""
    tables = federated_tables(spark, data_dir)
    audited = audit.endpoint_audit(tables, load(spark, data_dir, "storage_locations"))
    return audit.federation_summary(tables, audited)


def direct_read_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct read or fallback per federated table, with every reason for a fallback."""
    return audit.read_mode(federated_tables(spark, data_dir),
                           load(spark, data_dir, "storage_locations"))


def catalog_sync_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog sync health per federated table."""
    return audit.sync_checks(federated_tables(spark, data_dir))


def catalog_metadata_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each federated table's metadata information reports success."""
    return audit.metadata_checks(federated_tables(spark, data_dir))


def catalog_integration_impact(spark: SparkSession, data_dir: str, rest_path: str = audit.REST_PATH) -> DataFrame:
    """Each catalog integration's status, its problems and how many federated tables sync through it."""
    return audit.integration_impact(load(spark, data_dir, "catalog_integrations"), federated_tables(spark, data_dir), rest_path)


def path_matched_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy-to-new table mapping verified by equal storage paths."""
    return audit.match_by_path(load(spark, data_dir, "catalog_tables"))


def job_policy_violations(spark: SparkSession, data_dir: str, prefix: str = "flights_"
                          ) -> DataFrame:
    """Deny and warn messages for bundle jobs breaking the naming and tagging policy."""
    return audit.policy_violations(load(spark, data_dir, "bundle_jobs"), prefix)


class DeploymentBlocked(RuntimeError):
    """A bundle job has a deny violation."""


def job_policy_gate(spark: SparkSession, data_dir: str, prefix: str = "flights_",
                    report_only: bool = False) -> DataFrame:
    """Whether the bundle may deploy; a deny violation raises, unless only the report is asked for."""
    jobs = load(spark, data_dir, "bundle_jobs")
    gate = audit.policy_gate(jobs, audit.policy_violations(jobs, prefix))
    if not report_only and not gate.first()["passed"]:
        raise DeploymentBlocked("bundle has jobs that violate the deployment policy")
    return gate


def job_policy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployment decision and its counts, without blocking anything."""
    return job_policy_gate(spark, data_dir, report_only=True)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

INTEGRATION_IMPACT_SQL = """
WITH p AS (SELECT name, unnest(properties) AS p FROM catalog_integrations),
found AS (
  SELECT name, 'enabled' AS problem, 'FAIL' AS status FROM catalog_integrations WHERE enabled = 'false'
  UNION SELECT name, 'type', 'WARN' FROM catalog_integrations WHERE type <> 'ICEBERG_REST'
  UNION SELECT name, p.property, 'FAIL' FROM p WHERE (p.property = 'ENABLED' AND p.property_value = 'false')
    OR (p.property = 'CATALOG_SOURCE' AND p.property_value <> 'ICEBERG_REST')
    OR (p.property = 'REST_CONFIG' AND NOT contains(p.property_value, 'catalog/iceberg-rest'))
  UNION SELECT name, p.property, 'WARN' FROM p
    WHERE p.property = 'REST_AUTHENTICATION' AND contains(p.property_value, 'BEARER')),
n AS (SELECT name FROM catalog_integrations UNION
  SELECT catalog_sync_name FROM catalog_tables WHERE catalog = 'ext_iceberg' AND catalog_sync_name <> '')
SELECT name AS integration,
  CASE WHEN name NOT IN (SELECT name FROM catalog_integrations) THEN 'MISSING'
    ELSE coalesce((SELECT min(status) FROM found f WHERE f.name = n.name), 'PASS') END AS status,
  coalesce((SELECT list(DISTINCT problem ORDER BY problem) FROM found f WHERE f.name = n.name), []) AS problems,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_tables) t
    WHERE catalog = 'ext_iceberg' AND catalog_sync_name = n.name) AS tables FROM n"""

_SCOPE = "(SELECT DISTINCT * FROM catalog_tables WHERE catalog = 'ext_iceberg')"
_ACCT = r"abfss://([^@]+)@([^.]+)\.(blob|dfs)\.core\.windows\.net"

STORAGE_URI_PARTS_SQL = f"""SELECT full_name,
  CASE WHEN regexp_matches(metadata_location, '^abfss://[^/]+/')
    THEN regexp_extract(metadata_location, '^(abfss://[^/]+/)', 1) END AS root_prefix,
  CASE WHEN regexp_matches(metadata_location, '{_ACCT}')
    THEN regexp_extract(metadata_location, '{_ACCT}', 1) ELSE 'unknown' END AS container,
  CASE WHEN regexp_matches(metadata_location, '{_ACCT}')
    THEN regexp_extract(metadata_location, '{_ACCT}', 2) ELSE 'unknown' END AS storage_account,
  CASE WHEN regexp_matches(metadata_location, '{_ACCT}')
    THEN regexp_extract(metadata_location, '{_ACCT}', 3) ELSE 'unknown' END AS endpoint
FROM {_SCOPE} WHERE starts_with(metadata_location, 'abfss://')"""

PREFIX_COVERAGE_SQL = f"""WITH roots AS (SELECT DISTINCT
    regexp_extract(metadata_location, '^(abfss://[^/]+/)', 1) AS root
  FROM {_SCOPE} WHERE starts_with(metadata_location, 'abfss://')
    AND regexp_matches(metadata_location, '^abfss://[^/]+/')),
w AS (SELECT root AS prefix, 'as_is' AS variant FROM roots
  UNION ALL SELECT replace(root, '.dfs.core.windows.net', '.blob.core.windows.net'), 'blob_twin'
  FROM roots WHERE replace(root, '.dfs.core.windows.net', '.blob.core.windows.net') <> root)
SELECT prefix, variant,
  CASE WHEN count(l.name) > 0 THEN 'PASS' WHEN variant = 'as_is' THEN 'FAIL' ELSE 'WARN' END
    AS status,
  coalesce(list_sort(list_distinct(list(l.name) FILTER (WHERE l.name IS NOT NULL))), [])
    AS matching
FROM w LEFT JOIN storage_locations l ON l.url IS NOT NULL
  AND (starts_with(w.prefix, l.url) OR starts_with(l.url, w.prefix))
GROUP BY prefix, variant"""

_AUDIT = f"""WITH t AS (SELECT full_name, metadata_location, metadata_text,
    CASE WHEN regexp_matches(metadata_location, '{_ACCT}')
      THEN regexp_extract(metadata_location, '{_ACCT}', 1) ELSE 'unknown' END AS container,
    CASE WHEN regexp_matches(metadata_location, '{_ACCT}')
      THEN regexp_extract(metadata_location, '{_ACCT}', 2) ELSE 'unknown' END AS storage_account,
    len(regexp_extract_all(metadata_text, '@[^.]+\\.blob\\.core\\.windows\\.net')) AS nb,
    len(regexp_extract_all(metadata_text, '@[^.]+\\.dfs\\.core\\.windows\\.net')) AS nd
  FROM {_SCOPE} WHERE starts_with(metadata_location, 'abfss://')),
c AS (SELECT *, CASE WHEN metadata_text IS NULL THEN 'unreadable'
    WHEN nb > 0 AND nd > 0 THEN 'mixed' WHEN nb > 0 THEN 'blob' WHEN nd > 0 THEN 'dfs'
    ELSE 'relative' END AS data_file_endpoint FROM t),
a AS (SELECT *, contains(metadata_location, '.blob.core.windows.net')
    OR data_file_endpoint IN ('blob', 'mixed') AS affected,
  'abfss://' || container || '@' || storage_account || '.blob.core.windows.net/' AS b FROM c),
audit AS (SELECT full_name, container, storage_account, data_file_endpoint, affected,
  CASE WHEN affected THEN EXISTS (SELECT 1 FROM storage_locations l WHERE l.url IS NOT NULL
    AND (starts_with(b, l.url) OR starts_with(l.url, b))) END AS blob_covered
  FROM a)"""

BLOB_ENDPOINT_AUDIT_SQL = _AUDIT + """
SELECT *, blob_covered AS resolved FROM audit"""

FEDERATION_SUMMARY_SQL = _AUDIT + f""",
s AS (SELECT * FROM {_SCOPE} WHERE lower(schema_name) <> 'information_schema')
SELECT count(DISTINCT schema_name) AS schemas, count(DISTINCT s.full_name) AS tables,
  count(DISTINCT s.full_name) FILTER (WHERE read_error IS NULL) AS readable,
  count(DISTINCT s.full_name) FILTER (WHERE metadata_error IS NOT NULL) AS metadata_failed,
  count(DISTINCT s.full_name) FILTER (WHERE affected) AS affected,
  count(DISTINCT s.full_name) FILTER (WHERE affected AND NOT blob_covered) AS unresolved,
  coalesce(list_sort(list_distinct(list(storage_account || '/' || container)
    FILTER (WHERE affected AND NOT blob_covered))), []) AS to_fix,
  NOT coalesce(bool_or(read_error IS NOT NULL OR metadata_error IS NOT NULL), false) AS passed
FROM s LEFT JOIN audit USING (full_name)"""

DIRECT_READ_MODE_SQL = f"""WITH t AS (SELECT *,
  list_filter([
    CASE WHEN coalesce(lower(provider) <> 'iceberg', true) THEN 'not_iceberg' END,
    CASE WHEN coalesce(regexp_matches(location, '[ %#?]'), false)
      OR coalesce(regexp_matches(metadata_location, '[ %#?]'), false)
      THEN 'bad_uri_characters' END,
    CASE WHEN coalesce(NOT starts_with(metadata_location, location || '/'), true)
      THEN 'metadata_outside_table_path' END,
    CASE WHEN coalesce(NOT (CASE WHEN strpos(metadata_location, '://') > 0
      THEN substr(metadata_location, 1, strpos(metadata_location, '://') - 1) END)
      IN ('s3', 's3a', 's3n', 'abfs', 'abfss', 'gs', 'r2', 'wasb', 'wasbs'), true)
      THEN 'unsupported_scheme' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM storage_locations l WHERE l.url IS NOT NULL
      AND starts_with(location, l.url)) THEN 'unauthorized_path' END,
    CASE WHEN coalesce(contains(metadata_location, '.blob.core.windows.net'), false)
      THEN 'blob_endpoint' END], lambda x: x IS NOT NULL) AS reasons
  FROM {_SCOPE})
SELECT full_name, CASE WHEN len(reasons) = 0 THEN 'direct' ELSE 'fallback' END AS mode, reasons
FROM t"""

SYNC_CHECKS_SQL = f"""SELECT full_name, CASE
  WHEN catalog_sync_name IS NULL OR catalog_sync_name = '' THEN 'FAIL_NO_SYNC'
  WHEN coalesce(contains(auto_refresh_status, 'invalid') OR contains(auto_refresh_status, 'error'),
    false) THEN 'FAIL_SYNC_ERROR' ELSE 'PASS' END AS status
FROM {_SCOPE} WHERE coalesce(schema_name <> 'INFORMATION_SCHEMA', true)"""

METADATA_CHECKS_SQL = f"""SELECT full_name, CASE WHEN coalesce(contains(metadata_text,
  '"status":"success"'), false) THEN 'PASS' ELSE 'FAIL' END AS status FROM {_SCOPE}"""

PATH_MATCHED_MAPPING_SQL = """WITH t AS (SELECT DISTINCT catalog, full_name, location
  FROM catalog_tables WHERE location IS NOT NULL)
SELECT DISTINCT lower(o.full_name) AS old_name, lower(n.full_name) AS new_name, o.location
FROM t o JOIN t n ON o.location = n.location
WHERE o.catalog = 'hive_metastore' AND n.catalog = 'lakehouse'"""

_VIOLATIONS = """WITH j AS (SELECT DISTINCT job_key, coalesce(name, job_key) AS name, tags IS NULL AS no_tags
  FROM bundle_jobs),
v AS (SELECT job_key, 'deny' AS level, 'job ''' || job_key
    || ''' must have a name starting with ''flights_'' (got ''' || name || ''')' AS message
  FROM j WHERE NOT starts_with(name, 'flights_')
  UNION ALL SELECT job_key, 'warn', 'job ''' || job_key
    || ''' has no tags — add tags for cost attribution and ownership' FROM j WHERE no_tags)"""

POLICY_VIOLATIONS_SQL = _VIOLATIONS + "\nSELECT * FROM v"

POLICY_GATE_SQL = _VIOLATIONS + """
SELECT (SELECT count(DISTINCT job_key) FROM bundle_jobs) AS jobs,
  count(*) FILTER (WHERE level = 'deny') AS denies,
  count(*) FILTER (WHERE level = 'warn') AS warns,
  count(*) FILTER (WHERE level = 'deny') = 0 AS passed FROM v"""
