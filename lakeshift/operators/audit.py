"""Catalog, storage and job audits over inventory tables.

Prefix coverage ("does location U cover path P") is a non-equi condition. Rather than a nested
loop, each side's string is expanded into its prefixes and matched with an ordinary equi-join:
``P`` starts with ``U`` exactly when ``U`` is one of ``P``'s prefixes. Only prefixes as long as
some string of the other side are made, so short ones that all paths share never become join
keys. Both inputs may grow, and Spark chooses the join from the actual sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions import uris
from lakeshift.operators.relational import explode_rows


def dedupe_scope(tables: DataFrame, catalog: str) -> DataFrame:
    """Inventory rows of one catalog, repeated identical rows once."""
    return tables.filter(F.col("catalog") == catalog).dropDuplicates()


def _prefixes(df: DataFrame, col: str, out: str, others: DataFrame, other_col: str) -> DataFrame:
    """One row per prefix of ``col`` that is as long as some ``other_col`` of ``others``."""
    c = F.col(col)
    lengths = others.agg(F.collect_set(F.length(other_col)).alias("_lengths"))
    prefixes = F.transform(F.filter("_lengths", lambda n: n <= F.length(c)),
                           lambda n: F.substring(c, F.lit(1), n))
    return explode_rows(df.crossJoin(lengths), prefixes, out, *df.columns)


def prefix_matches(paths: DataFrame, path_col: str, locs: DataFrame, url_col: str,
                   both_ways: bool = True) -> DataFrame:
    """Pairs of ``paths`` rows and ``locs`` rows where the path starts with the url, or (with
    ``both_ways``) the url starts with the path. NULL urls or paths never match.

    Returns the columns of both inputs; each matching pair appears once.
    """
    p = paths.filter(F.col(path_col).isNotNull())
    u = locs.filter(F.col(url_col).isNotNull())
    p_pre = _prefixes(p, path_col, "_pre", u, url_col)
    one = p_pre.join(u, p_pre["_pre"] == u[url_col], "inner").drop("_pre")
    if not both_ways:
        return one
    u_pre = _prefixes(u, url_col, "_pre", p, path_col)
    two = p.join(u_pre, u_pre["_pre"] == p[path_col], "inner").drop("_pre")
    return one.unionByName(two).dropDuplicates()


def storage_uri_parts(tables: DataFrame) -> DataFrame:
    """Root prefix, container, account and endpoint of each abfss metadata location."""
    t = tables.filter(F.col("metadata_location").startswith("abfss://"))
    parts = uris.storage_parts("metadata_location")
    return t.select("full_name", *[v.alias(k) for k, v in parts.items()]).dropDuplicates()


def prefix_coverage(tables: DataFrame, locations: DataFrame) -> DataFrame:
    """Each abfss root prefix, as written (PASS/FAIL) and as its blob twin (PASS/WARN), with the
    sorted names of the locations that cover it."""
    roots = (tables.filter(F.col("metadata_location").startswith("abfss://"))
             .select(uris.abfss_root("metadata_location").alias("root"))
             .filter(F.col("root").isNotNull()).distinct())
    as_is = roots.select(F.col("root").alias("prefix"), F.lit("as_is").alias("variant"))
    twin = (roots.select(uris.blob_twin("root").alias("prefix"), F.col("root"))
            .filter(F.col("prefix") != F.col("root"))
            .select("prefix", F.lit("blob_twin").alias("variant")))
    wanted = as_is.unionByName(twin)
    hits = prefix_matches(wanted, "prefix", locations.select("name", "url"), "url")
    names = hits.groupBy("prefix", "variant").agg(
        F.array_sort(F.collect_set("name")).alias("matching"))
    out = wanted.join(names, ["prefix", "variant"], "left")
    covered = F.coalesce(F.size("matching"), F.lit(0)) > 0
    status = F.when(covered, "PASS").when(F.col("variant") == "as_is", "FAIL").otherwise("WARN")
    return out.select("prefix", "variant", status.alias("status"),
                      F.coalesce("matching", F.array().cast("array<string>")).alias("matching"))


def endpoint_audit(tables: DataFrame, locations: DataFrame,
                   keyed_accounts: Sequence[str] = ()) -> DataFrame:
    """Classify each abfss table's data-file references by endpoint and decide whether a blob
    endpoint problem affects it and whether a location or an account key resolves it."""
    t = tables.filter(F.col("metadata_location").startswith("abfss://"))
    parts = uris.storage_parts("metadata_location")
    text = F.col("metadata_text")
    blob_n = F.regexp_count(text, F.lit(uris.BLOB_REF))
    dfs_n = F.regexp_count(text, F.lit(uris.DFS_REF))
    cls = (F.when(text.isNull(), "unreadable")
           .when((blob_n > 0) & (dfs_n > 0), "mixed")
           .when(blob_n > 0, "blob").when(dfs_n > 0, "dfs").otherwise("relative"))
    base = t.select("full_name", "metadata_location", parts["container"].alias("container"),
                    parts["storage_account"].alias("storage_account"),
                    cls.alias("data_file_endpoint")).dropDuplicates(["full_name"])
    affected = (F.col("metadata_location").contains(uris.BLOB_HOST)
                | F.col("data_file_endpoint").isin("blob", "mixed"))
    base = base.withColumn("affected", affected).withColumn(
        "blob_root", F.concat(F.lit("abfss://"), F.col("container"), F.lit("@"),
                              F.col("storage_account"), F.lit(uris.BLOB_HOST + "/")))
    hits = prefix_matches(base.filter("affected").select("full_name", "blob_root"), "blob_root",
                          locations.select("url"), "url").select("full_name").distinct() \
        .withColumn("_cov", F.lit(True))
    out = base.join(hits, "full_name", "left")
    covered = F.when(F.col("affected"), F.coalesce(F.col("_cov"), F.lit(False)))
    keyed = F.col("storage_account").isin(*keyed_accounts) if keyed_accounts else F.lit(False)
    return out.select("full_name", "container", "storage_account", "data_file_endpoint",
                      "affected", covered.alias("blob_covered"),
                      F.when(F.col("affected"), covered | keyed).alias("resolved"))


def federation_summary(tables: DataFrame, audit: DataFrame) -> DataFrame:
    """One row of catalog health counts; passes when no metadata or data read failed."""
    t = tables.filter(F.lower(F.col("schema_name")) != "information_schema")
    a = audit.select("full_name", "affected", "resolved", "storage_account", "container")
    j = t.join(a, "full_name", "left")
    unresolved = F.col("affected") & ~F.col("resolved")
    fix = F.when(unresolved, F.concat_ws("/", "storage_account", "container"))
    return j.agg(
        F.count_distinct("schema_name").alias("schemas"),
        F.count_distinct("full_name").alias("tables"),
        F.count_distinct(F.when(F.col("read_error").isNull(), F.col("full_name")))
        .alias("readable"),
        F.count_distinct(F.when(F.col("metadata_error").isNotNull(), F.col("full_name")))
        .alias("metadata_failed"),
        F.count_distinct(F.when(F.col("affected"), F.col("full_name"))).alias("affected"),
        F.count_distinct(F.when(unresolved, F.col("full_name"))).alias("unresolved"),
        F.array_sort(F.collect_set(fix)).alias("to_fix"),
        (~F.coalesce(F.bool_or(F.col("read_error").isNotNull()
                               | F.col("metadata_error").isNotNull()), F.lit(False)))
        .alias("passed"),
    )


# Storage schemes a direct read supports.
SUPPORTED_SCHEMES = ["s3", "s3a", "s3n", "abfs", "abfss", "gs", "r2", "wasb", "wasbs"]
# Characters a storage URI must not contain for a direct read.
BAD_URI_CHARS = [" ", "%", "#", "?"]


def read_mode(tables: DataFrame, authorized: DataFrame, bad_chars: Sequence[str] = BAD_URI_CHARS
              ) -> DataFrame:
    """Per table, ``direct`` or ``fallback`` with every reason for a fallback, in a fixed order."""
    t = tables.dropDuplicates(["full_name"])
    loc, meta = F.col("location"), F.col("metadata_location")
    ok_paths = prefix_matches(t.select("full_name", "location"), "location",
                              authorized.select("url"), "url", both_ways=False) \
        .select("full_name").distinct().withColumn("_auth", F.lit(True))
    t = t.join(ok_paths, "full_name", "left")

    def has_bad(c: Column) -> Column:
        cond = F.lit(False)
        for ch in bad_chars:
            cond = cond | F.coalesce(c.contains(ch), F.lit(False))
        return cond

    flags = [
        ("not_iceberg", F.coalesce(F.lower("provider") != "iceberg", F.lit(True))),
        ("bad_uri_characters", has_bad(loc) | has_bad(meta)),
        ("metadata_outside_table_path",
         F.coalesce(~meta.startswith(F.concat(loc, F.lit("/"))), F.lit(True))),
        ("unsupported_scheme",
         F.coalesce(~uris.scheme(meta).isin(*SUPPORTED_SCHEMES), F.lit(True))),
        ("unauthorized_path", F.col("_auth").isNull()),
        ("blob_endpoint", F.coalesce(meta.contains(uris.BLOB_HOST), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in flags]),
                       lambda x: x.isNotNull())
    return t.select("full_name",
                    F.when(F.size(reasons) == 0, "direct").otherwise("fallback").alias("mode"),
                    reasons.alias("reasons"))


def first_matching_rule(rules: Sequence[tuple[Column, str]], default: str = "PASS") -> Column:
    """Status of the first rule whose condition holds (a NULL condition falls through)."""
    expr = None
    for cond, status in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(status)) if expr is None else expr.when(c, F.lit(status))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def sync_checks(tables: DataFrame) -> DataFrame:
    """Catalog sync health per table: missing sync name or error-like refresh status fails."""
    t = tables.filter(F.coalesce(F.col("schema_name") != "INFORMATION_SCHEMA", F.lit(True)))
    sync, status = F.col("catalog_sync_name"), F.col("auto_refresh_status")
    rule = first_matching_rule([
        (sync.isNull() | (sync == ""), "FAIL_NO_SYNC"),
        (status.contains("invalid") | status.contains("error"), "FAIL_SYNC_ERROR"),
    ])
    return t.select("full_name", rule.alias("status")).dropDuplicates(["full_name"])


def metadata_checks(tables: DataFrame) -> DataFrame:
    """PASS when a table's metadata information reports success, else FAIL."""
    ok = F.col("metadata_text").contains('"status":"success"')
    return tables.select("full_name", first_matching_rule([(ok, "PASS")], "FAIL")
                         .alias("status")).dropDuplicates(["full_name"])


# Rule sets for catalog integrations, their properties and external volumes, in priority order.
def integration_rules() -> list[tuple[Column, str]]:
    """Catalog integrations: disabled fails; a type other than Iceberg REST warns."""
    return [(F.col("enabled") == "false", "FAIL"), (F.col("type") != "ICEBERG_REST", "WARN")]


REST_PATH = "catalog/iceberg-rest"


def property_rules(p: Column, v: Column, rest_path: str = REST_PATH) -> list[tuple[Column, str]]:
    """Property ``p`` of an integration with value ``v``: disabled, wrong source or REST path fail;
    bearer auth warns."""
    return [
        ((p == "ENABLED") & (v == "false"), "FAIL"),
        ((p == "CATALOG_SOURCE") & (v != "ICEBERG_REST"), "FAIL"),
        ((p == "REST_AUTHENTICATION") & v.contains("BEARER"), "WARN"),
        ((p == "REST_CONFIG") & ~v.contains(rest_path), "FAIL"),
    ]


def volume_rules() -> list[tuple[Column, str]]:
    """External volumes: read-only warns."""
    return [(F.col("allow_writes") == "false", "WARN")]


def status_checks(inventory: DataFrame, rules: Sequence[tuple[Column, str]],
                  keys: Sequence[str]) -> DataFrame:
    """Apply a rule set to an inventory: the first matching rule's status, else PASS."""
    return inventory.select(*keys, first_matching_rule(rules).alias("status"))


def match_by_path(tables: DataFrame, old_catalog: str = "hive_metastore",
                  new_catalog: str = "lakehouse") -> DataFrame:
    """Pair old and new tables registered at exactly the same non-null storage path."""
    t = tables.select("catalog", "full_name", "location").dropDuplicates()
    old = t.filter((F.col("catalog") == old_catalog) & F.col("location").isNotNull()) \
        .select(F.lower("full_name").alias("old_name"), "location")
    new = t.filter((F.col("catalog") == new_catalog) & F.col("location").isNotNull()) \
        .select(F.lower("full_name").alias("new_name"), "location")
    return old.join(new, "location").select("old_name", "new_name", "location").dropDuplicates()


def policy_violations(jobs: DataFrame, prefix: str = "flights_") -> DataFrame:
    """Deny jobs whose name (default: the job key) lacks ``prefix``; warn when tags are absent."""
    # Maps cannot be compared for equality, so identical rows are found through the tags' JSON.
    j = jobs.withColumn("_tags", F.to_json("tags")).dropDuplicates(["job_key", "name", "_tags"])
    name = F.coalesce(F.col("name"), F.col("job_key"))
    deny = F.when(~name.startswith(prefix), F.struct(
        F.lit("deny").alias("level"),
        F.format_string("job '%s' must have a name starting with '%s' (got '%s')",
                        F.col("job_key"), F.lit(prefix), name).alias("message")))
    warn = F.when(F.col("tags").isNull(), F.struct(
        F.lit("warn").alias("level"),
        F.format_string("job '%s' has no tags — add tags for cost attribution and ownership",
                        F.col("job_key")).alias("message")))
    v = j.select("job_key", F.explode(F.filter(F.array(deny, warn), lambda x: x.isNotNull()))
                 .alias("v"))
    return v.select("job_key", "v.level", "v.message").dropDuplicates(["job_key", "level"])


def policy_gate(jobs: DataFrame, violations: DataFrame) -> DataFrame:
    """One row: jobs, deny and warn counts, and whether the bundle may deploy."""
    n = jobs.agg(F.count_distinct("job_key").alias("jobs"))
    v = violations.agg(F.count_if(F.col("level") == "deny").alias("denies"),
                       F.count_if(F.col("level") == "warn").alias("warns"))
    return n.crossJoin(v).withColumn("passed", F.col("denies") == 0)


def integration_checks(integrations: DataFrame, properties: DataFrame, volumes: DataFrame
                       ) -> DataFrame:
    """Rate catalog integrations ``(name, type, enabled)``, their properties
    ``(integration, property, property_value)`` and external volumes ``(name, allow_writes)``
    as PASS, WARN or FAIL by the first matching rule of each rule set.

    Returns ``(object_type, name, property, status)``; ``property`` is NULL except for
    property rows.
    """
    i = integrations.select(F.lit("integration").alias("object_type"), "name",
                            F.lit(None).cast("string").alias("property"),
                            first_matching_rule(integration_rules()).alias("status"))
    p = properties.select(F.lit("property").alias("object_type"),
                          F.col("integration").alias("name"), "property",
                          first_matching_rule(property_rules(F.col("property"), F.col("property_value"))).alias("status"))
    v = volumes.select(F.lit("volume").alias("object_type"), "name",
                       F.lit(None).cast("string").alias("property"),
                       first_matching_rule(volume_rules()).alias("status"))
    return i.unionByName(p).unionByName(v)


def integration_impact(integrations: DataFrame, tables: DataFrame, rest_path: str = REST_PATH) -> DataFrame:
    """Per catalog integration, its worst status, the settings at fault and the tables that sync through it.

    ``integrations`` is ``(name, type, enabled, properties)`` with a list of ``(property, property_value)``;
    ``tables`` names each table's integration in ``catalog_sync_name``. An integration that only tables
    name is MISSING. NULL and missing settings raise no problem.
    """
    def problem(name: Column, status: str) -> Column:
        return F.struct(name.alias("name"), F.lit(status).alias("status"))

    own = [F.when(cond, problem(F.lit(name), status))
           for (cond, status), name in zip(integration_rules(), ("enabled", "type"))]

    def judged(p: Column) -> Column:
        status = first_matching_rule(property_rules(p["property"], p["property_value"], rest_path))
        return F.struct(p["property"].alias("name"), status.alias("status"))

    found = F.concat(F.array_compact(F.array(*own)), F.coalesce(F.transform("properties", judged), F.array()))
    found = F.filter(found, lambda p: p["status"] != "PASS")
    rated = integrations.select(F.col("name").alias("integration"), found.alias("found"))
    synced = tables.filter("catalog_sync_name != ''").groupBy(F.col("catalog_sync_name").alias("integration")) \
        .agg(F.count(F.lit(1)).alias("tables"))
    worst = lambda status: F.exists("found", lambda p: p["status"] == status)
    return rated.join(synced, "integration", "full").select(
        "integration", F.when(F.col("found").isNull(), "MISSING").when(worst("FAIL"), "FAIL").when(worst("WARN"), "WARN")
        .otherwise("PASS").alias("status"),
        F.coalesce(F.array_sort(F.array_distinct(F.col("found.name"))), F.array()).alias("problems"),
        F.coalesce("tables", F.lit(0)).cast("bigint").alias("tables"))


def same_path_names(tables: DataFrame, old: str = "hive_metastore", new: str = "lakehouse") -> DataFrame:
    """``(old_name, new_name)``, lower-cased, of tables in catalog ``old`` whose exact storage path
    is that of exactly one table in catalog ``new``."""
    names = tables.select(F.lower("full_name").alias("name"), "storage_path").filter("storage_path IS NOT NULL")
    target = names.filter(F.col("name").startswith(f"{new}.")).groupBy("storage_path").agg(
        F.min("name").alias("new_name"), F.max("name").alias("_last")).filter("new_name = _last")
    return names.filter(F.col("name").startswith(f"{old}.")).join(target, "storage_path") \
        .select(F.col("name").alias("old_name"), "new_name")
