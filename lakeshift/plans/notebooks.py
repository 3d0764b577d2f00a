"""Notebook migration jobs over a table of exported notebook sources ``(path, content)``.

Each job takes the session and the folder holding ``notebooks`` (and, for remapping, the
``catalog_tables`` inventory) and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import audit
from lakeshift.operators import notebooks as nb
from lakeshift.operators import readiness as rd
from lakeshift.sources.notebooks import read_sources
from lakeshift.sources.storage import run_folder
from lakeshift.sources.tables import load

# Catalog that legacy names move to when the mapping is drafted by naming convention.
TARGET_CATALOG = "lakehouse"
# Runtime upgrade the readiness lint checks by default.
SOURCE_RUNTIME = "10.4"
TARGET_RUNTIME = "15.4"


def sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook and script sources, one row per path."""
    return nb.notebook_sources(load(spark, data_dir, "notebooks"))


def nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per source with its ordered cells."""
    return nb.nested_cells(sources(spark, data_dir))


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cell."""
    return nb.explode_cells(nested(spark, data_dir))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per physical line."""
    return nb.explode_lines(cells(spark, data_dir))


def notebook_sources_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook and script sources with their format, one row per path."""
    return sources(spark, data_dir)


def notebook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered cells with their language."""
    return cells(spark, data_dir).select("path", "cell_index", "language", "lines")


def notebook_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per physical line with its logical text and magic flag."""
    return lines(spark, data_dir).select("path", "cell_index", "language", "line_in_cell", "raw",
                                         "logical", "is_magic")


def notebook_executable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that would execute, with their number of code lines."""
    return nb.executable_cells(cells(spark, data_dir))


def notebook_ansi_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ANSI-sensitive construct on a code line."""
    return nb.ansi_sites(lines(spark, data_dir))


def notebook_ansi_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANSI-sensitive sites per notebook and construct."""
    return nb.ansi_site_counts(nb.ansi_sites(lines(spark, data_dir)))


def notebook_try_cast_rewrite(spark: SparkSession, data_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Rewrite explicit casts to try_cast and write the sources to a new location."""
    rewritten = nb.try_cast_rewrite(nested(spark, data_dir))
    target = out_dir or run_folder(spark, "try_cast")
    rewritten.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def notebook_changed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before and after text of every line the try_cast rewrite changes."""
    return nb.changed_lines(lines(spark, data_dir))


def notebook_legacy_flag_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each .py notebook with an ANSI-off cell inserted after its first cell."""
    return nb.inject_legacy_flag(nested(spark, data_dir))


def notebook_legacy_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each notebook turns ANSI mode off on a code line."""
    return nb.legacy_flag_check(nested(spark, data_dir))


def notebook_mapping_draft(spark: SparkSession, data_dir: str, catalog: str | None = TARGET_CATALOG,
                           out_dir: str | None = None) -> DataFrame:
    """Draft mapping of every legacy name to the same name under ``catalog``; written for review."""
    draft = nb.mapping_draft(nested(spark, data_dir), catalog)
    target = out_dir or run_folder(spark, "mapping_draft")
    draft.orderBy("old_name").write.mode("errorifexists").json(target)
    return spark.read.schema("old_name string, new_name string").json(target)


def notebook_shadowed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """CTE and temporary-view names per notebook."""
    return nb.shadowed_names(nested(spark, data_dir))


def notebook_metastore_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every legacy metastore reference on a code line."""
    return nb.metastore_sites(lines(spark, data_dir))


def verified_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy-to-new mapping verified by equal storage paths in the catalog inventory."""
    return audit.match_by_path(load(spark, data_dir, "catalog_tables"))


def notebook_table_remap(spark: SparkSession, data_dir: str, default_database: str | None = "sales",
                         report_dir: str | None = None) -> DataFrame:
    """Rewrite legacy table references by the reviewed mapping in ``table_mapping``: one row per
    source with its new text and the references replaced per kind.

    Beside it, under ``report_dir``, ``unmapped`` lists the legacy names that no usable entry
    covers and ``contradictory`` the entries that give one table different targets.
    """
    mapping, source = load(spark, data_dir, "table_mapping"), nested(spark, data_dir)
    report = report_dir or run_folder(spark, "table_remap")
    nb.unmapped_refs(source, mapping).write.json(f"{report}/unmapped")
    nb.contradictory_mapping(mapping).write.json(f"{report}/contradictory")
    return nb.remap_sources(source, mapping, default_database)


def notebook_unmapped_refs(spark: SparkSession, data_dir: str, mapping: DataFrame | None = None) -> DataFrame:
    """Legacy references per cell that the mapping does not cover (by default, the verified one)."""
    return nb.unmapped_refs(nested(spark, data_dir), verified_mapping(spark, data_dir) if mapping is None else mapping)


def notebook_remap_by_path_mapping(spark: SparkSession, data_dir: str, default_database: str | None = "sales",
                                   out_dir: str | None = None) -> DataFrame:
    """Rewrite references to tables whose storage path is registered once in the new catalog.

    The rewritten sources go to ``out_dir``. Returns the references replaced per source, kind and
    table, and those left as they are with kind ``unmapped``.
    """
    source, mapping = nested(spark, data_dir), audit.same_path_names(load(spark, data_dir, "table_paths"))
    target = out_dir or run_folder(spark, "path_remap")
    nb.remapped(source, mapping, default_database).write.mode("errorifexists").parquet(target)
    done = spark.read.parquet(target).select("path", F.explode("uses").alias("u")).select("path", "u.*")
    left = nb.unmapped_refs(source, mapping).groupBy("path", F.col("name").alias("old_name")).agg(F.sum("refs").alias("refs"))
    return done.unionByName(left.select("path", F.lit("unmapped").alias("kind"), "old_name",
                                        F.lit(None).cast("string").alias("new_name"), "refs"))


def notebook_migration_batch(spark: SparkSession, data_dir: str, default_database: str | None = "sales",
                             out_dir: str | None = None) -> DataFrame:
    """Migrate an export: reviewed table names, then safe casts, written to ``out_dir``, with the
    legacy names and the cast-sensitive sites that are left to do by hand."""
    mapping = load(spark, data_dir, "table_mapping")
    moved = nb.remap_sources(nested(spark, data_dir), mapping, default_database).filter("content IS NOT NULL")
    moved = moved.select("path", "content", F.expr("fully_qualified + two_part + unqualified").alias("remapped"))
    stage = run_folder(spark, "migration_batch_names")
    moved.write.parquet(stage)
    moved = spark.read.parquet(stage)
    target = out_dir or run_folder(spark, "migration_batch")
    nb.try_cast_rewrite(nb.nested_from_content(moved)).write.mode("errorifexists").parquet(target)
    final = spark.read.parquet(target)
    cells_now = nb.nested_from_content(final)
    names = nb.legacy_names(cells_now)
    sites = nb.ansi_sites(nb.explode_lines(nb.explode_cells(cells_now))).groupBy("path").agg(F.count(F.lit(1)).alias("sites_left"))
    return (final.withColumnRenamed("sites", "casts").join(moved.select("path", "remapped"), "path").join(names, "path")
            .join(sites, "path", "left").select("path", "content", "remapped", "casts", F.col("names").alias("unmapped"),
                                                F.coalesce("sites_left", F.lit(0)).alias("sites_left")))


def notebook_reassembled_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources put together again from their exploded lines, and whether that changed them."""
    parts = cells(spark, data_dir).filter("format != 'ipynb'")
    again = nb.assemble(nb.explode_lines(parts), parts)
    plain = F.regexp_replace("content", r"\r\n?", "\n")
    before = sources(spark, data_dir).select("path", F.when(plain.endswith("\n"), plain).otherwise(F.concat(plain, F.lit("\n"))).alias("_before"))
    return again.join(before, "path").select("path", "content", (F.col("content") == F.col("_before")).alias("unchanged"))


def notebook_sources_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source files that a plain folder scan leaves out, with the hidden part of their path."""
    hidden = F.filter(F.split("path", "/"), lambda p: p.rlike(r"^[_.]") & ~p.isin(".", ".."))
    found = sources(spark, data_dir).select("path", F.get(hidden, F.lit(0)).alias("skipped_part"), "format")
    return found.filter("skipped_part IS NOT NULL")


def notebook_readiness_findings(spark: SparkSession, data_dir: str, source: str = SOURCE_RUNTIME,
                                target: str = TARGET_RUNTIME) -> DataFrame:
    """Upgrade-risk findings, one row per line and rule."""
    return rd.readiness_findings(lines(spark, data_dir), source, target)


def notebook_readiness_summary(spark: SparkSession, data_dir: str,
                               source: str = SOURCE_RUNTIME, target: str = TARGET_RUNTIME
                               ) -> DataFrame:
    """Findings per category and a verdict per notebook."""
    return rd.readiness_summary(sources(spark, data_dir),
                                rd.readiness_findings(lines(spark, data_dir), source, target))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

SOURCES_INGEST_SQL = r"""SELECT path, max(content) AS content,
  lower(regexp_extract(path, '\.([^./]+)$', 1)) AS format
FROM notebooks WHERE regexp_matches(path, '(?i)\.(py|ipynb|sql|scala|r)$')
GROUP BY path"""


def readiness_of_folder(spark: SparkSession, root: str, source: str = SOURCE_RUNTIME,
                        target: str = TARGET_RUNTIME) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Scan an exported workspace folder for upgrade risks.

    Returns ``(summary, findings, skipped)``: the per-notebook verdicts, the findings, and the
    hidden or underscore-prefixed files Spark's readers skip (reported, not scanned).
    """
    src, skipped = read_sources(spark, root)
    found = rd.readiness_findings(nb.explode_lines(nb.explode_cells(nb.nested_cells(src))),
                                  source, target)
    return rd.readiness_summary(src, found), found, skipped
