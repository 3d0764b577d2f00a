"""Notebook jobs on small made-up notebooks with rows worked out by hand, and laws on the test tables."""

from __future__ import annotations

import json

import pytest

from lakeshift.operators import notebooks as nb
from lakeshift.plans import notebooks as jobs

# Made-up notebooks for the test.
STATION = """# Notebook source
import json

# COMMAND ----------
# MAGIC %sql
# MAGIC SELECT cast(reading AS INT), TO_DATE(day)
# MAGIC
# MAGIC FROM hive_metastore.weather.raw WHERE x div 2 = 1
# COMMAND ----------
# MAGIC %md
# MAGIC how we cast(things)
  # COMMAND ----------\t
# cast(nothing) here
total = spark.sql("SELECT CAST(a AS INT) + try_cast(b AS INT)")
# COMMAND ----------
"""
VIEWS = """WITH Recent AS (SELECT 1), older as
 (SELECT 2) SELECT 1;
-- cast(a comment)
create or replace temporary view Daily as select 1"""
DOCUMENT = json.dumps({"cells": [{"cell_type": "markdown", "source": ["# cast(x)"]},
                                 {"cell_type": "code", "source": ["%sql\n", "USE hive_metastore"]},
                                 {"cell_type": "code", "source": "y = '3' * 2\r\n"}]})
OFF = "x = 1\rspark.conf.set('spark.sql.ansi.enabled', 'FALSE')\rdf.createOrReplaceTempView('Tmp')"
FILES = [("/w/station.py", STATION), ("/w/views.sql", VIEWS), ("/w/doc.ipynb", DOCUMENT), ("/w/off.PY", OFF), ("/w/empty.py", ""),
         ("/w/bad.ipynb", DOCUMENT + " trailing"), ("/w/readme.md", "cast(x)"), ("/w/off.PY", "a lesser copy")]


@pytest.fixture(scope="module")
def nested(spark):
    return nb.nested_cells(nb.notebook_sources(spark.createDataFrame(FILES, "path string, content string"))).cache()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request, spark, data_root):
    return nb.nested_cells(nb.notebook_sources(spark.read.parquet(f"{data_root}/{request.param}/notebooks.parquet"))).cache()


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _of(df, name, *cols):
    return _rows(df.filter(df.path == f"/w/{name}"), *cols)


def test_cells(nested):
    cells = nb.explode_cells(nested)
    assert _of(cells, "station.py", "cell_index", "language") == [(0, "python"), (1, "sql"), (2, "md"), (3, "python"), (4, "python")]
    assert _of(cells, "doc.ipynb", "cell_index", "language", "lines") == [(1, "sql", ["%sql", "USE hive_metastore"]), (2, "python", ["y = '3' * 2"])]
    assert _of(cells, "off.PY", "format", "lines") == [("py", OFF.split("\r"))]
    assert _of(cells, "empty.py", "cell_index", "lines") == [(0, [])]
    assert _of(cells, "bad.ipynb", "path") == [] and _of(cells, "readme.md", "path") == []


def test_lines(nested):
    lines = nb.explode_lines(nb.explode_cells(nested))
    assert _of(lines.filter("cell_index = 1"), "station.py", "line_in_cell", "logical", "is_magic") == [
        (0, "%sql", True), (1, "SELECT cast(reading AS INT), TO_DATE(day)", True), (2, "", True),
        (3, "FROM hive_metastore.weather.raw WHERE x div 2 = 1", True)]
    assert _of(lines.filter("cell_index = 0"), "station.py", "line_in_cell", "raw") == [(0, "# Notebook source"), (1, "import json"), (2, "")]


def test_executable_cells(nested):
    assert _rows(nb.executable_cells(nb.explode_cells(nested)), "path", "cell_index", "code_lines") == [
        ("/w/doc.ipynb", 1, 1), ("/w/doc.ipynb", 2, 1), ("/w/off.PY", 0, 3), ("/w/station.py", 0, 1), ("/w/station.py", 1, 2),
        ("/w/station.py", 3, 1), ("/w/views.sql", 0, 3)]


def test_sites(nested):
    lines = nb.explode_lines(nb.explode_cells(nested))
    assert _rows(nb.ansi_sites(lines), "path", "cell_index", "line_in_cell", "column", "construct") == [
        ("/w/doc.ipynb", 2, 0, 4, "IMPLICIT_NUMERIC"), ("/w/station.py", 1, 1, 7, "EXPLICIT_CAST"), ("/w/station.py", 1, 1, 29, "DATE_PARSE"),
        ("/w/station.py", 1, 3, 40, "INT_DIVISION"), ("/w/station.py", 3, 1, 26, "EXPLICIT_CAST")]
    assert _rows(nb.metastore_sites(lines), "path", "cell_index", "line_in_cell", "column", "text") == [
        ("/w/doc.ipynb", 1, 1, 0, "USE hive_metastore"), ("/w/station.py", 1, 3, 5, "hive_metastore.weather.raw")]


def test_try_cast_rewrite(nested):
    want = (STATION.replace("SELECT cast", "SELECT try_cast").replace("we cast", "we try_cast").replace("# cast", "# try_cast")
            .replace("SELECT CAST", "SELECT TRY_CAST").replace("  # COMMAND ----------\t", "# COMMAND ----------"))
    assert _of(nb.try_cast_rewrite(nested), "station.py", "content", "sites") == [(want + "\n", 4)]
    changed = nb.changed_lines(nb.explode_lines(nb.explode_cells(nested)))
    assert _of(changed, "station.py", "cell_index", "line_in_cell") == [(1, 1), (2, 1), (3, 0), (3, 1)]
    assert _of(changed, "views.sql", "before", "after") == [("-- cast(a comment)", "-- try_cast(a comment)")]


def test_legacy_flag(nested):
    assert _rows(nb.legacy_flag_check(nested).filter("has_flag"), "path") == [("/w/off.PY",)]
    injected = nb.inject_legacy_flag(nested)
    flag = "\n# COMMAND ----------\nspark.conf.set(\"spark.sql.ansi.enabled\", \"false\")\n"
    assert _rows(injected, "path", "cells") == [("/w/empty.py", 2), ("/w/off.PY", 2), ("/w/station.py", 6)]
    assert _of(injected, "empty.py", "content") == [(flag,)]
    assert _of(injected, "off.PY", "content") == [(OFF.replace("\r", "\n") + flag,)]


def test_names(nested):
    assert _rows(nb.mapping_draft(nested, None), "old_name", "new_name") == [("hive_metastore.weather.raw", "TODO.weather.raw")]
    assert _rows(nb.shadowed_names(nested), "path", "name") == [
        ("/w/off.PY", "tmp"), ("/w/views.sql", "daily"), ("/w/views.sql", "older"), ("/w/views.sql", "recent")]


def test_rewriting_again_changes_nothing(corpus):
    once = nb.try_cast_rewrite(corpus)
    twice = nb.try_cast_rewrite(nb.nested_from_content(once.select("path", "content")))
    assert _rows(once, "path", "content") == _rows(twice, "path", "content") and not twice.filter("sites > 0").count()


def test_every_injection_adds_a_cell(corpus):
    once = nb.inject_legacy_flag(corpus)
    twice = nb.inject_legacy_flag(nb.nested_from_content(once.select("path", "content")))
    assert [(p, n + 1) for p, n in _rows(once, "path", "cells")] == _rows(twice, "path", "cells")


def test_assembled_lines_are_the_rewrite_without_casts(corpus):
    cells = nb.explode_cells(corpus.filter("format != 'ipynb'"))
    again = dict(_rows(nb.assemble(nb.explode_lines(cells), cells), "path", "content"))
    rewritten = _rows(nb.try_cast_rewrite(corpus), "path", "content", "sites")
    assert set(again) == {p for p, _, _ in rewritten}
    assert all((again[p] == content) == (sites == 0) for p, content, sites in rewritten)


def test_reassembled_and_skipped_sources(spark, tmp_path):
    files = [*FILES, ("/w/_old/.x/a.SQL", "SELECT 1"), ("/w/./b/.c.py", ""), ("/w/_old/notes.md", "")]
    spark.createDataFrame(files, "path string, content string").write.parquet(f"{tmp_path}/notebooks.parquet")
    again = jobs.notebook_reassembled_sources(spark, str(tmp_path))
    assert _rows(again.filter("NOT unchanged"), "path") == [("/w/station.py",)]  # a separator with spaces around it
    assert _rows(jobs.notebook_sources_skipped(spark, str(tmp_path)), "path", "skipped_part", "format") == [
        ("/w/./b/.c.py", ".c.py", "py"), ("/w/_old/.x/a.SQL", "_old", "sql")]


def test_read_sources_from_a_folder(spark):
    import os
    import tempfile
    from lakeshift.sources.notebooks import read_sources
    root = tempfile.mkdtemp(prefix="export-")
    # Made-up export tree for the test.
    files = {"a/nb.py": "# Notebook source\nx = 1\n", "a/B.SQL": "SELECT 1\n", "a/empty.py": "",
             "a/readme.md": "doc", "_adhoc/tmp.py": "y = 2\n", "a/.hidden.py": "z = 3\n",
             "a/__init__.py": ""}
    for rel, text in files.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w") as f:
            f.write(text)
    sources, skipped = read_sources(spark, root)
    got = {r["path"].rsplit("/", 2)[-2] + "/" + r["path"].rsplit("/", 1)[-1]: (r["content"],
                                                                               r["format"])
           for r in sources.collect()}
    assert got == {"a/nb.py": (files["a/nb.py"], "py"), "a/B.SQL": ("SELECT 1\n", "sql"),
                   "a/empty.py": ("", "py")}
    hidden = sorted(r["path"].rsplit("/", 1)[-1] for r in skipped.collect())
    assert hidden == [".hidden.py", "__init__.py", "tmp.py"]


def test_readiness_of_a_folder(spark):
    import os
    import tempfile
    from lakeshift.plans.notebooks import readiness_of_folder
    root = tempfile.mkdtemp(prefix="scan-")
    # Made-up workspace export for the test.
    files = {"jobs/load.py": "# Notebook source\nimport imp\nrows = rows.append(x)\n",
             "jobs/clean.sql": "SELECT 1\n", "_adhoc/tmp.py": "import imp\n"}
    for rel, text in files.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w") as f:
            f.write(text)
    summary, findings, skipped = readiness_of_folder(spark, root, "13.3", "16.4")
    verdicts = {r["path"].rsplit("/", 1)[-1]: r["verdict"] for r in summary.collect()}
    assert verdicts == {"load.py": "Ready-with-changes", "clean.sql": "Ready"}
    # From engine 3.4 to 3.5 the pandas rules (gated at 3.4) are not active; Python 3.10 to 3.12
    # crosses the removal of imp.
    assert sorted(r["rule_id"] for r in findings.collect()) == ["py-imp"]
    assert [r["path"].rsplit("/", 1)[-1] for r in skipped.collect()] == ["tmp.py"]
