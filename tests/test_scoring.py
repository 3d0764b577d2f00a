"""Migration scoring checked against plain Python over the cells and sites found."""

from __future__ import annotations

import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from lakeshift.operators import notebooks as nb
from lakeshift.operators import scoring as sc


def _ratio(num, den):
    if den == 0:
        return 1.0
    return float((Decimal(num) / Decimal(den)).quantize(Decimal("0.0001"), ROUND_HALF_UP))


def _latest(runs):
    best = {}
    for r in runs:
        key = (r["finished_at"], r["result_state"] is not None, r["result_state"] or "")
        if r["name"] not in best or key > best[r["name"]][0]:
            best[r["name"]] = (key, r)
    return {n: r for n, (_, r) in best.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    notebooks = spark.read.parquet(f"{d}/notebooks.parquet")
    runs = spark.read.parquet(f"{d}/migration_runs.parquet")
    nested = nb.nested_cells(nb.notebook_sources(notebooks)).cache()
    return [r.asDict() for r in runs.collect()], nested, runs


def test_execution_coverage(data):
    runs, nested, runs_df = data
    exe = {}
    for path, idx, _, _ in nb.executable_cells(nb.explode_cells(nested)).collect():
        exe.setdefault(path, []).append(idx)
    want = []
    for name, r in _latest(runs).items():
        cells = exe.get(r["migrated_path"], []) if r["migrated_path"] else []
        ok = r["result_state"] == "SUCCESS" and not r["error"]
        if ok:
            ran = len(cells)
        elif r["first_failing_cell"] is not None:
            ran = sum(1 for i in cells if i < r["first_failing_cell"])
        else:
            ran = 0
        want.append((name, ok, len(cells), ran, _ratio(ran, len(cells))))
    got = sc.execution_coverage(runs_df, nb.explode_cells(nested)).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def _norm(text):
    return re.sub(r"[`\s]", "", text).lower()


def test_change_coverage(data):
    runs, nested, runs_df = data
    lines = nb.explode_lines(nb.explode_cells(nested))
    srcs = {r.path for r in nested.select("path").collect()}
    ansi = Counter(p for p, *_ in nb.ansi_sites(lines).collect())
    meta = {}
    for p, idx, li, col, text, _ in nb.metastore_sites(lines).collect():
        meta.setdefault(p, []).append(_norm(text))
    flags = dict(tuple(r) for r in nb.legacy_flag_check(nested).collect())
    want = []
    for name, r in _latest(runs).items():
        o, m = r["original_path"], r["migrated_path"]
        if m is None or o not in srcs or m not in srcs:
            continue
        a_req = ansi.get(o, 0)
        a_res = 0 if flags.get(m) else ansi.get(m, 0)
        caps = Counter(meta.get(o, []))
        used = Counter()
        m_res = 0
        for key in meta.get(m, []):
            if used[key] < caps.get(key, 0):
                used[key] += 1
                m_res += 1
        m_req = len(meta.get(o, []))
        for cat, req, res in (("overall", a_req + m_req, a_res + m_res), ("ansi", a_req, a_res),
                              ("metastore", m_req, m_res)):
            resolved = max(0, req - res)
            want.append((name, cat, req, resolved, res, _ratio(resolved, req)))
    coverage, residual = sc.change_coverage(nested, runs_df), sc.residual_sites(nested, runs_df)
    got = coverage.select("name", "category", "required", "resolved", "residual", "coverage")
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    per = Counter((r["name"], r["category"]) for r in residual.collect())
    for name, cat, req, resolved, res, _ in want:
        if cat != "overall":
            assert per.get((name, cat), 0) == res


def test_scorecards_rules(spark):
    cov = spark.createDataFrame(
        [("a", "overall", 1.0), ("b", "overall", 0.8333), ("c", "overall", 1.0)],
        "name string, category string, coverage double")
    ex = spark.createDataFrame([("a", True, 2, 2, 1.0), ("b", True, 2, 2, 1.0),
                                ("c", False, 2, 1, 0.5)],
                               "name string, success boolean, executable_cells bigint, "
                               "executed_cells bigint, execution_coverage double")
    runs = spark.createDataFrame(
        [("a", "SUCCESS", None), ("b", "SUCCESS", None), ("c", "FAILED", "boom"),
         ("d", "SUCCESS", None)],
        "name string, result_state string, error string").selectExpr(
        "*", "timestamp'2024-01-01 00:00:00' AS finished_at")
    for parity, expect in (("pass", {"a": True, "b": False, "c": False, "d": False}),
                           ("fail", {"a": False, "b": False, "c": False, "d": False}),
                           ("not_evaluated", {"a": True, "b": False, "c": False, "d": False})):
        p = spark.createDataFrame([(n, parity) for n in "abcd"], "name string, parity string")
        cards = {r["name"]: r for r in sc.scorecards(cov, ex, runs, p, 1.0).collect()}
        assert {k: v["pass"] for k, v in cards.items()} == expect
        assert "missing change report" in cards["d"]["reasons"]
    own = spark.createDataFrame([("a", "fail"), ("b", "pass")], "name string, parity string")
    cards = {r["name"]: r for r in sc.scorecards(cov, ex, runs, own, 0.8).collect()}
    assert {n: (c["parity"], c["pass"]) for n, c in cards.items()} == {
        "a": ("fail", False), "b": ("pass", True), "c": ("not_evaluated", False), "d": ("not_evaluated", False)}
    p = spark.createDataFrame([(n, "pass") for n in "abcd"], "name string, parity string")
    lower_gate = {r["name"]: r["pass"] for r in sc.scorecards(cov, ex, runs, p, 0.8).collect()}
    assert lower_gate["b"] is True
    summary = sc.batch_summary(sc.scorecards(cov, ex, runs, p, 1.0)).collect()
    assert summary[0]["total"] == 4 and summary[0]["passing"] == 1
    assert summary[0]["success_rate"] == 25.0
    assert [r["pass"] for r in summary] == [False, False, False, True]


def test_output_parity_rules(spark):
    specs = spark.createDataFrame(
        [("one", ["good", "bad"]), ("two", ["good", "good", None]), ("three", ["open", "nowhere"]), ("four", []),
         ("five", None), ("six", ["unread", "bad", "open"]), ("seven", ["Good"])], "name string, outputs array<string>")
    report = spark.createDataFrame([("good", "pass"), ("bad", "fail"), ("open", "not_evaluated")], "table_name string, result string")
    baseline = spark.createDataFrame([("good",), ("bad",), ("unread",)], "table_name string")
    assert {r.name: tuple(r)[1:] for r in sc.output_parity(specs, report, baseline).collect()} == {
        "one": ("fail", ["bad"], []), "two": ("pass", [], []), "three": ("not_evaluated", [], ["nowhere", "open"]),
        "four": ("not_evaluated", [], []), "five": ("not_evaluated", [], []), "six": ("fail", ["bad", "unread"], ["open"]),
        "seven": ("not_evaluated", [], ["Good"])}


def test_failure_triage(spark):
    # Made-up runs of two small notebooks; the second cell of the first one holds two casts.
    source = "# Notebook source\nx = 1\n# COMMAND ----------\n# MAGIC %sql\n# MAGIC SELECT cast(a AS int), CAST(b AS int)\n"
    sources = spark.createDataFrame([("m/a.py", source), ("m/b.sql", "SELECT to_date(a)")], "path string, content string")
    runs = spark.createDataFrame(
        [("cell", "m/a.py", "FAILED", "[CAST_INVALID_INPUT] bad", 1), ("whole", "m/a.py", None, "[] odd", None),
         ("none", "m/b.sql", "TIMEDOUT", "", 7), ("lost", None, "FAILED", "no [CLASS]", None), ("fine", "m/b.sql", "SUCCESS", "", None),
         ("error", "m/b.sql", "SUCCESS", "late", 0)],
        "name string, migrated_path string, result_state string, error string, first_failing_cell int").selectExpr(
        "*", "timestamp'2024-01-01 00:00:00' AS finished_at")
    found = sc.failure_triage(runs, nb.nested_cells(nb.notebook_sources(sources))).collect()
    code = "%sql\nSELECT cast(a AS int), CAST(b AS int)"
    assert {r.name: tuple(r)[1:] for r in found} == {
        "cell": ("FAILED", "CAST_INVALID_INPUT", "[CAST_INVALID_INPUT] bad", 1, "sql", code, 2),
        "whole": ("FAILED", "", "[] odd", None, None, None, 2), "none": ("TIMEDOUT", None, None, 7, None, None, 0),
        "lost": ("FAILED", None, "no [CLASS]", None, None, None, 0),
        "error": ("SUCCESS", None, "late", 0, "sql", "SELECT to_date(a)", 1)}


def test_triage_counts_the_listed_sites(data):
    runs, nested, runs_df = data
    sites = Counter()
    for s in nb.ansi_sites(nb.explode_lines(nb.explode_cells(nested))).collect():
        sites[s.path, None] += 1
        sites[s.path, s.cell_index] += 1
    paths = {n: r["migrated_path"] for n, r in _latest(runs).items()}
    found = sc.failure_triage(runs_df, nested).collect()
    assert found and all(r.suspect_sites == sites[paths[r.name], r.failing_cell] for r in found)


def test_ratio_rounds_half_up_exactly(spark):
    from lakeshift.functions.numbers import ratio
    cases = [(1, 32), (1, 160), (5, 6), (0, 7), (7, 7), (3, 0), (12345, 100001), (1, 3), (2, 3)]
    df = spark.createDataFrame(cases, "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio("n", "d")).collect()]
    assert got == [_ratio(n, d) for n, d in cases]
    assert got[:3] == [0.0313, 0.0063, 0.8333]
