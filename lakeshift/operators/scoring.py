"""Migration scoring: how much of the required change a migrated notebook made, how much of it
ran, and a pass/fail scorecard per notebook.

Everything joins on a notebook's run name or path. Per-notebook site counts are aggregated before
any join, so the joins carry one row per notebook (or per residual site), never per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.functions.numbers import ratio
from lakeshift.operators import notebooks as nb
from lakeshift.operators.relational import explode_rows


def latest_runs(runs: DataFrame) -> DataFrame:
    """One report per run name: the latest ``finished_at``, ties to the greatest result state.

    ``max_by`` keeps this a single aggregation with partial aggregation, whatever the number of
    repeated reports.
    """
    cols = [c for c in runs.columns if c != "name"]
    best = F.max_by(F.struct(*cols), F.struct("finished_at", "result_state"))
    return runs.groupBy("name").agg(best.alias("r")).select("name", "r.*")


def run_success(runs: DataFrame) -> Column:
    """A run succeeded: state SUCCESS and no error text."""
    return (F.col("result_state") == "SUCCESS") & F.coalesce(
        F.col("error").isNull() | (F.col("error") == ""), F.lit(False))


def execution_coverage(runs: DataFrame, cells: DataFrame) -> DataFrame:
    """Per run name: executable cells of the migrated copy and how many of them ran.

    All ran on success; before a located failure, those with a smaller index ran; otherwise none.
    """
    latest = latest_runs(runs).select(
        "name", "migrated_path", "first_failing_cell",
        F.coalesce(run_success(runs), F.lit(False)).alias("success"))
    exe = nb.executable_cells(cells).select(F.col("path").alias("migrated_path"), "cell_index")
    j = latest.join(exe, "migrated_path", "left")
    ran = F.col("cell_index").isNotNull() & (
        F.col("success") | (F.col("first_failing_cell").isNotNull()
                            & (F.col("cell_index") < F.col("first_failing_cell"))))
    per = j.groupBy("name", "success").agg(
        F.count("cell_index").alias("executable_cells"), F.count_if(ran).alias("executed_cells"))
    return per.select("name", "success", "executable_cells", "executed_cells",
                      ratio("executed_cells", "executable_cells").alias("execution_coverage"))


def failure_triage(runs: DataFrame, nested: DataFrame) -> DataFrame:
    """Every notebook whose last run did not succeed: its error, the failing cell's code, and how many
    cast-sensitive places are in that cell, or in the whole migrated copy when the cell is unknown.

    The error class is the text in brackets that an error may start with.
    """
    failed = latest_runs(runs).filter(~F.coalesce(run_success(runs), F.lit(False)))
    lines = nested.select(F.col("path").alias("migrated_path"), "cells")
    known = F.filter("cells", lambda c: c["cell_index"] == F.col("first_failing_cell"))
    failing = F.when(F.size(known) > 0, F.get(known, F.lit(0)))
    rows = failed.join(lines, "migrated_path", "left").withColumn("cell", failing)
    searched = F.when(F.col("first_failing_cell").isNull(), F.col("cells")).when(F.col("cell").isNotNull(), F.array("cell"))

    def sites(cell: Column) -> Column:
        code = F.filter(F.transform(cell["lines"], lambda l: F.when(nb.is_code_line(cell["language"], l), nb.logical(l))),
                        lambda text: text.isNotNull())
        counts = lambda text: sum((F.regexp_count(text, F.lit(p)) for _, _, p in nb.ANSI_PATTERNS), F.lit(0))
        return F.aggregate(code, F.lit(0).cast("bigint"), lambda n, text: n + counts(text))

    error = F.when(F.col("error") != "", F.col("error"))
    named = r"^\[([^\]]*)\]"
    return rows.select(
        "name", F.coalesce("result_state", F.lit("FAILED")).alias("state"),
        F.when(error.rlike(named), F.regexp_extract(error, named, 1)).alias("error_class"), error.alias("error"),
        F.col("first_failing_cell").alias("failing_cell"), F.col("cell.language").alias("cell_language"),
        F.array_join(F.transform("cell.lines", nb.logical), "\n").alias("cell_code"),
        F.coalesce(F.aggregate(F.transform(searched, sites), F.lit(0).cast("bigint"), lambda n, c: n + c), F.lit(0))
        .alias("suspect_sites"))


def _normalise(text: Column) -> Column:
    """Legacy reference text without back-quotes and white space, lower-cased."""
    return F.lower(F.regexp_replace(text, r"(?U)[`\s]", ""))


def _marks(nested: DataFrame) -> DataFrame:
    """What change coverage needs to know of every source, found in one pass over its lines.

    One row per mark: kind 'ansi' and 'metastore' for the sites (a metastore site with its normalised
    text as key), 'flag' for a line that turns ANSI mode off, and one 'source' for every source.
    """
    cells = nested.select("path", F.posexplode_outer("cells").alias("_cell", "c"))
    lines = cells.select("path", "_cell", "c.cell_index", "c.language",
                         F.posexplode_outer("c.lines").alias("line_in_cell", "raw"))
    text = nb.logical(F.col("raw"))
    lines = lines.withColumn("logical", text).withColumn(
        "logical", F.when(nb.is_code_line(F.col("language"), F.col("raw"), F.col("logical")), F.col("logical")))
    patterns = [p for _, _, p in nb.ANSI_PATTERNS] + nb.METASTORE_PATTERNS
    found = nb.with_matches(lines, "logical", patterns)

    def mark(kind: str, key: Column, column: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"), column.cast("int").alias("column"))

    def sites(i: int) -> Column:
        ansi = i < len(nb.ANSI_PATTERNS)
        made = F.transform(f"_m{i}", lambda m: mark("ansi" if ansi else "metastore",
                                                    F.lit("") if ansi else _normalise(m["text"]), m["start"]))
        return F.coalesce(made, F.array())

    def single(kind: str, holds: Column) -> Column:
        return F.when(F.coalesce(holds, F.lit(False)), F.array(mark(kind, F.lit(""), F.lit(0)))).otherwise(F.array())

    first = (F.coalesce("_cell", F.lit(0)) == 0) & (F.coalesce("line_in_cell", F.lit(0)) == 0)
    marks = F.concat(single("source", first), single("flag", nb.turns_ansi_off(F.col("logical"))),
                     *[sites(i) for i in range(len(patterns))])
    return explode_rows(found, marks, "m", "path", "cell_index", "line_in_cell", "logical") \
        .select("path", "cell_index", "line_in_cell", "m.*", nb.snippet(F.col("logical")).alias("snippet"))


def _run_marks(nested: DataFrame, runs: DataFrame) -> DataFrame:
    """The marks of each migrated notebook's original and migrated copy, told apart by ``migrated``."""
    pairs = latest_runs(runs).filter(F.col("migrated_path").isNotNull())
    copies = F.array(F.struct(F.lit(False).alias("migrated"), F.col("original_path").alias("path")),
                     F.struct(F.lit(True).alias("migrated"), F.col("migrated_path").alias("path")))
    pairs = pairs.select("name", "original_path", "migrated_path", F.inline(copies))
    return pairs.join(_marks(nested), "path")


def change_coverage(nested: DataFrame, runs: DataFrame) -> DataFrame:
    """Per migrated notebook and category (ansi, metastore, overall): required, resolved and
    residual sites and the coverage ratio. Both copies must be among the sources.

    Required sites are those of the original. ANSI residuals are the migrated copy's sites, or
    none when it turns ANSI mode off. A metastore site is residual when its normalised text is
    still in the migrated copy, counted at most as often as the original had it.
    """
    notebook = ["name", "original_path", "migrated_path"]
    per_key = _run_marks(nested, runs).groupBy(*notebook, "kind", "key").agg(
        F.count_if(~F.col("migrated")).alias("old"), F.count_if("migrated").alias("new"))

    def total(kind: str, n: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, n)), F.lit(0))

    per = per_key.groupBy(*notebook).agg(
        total("source", F.least(F.col("old"), F.col("new"))).alias("both"), total("flag", F.col("new")).alias("flags"),
        total("ansi", F.col("old")).alias("ansi_old"), total("ansi", F.col("new")).alias("ansi_new"),
        total("metastore", F.col("old")).alias("meta_old"),
        total("metastore", F.least(F.col("old"), F.col("new"))).alias("meta_left")).filter(F.col("both") > 0)

    def row(cat: str, req: Column, res: Column) -> Column:
        resolved = F.greatest(req - res, F.lit(0))
        return F.struct(F.lit(cat).alias("category"), req.cast("bigint").alias("required"),
                        resolved.cast("bigint").alias("resolved"),
                        res.cast("bigint").alias("residual"),
                        ratio(resolved, req).alias("coverage"))

    a_q, a_r = F.col("ansi_old"), F.when(F.col("flags") > 0, 0).otherwise(F.col("ansi_new"))
    m_q, m_r = F.col("meta_old"), F.col("meta_left")
    rows = F.array(row("overall", a_q + m_q, a_r + m_r), row("ansi", a_q, a_r),
                   row("metastore", m_q, m_r))
    return per.select(*notebook, F.inline(rows))


def residual_sites(nested: DataFrame, runs: DataFrame) -> DataFrame:
    """The sites that change coverage counts as residual, with their place in the migrated copy.

    Of equal metastore references the first ones are listed, as many as the original had.
    """
    notebook, key = Window.partitionBy("name"), Window.partitionBy("name", "kind", "key")
    place = Window.partitionBy("name", "kind", "key", "migrated").orderBy("cell_index", "line_in_cell", "column")
    kept = lambda kind, migrated: F.count_if((F.col("kind") == kind) & (F.col("migrated") == migrated)).over(notebook)
    rows = _run_marks(nested, runs).select(
        "*", F.count_if(~F.col("migrated")).over(key).alias("cap"), F.row_number().over(place).alias("k"),
        kept("source", True).alias("new"), kept("source", False).alias("old"), kept("flag", True).alias("flags"))
    left = ((F.col("kind") == "ansi") & (F.col("flags") == 0)) | ((F.col("kind") == "metastore") & (F.col("k") <= F.col("cap")))
    return rows.filter(F.col("migrated") & left & (F.col("new") > 0) & (F.col("old") > 0)).select(
        "name", F.col("kind").alias("category"), "path", "cell_index", "line_in_cell", "column", "snippet")


RATED = ["pass", "fail", "not_evaluated"]


def output_parity(specs: DataFrame, report: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per notebook of ``specs`` (name, outputs): whether the tables it writes match their baselines.

    ``report`` rates the tables that were compared with ``baseline``. A table that was not compared fails
    when it has a baseline and is not evaluated otherwise. A notebook fails with any of its tables, else
    passes with any of them; names compare exactly, and repeated and NULL names don't matter.
    """
    absent = baseline.select("table_name").distinct().join(report, "table_name", "left_anti").withColumn("result", F.lit("fail"))
    rated = report.select("table_name", "result").unionByName(absent)
    outputs = specs.select("name", F.explode_outer(F.array_distinct("outputs")).alias("table_name"))
    tables = lambda result: F.array_sort(F.collect_set(F.when(F.col("_result") == result, F.col("table_name"))))
    result = F.when(F.col("table_name").isNotNull(), F.coalesce("result", F.lit("not_evaluated")))
    per = outputs.join(rated, "table_name", "left").withColumn("_result", result).groupBy("name").agg(
        *[tables(r).alias(r) for r in RATED])
    parity = F.when(F.size("fail") > 0, "fail").when(F.size("pass") > 0, "pass").otherwise("not_evaluated")
    return per.select("name", parity.alias("parity"), F.col("fail").alias("failed"), "not_evaluated")


def scorecards(coverage: DataFrame, execution: DataFrame, runs: DataFrame, parity: DataFrame,
               gate: float = 1.0) -> DataFrame:
    """One scorecard per migrated notebook.

    Passing needs a clean run, overall change coverage at or above ``gate``, and parity that
    passed or was not evaluated. A missing change or run report fails; missing parity is
    flagged as not evaluated. ``parity`` has the ``parity`` state of each notebook's own outputs by
    ``name``; a notebook without a row there is not evaluated.
    """
    overall = coverage.filter(F.col("category") == "overall") \
        .select("name", F.col("coverage").alias("change_coverage"))
    latest = latest_runs(runs).select("name", "result_state")
    ex = execution.select("name", "success", "executable_cells", "executed_cells",
                          "execution_coverage")
    cards = overall.join(latest, "name", "full").join(ex, "name", "left")
    cards = cards.join(parity.select("name", "parity"), "name", "left").na.fill("not_evaluated", ["parity"])
    runs_ok = F.coalesce(F.col("success"), F.lit(False))
    change_ok = F.coalesce(F.col("change_coverage") >= gate, F.lit(False))
    evaluated = F.col("parity") != "not_evaluated"
    passed = runs_ok & change_ok & (~evaluated | (F.col("parity") == "pass"))
    reasons = F.filter(F.array(
        F.when(F.col("change_coverage").isNull(), F.lit("missing change report")),
        F.when(F.col("change_coverage").isNotNull() & ~change_ok,
               F.lit("change coverage below gate")),
        F.when(F.col("result_state").isNull() & F.col("success").isNull(),
               F.lit("missing run report")),
        F.when(F.col("success").isNotNull() & ~runs_ok, F.lit("run did not succeed")),
        F.when(evaluated & (F.col("parity") != "pass"), F.lit("parity failed")),
        F.when(~evaluated, F.lit("parity not evaluated"))), lambda x: x.isNotNull())
    return cards.select("name", "change_coverage", "execution_coverage", "executable_cells",
                        "executed_cells", runs_ok.alias("runs"), "result_state", "parity",
                        evaluated.alias("parity_evaluated"), change_ok.alias("change_ok"),
                        passed.alias("pass"), reasons.alias("reasons"))


def batch_summary(cards: DataFrame, gate: float = 1.0) -> DataFrame:
    """The batch summary beside every card: notebooks, passing count, success percentage
    (1 place, 0.0 when empty) and mean coverages (4 places, missing values skipped); cards are
    listed failing first, then by name.

    The one-row summary is joined onto the cards rather than the cards being gathered into one
    row, so the batch may hold any number of notebooks.
    """
    agg = cards.agg(
        F.count(F.lit(1)).alias("total"), F.count_if("pass").alias("passing"),
        F.avg("change_coverage").alias("_cc"), F.avg("execution_coverage").alias("_ec"))
    summary = agg.select(
        F.lit(gate).alias("change_gate"), "total", "passing",
        F.when(F.col("total") > 0, F.round(F.col("passing") * 100.0 / F.col("total"), 1))
        .otherwise(F.lit(0.0)).alias("success_rate"),
        F.round("_cc", 4).alias("avg_change_coverage"),
        F.round("_ec", 4).alias("avg_execution_coverage"))
    listed = cards.select("name", "pass", "change_coverage", "execution_coverage", "reasons")
    return summary.join(listed, how="left").orderBy(F.col("pass").asc_nulls_first(),
                                                     F.col("name").asc_nulls_first())
