"""Batch evaluation of prompts: render, call a model, parse the judge's grade, summarise.

Parsing and summaries are built-in column expressions (JSON is read with ``try_parse_json`` into
a VARIANT, so a reply's member types can be checked exactly). Model calls go through
:mod:`lakeshift.operators.model_calls`, which stores every reply.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.json_text import one_json_value
from lakeshift.functions.templates import placeholders, render_template
from lakeshift.operators.model_calls import apply_callable

# Variant type names of JSON numbers.
_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
# White space trimmed from both ends of a reply (Unicode-aware, like Python's str.strip).
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def unfence(text: Column) -> Column:
    """Trim a reply; if it is wrapped in a ```json fence, keep what lies inside."""
    t = F.regexp_replace(text, _EDGE_SPACE, "")
    fenced = t.startswith("```json") & t.endswith("```") & (F.length(t) >= 10)
    return F.when(fenced, F.substring(t, F.lit(8), F.length(t) - 10)).otherwise(t)


def _member_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def parse_judge_response(response: Column) -> Column:
    """Struct ``(parsed, score, reasoning, valid)`` for a judge reply.

    ``parsed``: the (unfenced) reply is exactly one JSON object. ``score``: its ``score`` member
    when that is a JSON number from 1 to 10. ``reasoning``: its ``reasoning`` member when that is
    a JSON string.
    """
    v = one_json_value(unfence(response))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    parsed = response.isNotNull() & v.isNotNull() & is_obj
    num = F.try_variant_get(v, "$.score", "double")
    score_ok = parsed & F.coalesce(_member_type(v, "score").rlike(_NUMERIC), F.lit(False)) \
        & num.between(1, 10)
    reason_ok = parsed & F.coalesce(_member_type(v, "reasoning") == "STRING", F.lit(False))
    score = F.when(score_ok, num)
    return F.struct(parsed.alias("parsed"), score.alias("score"),
                    F.when(reason_ok, F.try_variant_get(v, "$.reasoning", "string"))
                    .alias("reasoning"),
                    score.isNotNull().alias("valid"))


def grade_parse(results: DataFrame) -> DataFrame:
    """One row per case: whether the judge reply parsed, its score and reasoning, and validity."""
    return results.select("case_id", parse_judge_response(F.col("judge_response")).alias("g")) \
        .select("case_id", "g.*")


def eval_summary(graded: DataFrame, pass_at: float = 7.0) -> DataFrame:
    """One row: valid and invalid cases, mean valid score and percent scoring ``pass_at`` or more.

    ``graded`` has one row per case with ``score`` (NULL when invalid).
    """
    s = F.col("score")
    out = graded.agg(F.count(s).alias("total"), F.count_if(s.isNull()).alias("invalid"),
                     F.avg(s).alias("avg"), F.count_if(s >= pass_at).alias("passing"))
    return out.select(
        "total", "invalid",
        F.when(F.col("total") > 0, F.col("avg")).otherwise(F.lit(0.0)).alias("average_score"),
        F.when(F.col("total") > 0, F.col("passing") * 100.0 / F.col("total"))
        .otherwise(F.lit(0.0)).alias("pass_rate"))


def flatten_inputs(inputs: Column, sep: str = ": ", joiner: str = "\n") -> Column:
    """Map entries as ``key<sep>value`` in ascending key order, joined; '' when NULL or empty."""
    entries = F.array_sort(F.map_entries(inputs))
    parts = F.transform(entries, lambda e: F.concat(e["key"], F.lit(sep), e["value"]))
    return F.coalesce(F.array_join(parts, joiner), F.lit(""))


def score_bands(graded: DataFrame) -> DataFrame:
    """Cases with a valid score, banded high (from 8), low (up to 5) or medium, with their inputs
    and criteria flattened to text."""
    s = F.col("score")
    band = F.when(s >= 8, "high").when(s <= 5, "low").otherwise("medium")
    return graded.filter(s.isNotNull()).select(
        "case_id", "score", band.alias("band"),
        flatten_inputs(F.col("prompt_inputs")).alias("inputs_text"),
        F.coalesce(F.array_join("solution_criteria", "\n"), F.lit("")).alias("criteria_text"))


# Template of the grading prompt; {{...}} stays literal braces.
GRADING_TEMPLATE = ("Task: {task_description}\nScenario: {scenario}\nInputs: {inputs}\n"
                    "Output: {output}\nCriteria:\n{solution_criteria}\n"
                    'Reply as {{"score": n}} on {scale}')


def case_variables(cases: DataFrame) -> dict[str, Column]:
    """Template variables of an evaluation case."""
    return {
        "task_description": F.col("task_description"),
        "scenario": F.coalesce(F.col("scenario"), F.lit("")),
        "inputs": flatten_inputs(F.col("prompt_inputs"), "=", ", "),
        "output": F.coalesce(F.col("output"), F.lit("")),
        "solution_criteria": F.coalesce(F.array_join("solution_criteria", "\n"), F.lit("")),
    }


def grading_prompts(cases: DataFrame, template: str = GRADING_TEMPLATE) -> DataFrame:
    """The rendered grading prompt of every case."""
    return cases.select("case_id", render_template(template, case_variables(cases))
                        .alias("prompt"))


# ---------------------------------------------------------------------------------------------
# Model calls


# Prompt asking for test scenarios; the model replies with a JSON array of strings.
IDEA_TEMPLATE = ("Task under test:\n{task_description}\nInputs it is given: {prompt_inputs}\n"
                 "List {num_cases} situations in which this task could go wrong or be hard, one "
                 "sentence each, as a JSON array of strings and nothing else.")

# Prompt asking for one test case; the model replies with a JSON object holding
# prompt_inputs (an object of strings) and solution_criteria (an array of strings).
CASE_TEMPLATE = ("Write one test case for this task:\n{task_description}\nScenario: {scenario}\n"
                 'Reply with a JSON object {{"prompt_inputs": {{...}}, '
                 '"solution_criteria": [...]}} only.')

# Prompt asking the judge for a grade of one output.
JUDGE_TEMPLATE = ("Grade this output of a prompt.\nTask: {task_description}\n"
                  "Inputs: {inputs}\nOutput: {output}\nCriteria:\n{solution_criteria}\n"
                  'Reply with a JSON object {{"strengths": [...], "weaknesses": [...], '
                  '"reasoning": "...", "score": n}} with a score from 1 to 10.')


def _json_reply(schema: str) -> Column:
    """The column ``reply`` read as ``schema``; NULL unless it holds exactly one JSON value."""
    text = unfence(F.col("reply"))
    return F.when(one_json_value(text).isNotNull(), F.from_json(text, schema))


def expand_ideas(tasks: DataFrame, fn: Callable[[str], str], n: int, concurrency: int = 3,
                 input_spec: str = "") -> DataFrame:
    """Each distinct task description yields up to ``n`` scenarios (``idea_index`` from 0).

    Replies that are anything else than one JSON array of strings yield no scenarios.
    """
    t = tasks.select("task_description").distinct()
    prompts = t.select("task_description", render_template(IDEA_TEMPLATE, {
        "num_cases": F.lit(str(n)), "task_description": F.col("task_description"),
        "prompt_inputs": F.lit(input_spec)}).alias("prompt"))
    replies = apply_callable(prompts, fn, "prompt", "reply", concurrency)
    ideas = F.slice(_json_reply("array<string>"), 1, n)
    return replies.select("task_description", F.posexplode(ideas).alias("idea_index", "scenario")) \
        .filter(F.col("scenario").isNotNull())


_CASE_SCHEMA = "struct<prompt_inputs: map<string,string>, solution_criteria: array<string>>"


def generate_cases(ideas: DataFrame, fn: Callable[[str], str], concurrency: int = 3
                   ) -> DataFrame:
    """Each scenario becomes a case with prompt inputs and criteria; unparsable replies are
    dropped."""
    prompts = ideas.select("task_description", "scenario", render_template(CASE_TEMPLATE, {
        "task_description": F.col("task_description"), "scenario": F.col("scenario")})
        .alias("prompt"))
    replies = apply_callable(prompts, fn, "prompt", "reply", concurrency)
    case = _json_reply(_CASE_SCHEMA)
    out = replies.select("task_description", "scenario", case.alias("c"))
    return out.filter(F.col("c").isNotNull() & F.col("c.prompt_inputs").isNotNull()
                      & F.col("c.solution_criteria").isNotNull()) \
        .select("task_description", "scenario", "c.prompt_inputs", "c.solution_criteria")


def grade(cases: DataFrame, run_fn: Callable[[str], str], judge_fn: Callable[[str], str],
          prompt_template: str, extra_criteria: list[str] = (), concurrency: int = 3,
          store: str | None = None) -> DataFrame:
    """Run each case through the prompt under test, then the judge; record output, score and
    reasoning. Failures of the prompt under test or the judge fail the job; with the same ``store``
    folder, the next run only sends the prompts still open."""
    outputs, grades = (f"{store}/{part}" if store else None for part in ("outputs", "grades"))
    criteria = F.concat(F.col("solution_criteria"),
                        F.array(*[F.lit(c) for c in extra_criteria]).cast("array<string>"))
    c = cases.withColumn("solution_criteria", criteria)
    # A placeholder the case has no input for stays as written.
    run_vars: Mapping[str, Column] = {
        k: F.coalesce(F.try_element_at(F.col("prompt_inputs"), F.lit(k)), F.lit("{" + k + "}"))
        for k in placeholders(prompt_template)}
    prompts = c.withColumn("run_prompt", render_template(prompt_template, run_vars))
    ran = apply_callable(prompts, run_fn, "run_prompt", "output", concurrency, on_error="raise", store=outputs)
    judged = ran.withColumn("judge_prompt", render_template(JUDGE_TEMPLATE, {
        "task_description": F.col("task_description"),
        "inputs": flatten_inputs(F.col("prompt_inputs"), "=", ", "),
        "output": F.coalesce(F.col("output"), F.lit("")),
        "solution_criteria": F.array_join("solution_criteria", "\n")}))
    replies = apply_callable(judged, judge_fn, "judge_prompt", "judge_response", concurrency,
                             on_error="raise", store=grades)
    g = parse_judge_response(F.col("judge_response"))
    return replies.select("case_id", "task_description", "scenario", "prompt_inputs",
                          "solution_criteria", "output", "judge_response",
                          g["score"].alias("score"), g["reasoning"].alias("reasoning"))


def regrade_unusable(cases: DataFrame, judge: Callable[[str], str], store: str | None = None, concurrency: int = 3) -> DataFrame:
    """``(case_id, asked, reply, score)``: the judge's replies, asked for again where they have no valid score.

    Replies that the judge gave in an earlier run with the same ``store`` folder are taken from there.
    """
    graded = cases.select("*", parse_judge_response(F.col("judge_response"))["valid"].alias("_valid"))
    prompts = grading_prompts(graded.filter(~F.col("_valid")))
    replies = apply_callable(prompts, judge, "prompt", "reply", concurrency, on_error="raise", store=store)
    kept = graded.filter("_valid").select("case_id", F.lit(False).alias("asked"), F.col("judge_response").alias("reply"))
    rows = kept.unionByName(replies.select("case_id", F.lit(True).alias("asked"), "reply"))
    return rows.select("*", parse_judge_response(F.col("reply"))["score"].alias("score"))
