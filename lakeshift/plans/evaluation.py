"""Evaluation jobs over graded evaluation cases (``eval_results``) and spend jobs over billing
records (``usage_records``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import evaluation as ev
from lakeshift.operators import spend
from lakeshift.sources.storage import cut_lineage, run_folder
from lakeshift.sources.tables import load, write_json

# The end of the spend window: the alerts look at the seven days up to this instant.
SPEND_AS_OF = dt.datetime(2024, 4, 1, 0, 0, 0)


def eval_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded evaluation cases, one row per case id."""
    return load(spark, data_dir, "eval_results").dropDuplicates(["case_id"])


def eval_grade_parse(spark: SparkSession, data_dir: str, results_dir: str | None = None
                     ) -> DataFrame:
    """Parse every judge reply; write the graded results as JSON lines to the results folder."""
    cases = eval_cases(spark, data_dir)
    graded = ev.grade_parse(cases)
    folder = results_dir or run_folder(spark, "eval_results")
    write_json(cases.join(graded, "case_id"), folder)
    return graded


def eval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded cases, mean score and pass percentage of an evaluation run."""
    return ev.eval_summary(ev.grade_parse(eval_cases(spark, data_dir)))


def eval_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """High, medium or low band per validly graded case, with inputs and criteria as text."""
    cases = eval_cases(spark, data_dir)
    graded = cases.select("case_id", "prompt_inputs", "solution_criteria",
                          ev.parse_judge_response(F.col("judge_response"))["score"]
                          .alias("score"))
    return ev.score_bands(graded)


def eval_grading_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grading prompt of every evaluation case."""
    return ev.grading_prompts(eval_cases(spark, data_dir))


def spend_alerts(spark: SparkSession, data_dir: str, as_of: dt.datetime = SPEND_AS_OF,
                 days: int = 7, threshold: float = 1000.0, outbox: str | None = None
                 ) -> DataFrame:
    """Users whose notebook spend in a workspace over the last ``days`` exceeds ``threshold``;
    one notice per alert is delivered to the outbox.

    The alerts are few and stored first, so the notices and the result share one aggregation."""
    alerts = cut_lineage(spend.spend_alerts(load(spark, data_dir, "usage_records"), as_of, days, threshold))
    spend.deliver_notices(spend.alert_notices(alerts, as_of, days),
                          outbox or run_folder(spark, "spend_notices"))
    return alerts


def spend_overrun_episodes(spark: SparkSession, data_dir: str, days: int = 7, threshold: float = 1000.0) -> DataFrame:
    """When each user's spend in a workspace was over the alert threshold, for how long and how high."""
    return spend.overrun_episodes(load(spark, data_dir, "usage_records"), days, threshold)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

OVERRUN_EPISODES_SQL = """
WITH u AS (SELECT DISTINCT record_id, user_email, workspace_id, ts, cost::DECIMAL(38, 12) AS cost
    FROM usage_records WHERE cost IS NOT NULL),
m AS (SELECT unnest(generate_series((SELECT min(ts)::DATE FROM u)::TIMESTAMP, (SELECT max(ts)::DATE FROM u) + INTERVAL 8 DAY,
    INTERVAL 1 DAY)) AS d),
over_ AS (SELECT user_email, workspace_id, d, sum(cost) AS spend FROM m JOIN u ON ts <= d AND ts > d - INTERVAL 7 DAY
    GROUP BY ALL HAVING sum(cost) > 1000),
runs AS (SELECT *, d - INTERVAL 1 DAY * row_number() OVER (PARTITION BY user_email, workspace_id ORDER BY d) AS run FROM over_)
SELECT user_email, workspace_id, min(d)::DATE AS first_day, max(d)::DATE AS last_day, count(*) AS days,
  max(spend)::DOUBLE AS peak_cost FROM runs GROUP BY user_email, workspace_id, run"""

_PARSE = r"""WITH c AS (SELECT DISTINCT ON (case_id) * FROM eval_results),
t AS (SELECT *, regexp_replace(judge_response, '^\s+|\s+$', '', 'g') AS tr FROM c),
u AS (SELECT *, CASE WHEN starts_with(tr, '```json') AND ends_with(tr, '```') AND length(tr) >= 10
    THEN substr(tr, 8, length(tr) - 10) ELSE tr END AS body FROM t),
j AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    THEN body::JSON END AS js FROM u),
g AS (SELECT *, js IS NOT NULL AS parsed,
  CASE WHEN json_type(js, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND CAST(js->>'$.score' AS DOUBLE) BETWEEN 1 AND 10
    THEN CAST(js->>'$.score' AS DOUBLE) END AS score,
  CASE WHEN json_type(js, '$.reasoning') = 'VARCHAR' THEN js->>'$.reasoning' END AS reasoning
  FROM j)"""

GRADE_PARSE_SQL = _PARSE + """
SELECT case_id, parsed, score, reasoning, score IS NOT NULL AS valid FROM g"""

SUMMARY_SQL = _PARSE + """
SELECT count(score) AS total, count(*) - count(score) AS invalid,
  coalesce(avg(score), 0.0) AS average_score,
  CASE WHEN count(score) > 0 THEN 100.0 * count(*) FILTER (WHERE score >= 7) / count(score)
    ELSE 0.0 END AS pass_rate FROM g"""

SCORE_BANDS_SQL = _PARSE + """
SELECT case_id, score, CASE WHEN score >= 8 THEN 'high' WHEN score <= 5 THEN 'low'
  ELSE 'medium' END AS band,
  coalesce(array_to_string(list_transform(list_sort(map_keys(prompt_inputs)),
    lambda k: k || ': ' || prompt_inputs[k]), chr(10)), '') AS inputs_text,
  coalesce(array_to_string(solution_criteria, chr(10)), '') AS criteria_text
FROM g WHERE score IS NOT NULL"""

SPEND_ALERTS_SQL = """WITH w AS (SELECT DISTINCT ON (record_id) * FROM usage_records
  WHERE ts > TIMESTAMP '2024-03-25 00:00:00' AND ts <= TIMESTAMP '2024-04-01 00:00:00')
SELECT user_email, workspace_id, CAST(sum(CAST(cost AS DECIMAL(38,12))) AS DOUBLE) AS cost,
  CAST(sum(CAST(units AS DECIMAL(38,12))) AS DOUBLE) AS units,
  count(DISTINCT notebook_path) AS notebooks,
  coalesce(list_sort(list_distinct(list(notebook_path) FILTER (WHERE notebook_path IS NOT NULL))),
    []) AS paths
FROM w GROUP BY user_email, workspace_id HAVING sum(CAST(cost AS DECIMAL(38,12))) > 1000"""

GRADING_PROMPTS_SQL = r"""WITH c AS (SELECT DISTINCT ON (case_id) * FROM eval_results),
v AS (SELECT case_id, task_description AS t, coalesce(scenario, '') AS s,
  coalesce(array_to_string(list_transform(list_sort(map_keys(prompt_inputs)),
    lambda k: k || '=' || prompt_inputs[k]), ', '), '') AS i,
  coalesce(output, '') AS o, coalesce(array_to_string(solution_criteria, chr(10)), '') AS sc
  FROM c),
r AS (SELECT case_id, replace(replace(replace(replace(replace(
  'Task: {task_description}' || chr(10) || 'Scenario: {scenario}' || chr(10) || 'Inputs: {inputs}'
  || chr(10) || 'Output: {output}' || chr(10) || 'Criteria:' || chr(10) || '{solution_criteria}'
  || chr(10) || 'Reply as {{"score": n}} on {scale}',
  '{task_description}', t), '{scenario}', s), '{inputs}', i), '{output}', o),
  '{solution_criteria}', sc) AS p FROM v)
SELECT case_id, replace(replace(p, '{{', '{'), '}}', '}') AS prompt FROM r"""
