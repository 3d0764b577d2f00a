"""Migration QA jobs: change coverage, execution coverage, scorecards and the batch summary.

Each job takes the session and the folder holding ``notebooks`` and ``migration_runs`` (and, for
scorecards, ``run_specs``, the parity baseline and the tables it covers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.operators import notebooks as nb
from lakeshift.operators import quality as q
from lakeshift.operators import scoring as sc
from lakeshift.plans.parity import PARITY_TABLES, capture_baselines
from lakeshift.sources.storage import cut_lineage
from lakeshift.sources.tables import load

# How far a column's NULL rate may be off before a notebook's output fails.
OUTPUT_NULL_RATE_TOL = 0.1
# Overall change coverage a notebook needs to pass.
CHANGE_GATE = 1.0


def _nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.nested_cells(nb.notebook_sources(load(spark, data_dir, "notebooks")))


def migration_execution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the migrated copy's executable cells that ran, per run name."""
    return sc.execution_coverage(load(spark, data_dir, "migration_runs"),
                                 nb.explode_cells(_nested(spark, data_dir)))


def migration_change_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required, resolved and residual sites and coverage per migrated notebook and category."""
    return sc.change_coverage(_nested(spark, data_dir), load(spark, data_dir, "migration_runs"))


def migration_residual_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites still present in each migrated notebook (metastore ones capped per name)."""
    return sc.residual_sites(_nested(spark, data_dir), load(spark, data_dir, "migration_runs"))


def migration_failure_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every migrated notebook whose last run failed, with its error, the failing code and places to look at."""
    return sc.failure_triage(load(spark, data_dir, "migration_runs"), _nested(spark, data_dir))


def notebook_output_parity(spark: SparkSession, data_dir: str, row_count_tol: int = 0,
                           null_rate_tol: float = OUTPUT_NULL_RATE_TOL) -> DataFrame:
    """Whether the tables that each migrated notebook writes match their captured baselines."""
    baseline = load(spark, data_dir, "table_baselines")
    report = q.compare_baseline(capture_baselines(spark, data_dir, PARITY_TABLES), baseline, row_count_tol, null_rate_tol)
    return sc.output_parity(load(spark, data_dir, "run_specs"), report, baseline)


def scorecards(spark: SparkSession, data_dir: str, gate: float = CHANGE_GATE) -> DataFrame:
    """One pass/fail scorecard per migrated notebook, with the reasons."""
    nested = cut_lineage(_nested(spark, data_dir))  # parsed once for both coverages
    runs = load(spark, data_dir, "migration_runs")
    coverage = sc.change_coverage(nested, runs)
    execution = sc.execution_coverage(runs, nb.explode_cells(nested))
    return sc.scorecards(coverage, execution, runs, notebook_output_parity(spark, data_dir), gate)


def migration_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole QA job: sources, run reports and parity to one scorecard per migrated notebook."""
    return scorecards(spark, data_dir)


def migration_batch_summary(spark: SparkSession, data_dir: str, gate: float = CHANGE_GATE
                            ) -> DataFrame:
    """Batch totals and mean coverages beside each card, failing cards first."""
    return sc.batch_summary(cut_lineage(scorecards(spark, data_dir, gate)), gate)
