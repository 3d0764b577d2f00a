"""Prepares a document corpus for training: from raw documents to shards of a weighted mix.

Each stage takes the documents that the stage before kept, as a table read from the shared folder,
and all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import stored
from lakeshift.llm.decontamination import contaminated
from lakeshift.llm.kd_shards import shard
from lakeshift.llm.language_id import MIN_SCORE, UNKNOWN, fit, identify
from lakeshift.llm.mixture import mix, mixed
from lakeshift.llm.near_copies import near_copies
from lakeshift.sources.tables import load

SHARDS = 16


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the classifier, trained on the labelled ones, recognises."""
    found = identify(docs, fit(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE)).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    copies = near_copies(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(stored(copies, "pipeline_copies"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contaminated(docs, load(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "pipeline_leaks"), "doc_id", "left_anti").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs, mix(docs))


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix in shards of near-equal bytes: documents with their shard and slot."""
    return shard(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_near_copies),
    ("decontamination", without_benchmarks),
    ("mixture", source_mix),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`, each written before the next one reads it."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
