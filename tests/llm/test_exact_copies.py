"""Exact duplicates: reference SQL on the corpora, odd rows, and the index's buckets."""

import duckdb
import pytest
from pyspark.sql import functions as F

from lakeshift.llm import exact_copies as job


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = sorted(map(tuple, job.exact_copies(spark, path).collect()))
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
        assert got == sorted(db.execute(job.EXACT_COPIES_SQL).fetchall())


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "Aé"), (4, "aé"), (5, "aÉ"), (6, "x" * 300_000), (7, "X" * 300_000), (8, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("clash"))
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in job.find_copies(docs, job.build_index(docs)).collect()}
    assert found == {1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True),
                     6: (7, 2, False), 7: (7, 2, True), 8: (8, 1, True)}
    assert job.find_copies(docs.limit(0), job.build_index(docs.limit(0))).count() == 0


def test_lookup_spreads_a_hot_text(spark, monkeypatch):
    monkeypatch.setattr(job, "LOOKUP_ROWS", 10)
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.expr("if(id % 3 = 0, 'Same', string(id))").alias("text"))
    index = job.build_index(docs, bucket_entries=20)
    assert index.select("bucket").distinct().count() > 10 and job.bucket_slots(index)[0].agg(F.max("copies")).first()[0] == 17
    found = [tuple(r)[:4] for r in job.find_copies(docs, index).collect()]
    assert sorted(found) == [(i, 498, 167, i == 498) if i % 3 == 0 else (i, i, 1, True) for i in range(500)]


def test_overfull_buckets_split(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    index = job.build_index(docs, bucket_entries=100)
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 100 and len(sizes) < 100
