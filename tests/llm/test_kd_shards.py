"""K-d tree shards: near-equal bytes, gapless slots, hot groups and odd rows."""

import zlib

from pyspark.sql import functions as F

from lakeshift.llm import kd_shards as job


def _check(frame, shards, tolerance):
    sums = frame.groupby("shard")["size"].sum()
    assert len(sums) == shards and abs(sums / sums.mean() - 1).max() < tolerance
    for _, slots in frame.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_documents(spark, data_root):
    found = job.shard_documents(spark, f"{data_root}/sf0.1").toPandas()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").collect()}
    assert sorted(found["doc_id"]) == sorted(texts)
    assert all(r.size == len(texts[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
               for r in found.itertuples())
    _check(found, 16, 0.02)


def test_one_text_fills_a_third(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.expr(
        "if(id % 3 = 0, repeat('copy ', 40), repeat(concat(id, ' '), 1 + cast(id % 77 as int)))").alias("text"))
    _check(job.shard(docs, 5).toPandas(), 5, 0.05)


def test_odd_rows(spark):
    rows = [(1, None, 5), (1, None, 5), (2, "", 6), (3, "x" * 100_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = job.shard(docs, target_bytes=50_000).collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 2, 3] and found[0].asDict().keys() >= {"text", "shard", "slot"}
    assert job.shard(docs.limit(0), 4).count() == 0


def test_levels_do_not_repeat_earlier_splits(spark, monkeypatch, capsys):
    """Each level reads the nodes that the level before stored, so plans do not grow with the shards."""
    split = job._split

    def explained(rows, level):
        rows.explain()
        return split(rows, level)

    monkeypatch.setattr(job, "_split", explained)
    docs = spark.createDataFrame([(i, "word " * (i % 40)) for i in range(400)], "doc_id long, text string")
    assert job.shard(docs, 8).count() == 400
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") == 3 and "Join" not in plans
