"""Periodic runs: the definition tried on every stretch, a round trip, and odd rows."""

import random

from pyspark.sql import functions as F

from lakeshift.llm import periodic_runs as job


def plain_runs(words):
    """(start, length, period) of every maximal stretch with its smallest period, by trying all periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start : end + period]
            if len(stretch) >= max(6, 4 * period) and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    return [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]


def made_up_texts():
    """Random texts of few different words, most of them with a stretch that repeats."""
    draw = random.Random(7)
    for _ in range(600):
        words = [draw.choice("abc"[: draw.randint(1, 3)]) for _ in range(draw.randint(0, 70))]
        if words and draw.random() < 0.7:
            at = draw.randrange(len(words))
            period = 1 + (len(words) - at) // draw.randint(3, 9)
            words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
        yield words


def test_matches_definition(spark):
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, "\t ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    for row in job.collapse_runs(docs).collect():
        words, runs = texts[row.doc_id], [(r.start, r.length, r.period) for r in row.runs]
        assert runs == plain_runs(words)
        assert row.text.split() == plain_collapse(words, runs)


def test_given_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    short = docs.where(F.length("text") < 3000)
    for row in job.collapse_runs(short.withColumn("old", F.col("text"))).collect():
        words, runs = row.old.encode().split(), [(r.start, r.length, r.period) for r in row.runs]
        assert runs == plain_runs(words)
        assert row.text.encode().split() == plain_collapse(words, runs)


def test_odd_rows(spark):
    long = "one two " * 200_000
    rows = [(1, None), (2, ""), (3, " \n"), (4, "é é é é é é"), (4, "é é é é é é"), (5, "a a a a a"), (6, long), (7, "x y " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash")).withColumn("start", F.lit(1))
    found = sorted((r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in job.collapse_runs(docs).where("doc_id > 1").collect())
    assert found == [(2, "", []), (3, "", []), (4, "é", [(0, 6, 1)]), (4, "é", [(0, 6, 1)]), (5, "a a a a a", []),
                     (6, "one two", [(0, 400_000, 2)]), (7, "x y", [(0, 6, 1)])]
    none = job.run_report(docs).where("doc_id = 1").first()
    assert none.n_runs == 0 and none.start is None and none.collapsed_sha256 == none.runs_sha256
    assert job.run_report(docs.limit(0)).count() == 0
