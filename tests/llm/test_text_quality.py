"""Text quality: held-out accuracy, the vectors against a plain count, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from lakeshift.llm import text_quality as job


def test_held_out_accuracy(spark, data_root):
    path = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{path}/labels.parquet").where("quality IS NOT NULL")
    rows = job.document_quality(spark, path).where("held_out").join(labels, "doc_id")
    right = rows.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()
    assert len(right) == 2 and all(r.right > 0.98 for r in right)


def test_vectors_are_those_of_each_text():
    texts = [b"The cat  saw the CAT .", b"", b" \n ", b"one", b"a a a a | b"]
    of, features, values = job.vectors(texts)
    for i, text in enumerate(texts):
        _, alone, alone_values = job.vectors([text])
        assert (features[of == i] == alone).all() and np.allclose(values[of == i], alone_values)
    assert len(job.vectors([b"Every form, 4 DIFFERS"])[1]) == (4 + 3) + (4 + 3 + 2)  # word and form n-grams
    assert np.isclose((values[of == 4] ** 2).sum(), 1)


def test_odd_rows(spark):
    good = [(i, f"a quiet sentence about number {i}", 1) for i in range(300)]
    bad = [(400 + i, f"BUY!! NOW!! {i}!! " * 5, 0) for i in range(200)]
    odd = [(1000, None, None), (1001, "", 1), (1002, "BUY!! " * 300_000, None), (1003, "a quiet sentence", None), (1003, "a quiet sentence", None)]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, quality int").withColumn("score", F.lit("clash"))
    labels = docs.select("doc_id", "quality").union(spark.createDataFrame([(9999, 1)], "doc_id long, quality int"))
    found = [(r.doc_id, r.score) for r in job.with_score(docs, job.fit(docs, labels)).where("doc_id >= 1000").collect()]
    score = dict(found)
    assert len(found) == 5 and score[1000] == score[1001] and score[1002] < 0.3 < 0.7 < score[1003]
    assert job.with_score(docs.limit(0), job.fit(docs.limit(0), labels)).count() == 0
    unknown = job.with_score(docs, job.fit(docs, labels.where("quality IS NULL")))
    assert {r.score for r in unknown.select("score").distinct().collect()} == {0.5}
