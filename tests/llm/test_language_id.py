"""Language identification: held-out accuracy, calibration bounds and odd rows."""

from pyspark.sql import functions as F

from lakeshift.llm import language_id as job


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang")
    found = job.document_languages(spark, f"{data_root}/sf0.1").join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    right, score, low, high = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score"), F.min("score"), F.max("score")).first()
    assert right > 0.99 and abs(score - right) < 0.02 and low >= 0 and high <= 1


def test_odd_rows(spark):
    rows = [(i, f"the cat and the dog {i}", "en", 1) for i in range(40)] + [(50 + i, f"der hund und die katze {i}", "de", 1) for i in range(40)]
    rows += [(200, None, "en", 1), (201, "", None, 1), (202, "123 !? ½ ² ① Ⅷ", "de", 1), (203, "und der hund " * 30_000, None, 1), (203, "the dog", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = job.identify(docs, job.fit(docs)).where("doc_id >= 200").collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(200, "und"), (201, "und"), (202, "und"), (203, "de"), (203, "en")]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in job.identify(docs, job.fit(unlabelled)).collect()} == {"und"}
    assert job.identify(docs.limit(0), job.fit(docs)).count() == 0
