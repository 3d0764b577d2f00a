"""Benchmark passages in documents: copies, reordered passages, fragments and odd rows."""

from lakeshift.llm import decontamination as job

ITEM = " ".join(f"word{i}" for i in range(40))


def test_found_and_left_alone(spark):
    words = ITEM.split()
    texts = {
        1: f"before {ITEM.upper()} after", 2: " ".join(["a", *words[20:], "b", "c", *words[:20]]), 3: " ".join(words[:15]) + " rest",
        4: " ".join(w for pair in zip(words, words) for w in pair), 5: None, 6: "", 7: "x " * 80_000 + ", ".join(words),
    }
    docs = spark.createDataFrame([(k, v, "en") for k, v in texts.items()], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(10, ITEM), (11, "too short"), (12, None), (13, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.covered_words, len(r.tiles)) for r in job.contaminated(docs, items).collect()}
    assert found == {(1, 10): (40, 1), (2, 10): (40, 2), (7, 10): (40, 1)}
    in_blocks = job.contaminated(docs, items.union(docs.selectExpr("doc_id + 100", "text").where("doc_id = 1")), block_bytes=100)
    assert {(r.doc_id, r.item_id) for r in in_blocks.collect()} >= set(found) | {(1, 101)}
    assert job.contaminated(docs.limit(0), items).count() == 0 == job.contaminated(docs, items.limit(0)).count()


def test_planted_passages(spark, data_root):
    path = f"{data_root}/sf0.01"
    items = {r.item_id: r.text for r in spark.read.parquet(f"{path}/benchmark.parquet").collect()}
    docs = spark.read.parquet(f"{path}/documents.parquet").collect()
    whole = {(d.doc_id, i) for d in docs for i, text in items.items() if text in (d.text or "") and len(text.split()) >= 5}
    found = {(r.doc_id, r.item_id) for r in job.benchmark_leaks(spark, path).collect()}
    assert whole and whole <= found and len(found) < len(docs) / 2


def test_short_items_and_scripts_without_spaces(spark):
    docs = spark.createDataFrame([(1, "It is in Paris, France today"), (2, "France, Paris"), (3, "我们知道北京是中国的首都。"), (4, "ab 中国的北京"), (5, "Paris")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(10, "paris France"), (11, "北京是中国的首都"), (12, "中国")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.covered_words for r in job.contaminated(docs, items).collect()}
    assert found == {(1, 10): 2, (3, 11): 8, (3, 12): 2, (4, 12): 2}
