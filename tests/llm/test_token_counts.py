"""Token counts against the tokenizer library over the same vocabulary."""

import random

from tokenizers import Tokenizer, models

from lakeshift.llm import token_counts as job


def _reference(pieces):
    vocabulary = [("<unk>", 0.0), *pieces.items(), *[(f"<0x{i:02X}>", min(pieces.values())) for i in range(256)]]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, True))
    return lambda text: len(tokenizer.encode(job.SPACE + text.replace(" ", job.SPACE)).ids) if text else 0


def test_documents(spark, data_root):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    reference = _reference(job.vocabulary())
    found = {r.doc_id: r.n_tokens for r in job.document_tokens(spark, f"{data_root}/sf0.01").collect()}
    assert found == {k: reference(t) for k, t in docs.items()}


def test_ties_and_unknown_characters():
    chosen = random.Random(5)
    for _ in range(200):
        pieces = {"".join(chosen.choices("ab▁", k=1)) + "".join(chosen.choices("abc", k=chosen.randint(0, 3))): -float(chosen.randint(1, 4))
                  for _ in range(12)}
        counter, reference = job.Counter(pieces), _reference(pieces)
        for _ in range(20):
            text = "".join(chosen.choices("aabbccdé\n 漢", k=chosen.randint(0, 25)))
            assert counter.text(text) == reference(text), (pieces, text)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "a" * 200_000, 5), (3, "a", 5)], "doc_id long, text string, n_tokens int")
    found = sorted(map(tuple, job.count_tokens(docs, {"a": -1.0, "aa": -1.5, "▁": -1.0}).collect()))
    assert found == [(1, 0), (2, 0), (3, 2), (3, 100_001)]
    assert job.count_tokens(docs.limit(0), {"a": -1.0}).count() == 0
