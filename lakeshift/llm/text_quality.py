"""Text quality by logistic regression on hashed word n-grams.

A text becomes the counts of its hashed n-grams, of the words themselves and of their forms (capitals, symbols,
numbers, a word said twice), which tell menus, shouting and filler apart in any language. The weights are
trained with follow-the-regularised-leader updates under an elastic net, so that most stay zero, and a text's
score is the sparse dot product with them. The classifier is fitted on a bounded sample of labelled texts,
whose size is a parameter; every text is scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.llm.fingerprints import mix, run_hashes, word_hashes, word_spans
from lakeshift.llm.language_id import in_fold
from lakeshift.sources.tables import load

FEATURES = 2**18
WORD_GRAMS = (1, 2)
FORM_GRAMS = (1, 2, 3)
SAMPLE = 6000  # labelled texts that the classifier is fitted on
CHUNK_BYTES = 1_000_000  # texts hashed together; a longer text is a chunk of its own
GOOD = 0.3  # score from which a text counts as good

_BYTES = np.arange(256)
#: What a byte is: 1 a capital, 2 a small letter or part of a longer character, 4 a digit, 8 a symbol.
_KIND = np.select([(_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128), (_BYTES >= 48) & (_BYTES <= 57)],
                  [1, 2, 4], 8).astype(np.uint8)


def word_forms(text: bytes, hashes: np.ndarray) -> np.ndarray:
    """A number for the form of each word: the kinds of its first, last and all characters, its length
    class, and whether it repeats the word before it."""
    starts, ends = word_spans(text)
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    if not len(starts):
        return np.zeros(0, np.uint64)
    spans = np.stack([starts, ends], axis=1).ravel()
    spans = spans[:-1] if spans[-1] == len(text) else spans
    every = np.bitwise_or.reduceat(kinds, spans)[::2]
    same = np.append(False, hashes[1:] == hashes[:-1])
    size = np.minimum(ends - starts, 16) // 4
    parts = [every, kinds[starts], kinds[ends - 1], size, same]
    return sum(p.astype(np.uint64) << np.uint64(4 * i) for i, p in enumerate(parts))


def vectors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and value of every n-gram in `texts`, in order. A text's values are the square
    roots of its n-grams' shares, so each text with words has length 1."""
    text = b"\n".join(texts)
    words = word_hashes(text.lower())
    forms = mix(word_forms(text, words) + np.uint64(1))
    of = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), word_spans(text)[0], side="right")
    keys = []
    for salt, (units, grams) in enumerate([(words, WORD_GRAMS), (forms, FORM_GRAMS)]):
        for n in grams:
            inside = of[: len(of) - n + 1] == of[n - 1 :]
            hashes = mix(run_hashes(units, n)[inside] + np.uint64(8 * salt + n)) % np.uint64(FEATURES)
            keys.append(of[: len(of) - n + 1][inside] * FEATURES + hashes.astype(np.int64))
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    of, features = np.divmod(keys, FEATURES)
    return of, features, np.sqrt(counts / np.bincount(of, counts, len(texts))[of])


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 4, rate: float = 1.0, l1: float = 0.05,
          l2: float = 0.1) -> np.ndarray:
    """Weights, the last one being the bias, by follow-the-regularised-leader with a rate for each of them."""
    pulls, squares = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(at=slice(None)):
        pull = pulls[at]
        return np.where(np.abs(pull) <= l1, 0.0, (np.sign(pull) * l1 - pull) / ((1 + np.sqrt(squares[at])) / rate + l2))

    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            features, values, label = examples[i]
            features, values = np.append(features, FEATURES), np.append(values, 1.0)
            now = weights(features)
            slope = (1 / (1 + np.exp(-values @ now)) - label) * values
            more = squares[features] + slope**2
            pulls[features] += slope - (np.sqrt(more) - np.sqrt(squares[features])) / rate * now
            squares[features] = more
    return weights()


def score_texts(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The probability that each text is good; without words it follows from the bias alone."""
    of, features, values = vectors(texts)
    return 1 / (1 + np.exp(-weights[-1] - np.bincount(of, values * weights[features], len(texts))))


@dataclass
class Model:
    """A fitted classifier: the features with a weight, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        weights = np.zeros(FEATURES + 1)
        weights[self.features], weights[-1] = self.weights, self.bias
        return weights


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model of `labels` (doc_id, quality: 1 for good) from their texts in `docs` (doc_id, text).

    At most `sample` labelled rows are used, drawn by a hash of their ids. NULL labels and labels without a
    document teach nothing; NULL texts count as empty. Without any label every score is 0.5.
    """
    drawn = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    def read(batches):
        for batch in batches:
            for doc_id, text, label in zip(*[c.to_pylist() for c in batch.columns]):
                _, features, values = vectors([text or b""])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id], pa.int64()), pa.array([label], pa.int32()), pa.array([features.astype("<i4").tobytes()]),
                     pa.array([values.astype("<f4").tobytes()])], ["doc_id", "quality", "features", "weights"])

    # `drawn` has at most `sample` rows, so it can go to every task.
    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).join(F.broadcast(drawn), "doc_id")
            .mapInArrow(read, "doc_id long, quality int, features binary, weights binary").collect())
    examples = [(np.frombuffer(r.features, "<i4"), np.frombuffer(r.weights, "<f4").astype(float), r.quality)
                for r in sorted(rows, key=tuple)]
    weights = train(examples)
    some = np.flatnonzero(weights[:-1])
    return Model(some, weights[some], float(weights[-1]))


def with_score(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with `score`, the probability that the whole text is good.

    NULL texts count as empty. Repeated rows get equal scores, an empty table gives no rows, and a column
    named `score` is replaced.
    """
    kept = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        weights = shared.value.dense()
        for batch in batches:
            scores, texts, size = [], [], 0
            for text in batch.column("text").cast(pa.binary()):
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    scores.append(score_texts(texts, weights))
                    texts, size = [], 0
            if texts:
                scores.append(score_texts(texts, weights))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], [*batch.schema.names, "score"])

    return kept.mapInArrow(score, T.StructType([*kept.schema, T.StructField("score", T.DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of those that are not held out."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(docs, load(spark, data_dir, "labels").where(~in_fold()))
    return with_score(docs, model).select("doc_id", in_fold().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
