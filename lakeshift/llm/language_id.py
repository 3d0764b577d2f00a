"""Language identification by sparse multinomial logistic regression on character n-grams.

A text becomes the TF-IDF vector of its hashed character n-grams. The classifier is trained with
follow-the-regularised-leader and an elastic-net penalty, which keeps most weights at zero, and its
scores are then calibrated with a temperature. Document frequencies cover all training documents;
the classifier itself is fitted on a bounded sample of them, whose size is a parameter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.sources.tables import load

FEATURES = 2**15
GRAMS = (1, 2, 3)
SAMPLE = 2000  # labelled documents that the classifier is fitted on, shared equally by the languages
UNKNOWN = "und"
MIN_SCORE = 0.5


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed character n-gram occurs in the whole of `text`."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    counts, grams = np.zeros(FEATURES, np.int64), np.zeros(len(chars), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        grams = grams[: len(chars) - n + 1] * np.uint32(0x9E3779B1) + chars[n - 1 :]
        if n in GRAMS:
            mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            counts += np.bincount(mixed >> np.uint32(32 - FEATURES.bit_length() + 1), minlength=FEATURES)
    return counts


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of `text` and their TF-IDF weights, scaled to unit length."""
    counts = gram_counts(text)
    features = np.flatnonzero(counts)
    weights = counts[features] * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1.0)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


@dataclass
class Model:
    """A fitted classifier: its languages, IDF weights, weights (features x languages), temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of the whole `text` and its probability; `und` and 0 without letters."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0
        features, values = tf_idf(text, self.idf)
        odds = softmax(values @ self.weights[features] / self.temperature)
        return self.languages[int(odds.argmax())], float(odds.max())


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 3, rate: float = 2.0,
          l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights by follow-the-regularised-leader (per-coordinate rates) under an elastic net."""
    pulls, squares = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at=slice(None)):
        pull = pulls[at]
        return np.where(np.abs(pull) <= l1, 0.0, -(pull - np.sign(pull) * l1) / ((1 + np.sqrt(squares[at])) / rate + l2))

    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            features, values, label = examples[i]
            now = weights(features)
            error = softmax(values @ now)
            error[label] -= 1
            slope = values[:, None] * error
            more = squares[features] + slope**2
            pulls[features] += slope - (np.sqrt(more) - np.sqrt(squares[features])) / rate * now
            squares[features] = more
    return weights()


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back `scores` give their labels the highest likelihood."""
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of documents with a text and, for each feature, of those that hold it."""

    def count(batches):
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[:FEATURES] += gram_counts(text.as_py()) > 0
                total[FEATURES] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], ["feature", "documents"])

    sums = (docs.where("text IS NOT NULL").select("text").mapInArrow(count, "feature int, documents long")
            .groupBy("feature").agg(F.sum("documents").alias("documents")).collect())
    total = np.zeros(FEATURES + 1, np.int64)
    for row in sums:
        total[row.feature] = row.documents
    return int(total[-1]), total[:-1]


def fit(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """A model of the languages in `docs` (doc_id, text, lang); rows without text or lang teach nothing."""
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    count, found = document_frequencies(docs)
    idf = np.log((1 + count) / (1 + found)) + 1
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    each = sample / max(1, len(languages))
    chance = F.lit(0.0)
    for lang in languages:
        chance = F.when(F.col("lang") == lang, each / sizes[lang]).otherwise(chance)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(2**30)) / 2**30

    def vectors(batches):
        for batch in batches:
            rows = [(d, lang, *tf_idf(t, idf)) for d, t, lang in zip(*[c.to_pylist() for c in batch.columns])]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()),
                pa.array([r[2].astype("<i4").tobytes() for r in rows], pa.binary()),
                pa.array([r[3].astype("<f4").tobytes() for r in rows], pa.binary())], ["doc_id", "lang", "features", "weights"])

    rows = (docs.where(drawn < chance).orderBy(drawn, "doc_id").limit(sample)
            .mapInArrow(vectors, "doc_id long, lang string, features binary, weights binary").collect())
    examples = [(np.frombuffer(r["features"], "<i4"), np.frombuffer(r["weights"], "<f4").astype(float), languages.index(r["lang"]))
                for r in sorted(rows, key=lambda r: r["doc_id"])]
    if not examples:
        return Model([], idf, np.zeros((FEATURES, 0)))
    kept, held = [e for i, e in enumerate(examples) if i % 5], examples[::5]
    weights = train(kept, len(languages))
    scores = np.array([v @ weights[f] for f, v, _ in held])
    return Model(languages, idf, weights, temperature(scores, np.array([e[2] for e in held])))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with lang_pred and score, from the whole text alone.

    NULL texts and texts without letters get `und` and 0. An empty table gives no rows; columns
    named like the new ones are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(predict, schema)


def in_fold(doc_id: str = "doc_id"):
    """Whether a document is held out: one in five, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = load(spark, data_dir, "documents")
    found = identify(docs.select("doc_id", "text"), fit(docs.where(~in_fold())))
    return found.select("doc_id", in_fold().alias("held_out"), "lang_pred", "score")
