"""Passages that repeat across documents, found by the runs of consecutive sentences that they share.

Every run of three sentences is looked for in all documents, from 12 words on. One of fewer than 25 words is
hashed whole. Longer ones, and passages cut within a sentence, are found piece by piece:

A text is cut into pieces: its sentences, and long sentences at words that the words around them
choose, so that a shared passage is cut alike wherever it stands. The 25 words from the start of each
piece and the 25 words up to its end are hashed, and the hashes are joined over all documents. Every
shared passage of 50 words so holds a shared run with a whole piece in it, also when it starts and
ends within a sentence. The first occurrence of a run stays, in order of doc_id and place; pieces that
later occurrences cover are removed.

Only words that go round in a circle, such as one word many times, choose no place. Such a stretch is
one piece and is compared as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import stored
from lakeshift.llm.fingerprints import mix, run_hashes, word_hashes, word_spans
from lakeshift.sources.tables import load

SENTENCES = 3  # in a run of sentences
SHORTEST = 12  # words of such a run, at least
WORDS = 25  # in a run at the end of a piece
PIECE = 20  # among so many words without the end of a sentence, one ends a piece
CONTEXT = 3  # words that tell whether the last of them ends a piece
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse among 64-bit numbers
_INVERSE = pow(_BASE, -1, 2**64)
_END = np.isin(np.arange(256), list(b".!?"))


def _chosen(words: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether each word ends a piece. `last` marks the ends of sentences. Of any PIECE words without
    one, the word with the smallest fingerprint of itself and those before it ends a piece, unless
    that fingerprint comes twice."""
    order = np.full(len(words), np.iinfo(np.uint64).max)
    order[CONTEXT - 1 :] = run_hashes(words, CONTEXT)
    for i in range(1, CONTEXT):  # the sentence before has no say
        order[i:][last[:-i]] = np.iinfo(np.uint64).max
    order[last] = 0
    chosen = last.copy()
    if len(words) >= PIECE:
        windows = np.lib.stride_tricks.sliding_window_view(order, PIECE)
        low = windows.argmin(axis=1)
        once = low == PIECE - 1 - windows[:, ::-1].argmin(axis=1)
        chosen[(low + np.arange(len(low)))[once]] = True
    return chosen


def pieces(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start (byte offset), first word and sentence of each piece, and the fingerprints of all words. A
    sentence ends at a word that ends in a full stop, exclamation or question mark, or at a line feed."""
    starts, ends = word_spans(text)
    words = word_hashes(text.lower())
    if not len(starts):
        return starts, starts, starts, words
    raw = np.frombuffer(text, np.uint8)
    feeds = np.searchsorted(np.flatnonzero(raw == 10), starts)
    last = np.append(_END[raw[ends[:-1] - 1]] | (feeds[1:] != feeds[:-1]), True)
    first = np.append(0, np.flatnonzero(_chosen(words, last)[:-1]) + 1)
    return starts[first], first, (np.cumsum(last) - last)[first], words


def fingerprints(words: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The fingerprint of each run of `sizes` words from `at`, wherever it stands in the text."""
    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(len(words), b, np.uint64))) for b in (_BASE, _INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(words * powers[:-1]))
    return mix((sums[at + sizes] - sums[at]) * inverses[at] + sizes.astype(np.uint64))


def runs(first: np.ndarray, sentence: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and fingerprint of the runs at both ends of each piece, of whole
    pieces that these do not cover, and of short runs of sentences."""
    bounds = np.append(first, len(words))
    at = np.unique(np.concatenate([bounds, bounds - WORDS]))
    at = at[(at >= 0) & (at <= len(words) - WORDS)]
    sizes = np.diff(bounds)
    whole = np.flatnonzero(sizes > 2 * WORDS)
    edges = np.append(first[np.append(True, sentence[1:] != sentence[:-1])], len(words))
    begins, lengths = edges[:-SENTENCES], edges[SENTENCES:] - edges[:-SENTENCES]
    short = (lengths >= SHORTEST) & (lengths < WORDS)
    at, sizes = (np.concatenate(parts) for parts in ((at, bounds[whole], begins[short]),
                                                     (np.full(len(at), WORDS), sizes[whole], lengths[short])))
    return at, sizes, fingerprints(words, at, sizes)


def _all_runs(batches):
    for batch in batches:
        ids, parts = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            _, first, sentence, words = pieces((text or "").encode("utf-8", "surrogatepass"))
            if len(words) >= SHORTEST:
                parts.append(runs(first, sentence, words))
                ids.append(np.full(len(parts[-1][0]), doc_id, np.int64))
        if ids:
            at, lengths, found = (np.concatenate([p[i] for p in parts]) for i in range(3))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.concatenate(ids)), pa.array(at.astype(np.int32)),
                                              pa.array(lengths.astype(np.int32))], ["run", "doc_id", "at", "length"])


def repeats(docs: DataFrame) -> DataFrame:
    """Runs of words that occur before: run (their fingerprint), doc_id, at, length and first_doc_id, where
    the first is. NULL and empty texts have none, and further columns are not read."""
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_all_runs, "run long, doc_id long, at int, length int")
    found = stored(found, "passages_runs")
    first = (found.groupBy("run").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("times")).where("times > 1")
             .select("run", "first"))
    return (found.join(stored(first, "passages_repeated"), "run").where(F.struct("doc_id", "at") != F.col("first"))
            .select("run", "doc_id", "at", "length", F.col("first.doc_id").alias("first_doc_id")))


def without_repeats(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents that lose text: doc_id, text without the pieces that `found` covers,
    removed_sentences (whole or in part), removed_words and first_doc_ids, the documents where the
    removed passages stay.

    Rows with the same doc_id count as one document when it comes to which occurrence is first, and each
    loses the runs that it holds itself. An empty table gives no rows."""

    def remove(batches):
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*[c.to_pylist() for c in batch.columns]):
                raw = text.encode("utf-8", "surrogatepass")
                starts, first, sentence, words = pieces(raw)
                spans = [s for s in spans if s["at"] + s["length"] <= len(words)]
                if not spans:
                    continue
                at, sizes, names = (np.array([s[c] for s in spans]) for c in ("at", "length", "run"))
                own = fingerprints(words, at, sizes).view(np.int64) == names  # not those of another row with this doc_id
                spans = [s for s, o in zip(spans, own) if o]
                covered = np.zeros(len(words) + 1, np.int64)
                for span in spans:
                    covered[span["at"]] += 1
                    covered[span["at"] + span["length"]] -= 1
                gone = np.logical_and.reduceat(np.cumsum(covered)[:-1] > 0, first)
                if not gone.any():
                    continue
                sizes = np.diff(np.append(first, len(words)))
                before = np.append(0, np.cumsum(np.repeat(gone, sizes)))
                origins = sorted({s["first_doc_id"] for s in spans if before[s["at"] + s["length"]] > before[s["at"]]})
                ends = np.append(starts[1:], len(raw))
                kept = raw[: starts[0]] + b"".join(raw[a:b] for a, b, g in zip(starts, ends, gone) if not g)
                rows.append((doc_id, kept.decode("utf-8", "surrogatepass"), len(np.unique(sentence[gone])), int(sizes[gone].sum()), origins))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                ["doc_id", "text", "removed_sentences", "removed_words", "first_doc_ids"])

    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("run", "at", "length", "first_doc_id")).alias("spans"))
    return (docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id").where("text IS NOT NULL")
            .mapInArrow(remove, "doc_id long, text string, removed_sentences long, removed_words long, first_doc_ids array<long>"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a passage of an earlier one, with its text without the repeats."""
    docs = load(spark, data_dir, "documents")
    return without_repeats(docs, repeats(docs))
