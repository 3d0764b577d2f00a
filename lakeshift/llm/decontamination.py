"""Benchmark passages in documents, found by greedy string tiling.

Documents and benchmark items are joined on shared runs of `seed` words, shorter items on all their words. For every pair that shares
one, the longest common run that is not marked yet is marked again and again, until none of at
least `seed` words is left; running Karp-Rabin fingerprints find it. The marked runs, the tiles, do
not overlap and may come in any order, so a reordered passage is covered as well as a plain copy. A
document is contaminated by an item when the tiles cover enough of the item's words.

The benchmark is a query set: it is cut into blocks of bounded size, and each block is matched
against all documents in one pass.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.fingerprints import PLAIN, run_hashes, word_hashes
from lakeshift.sources.tables import load

SEED = 5
COVERAGE = 0.5
BLOCK_BYTES = 16_000_000
#: Thai, Lao, Burmese, Khmer, kana and Chinese characters: scripts without spaces between words.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
FOUND = "doc_id long, item_id long, covered_words long, item_words long, coverage double, tiles array<struct<document:int,item:int,words:int>>"


def _words(text: str | None) -> np.ndarray:
    """Fingerprints of the words; in scripts without spaces, each character is one."""
    text = text or ""
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    return word_hashes(text.encode("utf-8", "surrogatepass").translate(PLAIN))


def _free_runs(words: np.ndarray, marked: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and fingerprints of the runs of `length` words that hold no marked word."""
    before = np.concatenate([[0], np.cumsum(marked)])
    starts = np.flatnonzero(before[length:] == before[: len(before) - length])
    return starts, run_hashes(words, length)[starts]


def _common_run(doc, doc_marked, item, item_marked, length: int) -> tuple[int, int] | None:
    """Where the document and the item first share a free run of `length` words."""
    if length > min(len(doc), len(item)):
        return None
    starts, found = _free_runs(item, item_marked, length)
    at, runs = _free_runs(doc, doc_marked, length)
    hits = np.flatnonzero(np.isin(runs, found))
    return (int(at[hits[0]]), int(starts[np.flatnonzero(found == runs[hits[0]])[0]])) if len(hits) else None


def tile(doc: np.ndarray, item: np.ndarray, seed: int = SEED) -> list[tuple[int, int, int]]:
    """Greedy tiles of two word sequences: (start in `doc`, start in `item`, words), longest first."""
    marks, tiles, most = (np.zeros(len(doc), bool), np.zeros(len(item), bool)), [], len(item)
    while found := _common_run(doc, marks[0], item, marks[1], seed):
        low = seed  # a run of `low` words is shared; none of more than `most` is
        while low < most:
            middle = (low + most + 1) // 2
            if longer := _common_run(doc, marks[0], item, marks[1], middle):
                low, found = middle, longer
            else:
                most = middle - 1
        tiles.append((*found, low))
        for marked, start in zip(marks, found):
            marked[start : start + low] = True
    return tiles


def _matcher(items: list[tuple[int, str]], seed: int, coverage: float):
    """Matches batches of documents against one block of benchmark items."""
    words = [_words(text) for _, text in items]
    seeds = [min(seed, len(w)) for w in words]
    lengths = sorted({*seeds} - {0})
    runs = [np.unique(run_hashes(w, n)) if n else np.zeros(0, np.uint64) for w, n in zip(words, seeds)]
    of = np.repeat(np.arange(len(items)), [len(r) for r in runs])
    runs = np.concatenate([*runs, np.zeros(0, np.uint64)])
    order = np.argsort(runs, kind="stable")
    runs, of = runs[order], of[order]
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("covered_words", pa.int64()), ("item_words", pa.int64()),
                        ("coverage", pa.float64()), ("tiles", pa.list_(pa.struct([(n, pa.int32()) for n in ("document", "item", "words")])))])

    def match(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc = _words(text.as_py())
                own = np.unique(np.concatenate([np.zeros(0, np.uint64), *[run_hashes(doc, n) for n in lengths]]))
                low, high = np.searchsorted(runs, own), np.searchsorted(runs, own, "right")
                for i in np.unique(np.concatenate([of[a:b] for a, b in zip(low, high) if a < b] or [np.zeros(0, int)])):
                    tiles = tile(doc, words[i], seeds[i])
                    covered = sum(t[2] for t in tiles)
                    if covered >= coverage * len(words[i]):
                        rows.append((doc_id.as_py(), items[i][0], covered, len(words[i]), covered / len(words[i]),
                                     [dict(zip(("document", "item", "words"), t)) for t in tiles]))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    return match


def contaminated(docs: DataFrame, benchmark: DataFrame, seed: int = SEED, coverage: float = COVERAGE,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pairs of documents (doc_id, text) and benchmark items (item_id, text) that leak.

    Case and ASCII punctuation do not count. `tiles` tells where the shared runs start, in words.
    In scripts without spaces, each character counts as a word. Items of fewer than `seed` words match
    as a whole; NULL texts and empty texts match nothing. Repeated documents give repeated rows. Blocks of the benchmark hold about `block_bytes` of text.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        match = _matcher(sorted((r.item_id, r.text) for r in part), seed, coverage)
        found.append(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(match, FOUND))
    return reduce(DataFrame.unionAll, found)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds most of a benchmark item, with the item and the shared runs."""
    return contaminated(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
