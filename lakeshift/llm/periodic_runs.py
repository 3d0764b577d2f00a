"""Stretches of a text that repeat one group of words over and over, found by internal pattern matching.

Texts are handled many at a time. Their words become numbers, and prefix doubling sorts all suffixes,
which also names every stretch of 1, 2, 4, ... words. Blocks of these lengths, starting every half block,
then ask for their next occurrence within one block length: the suffixes that start with a block are a
range of the suffix array, and a wavelet tree over it gives the next position in that range. Inside a
run the occurrences of a block form a progression whose step is the period, so the distance to the next
one is a candidate. The names of the stretches then tell how far the period holds on both sides.

A run of period q has at least 4 * q words and at least 6. A block of the next power of two from q, and of
at least four words, that starts early in the run recurs inside it, so no run is missed. Its next occurrence
is exactly q words on, so a candidate is the smallest period of its stretch.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.sources.tables import load

PERIODS = 4  # repetitions that a run has at least
SHORTEST = 6  # words of a run, at least
SMALLEST_BLOCK = 4
CHUNK_WORDS = 2**17  # words handled together; a longer text is a chunk of its own, at about 200 bytes a word
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The suffix array of `words`; for each k, names of the stretches of 2**k words; and by name, where the
    range of suffixes that start with that stretch ends.

    A name is the start of that range. `words` ends with a number that occurs once.
    """
    order = np.argsort(words, kind="stable")
    slots, keys = np.arange(len(words)), words[order]
    name, end = np.empty(len(words), np.int32), np.arange(1, len(words) + 1, dtype=np.int32)
    names, ends, size = [], [], 1
    while True:
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        lengths = np.diff(np.append(starts, len(keys)))
        name[order[slots]] = np.repeat(slots[starts], lengths)
        end[slots] = slots + 1
        end[slots[starts]] = slots[starts] + lengths
        names.append(name.copy())
        ends.append(end.copy())
        slots = slots[np.repeat(lengths > 1, lengths)]  # the others are sorted
        if not len(slots):
            return order, names, ends
        at = order[slots]
        keys = name[at].astype(np.int64) * len(words) + name[at + size]
        by = np.argsort(keys, kind="stable")
        order[slots], keys, size = at[by], keys[by], 2 * size


class WaveletTree:
    """The smallest value from a bound on within a range of an array, for many ranges at a time."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(len(values).bit_length())):
            low = (values >> bit) & 1 == 0
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(low, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[low], values[~low]])

    def _descend(self, low: np.ndarray, high: np.ndarray, go_high) -> None:
        """Walk all ranges down the tree; `go_high` chooses the branch from the bit and the number of zeros."""
        for bit, zeros in self.levels:
            low_zeros, high_zeros = zeros[low], zeros[high]
            up = go_high(bit, high_zeros - low_zeros)
            low = np.where(up, low - low_zeros + zeros[-1], low_zeros)
            high = np.where(up, high - high_zeros + zeros[-1], high_zeros)

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """For each range [low, high), the smallest value >= bound, or -1."""
        rank, found = np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)

        def below(bit, zeros):
            up = (bound >> bit) & 1 == 1
            rank[up] += zeros[up]
            return up

        def select(bit, zeros):
            up = left >= zeros
            left[up] -= zeros[up]
            found[up] |= 1 << bit
            return up

        self._descend(low, high, below)
        left = rank.copy()
        self._descend(low, high, select)
        return np.where(rank < high - low, found, -1)


def find(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in `words`, by start and then period.

    Texts in `words` are divided by numbers that occur once, and such a number comes last.
    """
    order, names, ends = sort_suffixes(words)
    blocks, sizes, low, high = [], [], [], []
    for k, (name, end) in enumerate(zip(names, ends)):
        if 2**k >= SMALLEST_BLOCK:
            at = np.arange(0, len(words), 2**k // 2)
            at = at[end[name[at]] - name[at] > 1]
            blocks.append(at), sizes.append(np.full(len(at), 2**k)), low.append(name[at]), high.append(end[name[at]])
    if not sum(map(len, blocks)):
        return (np.zeros(0, np.int64),) * 3
    at, size = np.concatenate(blocks), np.concatenate(sizes)
    step = WaveletTree(order).successor(np.concatenate(low), np.concatenate(high), at + 1) - at
    near = (step > 0) & (step <= size)
    start, step = at[near], step[near]
    end = start + step
    for k in reversed(range(len(names))):
        before = np.maximum(start - 2**k, 0)
        same = (start >= 2**k) & (names[k][before] == names[k][before + step])
        start = np.where(same, before, start)
    left = end - step
    for k in reversed(range(len(names))):
        same = names[k][left] == names[k][left + step]
        left = left + np.where(same, 2**k, 0)
    length = left + step - start
    long = length >= np.maximum(SHORTEST, PERIODS * step)
    start, length, step = start[long], length[long], step[long]
    _, one = np.unique(start * len(words) + step, return_index=True)
    return start[one], length[one], step[one]


def _numbers(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, each text followed by a number of its own, and where the texts start."""
    counts = np.array([len(t) for t in texts])
    starts = np.cumsum(counts + 1) - counts - 1
    codes = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    out = np.empty(counts.sum() + len(texts), np.int64)
    out[starts + counts] = len(codes.dictionary) + np.arange(len(texts))
    out[np.arange(counts.sum()) + np.repeat(np.arange(len(texts)), counts)] = codes.indices
    return out, starts


def _collapse(texts: list[list[bytes]]) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words without the repeats."""
    words, starts = _numbers(texts)
    runs, kept = [[] for _ in texts], [b" ".join(t) for t in texts]
    start, length, period = find(words)
    of = np.searchsorted(starts, start, side="right") - 1
    for text, *run in zip(of.tolist(), (start - starts[of]).tolist(), length.tolist(), period.tolist()):
        runs[text].append(dict(zip(("start", "length", "period"), run)))
    for text in np.unique(of).tolist():
        keep = np.ones(len(texts[text]), bool)
        for run in runs[text]:
            keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
        kept[text] = b" ".join(compress(texts[text], keep.tolist()))
    return runs, kept


def collapse_runs(docs: DataFrame) -> DataFrame:
    """`docs` with `runs` (start, length and period in words, from word 0), and with texts that keep only the
    first period of every run, words joined by single spaces.

    Words are divided by ASCII white space. NULL texts stay NULL and have no runs; texts without words become
    empty. Repeated rows are handled alike, an empty table gives no rows, and a column named `runs` is replaced.
    """
    kept = docs.drop("runs")
    names, at = kept.columns, kept.columns.index("text")
    schema = T.StructType([*kept.schema, T.StructField("runs", T._parse_datatype_string(RUNS))])

    def chunks(texts):
        some, size = [], 0
        for text in texts:
            some.append((text.as_py() or b"").split())
            size += len(some[-1])
            if size >= CHUNK_WORDS:
                yield some
                some, size = [], 0
        if some:
            yield some

    def collapse(batches):
        for batch in batches:
            runs, texts = [], []
            for some in chunks(batch.column(at).cast(pa.binary())):
                for out, new in zip((runs, texts), _collapse(some)):
                    out.extend(new)
            columns = batch.columns
            texts = pa.array([t if old else None for t, old in zip(texts, columns[at].is_valid().to_pylist())], pa.binary())
            columns[at] = texts.cast(columns[at].type)
            item = pa.struct([(f, pa.int64()) for f in ("start", "length", "period")])
            yield pa.RecordBatch.from_arrays([*columns, pa.array(runs, pa.list_(item))], [*names, "runs"])

    return kept.mapInArrow(collapse, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text): the number of runs, the longest one, and digests of all runs and of
    the collapsed text.

    Of equally long runs the one with the smallest start, then period, is shown; without runs its columns are NULL.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("run", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "run.start", "run.length", "run.period",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periodic runs of all documents."""
    return run_report(load(spark, data_dir, "documents"))
