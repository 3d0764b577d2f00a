"""Documents linked by the Jaccard similarity of their word shingles, by T-occurrence search.

Two documents are similar when enough of the inverted lists of one document's shingles hold the other.
The lists divide by length, as in DivideSkip. A document with n shingles can only be similar to one
that occurs in at least 75% of its n lists, so it occurs in one of the shortest 25% and one more:
only those are merged to find candidates. The long lists are never merged; a candidate is looked up
in them by binary search, and it stays when it reaches the required overlap.

Every text is hashed once: the same pass names the document's set and deals its shingles to inverted
lists, by ranges of shingles. Shingles that one text alone holds link
nothing, so only the others go back to their documents, and documents that hold too few of them are
done. Documents with equal sets count as one throughout. Within a list, documents are first compared
with one pivot; only those that are still in different components are compared with each other. A
large group of near copies so costs one comparison per document and not one per pair.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import stored
from lakeshift.llm.components import components
from lakeshift.llm.fingerprints import mix, run_hashes, word_hashes
from lakeshift.sources.tables import load

WORDS = 5
SIMILAR = 75  # per cent
RANGE_BYTES = 15_000_000  # of text for each range of the inverted lists: two to three million words, about 150 MB for its task
BATCH_SHINGLES = 1_000_000
LOW_BITS = 40
FIRST = 12

#: Ranges below 0 hold documents (doc_ids, with the key and the size of their sets), the others shingles.
LISTS = "range int, keys binary, sizes binary, counts binary, shingles binary, doc_ids array<long>"
SHARED = LISTS + ", texts binary"
DOC_IDS = pa.list_(pa.int64())
SETS = "set_key long, size long, rare array<long>, shingles binary"


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted fingerprints of the different runs of `words` words of the whole text, A-Z as a-z; the
    whole sequence as one when it is shorter, none without words."""
    found = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if not len(found):
        return found
    runs = np.sort(run_hashes(found, min(words, len(found))))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name of a set of shingles."""
    return int(mix(np.array([mix(shingles ^ np.uint64(len(shingles))).sum()], np.uint64)).astype(np.int64)[0])


def profiles(lists: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_key of every document in `lists`."""

    def profile(batches):
        for batch in batches:
            for keys, sizes, doc_ids in zip(*[batch.column(c) for c in ("keys", "sizes", "doc_ids")]):
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(np.frombuffer(sizes.as_py(), "<i4").astype(np.int64)),
                                                  pa.array(np.frombuffer(keys.as_py(), "<i8"))], ["doc_id", "n_shingles", "set_key"])

    return lists.where("range < 0").select("keys", "sizes", "doc_ids").mapInArrow(profile, "doc_id long, n_shingles long, set_key long")


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _packed(ranges: np.ndarray, keys: np.ndarray, sizes: np.ndarray, columns: list[np.ndarray], names: list[str]):
    """One record per range: the sets (keys, sizes, counts) in it and what each set has there. Rows
    come ordered by range and set."""
    starts = _runs(ranges)
    rows = []
    for start, end in zip(starts, np.append(starts[1:], len(ranges))):
        of = keys[start:end]
        first = _runs(of)
        counts = np.diff(np.append(first, len(of))).astype("<i4")
        rows.append([int(ranges[start]), of[first].tobytes(), sizes[start:end][first].astype("<i4").tobytes(), counts.tobytes(),
                     *[c[start:end].tobytes() for c in columns]])
    kinds = [pa.int32(), *[pa.binary()] * (3 + len(columns))]
    return pa.RecordBatch.from_arrays([*[pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], pa.nulls(len(rows), DOC_IDS)],
                                      ["range", "keys", "sizes", "counts", *names, "doc_ids"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The key and the size of its set for every shingle in `table`."""
    keys, sizes, counts = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("keys", "<i8"), ("sizes", "<i4"), ("counts", "<i4")))
    return np.repeat(keys, counts), np.repeat(sizes, counts)


def inverted_lists(docs: DataFrame, ranges: int) -> DataFrame:
    """The shingles of all documents, dealt to `ranges` ranges, and the documents themselves, dealt to as
    many ranges below 0. The shingles of a set that a task meets again are left out."""

    def deal(sets, keys):
        sizes = np.array([len(s) for s in sets])
        shingles, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        to = ((shingles >> np.uint64(LOW_BITS)) % np.uint64(ranges)).astype(np.uint16 if ranges < 2**16 else np.uint32)
        order = np.argsort(to, kind="stable")
        low = shingles[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : LOW_BITS // 8]
        of = of[order]
        return _packed(to[order], np.array(keys, "<i8")[of], sizes[of], [low], ["shingles"])

    def documents(doc_ids, keys, sizes):
        row = {"range": -1 - int(keys.sum()) % ranges, "keys": keys.astype("<i8").tobytes(), "sizes": sizes.astype("<i4").tobytes(),
               "counts": None, "shingles": None, "doc_ids": doc_ids.to_pylist()}
        kinds = [pa.int32(), *[pa.binary()] * 4, DOC_IDS]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

    def read(batches):
        seen, sets, keys, size = set(), [], [], 0
        for batch in batches:
            of_batch = []
            for text in batch.column("text"):
                found = shingle_set(text.as_py())
                key = set_key(found)
                of_batch.append((key, len(found)))
                if len(found) and key not in seen:
                    seen.add(key)
                    sets.append(found)
                    keys.append(key)
                    size += len(found)
                if size >= BATCH_SHINGLES:
                    yield deal(sets, keys)
                    sets, keys, size = [], [], 0
            if of_batch:
                yield documents(batch.column("doc_id"), *np.array(of_batch, np.int64).T)
        if sets:
            yield deal(sets, keys)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, LISTS)


def shared_shingles(lists: DataFrame, ranges: int) -> DataFrame:
    """Shingles that several sets hold, with the number of sets, dealt by set. Documents stay as they are."""
    columns = [c.split()[0] for c in SHARED.split(", ")]

    def share(table: pa.Table) -> pa.Table:
        if table["range"][0].as_py() < 0:
            return table.append_column("texts", pa.nulls(len(table), pa.binary())).select(columns)
        of, sizes = _unpacked(table)
        low = np.zeros((len(of), 8), np.uint8)
        low[:, : LOW_BITS // 8] = np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint8).reshape(-1, LOW_BITS // 8)
        shingles = low.view("<u8").ravel()
        order = np.argsort(shingles)
        found = shingles[order]
        again = np.concatenate([[False], found[1:] == found[:-1]])
        order = order[again | np.append(again[1:], False)]
        order = order[np.lexsort((of[order], shingles[order]))]  # the same set may come from several tasks
        found, keys = shingles[order], of[order]
        order = order[np.concatenate([[True], (found[1:] != found[:-1]) | (keys[1:] != keys[:-1])])[: len(order)]]
        starts = _runs(shingles[order])
        texts = np.diff(np.append(starts, len(order)))
        texts = np.repeat(texts, texts)
        order, texts = order[texts > 1], texts[texts > 1]
        to = (of[order].astype(np.uint64) % np.uint64(ranges)).astype(np.int32)
        by = np.lexsort((of[order], to))
        order = order[by]
        names = shingles[order].astype("<i8") + (table["range"][0].as_py() << LOW_BITS)
        packed = _packed(to[by], of[order], sizes[order], [names, texts[by].astype("<i4")], ["shingles", "texts"])
        return pa.Table.from_batches([packed]).select(columns)

    return lists.groupBy("range").applyInArrow(share, SHARED)


def candidate_sets(shared: DataFrame) -> DataFrame:
    """The sets that can be similar to another: set_key, size, their rarest shared shingles (the
    short lists) and all their shared shingles in order."""

    def choose(table: pa.Table) -> pa.Table:
        of, sizes = _unpacked(table)
        shingles = np.frombuffer(b"".join(table["shingles"].to_pylist()), "<i8")
        texts = np.frombuffer(b"".join(table["texts"].to_pylist()), "<i4")
        order = np.lexsort((shingles, texts, of))
        starts = _runs(of[order])
        rows = []
        for start, end in zip(starts, np.append(starts[1:], len(order))):
            size = int(sizes[order[start]])
            short = end - start + 1 + (-size * SIMILAR // 100)
            if short > 0:
                own = shingles[order[start:end]]
                rows.append((int(of[order[start]]), size, own[:short], np.sort(own).tobytes()))
        return pa.table({"set_key": pa.array([r[0] for r in rows], pa.int64()), "size": pa.array([r[1] for r in rows], pa.int64()),
                         "rare": pa.array([r[2] for r in rows], pa.list_(pa.int64())), "shingles": pa.array([r[3] for r in rows], pa.binary())})

    return shared.where("range >= 0").groupBy("range").applyInArrow(choose, SETS)


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of `pairs` (a, b) whose sets are similar, by binary search of one in the other."""

    def probe(batches):
        for batch in batches:
            keep = []
            for size, other_size, own, other in zip(*[batch.column(i).to_pylist() for i in range(2, 6)]):
                own, other = np.frombuffer(own, "<i8"), np.frombuffer(other, "<i8")
                at = np.minimum(np.searchsorted(other, own), len(other) - 1)
                both = int((other[at] == own).sum())
                keep.append(100 * both >= SIMILAR * (size + other_size - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of_a = sets.select(F.col("set_key").alias("a"), F.col("size").alias("size_a"), F.col("shingles").alias("shingles_a"))
    of_b = sets.select(F.col("set_key").alias("b"), F.col("size").alias("size_b"), F.col("shingles").alias("shingles_b"))
    return (pairs.join(of_b, "b").join(of_a, "a").select("a", "b", "size_a", "size_b", "shingles_a", "shingles_b")
            .mapInArrow(probe, "a long, b long"))


def _can_reach(other: str) -> Column:
    """Whether two sets that first meet in this list can still share enough: `after` counts the
    shared shingles of a set from this list on, in the order of the lists."""
    return F.expr(f"{100 + SIMILAR} * least(after, {other}after) >= {SIMILAR} * (size + {other}size)")


def _mixed_lists(entries: DataFrame, found: DataFrame) -> DataFrame:
    """The entries of lists whose sets are in several components, with their component and the
    largest one of their list. `others` is the number of entries outside it, `entries` of all."""
    named = entries.join(found.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    parts = named.groupBy("shingle", "component").count()
    lists = (parts.groupBy("shingle").agg(F.max(F.struct("count", "component")).alias("top"), F.sum("count").alias("entries"))
             .where("top.count < entries").select("shingle", F.col("top.component").alias("largest"), "entries",
                                                  (F.col("entries") - F.col("top.count")).alias("others")))
    return stored(named.join(lists, "shingle"), "near_copies_mixed")


def set_components(sets: DataFrame) -> DataFrame:
    """(node, component) for all sets that are similar to another one.

    Round by round, each list names a pivot in its largest component, and the sets outside that
    component are compared with it. Once that links little more, the sets still outside are compared
    with every set of their lists that is in another component, which leaves no link out.
    """
    entries = sets.select("set_key", "size", (F.octet_length("shingles") / 8).cast("int").alias("shared"), F.posexplode("rare").alias("at", "shingle"))
    entries = stored(entries.select("shingle", "set_key", "size", (F.col("shared") - F.col("at")).alias("after")), "near_copies_lists")
    before, found = None, sets.select(F.col("set_key").alias("node"), F.col("set_key").alias("component"))
    for turn in count():
        mixed = _mixed_lists(entries, found)
        left = mixed.agg(F.sum("others")).first()[0] or 0
        if not left or (before is not None and left > 0.8 * before):
            break
        before = left
        pivots = (mixed.where("component = largest").groupBy("shingle")
                  .agg(F.min(F.struct(F.xxhash64("set_key", F.lit(turn)).alias("order"), "set_key", "size", "after")).alias("pivot")))
        pairs = (mixed.where("component != largest").join(pivots, "shingle").where(_can_reach("pivot."))
                 .select(F.col("pivot.set_key").alias("a"), F.col("set_key").alias("b")).distinct())
        links = stored(similar(pairs, sets), "near_copies_links")
        found = components(found.where("node != component").union(links))
        # Components only grow, so a list within one of them stays there.
        entries = mixed.select(*entries.columns)
    # A pair is compared once: it counts in the first list that both sets are in, as far as FIRST lists tell.
    first = sets.select("set_key", F.slice("rare", 1, FIRST).alias("first"))
    place = F.array_position("first", F.col("shingle")).cast("int")
    mixed = mixed.join(first, "set_key").withColumn("first", F.when(place > 0, F.slice("first", F.lit(1), place - 1)).otherwise(F.col("first")))
    few = mixed.where("component != largest").select(
        "shingle", *[F.col(c).alias(f"few_{c}") for c in ("set_key", "size", "after", "component", "first")])
    rest = (few.join(mixed, "shingle").where("component != few_component AND NOT arrays_overlap(first, few_first)")
            .where("component = largest OR set_key < few_set_key").where(_can_reach("few_"))
            .select(F.least("set_key", "few_set_key").alias("a"), F.greatest("set_key", "few_set_key").alias("b")).distinct())
    return components(found.where("node != component").union(similar(stored(rest, "near_copies_pairs"), sets)))


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `docs` (doc_id, text).

    Rows link when their shingle sets have a Jaccard similarity of 0.75 or more; a component is named
    by its smallest doc_id. Rows without words are linked with nothing. An empty table gives no rows;
    further columns are not read.
    """
    ranges = -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES) or 1
    shared = stored(shared_shingles(inverted_lists(docs, ranges), ranges), "near_copies_shared")
    rows = stored(profiles(shared), "near_copies_profiles")
    sets = stored(candidate_sets(shared), "near_copies_sets")
    first = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    joined = first.join(set_components(sets).withColumnRenamed("node", "set_key"), "set_key", "left")
    joined = stored(joined.withColumn("component", F.coalesce("component", "set_key")), "near_copies_components")
    named = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(named, "component").select("set_key", "component_id")
    return (rows.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(load(spark, data_dir, "documents"))
