"""Near copies: brute-force links on the corpora, a large group, and odd rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeshift.llm import near_copies as job


def _brute(rows):
    """Component and number of shingles of each document, from all pairs that share a shingle."""
    sets, lists, parent = {}, defaultdict(list), {}

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for doc_id, text in sorted(rows):
        words = (text or "").encode().lower().split()
        size = min(5, len(words)) or 1
        own = sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
        parent[doc_id] = doc_id
        for other, both in Counter(d for s in own for d in lists[s]).items():
            if 100 * both >= 75 * (len(own) + len(sets[other]) - both):
                a, b = sorted((root(doc_id), root(other)))
                parent[b] = a
        for s in own:
            lists[s].append(doc_id)
    return {d: (len(s), root(d)) for d, s in sets.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in job.document_groups(spark, f"{data_root}/{folder}").collect()}
    assert found == _brute([(r.doc_id, r.text) for r in docs.collect()])


def test_borderline_pairs_and_chains(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[i * 3 : i * 3 + 60 + i % 7])) for i in range(100)]  # each overlaps its neighbours
    rows += [(200 + i, " ".join(words[:50] + [f"x{i}"] + words[50:90])) for i in range(60)]
    rows += [(300, None), (301, ""), (302, "One two"), (303, "one  two"), (304, "two one"), (305, "long " * 60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set_key", F.lit("clash"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in job.near_copies(docs).collect()}
    assert found == _brute(rows)
    assert job.near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("copies", [1, 2])
def test_nothing_left_to_compare(spark, copies):
    """Documents that share nothing, and lists whose documents are all linked by one comparison."""
    rows = [(10 * i + c, " ".join(f"w{i}x{k}" for k in range(20)) + f" end{c}" * (c > 0)) for i in range(5) for c in range(copies)]
    found = job.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _brute(rows)


def test_one_pass_names_documents_and_deals_shingles(spark):
    """The lists hold every document with its set, so that no text is hashed again for them."""
    rows = [(1, "a b c d e f"), (2, "A b c d e f"), (2, None), (None, "a b c d e f"), (4, "one two")]
    lists = job.inverted_lists(spark.createDataFrame(rows, "doc_id long, text string"), 3)
    found = job.profiles(lists).collect()
    assert Counter((r.doc_id, r.n_shingles) for r in found) == Counter([(1, 2), (2, 2), (2, 0), (None, 2), (4, 1)])
    assert len({r.set_key for r in found}) == 3
