"""Repeated passages: a plain statement of the rule on the corpora, and odd rows."""

import re
from collections import Counter, defaultdict

from lakeshift.llm import repeated_passages as job


def _plain(rows):
    """Words left in each document that loses pieces."""
    left, first = {}, {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().lower().split()
        _, starts, sentence, _ = job.pieces((text or "").encode())
        starts, sentence = starts.tolist(), sentence.tolist()
        bounds = [*starts, len(words)]
        runs = {(a, a + 25) for b in bounds for a in (b, b - 25) if 0 <= a <= len(words) - 25}
        runs |= {(a, b) for a, b in zip(bounds, bounds[1:]) if b - a > 50}
        edges = [a for i, a in enumerate(starts) if not i or sentence[i] != sentence[i - 1]] + [len(words)]
        runs |= {(a, b) for a, b in zip(edges, edges[3:]) if 12 <= b - a < 25}
        covered = set()
        for a, b in sorted(runs):
            if first.setdefault(tuple(words[a:b]), (doc_id, a)) != (doc_id, a):
                covered.update(range(a, b))
        kept = [words[a:b] for a, b in zip(bounds, bounds[1:]) if not covered.issuperset(range(a, b))]
        if len(kept) < len(starts):
            left[doc_id] = [w for piece in kept for w in piece]
    return left


def _by_sentences(rows):
    """Words left in each document when only repeated runs of whole sentences go: three of them from 12 words on, and
    two or more from 25."""
    split, first = {}, {}
    for doc_id, text in sorted(rows):
        split[doc_id] = [s.lower().split() for line in (text or "").encode().split(b"\n") for s in re.findall(rb"(?:.(?<![.!?])|[.!?](?!\s|$))*(?:[.!?]|$)", line, re.S)]
        split[doc_id] = [s for s in split[doc_id] if s]
    gone = defaultdict(set)
    for doc_id, found in split.items():
        for at in range(len(found)):
            end = at + 2
            while end <= len(found) and sum(map(len, found[at:end])) < 25:
                end += 1
            ends = [end] if end <= len(found) else []
            ends += [at + 3] if at + 3 <= len(found) and sum(map(len, found[at : at + 3])) >= 12 else []
            for end in ends:
                key = tuple(map(tuple, found[at:end]))
                if first.setdefault(key, (doc_id, at)) != (doc_id, at):
                    gone[doc_id].update(range(at, end))
    return {d: [w for i, s in enumerate(split[d]) if i not in g for w in s] for d, g in gone.items()}


def test_documents(spark, data_root):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()]
    found = {r.doc_id: r.text.encode().lower().split() for r in job.repeated_passages(spark, f"{data_root}/sf0.01").collect()}
    assert found and found == _plain(rows)
    for doc_id, words in _by_sentences(rows).items():
        assert not Counter(found[doc_id]) - Counter(words)


def test_only_repeated_words_go(spark, data_root):
    """Whatever goes stands in 12 words that occur elsewhere too."""
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    words = {r.doc_id: (r.text or "").lower().split() for r in rows}
    times = Counter(tuple(w[i : i + 12]) for w in words.values() for i in range(len(w) - 11))
    for r in job.repeated_passages(spark, f"{data_root}/sf0.01").collect():
        w, again = words[r.doc_id], set()
        for i in range(len(w) - 11):
            if times[tuple(w[i : i + 12])] > 1:
                again.update(range(i, i + 12))
        assert not (Counter(w) - Counter(r.text.lower().split())) - Counter(w[i] for i in again)


def test_few_short_sentences_and_repeated_ids(spark):
    passage = "The cat sat down there. It was a warm day. Nobody came to see it. So it slept all day."
    rows = [(1, f"Before. {passage} After."), (2, f"{passage} Something else."), (3, "A short text."), (3, f"Yes. {passage}"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.text, r.removed_sentences) for r in job.without_repeats(docs, job.repeats(docs)).collect())
    assert found == [(2, "Something else.", 4), (3, "Yes. ", 4)]


def test_passages_cut_within_a_sentence(spark):
    """Every shared passage of 50 words is found, without any end of a sentence in or near it."""
    rows = []
    for i in range(100):
        passage = " ".join(f"p{i}x{k}" for k in range(50))
        rows += [(i, " ".join(f"a{i}x{k}" for k in range(30)) + f" {passage} and more"), (1000 + i, f"Some {passage} " + " ".join(f"b{i}x{k}" for k in range(i)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.removed_sentences, r.first_doc_ids) for r in job.without_repeats(docs, job.repeats(docs)).collect()}
    assert found == {1000 + i: (1, [i]) for i in range(100)}


def test_short_last_sentences(spark):
    """The last sentences of a passage go with it, however short they are."""
    passage = " ".join(" ".join(f"s{i}x{k}" for k in range(n)) + "." for i, n in enumerate((20, 20, 3, 1)))
    docs = spark.createDataFrame([(1, f"{passage} One end."), (2, f"{passage} Another end.")], "doc_id long, text string")
    assert [(r.doc_id, r.text, r.removed_sentences) for r in job.without_repeats(docs, job.repeats(docs)).collect()] == [(2, "Another end.", 4)]


def test_odd_rows(spark):
    passage = " ".join(f"One{i} two three four five." for i in range(12))
    rows = [(1, f"Intro here. {passage} End."), (2, f"{passage}"), (3, f"Other. {passage}\nLast é line"), (4, None), (5, ""),
            (6, "Short one. Again."), (7, "Short one. Again."), (8, "w " * 100_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, run string")
    found = {r.doc_id: (r.text, r.removed_words, r.first_doc_ids) for r in job.without_repeats(docs, job.repeats(docs)).collect()}
    assert found == {2: ("", 60, [1]), 3: ("Other. Last é line", 60, [1])}
    assert job.without_repeats(docs.limit(0), job.repeats(docs.limit(0))).count() == 0
