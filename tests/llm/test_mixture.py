"""Source mixture: targets by hand, words near targets, shards and odd rows."""

from collections import defaultdict

import pytest

from lakeshift.llm import mixture as job


def _targets(sizes, share=1.5, repeats=2, weights=(3, 1, 2)):
    """Plain statement of the rule: share out, cap, and share what is over until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, left = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        now = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        over = [s for s in free if now[s] > repeats * sizes[s]]
        if not over:
            return capped | now
        for s in over:
            capped[s] = repeats * sizes[s]
            left -= capped[s]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_words_come_near_their_targets(spark, data_root, folder):
    rows = job.source_mixture(spark, f"{data_root}/{folder}").collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size) and len(r.shards) * r.size == r.taken
    want = _targets(sizes)
    assert all(target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) < 0.02 * want[s] for s in sizes)
    assert sorted(rows) == sorted(job.source_mixture(spark, f"{data_root}/{folder}").collect())


def test_odd_rows(spark):
    rows = [(1, None, None), (2, None, "a b"), (3, "x", "w " * 50_000), (3, "x", "w " * 50_000), (4, "y", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = job.mix(docs)
    assert sorted(r.size for r in plan.collect()) == [0, 0, 2, 50_000, 50_000]
    assert set(job.mixed(docs, plan).columns) == set(docs.columns)
    assert job.mix(docs.limit(0)).count() == 0


def test_blocks_are_dealt_once(spark):
    quotas = spark.range(101).selectExpr("if(id % 3 = 0, 's', 't') AS source", "id AS block", "1 + cast(id % 2 as int) AS taken")
    dealt = job.deal_blocks(quotas, 5).collect()
    sizes = defaultdict(int)
    for r in dealt:
        sizes[r.shard] += 1
    assert len({(r.source, r.block, r["pass"]) for r in dealt}) == len(dealt) == 151
    assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 2
