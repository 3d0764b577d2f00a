"""Grouped statistics, top-k and previews on small made-up series."""

from __future__ import annotations

import random
import statistics

from lakeshift.operators import ridership as rd


def _bankers(x):
    return None if x is None else float(round(x))


def test_group_stats_against_python(spark):
    rng = random.Random(11)
    rows = []
    for g in ["a", "b", "c", "d"]:
        for _ in range(rng.randint(1, 60)):
            rows.append((g, rng.choice([None, rng.randint(0, 20), rng.randint(0, 20)])))
    rows += [("e", None), ("e", None), ("f", 5), ("f", 6), ("g", 7), ("g", 7), ("g", 8)]
    df = spark.createDataFrame(rows, "line string, v bigint")
    got = {r["line"]: (r["count"], r["mean"], r["median"]) for r in
           rd.group_stats(df, ["line"], "v").collect()}
    want = {}
    for g in sorted({r[0] for r in rows}):
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            want[g] = (len(vals), _bankers(sum(vals) / len(vals)),
                       _bankers(statistics.median(vals)))
        else:
            want[g] = (0, None, None)
    assert got == want
    assert got["f"] == (2, 6.0, 6.0)  # 5.5 rounds half to even


def test_top_groups_and_preview(spark):
    df = spark.createDataFrame([("L1", "s1", 10), ("L1", "s2", 30), ("L2", "s3", 30),
                                ("L2", "s4", None), (None, "s5", 20)],
                               "line string, station string, v bigint")
    top = [tuple(r) for r in rd.top_groups(df, ["line", "station"], "v", 3).collect()]
    assert top == [(1, "L1", "s2", 30.0), (2, "L2", "s3", 30.0), (3, None, "s5", 20.0)]
    first = [r["station"] for r in rd.preview(df, 2, ["line", "station"]).collect()]
    assert first == ["s5", "s1"]


def test_line_year_pivot_against_python(spark, sf001):
    from lakeshift.plans import ridership as jobs
    pivot = jobs.ridership_line_year_pivot(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/ridership.parquet").collect()
    sums = {}
    for r in raw:
        if r["skytrain_line"] is None or r["total_boardings"] is None:
            continue
        key = (r["date"].year if r["date"] else None, r["skytrain_line"])
        s, n = sums.get(key, (0, 0))
        sums[key] = (s + r["total_boardings"], n + 1)
    lines = sorted({r["skytrain_line"] for r in raw if r["skytrain_line"] is not None})
    assert pivot.columns == ["year"] + lines
    years = {r["date"].year if r["date"] else None for r in raw}
    got = {r["year"]: r for r in pivot.collect()}
    assert set(got) == years
    for y in years:
        for line in lines:
            want = sums.get((y, line))
            cell = got[y][line]
            assert (cell is None and want is None) or abs(cell - want[0] / want[1]) < 1e-9
