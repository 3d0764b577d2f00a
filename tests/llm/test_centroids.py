"""Clusters of embeddings: a plain k-means over whole vectors as comparison, and odd rows."""

import hashlib
import os
import subprocess
import sys
import tempfile
from math import floor

import pytest
from pyspark.sql import functions as F

from lakeshift.llm import centroids as job


def plain_clusters(rows, clusters, rounds, seed=3):
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid digest), by Python integers."""
    points = [(i, [floor(1024 * x) for x in v]) for i, v in rows]
    points.sort(key=lambda p: hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest())
    centres = [p[1] for p in points[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v in points:
            members[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    found = [(i, *nearest(v)[::-1]) for i, v in points]
    sums = [sum(d for _, c, d in found if c == k) for k in range(len(centres))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, sums[c], sum(sums), names[c]) for i, c, d in found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_embeddings(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    rows = [(i, v) for i, v in rows if v and len(v) == 64 and all(x is not None and abs(x) < 1e5 for x in v)]
    assert sorted(map(tuple, job.embedding_clusters(spark, path).collect())) == plain_clusters(rows, 8, 10)


def test_odd_rows(spark):
    rows = [(i, [float(i % 7), -0.3 * i, 1 / (i + 1)]) for i in range(40)]
    rows += [(100, [0.5, 0.5, 0.5])] * 30  # repeated rows count each time
    left_out = [(200, None), (201, []), (202, [1.0, 2.0]), (203, [1.0, None, 2.0]), (204, [1.0, float("nan"), 2.0]),
                (205, [float("inf"), 0.0, 0.0]), (206, [1e30, 0.0, 0.0])]
    table = spark.createDataFrame(rows + left_out, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash"))
    got = job.cluster(table.repartition(3), dimensions=3, clusters=4, rounds=3, width=2).collect()
    assert sorted(map(tuple, got)) == plain_clusters(rows, 4, 3)


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    got = job.cluster(table, dimensions=2, clusters=5, rounds=2).collect()
    assert sorted(map(tuple, got)) == plain_clusters([(1, [1.0, 2.0]), (2, [1.0, 2.0])], 5, 2)
    assert job.cluster(table.limit(0), dimensions=2).count() == 0


TASKS = """
import glob, json, sys
from pyspark.sql import SparkSession
from lakeshift.llm.centroids import cluster
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1] + "/shared")
         .config("spark.default.parallelism", "200").config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", sys.argv[1])
         .config("spark.eventLog.rolling.enabled", "false").config("spark.eventLog.compress", "false").getOrCreate())
vectors = spark.range(0, 40, 1, 2).selectExpr("id AS vec_id", "array(id * 0.5D, -id * 0.25D) AS embedding")
print("rows", len(cluster(vectors, dimensions=2, clusters=3, rounds=5).collect()))
spark.stop()
print("tasks", sum('"Event":"SparkListenerTaskEnd"' in line for line in open(glob.glob(sys.argv[1] + "/local-*")[0])))
"""


def test_few_vectors_on_a_large_cluster():
    """The number of tasks follows the vectors: not every round has one for each of 200 cores."""
    run = subprocess.run([sys.executable, "-c", TASKS, tempfile.mkdtemp(prefix="centroids-")], capture_output=True, text=True,
                         cwd=os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    found = run.stdout.split()
    assert found[:2] == ["rows", "40"] and int(found[3]) < 1000, run.stdout + run.stderr[-2000:]
