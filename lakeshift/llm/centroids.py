"""Clusters of embeddings by k-means whose work is divided by dimension.

Vectors are packed in chunks, and every chunk is cut into blocks of columns. A task that holds a
block knows only the same columns of the centroids: it gives exact partial distances, which are
added up per chunk before the nearest centroid is taken. The labels go back to the blocks, and each
column range updates its own slice of the centroids. So neither vectors nor centroids are ever held
whole by a task, and what is shuffled in a round depends on the number of clusters, not on the
number of dimensions.

Everything is integer arithmetic, so results don't depend on the order of the sums.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import stored
from lakeshift.sources.tables import load

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
WIDTH = 32  # columns of a block
CHUNK_ROWS = 4096
LIMIT = 2**17  # of a component's size, so that the squared distances of up to 128 components fit a long


def pack(vectors: DataFrame, dimensions: int, width: int = WIDTH) -> DataFrame:
    """`vectors` (vec_id, embedding) as chunk, ids and blocks: the scaled integers of a range of columns each."""

    def read(batches):
        count = 0
        for batch in batches:
            ids = np.array(batch.column("vec_id"), np.int64)
            values = np.array(batch.column("embedding").flatten(), np.float64).reshape(-1, dimensions)
            values = np.floor(SCALE * values).astype(np.int32)
            for at in range(0, len(ids), CHUNK_ROWS):
                rows = values[at : at + CHUNK_ROWS]
                blocks = [rows[:, i : i + width].tobytes() for i in range(0, dimensions, width)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(TaskContext.get().partitionId() << 32) + count]), pa.array([ids[at : at + CHUNK_ROWS].tobytes()]),
                     pa.array([blocks], pa.list_(pa.binary()))], ["chunk", "ids", "blocks"])
                count += 1

    return vectors.select("vec_id", "embedding").mapInArrow(read, "chunk long, ids binary, blocks array<binary>")


def partial_distances(block: bytes, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of a block's rows to the same columns of all centroids, in the smallest type that holds them."""
    rows = np.frombuffer(block, np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
    found = np.stack([((rows - c) ** 2).sum(axis=1) for c in centroids])
    return found.astype(np.min_scalar_type(int(found.max())))


def nearest(blocks: DataFrame, slices: list[np.ndarray]) -> DataFrame:
    """chunk, labels and distances: the nearest centroid of each of its rows and how far it is, the partial distances
    of all blocks added up."""
    clusters = len(slices[0])

    def measure(batches):
        for batch in batches:
            for chunk, shard, block in zip(*[batch.column(c) for c in ("chunk", "shard", "block")]):
                far = partial_distances(block.as_py(), slices[shard.as_py()])
                yield pa.RecordBatch.from_arrays([pa.array([chunk.as_py()]), pa.array([far.dtype.str]), pa.array([far.tobytes()])],
                                                 ["chunk", "kind", "far"])

    def add(table: pa.Table) -> pa.Table:
        far = sum(np.frombuffer(f, kind).reshape(clusters, -1).astype(np.int64)
                  for kind, f in zip(table["kind"].to_pylist(), table["far"].to_pylist()))
        labels = far.argmin(axis=0).astype(np.min_scalar_type(clusters))
        return pa.table({"chunk": table["chunk"][:1], "labels": [labels.tobytes()], "distances": [far.min(axis=0).tobytes()]})

    far = blocks.mapInArrow(measure, "chunk long, kind string, far binary")
    return far.groupBy("chunk").applyInArrow(add, "chunk long, labels binary, distances binary")


def label_sums(block: bytes, labels: np.ndarray, clusters: int) -> np.ndarray:
    """For each cluster, the sums of a block's columns over its rows, and the number of rows."""
    rows = np.frombuffer(block, np.int32).reshape(len(labels), -1)
    return np.stack([np.append(rows[labels == c].sum(axis=0, dtype=np.int64), (labels == c).sum()) for c in range(clusters)])


def updated(slices: list[np.ndarray], blocks: DataFrame) -> list[np.ndarray]:
    """The slices after one round: every cluster that has vectors moves to the floor of their mean."""
    clusters = len(slices[0])
    # Stored, so that Spark knows its size: while it is small, the blocks are not shuffled.
    labels = stored(nearest(blocks, slices).select("chunk", "labels"), "centroid_rounds")

    def add(batches):
        sums = {}
        for batch in batches:
            for shard, block, of in zip(*[batch.column(c) for c in ("shard", "block", "labels")]):
                of = np.frombuffer(of.as_py(), np.min_scalar_type(clusters))
                sums[shard.as_py()] = sums.get(shard.as_py(), 0) + label_sums(block.as_py(), of, clusters)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["shard", "sums"])

    def move(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(s, np.int64).reshape(clusters, -1) for s in table["sums"].to_pylist())
        count = sums[:, -1:]
        moved = np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), slices[table["shard"][0].as_py()])
        return pa.table({"shard": table["shard"][:1], "centroids": [moved.tobytes()]})

    sums = blocks.join(labels, "chunk").mapInArrow(add, "shard int, sums binary")
    moved = {r.shard: np.frombuffer(r.centroids, np.int64).reshape(clusters, -1)
             for r in sums.groupBy("shard").applyInArrow(move, "shard int, centroids binary").collect()}
    return [moved[s] for s in range(len(slices))]


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests, as scaled integers."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(digest.alias("digest"), "embedding").orderBy("digest", "embedding").limit(clusters).collect()
    return np.floor(SCALE * np.array([r.embedding for r in rows], np.float64)).astype(np.int64)


def cluster(vectors: DataFrame, dimensions: int = DIMENSIONS, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3,
            width: int = WIDTH) -> DataFrame:
    """The cluster of every vector of `vectors` (vec_id, embedding).

    Columns: vec_id, cluster, distance (squared, in units of 1/1024), cluster_inertia and inertia (distances
    summed over the cluster and over all), centroid_sha256 (digest of the cluster's centroid as text).
    Vectors that are NULL, have another number of components, or hold a NULL, a non-finite value or one of
    131072 or more are left out: their distance is undefined or exceeds a long. Repeated rows count each
    time. With fewer vectors than `clusters` there are fewer clusters, and an empty table gives no rows.
    Further columns are not read.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    vectors = vectors.select("vec_id", "embedding").where((F.size("embedding") == dimensions) & usable)
    packed = stored(pack(vectors, dimensions, width), "centroid_chunks")
    start = first_centroids(vectors, clusters, seed)
    if not len(start):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    slices = [start[:, i : i + width] for i in range(0, dimensions, width)]
    blocks = packed.select("chunk", F.posexplode("blocks").alias("shard", "block"))
    blocks = stored(blocks.repartition("chunk", "shard"), "centroid_blocks")
    for _ in range(rounds):
        slices = updated(slices, blocks)

    found = stored(nearest(blocks, slices), "centroid_nearest")
    kind = np.min_scalar_type(len(start))

    def unpack(batches):
        for batch in batches:
            for ids, labels, far in zip(*[batch.column(c).to_pylist() for c in ("ids", "labels", "distances")]):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(ids, np.int64)), pa.array(np.frombuffer(labels, kind).astype(np.int32)),
                                                  pa.array(np.frombuffer(far, np.int64))], ["vec_id", "cluster", "distance"])

    rows = packed.select("chunk", "ids").join(found, "chunk").mapInArrow(unpack, "vec_id long, cluster int, distance long")
    rows = stored(rows, "centroid_labels")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(np.hstack(slices).tolist())]
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = rows.agg(F.sum("distance")).first()[0]
    return (rows.join(sums, "cluster").join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).alias("inertia"), "centroid_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in eight clusters, after ten rounds."""
    return cluster(load(spark, data_dir, "embeddings"))
