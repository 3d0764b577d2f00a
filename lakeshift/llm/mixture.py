"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

Each source has a weight; the mix takes words from the sources in proportion, but no source more
than `repeats` times over. A source that is taken more than once gives whole passes and then a part
of a further pass. Its documents lie in blocks in random order, and the part is a run of blocks whose
last one is cut at a document. The taken blocks of all sources are dealt to the output shards by a
tree: each node's blocks are put in random order and half of them go left, which draws every
source's share from the multivariate hypergeometric distribution, so quotas stay exact and no block
is dealt twice. All random order comes from hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.common import stored, word_count
from lakeshift.sources.tables import load

WEIGHTS = (3, 1, 2)
SHARE = 1.5
REPEATS = 2
BLOCKS = 256
SHARDS = 8


def targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """source, source_size, target and passes for `sizes` (source, size), one row per source.

    Sources in order of their names' code points, NULL last, weigh `weights`, repeating. Together
    they get `share` times all words. A target stops at `repeats` times its source's size, and what
    is over goes to the other sources by weight. Weights above 0 give each source a level, its cap
    per unit of weight; sources below the common level are capped.
    """
    everything = Window.orderBy("level", "place").rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    whole = Window.partitionBy()
    cap = F.col("source_size") * repeats
    leveled = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", place).withColumn("weight", weight).withColumn("level", cap / F.col("weight"))
               .withColumn("left", F.sum("source_size").over(whole) * share - F.coalesce(F.sum(cap).over(everything), F.lit(0)))
               .withColumn("weights", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(everything), F.lit(0.0)))
               .withColumn("common", F.max(F.when(F.col("left") <= F.col("level") * F.col("weights"),
                                                  F.col("left") / F.col("weights"))).over(whole)))
    capped = F.col("common").isNull() | (F.col("level") <= F.col("common"))
    target = F.when(capped, cap.cast("double")).otherwise(F.col("common") * F.col("weight"))
    passes = F.when(capped, repeats).otherwise(F.floor(target / F.col("source_size")))
    return leveled.select("source", "source_size", target.alias("target"), passes.cast("int").alias("passes"),
                          F.when(capped, 0.0).otherwise(target - passes * F.col("source_size")).alias("part"))


def deal_blocks(quotas: DataFrame, shards: int) -> DataFrame:
    """The output shard of every taken block: (source, block, pass, shard).

    `quotas` has source and block, and `taken`, how often the block is taken. Every node of the tree
    deals half of its blocks, drawn at random, to the left half of its shards.
    """
    dealt = (quotas.select("source", "block", F.explode(F.expr("sequence(1, taken)")).alias("pass"))
             .withColumns({"shard": F.lit(0), "width": F.lit(shards)}))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("shard", "width")
        drawn = F.row_number().over(node.orderBy(F.xxhash64("source", "block", "pass", F.lit(level)), "source", "block", "pass"))
        half = F.floor(F.col("width") / 2).cast("int")
        left = (F.col("width") == 1) | (F.col("drawn") * F.col("width") <= F.col("blocks") * F.col("half"))
        dealt = (dealt.withColumns({"drawn": drawn, "blocks": F.count("*").over(node), "half": half}).withColumn("left", left)
                 .select("source", "block", "pass",
                         F.when(F.col("left"), F.col("shard")).otherwise(F.col("shard") + F.col("half")).alias("shard"),
                         F.when(F.col("width") == 1, 1).when(F.col("left"), F.col("half"))
                         .otherwise(F.col("width") - F.col("half")).alias("width")))
    return dealt.drop("width")


def _same(left: DataFrame, right: DataFrame, *more: str) -> Column:
    """Join condition on a source that may be NULL, and on `more`."""
    on = left["source"].eqNullSafe(right["source"])
    for name in more:
        on = on & (left[name] == right[name])
    return on


def mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, repeats: int = REPEATS,
        shards: int = SHARDS) -> DataFrame:
    """How often the mix takes each row of `docs` (doc_id, source, text), and into which shards.

    Columns: doc_id, source, size (words; 0 for NULL), source_size, target, copies and `shards`, an
    array with one output shard per copy. Documents are taken whole, so a source's words differ from
    its target by less than one document, mostly by a few words. Rows repeated under one doc_id are
    taken alike. An empty table gives no rows; further columns are not read.
    """
    spread = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(2**40))
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), spread.alias("spread"))
                  .withColumn("block", (F.col("spread") % BLOCKS).cast("int")), "mixture_sizes")
    plan = stored(targets(rows, weights, share, repeats), "mixture_targets")
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("block")
    blocks = stored(blocks.withColumn("before", F.sum("words").over(before) - F.col("words")), "mixture_blocks")

    order = Window.partitionBy("source", "block").orderBy("spread", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("upto", F.sum("size").over(order))
    placed = (placed.join(blocks, _same(placed, blocks, "block")).drop(blocks["source"]).drop(blocks["block"]))
    placed = (placed.join(plan, _same(placed, plan)).drop(plan["source"])
              .withColumn("extra", F.col("before") + F.col("upto") - F.col("size") / 2 < F.col("part")))

    # One more or one less document, the one whose size comes nearest to what is missing or over.
    missing = (placed.where("part > 0").groupBy("source").agg((F.max("part") - F.sum(F.when(F.col("extra"), F.col("size"))
                                                                                   .otherwise(0))).alias("missing")))
    missing = stored(missing, "mixture_missing")
    near = F.abs(F.abs("missing") - F.col("size"))
    change = (placed.join(missing, _same(placed, missing)).drop(missing["source"])
              .where((F.col("extra") == (F.col("missing") < 0)) & (near < F.abs("missing")))
              .groupBy("source").agg(F.min(F.struct(near, "doc_id"))["doc_id"].alias("change")))
    change = stored(change, "mixture_changes")
    placed = placed.join(change, _same(placed, change), "left").drop(change["source"])
    extra = F.col("extra") != F.coalesce(F.col("doc_id") == F.col("change"), F.lit(False))
    placed = placed.withColumn("copies", F.col("passes") + extra.cast("int"))

    quotas = placed.groupBy("source", "block").agg(F.max("copies").alias("taken")).where("taken > 0")
    dealt = deal_blocks(stored(quotas, "mixture_quotas"), shards).groupBy("source", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pass", "shard"))), lambda p: p["shard"]).alias("dealt"))
    dealt = stored(dealt, "mixture_shards")
    return (placed.join(dealt, _same(placed, dealt, "block"), "left").drop(dealt["source"])
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    F.coalesce(F.slice("dealt", F.lit(1), F.col("copies")), F.array().cast("array<int>")).alias("shards")))


def mixed(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of `docs`, each as often as `plan` (the result of `mix`) takes it, in random order
    within tasks."""
    copies = plan.groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return (docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.expr("sequence(1, _copies)")))
            .sortWithinPartitions(F.xxhash64("doc_id", "_copy")).select(*docs.columns))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: words taken from each, with its source's size and target."""
    plan = mix(load(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "source", "shards")
