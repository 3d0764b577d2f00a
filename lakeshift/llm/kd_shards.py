"""Shards of near-equal bytes by k-d tree partitioning of document metadata.

Every node of the tree is a box in the space of the metadata dimensions and has a number of shards
to fill. Level by level, each box splits along its widest dimension at the weighted median (or the
share of its bytes that the left half's shards need), until one shard of about the target size is
left. The medians come from distributed sums over a fixed grid: first the cell of the dimension
that holds the median, then a slice of that cell, so no task ever sorts a box. Equal texts have
equal metadata and stay together, except where that would unbalance the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.common import stored
from lakeshift.sources.tables import load

SHARDS = 16
GRID = 4096
SLOT_ROWS = 4096
UNEVEN = 0.01  # share of a shard by which keeping equal texts together may move a boundary

#: Metadata dimensions, each scaled to 0..1: size, share of multi-byte characters, line length.
DIMENSIONS = {
    "length": "log2(size) / 32",
    "multibyte": "1 - coalesce(try_divide(char_length(text), octet_length(text)), 1)",
    "line_length": r"log2(size / (1 + coalesce(regexp_count(text, '\n'), 0))) / 32",
}


def with_metadata(docs: DataFrame) -> DataFrame:
    """`docs` with size (UTF-8 bytes of the text plus 1), text_crc32 and `at`, the grid cells of
    the row in every dimension. NULL counts as an empty text."""
    cells = [F.greatest(F.lit(0), F.least(F.lit(GRID - 1), F.floor(F.expr(d) * GRID))).cast("int") for d in DIMENSIONS.values()]
    return (docs.withColumn("size", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long"))
            .withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
            .withColumn("at", F.array(*cells)))


def _slice(level: int) -> Column:
    """A slice of a grid cell; equal texts share it."""
    return F.pmod(F.xxhash64("text_crc32", "size", F.lit(level)), F.lit(GRID)).cast("int")


def _share(level: int) -> Column:
    """A number in [0, 1) for each row, which divides a slice."""
    return F.pmod(F.xxhash64("doc_id", F.lit(level)), F.lit(2**30)) / 2**30


def _reach(sums: DataFrame, by: str) -> DataFrame:
    """For each node, the first `by` up to which the sizes add up to `goal`, and what is missing
    from `goal` before it."""
    running = F.sum("bytes").over(Window.partitionBy("node").orderBy(by))
    return (sums.withColumn("before", running - F.col("bytes")).where(F.col("before") < F.col("goal"))
            .groupBy("node").agg(F.max_by(F.struct(by, "bytes", (F.col("goal") - F.col("before")).alias("rest")), by)
                                 .alias("cut")).select("node", "cut.*"))


def _split(rows: DataFrame, level: int) -> DataFrame:
    """One row for each node that has several shards to fill: where it splits."""
    widths = [F.max(F.col("at")[i]) - F.min(F.col("at")[i]) for i in range(len(DIMENSIONS))]
    boxes = (rows.where("shards > 1").groupBy("node", "shards").agg(F.sum("size").alias("total"), F.array(*widths).alias("widths"))
             .select("node", F.array_position("widths", F.array_max("widths")).cast("int").alias("dimension"),
                     (F.col("total") * F.floor(F.col("shards") / 2) / F.col("shards")).alias("goal"),
                     (F.col("total") / F.col("shards") * UNEVEN).alias("slack")))
    boxes = stored(boxes, "kd_boxes")
    inside = rows.join(boxes, "node").withColumn("cell", F.element_at("at", F.col("dimension")))
    cells = stored(_reach(inside.groupBy("node", "goal", "cell").agg(F.sum("size").alias("bytes")), "cell")
                   .select("node", "cell", F.col("rest").alias("goal")), "kd_cells")
    slices = inside.drop("goal").join(cells, ["node", "cell"]).withColumn("slice", _slice(level))
    cut = _reach(slices.groupBy("node", "goal", "slice").agg(F.sum("size").alias("bytes")), "slice")
    share = F.col("rest") / F.col("bytes")
    off = F.least(F.col("rest"), F.col("bytes") - F.col("rest"))
    return stored(boxes.join(cells.drop("goal"), "node").join(cut, "node").select(
        "node", "dimension", "cell", "slice",
        F.when(off > F.col("slack"), share).otherwise(F.round(share)).alias("share")), "kd_splits")


def _descend(rows: DataFrame, splits: DataFrame, level: int) -> DataFrame:
    """`rows` moved from the nodes of `splits` to their halves. A node is the number of its first
    shard, so the left half keeps it."""
    at = F.element_at("at", F.col("dimension"))
    left = ((at < F.col("cell")) | (at == F.col("cell")) & (
        (_slice(level) < F.col("slice")) | (_slice(level) == F.col("slice")) & (_share(level) < F.col("share"))))
    half = F.floor(F.col("shards") / 2).cast("int")
    moved = (rows.join(splits, "node", "left").withColumn("left", F.coalesce(left, F.lit(True)))
             .withColumn("half", F.when(F.col("dimension").isNull(), F.col("shards")).otherwise(half)))
    return (moved.withColumn("node", F.when(F.col("left"), F.col("node")).otherwise(F.col("node") + F.col("half")))
            .withColumn("shards", F.when(F.col("left"), F.col("half")).otherwise(F.col("shards") - F.col("half")))
            .drop("left", "half", *[c for c in splits.columns if c != "node"]))


def shard(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """`docs` (doc_id, text and any further columns) with size, text_crc32, shard and slot.

    Either `shards` or `target_bytes` per shard is given. Slots number the rows of a shard from 0
    without gaps. Repeated rows each get a slot; an empty table gives no rows. Columns of `docs`
    named like the new ones are replaced.
    """
    named = [c for c in docs.columns if c not in ("size", "text_crc32", "at", "node", "shards", "shard", "slot", "block",
                                                  "offset", "dimension", "cell", "slice", "share", "left", "half")]
    rows = with_metadata(docs.select(*named))
    narrow = stored(rows.select("doc_id", "size", "text_crc32", "at"), "kd_metadata")
    if shards is None:
        shards = max(1, round((narrow.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    begin = {"node": F.lit(0), "shards": F.lit(shards)}
    rows, narrow = rows.withColumns(begin), narrow.withColumns(begin)
    for level in range((shards - 1).bit_length()):
        splits = _split(narrow, level)
        # Stored, so that the next level starts from the nodes instead of repeating all earlier splits.
        rows, narrow = _descend(rows, splits, level), stored(_descend(narrow, splits, level), "kd_nodes")
    blocks = -(-narrow.count() // (shards * SLOT_ROWS)) or 1
    block = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(blocks)).alias("block")
    before = Window.partitionBy("node").orderBy("block")
    offsets = (narrow.groupBy("node", block).count()
               .select("node", "block", (F.sum("count").over(before) - F.col("count")).alias("offset")))
    order = Window.partitionBy("node", "block").orderBy("doc_id")
    return (rows.withColumn("block", block).withColumn("slot", F.row_number().over(order) - 1)
            .join(stored(offsets, "kd_offsets"), ["node", "block"])
            .select(*named, "size", "text_crc32", F.col("node").alias("shard"), (F.col("slot") + F.col("offset")).alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 16 shards of near-equal bytes."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return shard(docs, SHARDS).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
