"""Exact duplicates of whole texts, found through an extendible-hash index on shared files.

The index has one entry per different text: its 64-bit key, digest, the row that stays and the
number of copies. Copies collapse inside each task before anything is shuffled, so a text that a
third of all rows repeat costs one entry per task. Texts whose keys collide form a chain under the
key and are told apart by their bytes. A directory of key suffixes places the entries in buckets:
it doubles until no bucket holds more than `bucket_entries`, and only overfull buckets split. Each
bucket is one range of the index files, sorted by key, and belongs to one task. A lookup goes through the
directory to the bucket; a bucket with a text that very many rows repeat answers from several copies of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.common import ascii_lower, stored
from lakeshift.sources.tables import load

BUCKET_ENTRIES = 4096
MAX_DEPTH = 24
LOOKUP_ROWS = 2**16  # rows of one text that are looked up in one copy of its entry


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """(slot, depth): for each directory slot in use, the number of key bits its bucket looks at.

    Slots are the last bits of the keys. Doubling the directory adds a bit: a bucket that holds
    more than `bucket_entries` splits by it, the others keep several slots. The directory starts
    four doublings below its final size, which is about eight slots per full bucket.
    """
    final = min(MAX_DEPTH, max(0, -(-entries.count() // bucket_entries) - 1).bit_length() + 3)
    slots = entries.groupBy(F.expr(f"key & {2 ** final - 1}").alias("slot")).count()
    bucket = Window.partitionBy("depth", F.expr("slot & (shiftleft(1L, depth) - 1)"))
    return (slots.select("slot", "count", F.explode(F.sequence(F.lit(max(0, final - 4)), F.lit(final))).alias("depth"))
            .withColumn("entries", F.sum("count").over(bucket))
            .where((F.col("entries") <= bucket_entries) | (F.col("depth") == final))
            .groupBy("slot").agg(F.min("depth").alias("depth"), F.lit(2 ** final - 1).alias("mask")))


def build_index(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The index of `docs` (doc_id, text): bucket, key, text_sha256, keep_id, group_size.

    Texts are equal when they are identical after lower-casing A-Z; NULL counts as empty. Of equal
    texts, the row with the largest doc_id stays.
    """
    content = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("content"))
    entries = (content.groupBy(F.xxhash64("content").alias("key"), "content")
               .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("key", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"))
    entries = stored(entries, "exact_copies_entries")
    slots = stored(directory(entries, bucket_entries), "exact_copies_directory")
    mask = slots.agg(F.max("mask")).first()[0] or 0
    placed = (entries.withColumn("slot", F.col("key").bitwiseAND(F.lit(mask))).join(slots, "slot")
              .withColumn("bucket", F.expr("concat(depth, '-', key & (shiftleft(1L, depth) - 1))")))
    return stored(placed.select("bucket", "key", "text_sha256", "keep_id", "group_size")
                  .repartition("bucket").sortWithinPartitions("bucket", "key"), "exact_copies_index")


def bucket_slots(index: DataFrame) -> tuple[DataFrame, int]:
    """The directory of `index`: for each slot its bucket and the copies that the bucket's entries need, and the
    mask that gives a key's slot."""
    buckets = stored(index.groupBy("bucket").agg(F.max("group_size").alias("most")).select(
        "bucket", F.split("bucket", "-")[0].cast("int").alias("depth"), F.split("bucket", "-")[1].cast("long").alias("suffix"),
        F.ceil(F.col("most") / LOOKUP_ROWS).cast("long").alias("copies")), "exact_copies_buckets")
    final = buckets.agg(F.max("depth")).first()[0] or 0
    slots = F.sequence("suffix", F.lit(2**final - 1).cast("long"), F.expr("shiftleft(1L, depth)"))
    return buckets.select(F.explode(slots).alias("slot"), "bucket", "copies"), 2**final - 1


def find_copies(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Every row of `docs` with the row that stays of its text, looked up in `index`.

    Columns: doc_id, keep_id, group_size, kept, text_sha256. An empty table gives no rows; further
    columns of `docs` are not read.
    """
    content = ascii_lower(F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", F.xxhash64(content).alias("key"), F.sha2(content, 256).alias("text_sha256"))
    slots, mask = bucket_slots(index)
    routed = (rows.withColumn("slot", F.col("key").bitwiseAND(F.lit(mask))).join(slots, "slot")
              .withColumn("copy", F.pmod(F.xxhash64("doc_id"), F.col("copies"))))
    entries = index.join(slots.select("bucket", "copies").distinct(), "bucket")
    entries = entries.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies")
    return (routed.join(entries, ["bucket", "copy", "key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents: which row of each text stays, and its copies."""
    docs = load(spark, data_dir, "documents")
    return find_copies(docs, build_index(docs))


EXACT_COPIES_SQL = """
    WITH t AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz') AS content FROM documents)
    SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
           doc_id = max(doc_id) OVER g AS kept, sha256(content) AS text_sha256
    FROM t WINDOW g AS (PARTITION BY content)
"""
