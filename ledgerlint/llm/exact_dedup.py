"""Exact duplicates by an extendible-hash index on shared files.

A directory addresses texts by the leading bits of their 64-bit key and doubles
wherever a bucket would hold more than its capacity, so a crowded key range splits and
a sparse one stays whole. Each bucket is owned by one task, which finds the copies in
it: it compares texts of the same key as bytes, joins equal ones into one entry, and
chains different ones. Before texts move to their owner, copies are reduced to a few
rows, so a text that fills a third of the table crowds no task.

White space runs count as one space; a null text counts as empty. A repeated row
gets the same answer as its twin. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.llm.selection import matched, split_by_ids
from ledgerlint.llm.storage import saved

#: Entries that a bucket holds before its directory slot doubles.
BUCKET_ENTRIES = 20_000
#: Leading key bits the directory can use: at most 2**16 slots, which bounds its size.
DIRECTORY_BITS = 16
#: Rows that the copies of one text are reduced to, at most, before they meet in their bucket.
SPREAD = 8


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one space, and null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _slot(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits)


def directory(entries: DataFrame, capacity: int = BUCKET_ENTRIES, bits: int = DIRECTORY_BITS) -> DataFrame:
    """Each occupied slot of the full directory with its bucket: ``slot, depth, bucket``.

    A bucket's ``depth`` is the number of leading bits its entries share: the fewest
    that leave it no fuller than ``capacity``, or all ``bits``.
    """
    slots = entries.groupBy(_slot(bits).alias("slot")).agg(F.count("*").alias("held"))
    nodes = slots.select("slot", "held", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    nodes = nodes.withColumn("node", F.expr(f"shiftright(slot, {bits} - depth)"))
    fitting = nodes.groupBy("depth", "node").agg(F.sum("held").alias("held"), F.collect_list("slot").alias("slots"))
    fitting = fitting.where((F.col("held") <= capacity) | (F.col("depth") == bits))
    return (
        fitting.select(F.explode("slots").alias("slot"), "depth", "node")
        .groupBy("slot")
        .agg(F.min(F.struct("depth", "node")).alias("found"))
        .select("slot", "found.depth", F.expr(f"shiftleft(found.node, {bits} - found.depth)").alias("bucket"))
    )


def build_index(docs: DataFrame, capacity: int = BUCKET_ENTRIES, bits: int = DIRECTORY_BITS) -> DataFrame:
    """One entry for each distinct text, found bucket by bucket and written to the shared folder.

    Returns ``bucket, depth, key, chain, text_sha256, keep_id, group_size``. ``chain``
    numbers different texts under one key from 0.
    """
    texts = docs.select("doc_id", normalized(F.col("text")).alias("norm"))
    counted = texts.groupBy(F.xxhash64("norm").alias("key"), "norm", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).alias("share"))
    rows = saved(counted.agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).drop("share"), "exact-rows")
    owned = rows.withColumn("slot", _slot(bits)).join(F.broadcast(directory(rows, capacity, bits)), "slot").repartition("bucket")
    # All rows of a bucket are in one task now, so neither grouping nor chaining moves them again.
    entries = owned.groupBy("bucket", "depth", "key", "norm").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    chained = Window.partitionBy("bucket", "key").orderBy("norm")
    index = entries.withColumn("chain", F.row_number().over(chained) - 1)
    index = index.select("bucket", "depth", "key", "chain", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size")
    return saved(index, "exact-index")


def find_exact_copies(docs: DataFrame, capacity: int = BUCKET_ENTRIES, bits: int = DIRECTORY_BITS) -> DataFrame:
    """For each document the copy that stays: the smallest ``doc_id`` of its group.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, bucket, chain``, one
    row for each input row.
    """
    index = build_index(docs, capacity, bits)
    norm = docs.select("doc_id", normalized(F.col("text")).alias("norm"))
    keys = norm.select("doc_id", F.xxhash64("norm").alias("key"), F.sha2("norm", 256).alias("text_sha256"))
    return keys.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", "bucket", "chain",
    )


def remove_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without copies: of equal texts the row with the smallest ``doc_id``, once."""
    found = find_exact_copies(docs).select("doc_id", F.col("text_sha256").alias("_text"), "kept")
    # Only rows with a copy, or whose text comes twice under one id, have to meet their answer.
    texts = saved(found, "exact-found").groupBy("doc_id", "_text").agg(F.count("*").alias("rows"), F.bool_or("kept").alias("kept"))
    doubtful = saved(texts.where("rows > 1 OR NOT kept").select("doc_id", "_text", F.col("kept").alias("_kept")), "exact-doubtful")
    maybe, rest = split_by_ids(docs, doubtful)
    keyed = maybe.withColumn("_text", F.sha2(normalized(F.col("text")), 256))
    judged = matched(keyed, doubtful, ("doc_id", "_text"), "left").where("coalesce(_kept, true)")
    return rest.unionByName(judged.dropDuplicates(["doc_id", "_text"]).select(docs.columns))


def exact_copies(spark, sf_dir: str) -> DataFrame:
    """Exact-copy groups of the ``documents`` table, dropped documents included."""
    return find_exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
