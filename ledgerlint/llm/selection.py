"""Order documents by id, and pick some by id without moving the texts of all others.

The ids looked for are put into a bitmap of fixed size. Documents that it rules out
stay where they are, and only the rest meet the ids in a join. A bitmap filled by very
many ids rules out fewer documents, which costs time but changes nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of the bitmap; each holds 32,768 bits, so all of them take 4 MB.
PARTS = 1024
PART_BITS = 32_768


def _place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(PARTS * PART_BITS))


def split_by_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Documents whose ``key`` may be among those of ``ids``, and those where it certainly isn't."""
    bits = (
        ids.select(_place(key).alias("at"))
        .groupBy((F.col("at") / PART_BITS).cast("int").alias("_part"))
        .agg(F.bitmap_construct_agg(F.col("at") % PART_BITS).alias("_bits"))
    )
    placed = docs.withColumn("_at", _place(key))
    placed = placed.withColumn("_part", (F.col("_at") / PART_BITS).cast("int")).withColumn("_at", (F.col("_at") % PART_BITS).cast("int"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright("_at", 3) + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.expr("shiftright(_byte, _at & 7) & 1") == 1, F.lit(False))
    marked = placed.join(F.broadcast(bits), "_part", "left").withColumn("_byte", byte).withColumn("_held", held)
    return tuple(marked.where(which).select(docs.columns) for which in ("_held", "NOT _held"))


def in_id_order(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in ascending id order over all partitions; those without an id come first.

    Texts without an id are spread by their hash, so many of them don't fill one partition.
    """
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return docs.select("doc_id", "text").repartitionByRange("doc_id", spread).sortWithinPartitions("doc_id")


def matched(docs: DataFrame, ids: DataFrame, keys: tuple[str, ...], how: str) -> DataFrame:
    """Join on ``keys``, where null equals null."""
    named = ids.withColumnsRenamed({k: f"_asked_{k}" for k in keys})
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_asked_{k}")) for k in keys))
    return docs.join(named, same, how).drop(*(f"_asked_{k}" for k in keys))


def with_ids(docs: DataFrame, ids: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The documents whose ``keys`` are among ``ids``, with the other columns of ``ids``, which has no keys twice.

    The first key is the id; more keys tell documents apart that share it.
    """
    return matched(split_by_ids(docs, ids, keys[0])[0], ids, keys, "inner")


def without_ids(docs: DataFrame, ids: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The documents whose ``keys`` aren't among ``ids``."""
    maybe, rest = split_by_ids(docs, ids, keys[0])
    return rest.unionByName(matched(maybe, ids.select(*keys), keys, "left_anti").select(docs.columns))
