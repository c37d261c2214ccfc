"""Connected components of large link tables, and whole groups of sorted rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as links ``a, b``: ``node, component``.

    Each round every node joins its smallest neighbour, links shrink to those between
    the joined nodes, and the rest goes on. Nodes are ordered by a hash of their id, so
    that long chains also halve. ``node`` and ``component`` are these one-to-one
    hashes (``xxhash64`` of the id). Nothing but "any links left?" reaches the driver.
    """
    found = None
    links = saved(links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")).where("a != b").distinct(), "links")
    while found is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node"), "joined")
        if found is None:
            found = joined.withColumnRenamed("root", "component")
        else:
            later = joined.withColumnRenamed("node", "component")
            found = found.join(later, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
        ends = links.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b").where("x != y")
        links = saved(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return found


def in_blocks(rows: DataFrame, group: str, most: int) -> DataFrame:
    """Give rows a ``task`` so that all pairs of a group meet in tasks of ``2 * most`` rows.

    A small group is one task. A larger one is cut into blocks, and every two of its
    blocks are a task. Each group needs its row count in ``held`` and each row a column
    ``place`` that spreads evenly.
    """
    blocks = F.ceil(F.col("held") / most)
    mine = F.pmod(F.xxhash64("place", group), blocks)
    other = F.explode(F.when(blocks == 1, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    cut = rows.withColumn("_blocks", blocks).withColumn("_mine", mine).withColumn("_other", other)
    # With three blocks or more, pairs of different blocks already bring each block's own rows together.
    cut = cut.where((F.col("_blocks") == 1) | (F.col("_mine") != F.col("_other")))
    task = F.xxhash64(group, F.least("_mine", "_other"), F.greatest("_mine", "_other"))
    return cut.withColumn("task", task).drop("_blocks", "_mine", "_other")


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int) -> Iterator[pa.Table]:
    """Join batches sorted by ``column`` into tables of about ``rows`` rows that never part a group."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[column].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
            held, count = table.slice(cut).combine_chunks().to_batches(), len(keys) - cut
    if held:
        yield pa.Table.from_batches(held)


def linked(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """Smallest member of each of ``size`` rows' component under links between rows."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[first], label[second])
        new = label.copy()
        np.minimum.at(new, first, low)
        np.minimum.at(new, second, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new
