"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells; every shard owns the cells between each of
its points and the next shard's point. A shard takes at most its equal share of
the rows. Keys that find their shard full go on clockwise to the next shard with
room, so the counts differ by one at most, and a new shard moves few rows.

Rows are numbered without gaps in each shard. A null text has no bytes. Null and
repeated ids are placed like any other row: rows of one cell are counted in
several parts, so one id on a third of all rows isn't one task's work.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.llm.storage import saved

#: Cells of the ring (2**13): what the driver sees is one count for each.
CELL_BITS = 13
#: Parts in which the rows of a cell are counted.
PARTS = 64


def ring(shards: int, points: int = 64) -> list[tuple[int, int]]:
    """The ring's points as ``(cell, shard)``, clockwise; a taken cell passes a point on to the next."""
    if shards * points > 2 ** (CELL_BITS - 1):
        raise ValueError(f"{shards} shards of {points} points are too many for {2**CELL_BITS} cells")
    taken: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            cell = int.from_bytes(blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()) % 2**CELL_BITS
            while cell in taken:
                cell = (cell + 1) % 2**CELL_BITS
            taken[cell] = shard
    return sorted(taken.items())


def spread(held: dict[int, int], shards: int, points: int = 64) -> list[tuple[int, int, int, int, int, int]]:
    """Deal the rows of each cell to shards with bounded loads.

    ``held`` has the rows of each cell. Returns runs ``(cell, first, last, shard, slot,
    home)``: the cell's rows ``first`` to ``last`` go to ``shard`` from ``slot`` on;
    ``home`` is the shard that owns the cell. Keys at home come before keys passed on.
    """
    total, nodes = sum(held.values()), ring(shards, points)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, runs = [0] * shards, []

    def take(shard: int, cell: int, first: int, last: int, home: int) -> int:
        taken = min(last - first + 1, room[shard] - used[shard])
        if taken > 0:
            runs.append((cell, first, first + taken - 1, shard, used[shard], home))
            used[shard] += taken
        return first + max(taken, 0)

    waiting: list[list[tuple[int, int, int, int]]] = [[] for _ in nodes]
    for at, (cell, shard) in enumerate(nodes):
        end = nodes[(at + 1) % len(nodes)][0]
        span = range(cell, end) if at + 1 < len(nodes) else [*range(cell, 2**CELL_BITS), *range(end)]
        for own in span:
            rows = held.get(own, 0)
            if rows and (first := take(shard, own, 0, rows - 1, shard)) < rows:
                waiting[at].append((own, first, rows - 1, shard))
    moving: list[tuple[int, int, int, int]] = []
    while moving or any(waiting):
        for at, (_, shard) in enumerate(nodes):
            moving = [(c, f, last, home) for c, first, last, home in moving if (f := take(shard, c, first, last, home)) <= last]
            moving, waiting[at] = moving + waiting[at], []
    return runs


def place(keyed: DataFrame, shards: int, points: int = 64) -> DataFrame:
    """Add ``shard, slot, home_shard`` to rows that hold ``cell``, ``part`` and ``doc_id``."""
    parts = keyed.groupBy("cell", "part").agg(F.count("*").alias("held"))
    parts = parts.withColumn("upto", F.sum("held").over(Window.partitionBy("cell").orderBy("part")))
    parts = saved(parts.select("cell", "part", "held", (F.col("upto") - F.col("held")).alias("before")), "ring-parts")
    held = {r["cell"]: r["held"] for r in parts.groupBy("cell").agg(F.sum("held").alias("held")).collect()}
    runs = keyed.sparkSession.createDataFrame(
        spread(held, shards, points), "cell long, first long, last long, shard int, base long, home_shard int"
    )
    order = Window.partitionBy("cell", "part").orderBy("doc_id", "size", "text_crc32")
    ranked = keyed.withColumn("number", F.row_number().over(order) - 1).join(parts.drop("held"), ["cell", "part"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("number"))
    inside = (ranked["cell"] == runs["cell"]) & ranked["rank"].between(runs["first"], runs["last"])
    return ranked.join(F.broadcast(runs), inside).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("rank") - F.col("first")).alias("slot"), "home_shard"
    )


def assign_shards(docs: DataFrame, shards: int = 8, points: int = 64) -> DataFrame:
    """Put every document into one of ``shards`` shards whose row counts differ by one at most.

    Returns ``doc_id, size, text_crc32, shard, slot, home_shard``. ``size`` is the
    text's UTF-8 bytes plus 1; ``home_shard`` is where the ring alone would put it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - CELL_BITS).alias("cell"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(PARTS)).alias("part"),
    )
    return place(saved(keyed, "ring-keys"), shards, points)


def document_shards(spark, sf_dir: str) -> DataFrame:
    """The ``documents`` table dealt to 8 shards with equal row counts."""
    placed = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "home_shard",
    )
