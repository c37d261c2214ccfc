"""Exact top-k inner products by no-random-access aggregation over sorted lists.

The rows searched are cut into blocks. A block keeps one list for each dimension,
sorted by component. For a query each list is read from the end where its terms are
largest. What was read gives every row a lower bound, what can still come an upper
one. Reading stops when no row outside the best k can still get in, and the rows
left over get their final scores. A query's best rows of all blocks are merged.

Vectors that are null, have no id, are of another length than most, or hold a null or a
non-finite component take no part. Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.llm.storage import saved

#: Rows of a block and queries read against it at a time; both bound a task's memory.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 512
#: Shares of the lists read before each look at the bounds.
DEPTHS = (0.35, 0.6, 0.8, 1.0)


def best_in_block(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int):
    """The ``k`` best rows of a block for each query as ``(query, row, score)`` arrays.

    ``rows`` and ``queries`` are whole numbers held as float64, exact below 2**53.
    ``own`` has each query's id: the row of that id is no answer to it.
    """
    n, dims = rows.shape
    order = np.argsort(rows, axis=0, kind="stable")
    lists = np.take_along_axis(rows, order, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    active, read, found = np.arange(len(queries)), 0, []
    known = np.zeros((n, len(queries)))
    # Which rows each list has given so far, read from its top and from its bottom.
    top, bottom = np.zeros((n, dims)), np.zeros((n, dims))
    for depth in DEPTHS:
        upto = n if depth == 1 else max(int(n * depth), min(n, k + 1))
        for d in range(dims):
            high, low = order[n - upto : n - read, d], order[read:upto, d]
            top[high, d], bottom[low, d] = 1, 1
        known = (top * rows) @ up[active].T + (bottom * rows) @ down[active].T
        read = upto
        # The next term of each list bounds the unread ones from above, its last from below.
        last_top, last_bottom = lists[max(n - upto - 1, 0)], lists[min(upto, n - 1)]
        most = known + (1 - top) @ (up[active] * last_top).T + (1 - bottom) @ (down[active] * last_bottom).T
        least = known + (1 - top) @ (up[active] * lists[0]).T + (1 - bottom) @ (down[active] * lists[-1]).T
        mine = ids[:, None] == own[active][None, :]
        least[mine], most[mine] = -np.inf, -np.inf
        bar = np.partition(least, n - k, axis=0)[n - k] if n > k else np.full(len(active), -np.inf)
        open_rows = (most >= bar) & (most > -np.inf)
        done = open_rows.sum(axis=0) <= max(4 * k, n // 50) if upto < n else np.ones(len(active), bool)
        row, query = np.nonzero(open_rows[:, done])
        query = active[done][query]
        score = np.einsum("ij,ij->i", rows[row], queries[query])
        best = np.lexsort((ids[row], -score, query))
        row, query, score = row[best], query[best], score[best]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        found.append((query[place < k], row[place < k], score[place < k]))
        active = active[~done]
        if not len(active):
            break
    return tuple(map(np.concatenate, zip(*found)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both hold ``vec_id`` and ``vector`` (whole numbers as array<double>). A row is no
    answer to the query of the same id; a query given twice is answered once. Returns ``query_id, rank, vec_id, score``.
    """
    vectors, queries = vectors.where("vec_id IS NOT NULL"), queries.where("vec_id IS NOT NULL")
    # The usual length is the most frequent one, the larger of two that are equally frequent.
    sizes = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"))
    size = sizes.agg(F.max(F.struct("n", "dims")).alias("usual")).first()["usual"]
    asked = queries.count()
    if not asked or not size:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    dims, blocks, groups = size["dims"], -(-size["n"] // BLOCK_ROWS), -(-asked // BLOCK_QUERIES)

    def part(count: int) -> Column:
        """Deal rows evenly, whatever their ids are."""
        return F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(count)).cast("int")

    rows = vectors.where(F.size("vector") == dims).select("vec_id", "vector", part(blocks).alias("block"), F.lit(False).alias("asks"))
    queries = queries.where(F.size("vector") == dims).dropDuplicates(["vec_id"])
    asks = queries.select("vec_id", "vector", part(groups).alias("group"), F.lit(True).alias("asks"))
    # Every block of rows meets every block of queries: each side is sent once for each block of the other.
    rows = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asks = asks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(pair: pd.DataFrame) -> pd.DataFrame:
        asks = pair["asks"].to_numpy()
        matrix = np.stack(pair["vector"].to_numpy()).astype(np.float64)
        ids = pair["vec_id"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query, row, score = best_in_block(matrix[~asks], ids[~asks], matrix[asks], ids[asks], k)
        return pd.DataFrame({"query_id": ids[asks][query], "vec_id": ids[~asks][row], "score": score.astype(np.int64)})

    pairs = rows.unionByName(asks).groupBy("block", "group")
    found = pairs.applyInPandas(search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down; unusable vectors left out."""
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return embeddings.where(F.col("embedding").isNotNull() & usable).select("vec_id", whole.alias("vector"))


def nearest_embeddings(spark, sf_dir: str) -> DataFrame:
    """The 10 best rows of the ``embeddings`` table for every hundredth id."""
    vectors = saved(scaled(spark.read.parquet(f"{sf_dir}/embeddings.parquet")), "topk-vectors")
    return top_k(vectors, vectors.where(F.pmod("vec_id", F.lit(100)) == 0))
