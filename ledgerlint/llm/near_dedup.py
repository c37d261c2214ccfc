"""Near duplicates by HyperMinHash sketches, banding and exact confirmation.

1. A document's distinct word shingles are hashed into 128 buckets. Of each bucket's
   smallest hash the sketch keeps the leading-zero count and ten mantissa bits.
2. Documents with equal shingle sets become one. The rest are banded: four registers
   make a band, and documents that share a band are compared by their sketches. The
   estimate is corrected for registers that agree by chance, and kept pairs are those
   that can't be ruled out.
3. Documents joined by such pairs are confirmed on their full shingle sets, and
   components of confirmed links are the groups.

A band or group of any size is compared whole: large ones are cut into blocks, and
each two blocks are a task. A task returns only the links that connect its rows, so
no list of all pairs ever arises. Words are split at ASCII white space after A-Z
are lower-cased. Null and blank texts have no shingles and link with nothing. Rows
that repeat an id are grouped each by its own text. Documents without an id take
part; one of them stays only where no copy has an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlint.llm.grouping import components, in_blocks, linked, whole_groups
from ledgerlint.llm.selection import matched, with_ids, without_ids
from ledgerlint.llm.storage import saved
from ledgerlint.llm.words import frees_memory, large_texts, split_words

SHINGLE_WORDS = 5
#: 2**7 registers; 32 bands of 4. Of pairs at similarity 0.8, fewer than one in ten million share no band.
REGISTER_BITS, BAND_REGISTERS = 7, 4
REGISTERS = 1 << REGISTER_BITS
#: A shingle's hash within its document: 7 bits choose the register, 45 give its value.
VALUE_BITS, MANTISSA_BITS, EMPTY = 45, 10, 0xFFFF
#: Standard errors by which an estimate may miss the threshold before a pair is ruled out.
MARGIN = 4.5
#: Rows that a task compares with each other: sketches, and documents with their full sets.
SKETCH_BLOCK, SET_BLOCK = 1024, 256
#: Words hashed at a time.
SLICE_WORDS = 500_000


def _mix(x: np.ndarray, seed: int) -> np.ndarray:
    """Scramble 64-bit numbers (the splitmix64 finaliser)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of at most 4095 texts as 52-bit hashes, sorted, and where each text's begin."""
    starts, codes, words = split_words(pc.ascii_lower(large_texts(texts)))
    hashed = np.fromiter(map(xxh3_64_intdigest, words.cast(pa.large_binary()).to_pylist()), np.uint64, len(words))
    row = hashed[codes]
    counts = np.diff(starts)
    made = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), made)
    begins = np.cumsum(made) - made
    at = starts[owner] + np.arange(len(owner)) - begins[owner]
    size = np.minimum(counts, SHINGLE_WORDS)[owner]
    value = size.astype(np.uint64)
    padded = np.concatenate((row, np.zeros(SHINGLE_WORDS, np.uint64)))
    for k in range(SHINGLE_WORDS):
        value = _mix(value ^ np.where(k < size, padded[at + k], np.uint64(0)), k + 1)
    low = value >> np.uint64(12)
    both = np.unique((owner.astype(np.uint64) << np.uint64(52)) | low)
    edges = np.searchsorted(both, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(52))
    return both & np.uint64((1 << 52) - 1), edges.astype(np.int64)


def sketches(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each text, one row of uint16 for each; ``EMPTY`` where nothing fell."""
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    slot = owner * REGISTERS + (values >> np.uint64(VALUE_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(slot, prepend=-1))
    least = (values[first] & np.uint64((1 << VALUE_BITS) - 1)).astype(np.float64) + 1
    mantissa, exponent = np.frexp(least)
    kept = (VALUE_BITS + 1 - exponent) << MANTISSA_BITS | ((2 * mantissa - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    out = np.full((len(edges) - 1) * REGISTERS, EMPTY, np.uint16)
    out[slot[first]] = kept
    return out.reshape(-1, REGISTERS)


#: For each register the order in which an empty one borrows from the others.
_BORROW = np.argsort(_mix(np.arange(REGISTERS**2, dtype=np.uint64), 99).reshape(REGISTERS, REGISTERS), axis=1)


def bands(registers: np.ndarray) -> np.ndarray:
    """Band keys, one int64 for each four registers; empty registers borrow a filled one, equal sets alike."""
    filled = registers.copy()
    rows = np.flatnonzero((registers == EMPTY).any(axis=1) & (registers != EMPTY).any(axis=1))
    for k in range(REGISTERS):
        if not len(rows):
            break
        part = filled[rows]
        part = np.where(part == EMPTY, registers[rows][:, _BORROW[:, k]], part)
        filled[rows] = part
        rows = rows[(part == EMPTY).any(axis=1)]
    packed = np.ascontiguousarray(filled).view(np.uint64)
    return _mix(packed ^ _mix(np.arange(packed.shape[1], dtype=np.uint64), 7), 8).view(np.int64)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of at most 4095 texts with about ``SLICE_WORDS`` words."""
    size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)) // (6 * SLICE_WORDS)
    cuts = np.unique(np.concatenate((np.arange(0, len(texts), 4095), np.flatnonzero(np.diff(size)) + 1, [len(texts)])))
    yield from zip(cuts[:-1].tolist(), cuts[1:].tolist())


SKETCHED = "doc_id long, text_key long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"


@frees_memory
def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        for first, last in _slices(texts):
            values, edges = shingles(texts[first:last])
            registers = sketches(values, edges)
            sums = [np.concatenate(([np.uint64(0)], np.cumsum(_mix(values, seed)))) for seed in (21, 22)]
            totals = [(s[edges[1:]] - s[edges[:-1]]).view(np.int64) for s in sums]
            keys = bands(registers)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[first:last],
                    batch.column(2)[first:last],
                    pa.array(np.diff(edges)),
                    *map(pa.array, totals),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * REGISTERS), len(registers), [None, pa.py_buffer(registers.tobytes())]).cast(pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)), pa.array(keys.ravel())),
                ],
                ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "sketch", "bands"],
            )


def likely(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether two sketches, row by row, leave room for ``similarity``.

    The share of agreeing registers is corrected for those that agree by chance:
    two different minima keep equal leading zeros and mantissa once in about 2**10
    times.
    """
    used = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
    equal = ((a == b) & (a != EMPTY)).sum(axis=1)
    chance = 2.0**-MANTISSA_BITS
    estimate = (equal / np.maximum(used, 1) - chance) / (1 - chance)
    return estimate >= similarity - MARGIN * np.sqrt(similarity * (1 - similarity) / np.maximum(used, 1))


def _compare(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", 20_000):
            task, node = table["task"].to_numpy(), table["set_id"].to_numpy()
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            first, second, step = [], [], 1
            near = np.flatnonzero(task[1:] == task[:-1])
            while len(near):
                for part in np.array_split(near, -(-len(near) // 16_384)):
                    good = part[likely(sketch[part], sketch[part + step], similarity)]
                    first.append(good)
                    second.append(good + step)
                step += 1
                near = near[near + step < len(task)]
                near = near[task[near] == task[near + step]]
            if first:
                root = linked(np.concatenate(first), np.concatenate(second), len(task))
                far = root != np.arange(len(task))
                yield pa.RecordBatch.from_arrays([pa.array(node[root[far]]), pa.array(node[far])], ["a", "b"])

    return compare


def confirmed(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Smallest member of each set's component, linking sets with ``100 * shared >= percent * united``."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([0, int(100 * shared < percent * (sizes.sum() - shared))])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = times[column] > 1
    row, column = row[common], column[common]
    column = np.unique(column, return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, 8_000_000 // len(sets))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for left in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        inside = slice(*np.searchsorted(column, (left, left + width)))
        matrix = np.zeros((len(sets), min(width, int(column[-1]) + 1 - left)), np.float32)
        matrix[row[inside], column[inside] - left] = 1
        shared += matrix @ matrix.T
    first, second = np.nonzero(np.triu(100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared), 1))
    return linked(first, second, len(sets))


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", 500):
            task, node = table["task"].to_numpy(), table["set_id"].to_numpy()
            # Rows repeated in full bring their set again.
            again = np.flatnonzero((task[1:] == task[:-1]) & (node[1:] == node[:-1])) + 1
            if len(again):
                table = table.take(np.delete(np.arange(len(task)), again))
                task, node = table["task"].to_numpy(), table["set_id"].to_numpy()
            sets = np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64)
            ends = np.cumsum(table["n_shingles"].to_numpy())
            sets = np.split(sets, ends[:-1])
            cuts = [0, *(np.flatnonzero(np.diff(task)) + 1).tolist(), len(task)]
            root = np.concatenate([low + confirmed(sets[low:high], percent) if high - low > 1 else [low] for low, high in zip(cuts[:-1], cuts[1:])])
            far = root != np.arange(len(task))
            yield pa.RecordBatch.from_arrays([pa.array(node[root[far]]), pa.array(node[far])], ["a", "b"])

    return confirm


@frees_memory
def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        for first, last in _slices(texts):
            values, edges = shingles(texts[first:last])
            data = values.tobytes()
            sets = pa.array([data[8 * low : 8 * high] for low, high in zip(edges[:-1].tolist(), edges[1:].tolist())], pa.binary())
            rest = [batch.column(k)[first:last] for k in (0, 2, 3)]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(np.diff(edges)), sets], ["set_id", "cluster", "held", "n_shingles", "shingles"])


def _text_key() -> Column:
    """Tells texts apart that share an id."""
    return F.xxhash64("text").alias("text_key")


def near_groups(docs: DataFrame, percent: int) -> DataFrame:
    """The columns of ``find_near_copies`` and ``text_key``, which tells rows of the same id apart."""
    texts = docs.select("doc_id", "text", _text_key())
    sketched = saved(texts.mapInArrow(_sketch, SKETCHED), "near-sketches")
    same = ["n_shingles", "set_a", "set_b"]
    mine = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = F.min(mine).alias("first")
    # Each distinct set gets a number of its own: an id may stand for several sets.
    alone = sketched.where("n_shingles > 0").groupBy(*same).agg(first).select(*same, "first.doc_id", "first.text_key", F.monotonically_increasing_id().alias("set_id"))
    alone = saved(alone, "near-sets")
    chosen = matched(sketched, alone.select("doc_id", "text_key", "set_id"), ("doc_id", "text_key"), "inner").dropDuplicates(["set_id"])
    chosen = saved(chosen.select("set_id", "sketch", "bands"), "near-chosen")

    banded = chosen.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("held")).where("held > 1")
    members = banded.join(shared, "band").join(chosen.select("set_id", "sketch"), "set_id")
    tasks = in_blocks(members.withColumn("place", F.col("set_id")), "band", SKETCH_BLOCK).select("task", "set_id", "sketch")
    tasks = tasks.repartition("task").sortWithinPartitions("task")
    clusters = components(tasks.mapInArrow(_compare(percent / 100), "a long, b long"))

    sizes = clusters.groupBy("component").agg(F.count("*").alias("held"))
    nodes = alone.withColumn("node", F.xxhash64("set_id"))
    clusters = nodes.join(clusters.join(sizes, "component"), "node").select("doc_id", "text_key", "set_id", "component", "held")
    found = with_ids(texts, saved(clusters, "near-clusters"), ("doc_id", "text_key")).select("set_id", "text", "component", "held")
    sets = found.mapInArrow(_full_sets, "set_id long, cluster long, held long, n_shingles long, shingles binary")
    blocks = in_blocks(sets.withColumn("place", F.col("set_id")), "cluster", SET_BLOCK)
    blocks = blocks.select("task", "set_id", "n_shingles", "shingles").repartition("task").sortWithinPartitions("task", "set_id")
    groups = components(blocks.mapInArrow(_confirm(percent), "a long, b long"))

    labelled = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = labelled.join(labelled.groupBy("component").agg(first), "component").select(*same, "first")
    out = sketched.select("doc_id", "text_key", *same).join(labelled, same, "left")
    # Texts without shingles are in no group and stay.
    first = F.coalesce("first", mine)
    return out.select("doc_id", "text_key", "n_shingles", first["doc_id"].alias("component_id"), first.eqNullSafe(mine).alias("kept"))


def find_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents linked by ``100 * shared >= percent * united`` distinct shingles.

    Returns ``doc_id, n_shingles, component_id`` (the smallest id in reach) and ``kept``
    (whether the document has that id), one row for each document.
    """
    return near_groups(docs, percent).drop("text_key").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group. Of rows that share an id only the copies go."""
    dropped = near_groups(docs, percent).where("NOT kept").select("doc_id", F.col("text_key").alias("_text_key")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    return without_ids(keyed, saved(dropped, "near-dropped"), ("doc_id", "_text_key")).select(docs.columns)


def near_copies(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table at a similarity of 0.85."""
    return find_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), percent=85)
