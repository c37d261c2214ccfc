"""Token ids in binary shards with a minimal perfect hash index over document keys.

Documents go to shards in ascending id order. A shard is two files: ``.ids`` holds
the bare ids of its documents in a row (16 bits each where the vocabulary allows),
``.idx`` the document keys, where each document begins, and a minimal perfect hash
that takes a key to its place in constant time. A stored fingerprint tells a key
that isn't there from one that is.

A null text counts as empty: just its end id. Rows that repeat an id follow each other
and are found together. Documents without an id come first and are
read by asking for them. Files are named for the
task attempt that wrote them and listed only once it has ended, so a lost executor
does no harm. An empty table gives no shards.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.llm.selection import in_id_order
from ledgerlint.llm.storage import file_system, new_folder, saved
from ledgerlint.llm.words import text_slices, vocabulary_file, word_tokenizer

SHARD = "shard string, first_id long, last_id long, documents long, tokens long"
#: Ids read from a shard at a time.
READ_IDS = 4_000_000


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys, by levels of bits.

    A key that is alone at its bit of a level has that bit's rank as its place; the
    others try the next level. Two thirds of the keys end at each level or sooner.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, before = [], 0
        for bits in levels:
            self.ranks.append(before + np.cumsum(bits) - bits)
            before += int(bits.sum())

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys)
            at = (_mix(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place; for a key that wasn't built in, any place or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = (_mix(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            out[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        return out


class ShardIndex:
    """A shard's index: ``rows`` finds a key's documents, ``begins`` where each document's ids start."""

    def __init__(self, data: bytes):
        with np.load(io.BytesIO(data)) as held:
            self.keys, self.begins, self.width = held["keys"], held["begins"], int(held["width"])
            #: Documents without an id, which come before all others.
            self.unnamed = int(held["unnamed"])
            self.prints, self.firsts, self.counts = held["prints"], held["firsts"], held["counts"]
            self.hash = PerfectHash([np.unpackbits(held[f"level{k}"])[: held["sizes"][k]].astype(bool) for k in range(len(held["sizes"]))])

    @staticmethod
    def pack(keys: np.ndarray, begins: np.ndarray, width: int, unnamed: int = 0) -> bytes:
        distinct, firsts, counts = np.unique(keys, return_index=True, return_counts=True)
        found = PerfectHash.of(distinct)
        place = found.places(distinct)
        prints, first, count = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        prints[place], first[place], count[place] = _mix(distinct, 1000) >> np.uint64(32), firsts + unnamed, counts
        out = io.BytesIO()
        levels = {f"level{k}": np.packbits(bits) for k, bits in enumerate(found.levels)}
        sizes = np.array([len(bits) for bits in found.levels], np.int64)
        np.savez(out, keys=keys, begins=begins, width=width, unnamed=unnamed, prints=prints, firsts=first, counts=count, sizes=sizes, **levels)
        return out.getvalue()

    def rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; 0 documents for a key that isn't here."""
        if not len(self.prints):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        place = self.hash.places(keys)
        known = (place >= 0) & (self.prints[place] == (_mix(keys, 1000) >> np.uint64(32)).astype(np.uint32))
        return np.where(known, self.firsts[place], 0), np.where(known, self.counts[place], 0)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode whole texts and write them as shards in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a vocabulary file on the executors. Returns one row
    for each shard: ``shard, first_id, last_id, documents, tokens``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        kind = np.uint16 if words.vocabulary <= 1 << 16 else np.uint32
        files, base = file_system(folder)
        files.create_dir(base, recursive=True)
        name, keys, lengths, unnamed, out = uuid.uuid4().hex, [], [], 0, None
        for batch in batches:
            for part in text_slices(batch, "text"):
                out = out or files.open_output_stream(f"{base}/{name}.ids", compression=None)
                ids, begins = words.encode(part["text"], end_id)
                out.write(ids.astype(kind).tobytes())
                keys.append(part["doc_id"].drop_null().to_numpy())
                unnamed += part["doc_id"].null_count
                lengths.append(np.diff(begins))
        if out is None:
            return
        out.close()
        keys, begins = np.concatenate(keys), np.concatenate(([0], np.cumsum(np.concatenate(lengths))))
        with files.open_output_stream(f"{base}/{name}.idx", compression=None) as out:
            out.write(ShardIndex.pack(keys, begins, np.dtype(kind).itemsize, unnamed))
        first, last = None if unnamed else keys[0], keys[-1] if len(keys) else None
        numbers = {"first_id": first, "last_id": last, "documents": unnamed + len(keys), "tokens": begins[-1]}
        yield pa.RecordBatch.from_pydict({"shard": pa.array([name])} | {k: pa.array([v], pa.int64()) for k, v in numbers.items()})

    return saved(in_id_order(docs).mapInArrow(write, SHARD), "token-shards")


def open_shard(folder: str, shard: str) -> tuple[ShardIndex, object]:
    """A shard's index and its open ids file."""
    files, base = file_system(folder)
    with files.open_input_stream(f"{base}/{shard}.idx", compression=None) as source:
        return ShardIndex(source.read()), files.open_input_file(f"{base}/{shard}.ids")


def read_ids(folder: str, shard: str, keys: np.ndarray, unnamed: bool = False) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """For each document under ``keys`` of a shard its key, where its ids begin there, and the ids.

    With ``unnamed``, the documents without an id come first, under the key None.
    """
    index, source = open_shard(folder, shard)
    first, count = index.rows(keys)
    kind, width = f"<u{index.width}", index.width
    rows = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    asked, begins = np.repeat(keys, count).tolist(), index.begins
    if unnamed:
        rows, asked = np.concatenate((np.arange(index.unnamed), rows)), [None] * index.unnamed + asked
    at = 0
    with source:
        while at < len(rows):
            # Documents that follow each other in the shard are read together.
            upto = at + 1
            while upto < len(rows) and rows[upto] == rows[upto - 1] + 1 and begins[rows[upto]] - begins[rows[at]] < READ_IDS:
                upto += 1
            low = begins[rows[at]]
            source.seek(int(low) * width)
            ids = np.frombuffer(source.read(int(begins[rows[upto - 1] + 1] - low) * width), kind)
            for k in range(at, upto):
                start, end = begins[rows[k]], begins[rows[k] + 1]
                yield asked[k], int(start), ids[start - low : end - low]
            at = upto


def read_digests(shards: DataFrame, folder: str) -> DataFrame:
    """Read every shard back by its keys: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before; the checksum is over the ids as
    little-endian unsigned 32-bit numbers.
    """
    before = F.sum("tokens").over(Window.orderBy("first_id", "last_id", "shard")) - F.col("tokens")
    placed = shards.withColumn("before", before).select("shard", "before")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, before in batch.itertuples(index=False):
                index, source = open_shard(folder, shard)
                source.close()
                found = [
                    (key, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for key, start, ids in read_ids(folder, shard, np.unique(index.keys), unnamed=True)
                ]
                # Built apart, as ids beside a null would become floats.
                ids = pd.array([row[0] for row in found], "Int64")
                yield pd.DataFrame([row[1:] for row in found], columns=["start", "n_tokens", "ids_crc32"]).assign(doc_id=ids)

    # One shard is one task's work: as many partitions as shards, dealt out in turn.
    spread = placed.repartition(max(1, shards.count()))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token shards and read them back.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    folder = new_folder(spark, "tokens")
    shards = write_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, vocabulary_file(tokenizer), end_id=1)
    return read_digests(shards, folder)
