"""Order-preserving packing of documents into fixed windows by dynamic programming.

Documents follow each other by id as one stream of token ids. Windows are cut from it
in order, where a document or a sentence ends, so that padding plus a penalty for
each cut inside a document is least. The best previous cut of a position is the least
of a sliding window, which a monotone queue gives in constant time. Only a run of
tokens without any sentence end is cut inside a sentence.

A null text counts as empty: just its end id. Repeated rows are packed each. Documents
without an id come first. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlint.llm.selection import in_id_order
from ledgerlint.llm.words import text_slices, vocabulary_file, word_tokenizer

WINDOW = 4096
#: Cost in tokens of padding of a cut at a sentence's end, and inside a sentence.
SENTENCE_CUT, WORD_CUT = 8, 64
#: Without a sentence end for so many tokens, a cut is possible anyway.
LONGEST_RUN = 512
#: Tokens over which cuts are chosen together; the last windows of a stretch are chosen anew with the next.
STRETCH = 1_000_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def choose_cuts(positions: list[int], penalties: list[int], window: int = WINDOW) -> list[int]:
    """Cuts from ``positions[0]`` to ``positions[-1]`` with the least padding plus penalties.

    Neighbouring positions lie at most ``window`` apart. ``penalties`` has the cost of a
    cut at each position.
    """
    back = [0] * len(positions)
    # Previous cuts that may still be the best, as (cost plus position, number), both rising.
    queue: deque[tuple[int, int]] = deque([(positions[0], 0)])
    for j in range(1, len(positions)):
        at = positions[j]
        while positions[queue[0][1]] < at - window:
            queue.popleft()
        value, back[j] = queue[0]
        value += window + penalties[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [positions[-1]], len(positions) - 1
    while j:
        j = back[j]
        cuts.append(positions[j])
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, ends_sentence: np.ndarray, doc_ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Positions of a stream where a window may end, 0 and its end included, and each cut's penalty."""
    cost = np.full(len(ids) + 1, -1, np.int32)
    cost[np.flatnonzero(ends_sentence[ids]) + 1] = SENTENCE_CUT
    cost[doc_ends] = 0
    cost[[0, -1]] = 0
    found = np.flatnonzero(cost >= 0)
    gaps = np.diff(found)
    for k in np.flatnonzero(gaps > LONGEST_RUN):
        cost[np.arange(found[k] + LONGEST_RUN, found[k + 1], LONGEST_RUN)] = WORD_CUT
    found = np.flatnonzero(cost >= 0)
    return found.tolist(), cost[found].tolist()


class Stream:
    """The documents of one task in order, packed stretch by stretch."""

    def __init__(self, ends_sentence: np.ndarray, number: int):
        self.ends_sentence = ends_sentence
        self.ids = np.zeros(0, np.uint32)
        # Where each document begins (before 0 if its first pieces are out already), and its size.
        self.docs, self.begins, self.sizes = (np.zeros(0, np.int64) for _ in range(3))
        # Whether each document has an id.
        self.named = np.zeros(0, bool)
        self.next = number << 32

    def add(self, docs: pa.Array, ids: np.ndarray, begins: np.ndarray) -> None:
        self.begins = np.concatenate((self.begins, begins[:-1] + len(self.ids)))
        self.ids = np.concatenate((self.ids, ids))
        self.docs = np.concatenate((self.docs, docs.fill_null(0).to_numpy()))
        self.named = np.concatenate((self.named, docs.is_valid().to_numpy(zero_copy_only=False)))
        self.sizes = np.concatenate((self.sizes, np.diff(begins)))

    def pack(self, last: bool) -> pa.RecordBatch:
        """The pieces of all windows that later documents can't improve; all of them at the end."""
        cuts = choose_cuts(*possible_cuts(self.ids, self.ends_sentence, (self.begins + self.sizes)[self.sizes > 0]))
        cuts = np.array(cuts if last else cuts[: max(2, len(cuts) - 8)])
        end = cuts[-1]
        begins = self.begins[self.begins < end]
        edges = np.unique(np.concatenate((cuts, begins[begins > 0])))
        low, high = edges[:-1], edges[1:]
        doc = np.searchsorted(begins, low, "right") - 1
        window = np.searchsorted(cuts, low, "right") - 1
        data = memoryview(self.ids.astype("<u4").tobytes())
        sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(low.tolist(), high.tolist())]
        ids = pa.array(self.docs[doc], mask=~self.named[doc])
        columns = [low - begins[doc], high - low, np.array(sums, np.int64), self.sizes[doc], self.next + window, low - cuts[window]]
        self.next += len(cuts) - 1
        left = self.begins + self.sizes > end
        self.docs, self.named = self.docs[left], self.named[left]
        self.begins, self.sizes, self.ids = self.begins[left] - end, self.sizes[left], self.ids[end:]
        return pa.RecordBatch.from_arrays([ids, *(pa.array(c.astype(np.int64)) for c in columns)], [f.split()[0] for f in PIECES.split(", ")])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Pack all documents, in ascending ``doc_id`` order, into sequences of at most ``WINDOW`` tokens.

    Returns the pieces: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``. Sequence ids ascend with the documents. ``tokenizer`` is the path of a
    vocabulary file on the executors.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        stream = Stream(words.ending_in(".!?"), TaskContext.get().partitionId())
        for batch in batches:
            for part in text_slices(batch, "text"):
                stream.add(part["doc_id"], *words.encode(part["text"], end_id))
                if len(stream.ids) >= STRETCH:
                    yield stream.pack(last=False)
        if len(stream.ids):
            yield stream.pack(last=True)

    return in_id_order(docs).mapInArrow(pack, PIECES)


def packed_documents(spark, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences; ``tokenizer`` defaults as in ``vocabulary_file``."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary_file(tokenizer), end_id=2)
