"""Which tokens of two tokenizers cover the same bytes of a text.

A text's tokens are cut into groups at the byte offsets where tokens of both sides end:
each side has a dictionary from its cumulative token ends to token indexes, the keys that
both hold are sorted, and each two neighbours slice both id lists. Within a slice every
pair of tokens whose bytes overlap is linked.

No token of either vocabulary runs from a word into the white space after it, so both
tokenizers end a token there, and a text can be aligned stretch by stretch: a stretch is
white space and the word after it. Each distinct stretch is encoded and aligned once in
a worker and looked up afterwards. Link counts over the corpus and all sums are joins and
aggregates in Spark.

Null and empty texts, and texts that either tokenizer doesn't give back byte for byte, have
no tokens: their numbers are 0 and their digest is empty. Repeated rows count each, as
documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.storage import saved
from ledgerlint.llm.words import BYTE_LETTERS, frees_memory, ranges, text_slices
from ledgerlint.operators.joins import join_checked

#: Stretches that a worker keeps between batches; beyond it the cache starts anew.
CACHED_STRETCHES = 400_000
#: A stretch begins at a blank or line break right after a word, and at the text's start.
_STRETCH = re.compile(r"\s*\S+(?:[^\S \n]\s*\S+)*(?:[^\S \n]\s*\Z)?|\s+\Z")
#: Letters that stand for bytes in byte-level vocabularies, back to the bytes.
_BYTES = {letter: byte for byte, letter in BYTE_LETTERS.items()}
#: A link is one number: the first side's id above these bits, the second side's id in them.
ID_BITS = 32


def align(ends_a: list[int], ends_b: list[int]) -> list[tuple[slice, slice]]:
    """Slices of both token lists between the byte offsets where tokens of both end."""
    at_a = {end: k + 1 for k, end in enumerate(ends_a)}
    at_b = {end: k + 1 for k, end in enumerate(ends_b)}
    groups, a, b = [], 0, 0
    for end in sorted(at_a.keys() & at_b.keys()):
        groups.append((slice(a, at_a[end]), slice(b, at_b[end])))
        a, b = at_a[end], at_b[end]
    return groups


def overlaps(ends_a: list[int], ends_b: list[int], group: tuple[slice, slice]) -> Iterator[tuple[int, int]]:
    """Index pairs of a group's tokens whose byte ranges overlap."""
    (a, last_a), (b, last_b) = ((s.start, s.stop) for s in group)
    while a < last_a and b < last_b:
        yield a, b
        # The token that ends first overlaps nothing further; both end together only at the group's end.
        if ends_a[a] < ends_b[b]:
            a += 1
        else:
            b += 1


class TokenPair:
    """Two tokenizers and the aligned stretches that they have met."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        names = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = {i: bytes(_BYTES[ord(c)] for c in name) for name, i in names.items()}
        self.bytes_b = {}
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            self.bytes_b[i] = bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
        if any(re.search(rb"[^ ] |.\n", t, re.DOTALL) for t in self.bytes_b.values()):
            raise ValueError(f"{pieces} has pieces that run into the white space after a word")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        # Of each stretch: tokens on both sides, groups, and whether both sides give its bytes back.
        self.facts = np.zeros((0, 4), np.int64)
        self.starts, self.lengths, self.links = (np.zeros(0, np.int64) for _ in range(3))

    def encode(self, stretches: list[str]) -> Iterator[tuple[str, list[int], list[int]]]:
        """Each stretch with its ids on both sides."""
        first = [e.ids for e in self.a.encode_batch_fast(stretches, add_special_tokens=False)]
        # The second tokenizer adds a blank; behind a line break, which joins with nothing, the stretch comes out as inside a text.
        second = [ids[2:] for ids in self.b.encode(["\n" + s for s in stretches], num_threads=1)]
        return zip(stretches, first, second)

    def _learn(self, stretches: list[str]) -> None:
        facts, links, lengths = [], [], []
        for text, a, b in self.encode(stretches):
            tokens_a, tokens_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
            sound = b"".join(tokens_a) == b"".join(tokens_b) == text.encode()
            before = len(links)
            groups = []
            if sound:
                ends_a, ends_b = list(accumulate(map(len, tokens_a))), list(accumulate(map(len, tokens_b)))
                groups = align(ends_a, ends_b)
                links += [a[i] << ID_BITS | b[j] for group in groups for i, j in overlaps(ends_a, ends_b, group)]
            self.known[text] = len(self.groups)
            self.groups.append(";".join(f"{','.join(map(str, a[x]))}|{','.join(map(str, b[y]))}" for x, y in groups))
            facts.append((len(a), len(b), len(groups), sound))
            lengths.append(len(links) - before)
        lengths = np.array(lengths, np.int64)
        self.starts = np.concatenate((self.starts, len(self.links) + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.links = np.concatenate((self.links, np.array(links, np.int64)))
        self.facts = np.concatenate((self.facts, np.array(facts, np.int64)))

    def look_up(self, texts: list[str]) -> list[np.ndarray]:
        """The cached stretches that make up each text, in order."""
        if len(self.known) > CACHED_STRETCHES:
            self._forget()
        cut = [_STRETCH.findall(" " + text) if text else [] for text in texts]
        if unseen := [*dict.fromkeys(s for stretches in cut for s in stretches if s not in self.known)]:
            self._learn(unseen)
        return [np.fromiter(map(self.known.__getitem__, stretches), np.int64, len(stretches)) for stretches in cut]


@lru_cache(maxsize=1)
def token_pair(byte_level: str, pieces: str) -> TokenPair:
    """The worker's pair of tokenizers, loaded once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenPair(byte_level, pieces)


ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def _aligned(byte_level: str, pieces: str):
    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, row = token_pair(byte_level, pieces), TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = pair.look_up(part["text"].to_pylist())
                numbers, digests, pairs, times = np.zeros((len(found), 4), np.int64), [], [], []
                for k, stretches in enumerate(found):
                    facts = pair.facts[stretches]
                    if not len(facts) or not facts[:, 3].all():
                        digests.append("")
                        pairs.append(np.zeros(0, np.int64))
                        times.append(pairs[-1])
                        continue
                    links = pair.links[ranges(pair.starts[stretches], pair.lengths[stretches])]
                    numbers[k] = *facts[:, :3].sum(axis=0), len(links)
                    digests.append(hashlib.sha256(";".join(map(pair.groups.__getitem__, stretches.tolist())).encode()).hexdigest())
                    distinct, counts = np.unique(links, return_counts=True)
                    pairs.append(distinct)
                    times.append(counts)
                starts = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                lists = [pa.ListArray.from_arrays(starts, pa.array(np.concatenate(x), t)) for x, t in ((pairs, pa.int64()), (times, pa.int32()))]
                rows = pa.array(np.arange(row, row + len(found)))
                row += len(found)
                columns = [rows, part["doc_id"], *map(pa.array, numbers.T.copy()), pa.array(digests, pa.string()), *lists]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in ALIGNED.split(", ")])

    return run


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align both tokenizers' tokens over all documents (``doc_id, text``).

    ``byte_level`` and ``pieces`` are paths on the executors: a byte-level vocabulary for
    the tokenizers library and a sentencepiece model. A blank comes before each text.
    Returns for each document ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``. A pair of ids counts once for each document that links it;
    ``count_sum`` adds these counts over the document's links, and ``n_best`` is the number
    of links whose count is the highest that their first id has with any other.
    """
    aligned = saved(docs.select("doc_id", "text").mapInArrow(_aligned(byte_level, pieces), ALIGNED), "aligned-tokens")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("held"))
    counts = saved(counts, "token-pairs")
    token = F.shiftright("pair", ID_BITS).alias("token")
    highest = counts.groupBy(token).agg(F.max("held").alias("highest"))
    counts = counts.join(highest, F.shiftright("pair", ID_BITS) == F.col("token")).select("pair", "held", (F.col("held") == F.col("highest")).alias("best"))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    links = join_checked(links.withColumnRenamed("pairs", "pair"), saved(counts, "token-pair-counts"), "pair")
    sums = links.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("held") * F.col("times")).alias("count_sum"))
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return aligned.drop("pairs", "times").join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *filled, "groups_sha256")


def aligned_documents(spark, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Alignment of the ``documents`` table's tokens; ``folder`` of the vocabularies defaults to TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
