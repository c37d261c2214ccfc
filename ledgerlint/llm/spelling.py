"""Spelling variants: words one letter apart, and the form that each of them most likely stands for.

1. Words are runs of letters over the whole corpus, counted by Spark. As a measure of
   how well variants are found, a small, fixed share of the occurrences loses one letter.
2. Each word keeps its rarest letter pairs (its prefix) and, of these, two disjoint ones
   (its pivots), chosen by dynamic programming to be as rare together as possible. One
   edit can't touch both pivots. So of two near words, the one whose prefix ends earlier
   has a pivot that is in the other's prefix.
3. Pivots are looked up in an index of all prefixes. The edit lies on one side of a pivot
   that it leaves alone, so the other side, up to the word's end, is the same in both:
   that text is the key, which fixes the pivot's position from there. Lengths differ by at
   most one. Of the rest, the edit leaves the first or the second half alone, so that half
   must be equal too. Every pair found is verified by its edit distance.

Keys that very many words share are dealt over several parts, and no pair is left out.
A null text has no words, and a null id counts as an empty one. Repeated rows count each.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil, log2
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.storage import saved
from ledgerlint.llm.words import frees_memory, large_texts, split_words, text_slices
from ledgerlint.operators.joins import join_checked

#: Letters of a word at least, and occurrences over the corpus at least.
SHORTEST, RAREST = 5, 3
#: One in this many pairs of document and word loses a letter.
ALTERED = 97
#: How many times as frequent a near word must be to count as a word's form.
MORE_FREQUENT = 2
#: Letter pairs of a prefix: one edit touches two of them at most, and one more must stay.
PREFIX = 3
#: Index entries of one key that are compared in one part.
PART_ENTRIES = 5_000


def without_letter(word: str, at: int) -> str:
    return word[:at] + word[at + 1 :]


@frees_memory
def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", 8_000_000):
            letters = pc.replace_substring_regex(pc.ascii_lower(large_texts(part["text"])), "[^a-zÀ-ÿ]+", " ")
            starts, codes, words = split_words(letters)
            words = words.to_pylist()
            data = [w.encode() for w in words]
            held, times = np.unique(np.repeat(np.arange(len(starts) - 1), np.diff(starts)) * max(len(words), 1) + codes, return_counts=True)
            row, code = np.divmod(held, max(len(words), 1))
            begun = [crc32(f"{'' if i is None else i}:".encode()) for i in part["doc_id"].to_pylist()]
            sums = np.fromiter((crc32(data[c], begun[r]) for r, c in zip(row.tolist(), code.tolist())), np.int64, len(held))
            changed = sums % ALTERED == 0
            kept = np.bincount(code[~changed], times[~changed], len(words)).astype(np.int64)
            counts = Counter()
            for c, h, n in zip(code[changed].tolist(), sums[changed].tolist(), times[changed].tolist()):
                counts[without_letter(words[c], h % len(words[c]))] += n
            found = np.flatnonzero(kept)
            names = [words[k] for k in found.tolist()] + list(counts)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([*kept[found].tolist(), *counts.values()], pa.int64())], ["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: the corpus's words of at least ``SHORTEST`` letters and ``RAREST`` occurrences."""
    counts = docs.select("doc_id", "text").mapInArrow(_count, "word string, n long")
    return counts.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= RAREST)


def pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two places at least 2 apart whose costs add up to least; ``places`` ascend."""
    best, cheapest, ready, chosen = None, None, 0, (places[0], places[-1])
    for place, cost in zip(places, costs):
        while places[ready] <= place - 2:
            if cheapest is None or costs[ready] < cheapest[0]:
                cheapest = costs[ready], places[ready]
            ready += 1
        if cheapest and (best is None or cheapest[0] + cost < best):
            best, chosen = cheapest[0] + cost, (cheapest[1], place)
    return chosen


def signature(word: str, frequency: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Places of a word's prefix, in order, and its pivots. Pairs as rare as the prefix's last are all in it."""
    pairs = [word[k : k + 2] for k in range(len(word) - 1)]
    order = [(frequency[p], p) for p in pairs]
    last = sorted(order)[PREFIX - 1]
    prefix = [k for k, o in enumerate(order) if o <= last]
    return prefix, pivots(prefix, [order[k][0] for k in prefix])


def sides(word: str, place: int) -> tuple[str, str]:
    """What an edit behind the pair at ``place`` leaves alone, and what one before it does."""
    return "<" + word[: place + 2], ">" + word[place:]


def halves(size: Column) -> Column:
    """Both halves of what a word has besides its key, cut as for a near word of length ``size``."""
    known = F.length("key") - 1
    rest = F.when(F.startswith("key", F.lit("<")), F.substring("word", known + 1, F.length("word"))).otherwise(F.left("word", F.length("word") - known))
    first = F.floor((size - known) / 2).cast("int")
    return F.array(F.concat(F.lit("<"), F.left(rest, first)), F.concat(F.lit(">"), F.right(rest, size - known - first)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word, n``, no word twice) at edit distance 1, both ways round: ``word, near, near_n``."""
    pairs = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), k -> substring(word, k, 2))")).alias("pair"))
    # Words are built of 90 letters, so there are at most 8,100 pairs.
    frequency = {r["pair"]: r["count"] for r in pairs.groupBy("pair").count().collect()}

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for word, n in zip(batch["word"], batch["n"]):
                prefix, chosen = signature(word, frequency)
                found += [(word, n, key, place in chosen) for place in prefix for key in sides(word, place)]
            yield pd.DataFrame(found, columns=["word", "n", "key", "pivot"])

    index = saved(words.mapInPandas(keys, "word string, n long, key string, pivot boolean"), "spelling-index")
    parts = index.groupBy("key").agg(F.ceil(F.count("*") / PART_ENTRIES).alias("parts")).where("parts > 1")
    index = join_checked(index, saved(parts, "spelling-parts"), "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    size = F.length("word")
    entries = index.select("key", F.pmod(F.xxhash64("word"), "parts").alias("part"), size.alias("size"), F.explode(halves(size)).alias("half"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    asked = index.where("pivot").select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "word", "n", F.explode(F.array(size - 1, size, size + 1)).alias("size"))
    asked = asked.select("key", "part", "size", F.explode(halves(F.col("size"))).alias("half"), "word", "n")
    found = asked.join(entries, ["key", "part", "size", "half"]).where(F.levenshtein("word", "near", 1) == 1)
    both = F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return found.select(both.alias("link")).select("link.*").distinct()


def roots(forms: DataFrame, largest: int) -> DataFrame:
    """Follow forms to the last: ``word, root`` for each row of ``forms`` (``word, form``).

    A form is at least ``MORE_FREQUENT`` times as frequent as its word, which bounds a
    chain's length by the count of the most frequent word, ``largest``. Each step doubles
    the way covered.
    """
    found = forms.select("word", F.col("form").alias("root"))
    longest = max(1.0, log2(max(largest, 2)) / log2(MORE_FREQUENT))
    for _ in range(ceil(log2(longest)) + 1):
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = saved(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return found


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Each word of the documents (``doc_id, text``) with its form: ``word, form, root, n, n_near, form_n``.

    ``form`` is the near word with the most occurrences (of several, the first in code-point
    order) if it has at least twice the word's own, else null. ``root`` is where the forms
    lead, the word itself without one. ``n_near`` is the number of near words.
    """
    words = saved(count_words(docs), "spelling-words")
    links = near_words(words)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = links.groupBy("word").agg(F.count("*").alias("n_near"), best)
    judged = words.join(near, "word", "left").withColumn("likely", -F.col("best.rank") >= MORE_FREQUENT * F.col("n"))
    judged = judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("likely"), F.col("best.near")).alias("form"),
        F.when(F.col("likely"), -F.col("best.rank")).alias("form_n"),
    )
    judged = saved(judged, "spelling-forms")
    largest = words.agg(F.max("n")).first()[0] or 0
    ends = roots(judged.where("form IS NOT NULL"), largest)
    return judged.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark, sf_dir: str) -> DataFrame:
    """Spelling variants over the ``documents`` table."""
    return spelling_variants(spark.read.parquet(f"{sf_dir}/documents.parquet"))
