"""Allow and block lists for page urls, held as Bloom filter cascades.

A rule is a host and the beginning of a path. For every url its possible rule keys are
formed: the ends of its host joined with the beginnings of its path, in the shapes that
the rules have. All distinct keys of the corpus are the universe. A cascade's first
filter encodes the listed keys. The second encodes those keys of the universe that the
first accepts by mistake, the third the listed keys that the second accepts, and so on
until a level makes no mistake. For every key of the universe, the level that rejects it
then tells exactly whether it is listed, so urls are judged in place, without a join.

One cascade holds the allowed keys and one the blocked keys. The longest listed key
decides (of equally long ones that with the longer host); a key on both lists is blocked. A
url without a listed key is allowed, as it is on no block list. A null url, or one
without ``://``, has an empty host and path and fits no rule. Rules without a host fit
nothing. Repeated rows are judged each; an empty table gives an empty result.
"""

from __future__ import annotations

from math import ceil, log, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.storage import saved

#: Bytes that one level may take; a list that needs more is refused rather than judged inexactly.
MOST_BYTES = 64 << 20
#: Share of other keys that a level after the first accepts by mistake.
LATER_ERROR = 0.5
#: Bits of a filter that are set together.
PART_BITS = 32_768
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in small letters) and path of a url; both empty without ``://``."""
    text, form = F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(text, form, 1), CAPITALS, SMALL), F.regexp_extract(text, form, 2)


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def rule_shapes(rules: DataFrame) -> list[tuple[int, int]]:
    """The distinct pairs of host labels and path length among the rules, those with the most labels last."""
    shapes = rules.select(_labels(F.col("host")).alias("labels"), F.length("path").alias("chars")).distinct()
    return sorted((r["labels"], r["chars"]) for r in shapes.collect())


def possible_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Every key of one of ``shapes`` that a rule fitting this url would have."""
    keys = [
        F.when((_labels(host) >= labels) & (F.length(path) >= chars), F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, chars)))
        for labels, chars in shapes
    ]
    return F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")


def _hashes(key: Column) -> Column:
    """Two 64-bit hashes of a key, enough to tell apart all keys of any corpus."""
    return F.array(F.xxhash64(key), F.xxhash64(F.lit("url"), key))


_ODD = 0x9E3779B97F4A7C15


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(_ODD)
    x = (x ^ x >> np.uint64(29)) * np.uint64(_ODD)
    return x ^ x >> np.uint64(32)


class Level:
    """One Bloom filter: ``data`` holds its bits, eight to a byte."""

    def __init__(self, number: int, keys: int, error: float):
        self.number = number
        self.bits = PART_BITS * ceil(keys * -log(error) / log(2) ** 2 / PART_BITS)
        self.probes = max(1, round(-log2(error)))
        if self.bits > 8 * MOST_BYTES:
            raise ValueError(f"a filter for {keys} keys would take more than {MOST_BYTES} bytes")
        self.data = np.zeros(self.bits // 8, np.uint8)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The bit positions of each key, given as a row of two hashes."""
        first, second = hashes.view(np.uint64).T
        # Scrambled anew for each level, so that keys that meet in one don't meet in the next.
        start = _scramble(first + np.uint64(self.number * _ODD % 2**64))
        step = _scramble(second ^ start) | np.uint64(1)
        return (start[:, None] + np.arange(self.probes, dtype=np.uint64) * step[:, None]) % np.uint64(self.bits)

    def accepts(self, hashes: np.ndarray) -> np.ndarray:
        at = self.places(hashes).astype(np.int64)
        return (self.data[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=1)


def listed(levels: list[Level], hashes: np.ndarray) -> np.ndarray:
    """Whether each key is listed: it is if the first level to reject it is an even one, counted from 1."""
    out = np.zeros(len(hashes), bool)
    going = np.arange(len(hashes))
    for level in levels:
        going = going[level.accepts(hashes[going])]
        # Accepted by odd levels: taken for listed, until an even level accepts it as a mistake.
        out[going] = level.number % 2 == 1
    return out


def _accepted(keys: DataFrame, level: Level) -> DataFrame:
    """The keys (``key, hashes``) that a level accepts."""
    shared = keys.sparkSession.sparkContext.broadcast(level)

    def test(hashes: pd.Series) -> pd.Series:
        return pd.Series(shared.value.accepts(_matrix(hashes)))

    return keys.where(F.pandas_udf(test, "boolean")("hashes"))


def _matrix(hashes: pd.Series) -> np.ndarray:
    return np.stack(hashes.to_numpy()).astype(np.int64) if len(hashes) else np.zeros((0, 2), np.int64)


def _filled(keys: DataFrame, number: int, count: int, error: float) -> Level:
    """A level that encodes ``keys``. Spark sets the bits, part by part; the driver gets just the filter."""
    level = Level(number, count, error)

    def places(hashes: pd.Series) -> pd.Series:
        blank = Level(number, count, error)
        return pd.Series(list(blank.places(_matrix(hashes)).astype(np.int64)))

    bits = keys.select(F.explode(F.pandas_udf(places, "array<long>")("hashes")).alias("at"))
    parts = bits.groupBy(F.floor(F.col("at") / PART_BITS).alias("part")).agg(F.bitmap_construct_agg(F.col("at") % PART_BITS).alias("bits"))
    for row in parts.toLocalIterator():
        first = row["part"] * PART_BITS // 8
        level.data[first : first + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return level


def build_cascade(universe: DataFrame, keys: DataFrame) -> list[Level]:
    """Filters that tell exactly which keys of ``universe`` are among ``keys`` (both one column ``key`` of distinct texts).

    The first level's error is chosen so that its mistakes are about as many as the
    listed keys; each later level encodes about half as many as the one before.
    """
    hashed = lambda rows: rows.select("key", _hashes(F.col("key")).alias("hashes"))
    encoded, others = hashed(keys), hashed(universe)
    count, size, levels = encoded.count(), universe.count(), []
    error = min(LATER_ERROR, count / max(size, 1))
    while count:
        levels.append(_filled(encoded, len(levels) + 1, count, error))
        mistakes = _accepted(others, levels[-1])
        if len(levels) == 1:
            mistakes = mistakes.join(keys, "key", "left_anti")
        encoded, others = saved(mistakes, "url-mistakes"), encoded
        count, error = encoded.count(), LATER_ERROR
    return levels


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host, path, rule, verdict`` to pages (``page_id, url``), from ``rules`` (``host, path, action``).

    ``action`` is ``allow`` or ``block``. ``rule`` is the deciding rule's host and path, or
    null if none fits. Returns ``page_id`` and these four columns.
    """
    rules = rules.where(F.col("host") != "").select(F.translate("host", CAPITALS, SMALL).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "action")
    shapes = rule_shapes(rules)
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("keys", possible_keys(F.col("host"), F.col("path"), shapes))
    universe = saved(urls.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    listing = rules.select(F.concat("host", "path").alias("key"), "action").distinct()
    cascades = {action: build_cascade(universe, listing.where(F.col("action") == action).select("key")) for action in ("allow", "block")}
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    def marks(hashes: pd.Series) -> pd.Series:
        """For each url's keys in a row: 0 if unlisted, 1 if allowed, 2 if blocked."""
        sizes = hashes.map(len).to_numpy(np.int64) // 2
        flat = np.concatenate([*hashes, np.zeros(0, np.int64)]).astype(np.int64).reshape(-1, 2)
        mark = np.where(listed(shared.value["block"], flat), 2, listed(shared.value["allow"], flat).astype(np.int64))
        return pd.Series(np.split(mark, np.cumsum(sizes)[:-1]), index=hashes.index)

    hashes = F.flatten(F.transform("keys", _hashes))
    marked = urls.withColumn("marks", F.pandas_udf(marks, "array<long>")(hashes))
    found = F.filter(F.arrays_zip("keys", "marks"), lambda x: x["marks"] > 0)
    # Keys come with rising host labels, so the last of the longest has the longest host.
    ranked = F.transform(found, lambda x, i: F.struct(F.length(x["keys"]).alias("length"), i.alias("place"), x["keys"].alias("rule"), x["marks"].alias("mark")))
    best = F.array_max(ranked)
    verdict = F.when(best["mark"] == 2, "block").otherwise("allow")
    return marked.select("page_id", "host", "path", best["rule"].alias("rule"), verdict.alias("verdict"))


#: Rules for the example domains: a host and the beginning of a path, and what happens to urls they fit.
DOMAIN_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_pages(spark, sf_dir: str) -> DataFrame:
    """Whether each url of the ``pages`` table is allowed, by ``DOMAIN_RULES``."""
    rules = spark.createDataFrame(DOMAIN_RULES, "host string, path string, action string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)
