"""Mixing by soft membership: document rates that bring expected domain tokens to target shares.

1. A classifier learned from labelled documents gives each document a posterior
   over the domains: naive Bayes over a few binned measures of the whole text.
2. Each document gets a nonnegative rate, its expected number of copies. The rates
   minimise the squared distance between the domains' expected token totals and
   their targets, by projected gradient steps. A step needs one sum over all
   documents for each domain, so only a few numbers ever reach the driver.

Everything is a DataFrame expression. Null and empty texts have no tokens; they get
a posterior and a rate like any others. Labels that are null, repeated or without
a document are fine: each labelled row counts once. Documents are told apart by id and
text, so those that share an id, or have none, each get copies by their own rate. Without any labelled document
every posterior is even. An empty table gives an empty result.
"""

from __future__ import annotations

from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.selection import matched, split_by_ids
from ledgerlint.llm.storage import saved

#: Bins of each text measure.
BINS = 16
#: Steps of the rate fit at most, and the relative distance from the targets at which it ends.
STEPS, CLOSE_ENOUGH = 60, 1e-6
#: Relative gain that counts as progress, and steps without any after which the fit ends.
LEAST_GAIN, PATIENCE = 1e-3, 3


def measures(text: Column, words: Column) -> list[Column]:
    """Measures of a whole text between 0 and 1: symbols, capitals, distinct words, word length, length."""
    chars, count = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))
    return [
        4 * F.length(F.regexp_replace(text, r"[^!#$%&*|<>{}=\\]+", "")) / chars,
        2 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) / chars,
        F.size(F.array_distinct(words)) / count,
        chars / count / 16,
        F.log2(chars) / 20,
    ]


def _text_key() -> Column:
    """Tells texts apart that share an id."""
    return F.xxhash64("text")


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, tokens`` (white-space words) and ``bins``, one bin for each measure."""
    texts = docs.select("doc_id", _text_key().alias("text_key"), F.trim(F.coalesce("text", F.lit(""))).alias("text"))
    texts = texts.withColumn("words", F.split("text", r"[\x20\x09-\x0D]+"))
    bins = [F.least(F.floor(BINS * m), F.lit(BINS - 1)).cast("int") for m in measures(F.col("text"), F.col("words"))]
    tokens = F.when(F.col("text") == "", 0).otherwise(F.size("words")).cast("long")
    return texts.select("doc_id", "text_key", tokens.alias("tokens"), F.array(*bins).alias("bins"))


def posteriors(rows: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Add ``posterior``, the probability of each of ``domains``, learned from ``labelled`` (``doc_id, domain``)."""
    known = rows.join(labelled.where(F.col("domain").isin(domains)), "doc_id")
    counts = known.select("domain", F.posexplode("bins").alias("measure", "bin")).groupBy("domain", "measure", "bin").count()
    seen = {(r["domain"], r["measure"], r["bin"]): r["count"] for r in counts.collect()}
    sizes = {d: sum(n for (x, m, _), n in seen.items() if x == d and m == 0) for d in domains}
    total, number = sum(sizes.values()), 1 + max((m for _, m, _ in seen), default=-1)
    scores = []
    for domain in domains:
        score = F.lit(log((sizes[domain] + 1) / (total + len(domains))))
        for m in range(number):
            table = [log((seen.get((domain, m, b), 0) + 0.5) / (sizes[domain] + 0.5 * BINS)) for b in range(BINS)]
            score = score + F.element_at(F.array(*map(F.lit, table)), F.col("bins")[m] + 1)
        scores.append(score)
    logs = rows.withColumn("_log", F.array(*scores))
    parts = F.transform("_log", lambda x: F.exp(x - F.array_max("_log")))
    whole = F.aggregate("_parts", F.lit(0.0), lambda a, x: a + x)
    logs = logs.withColumn("_parts", parts).withColumn("_whole", whole)
    return logs.withColumn("posterior", F.transform("_parts", lambda x: x / F.col("_whole"))).drop("_log", "_parts", "_whole")


def _rate(steps: list[np.ndarray]) -> Column:
    """The rate after ``steps``: each moves it along the posterior and holds it at 0 or more."""
    taken = F.array(*[F.array(*map(F.lit, map(float, s))) for s in steps]) if steps else None
    if taken is None:
        return F.lit(1.0)

    def move(rate: Column, step: Column) -> Column:
        change = sum((F.col("posterior")[k] * step[k] for k in range(len(steps[0]))), F.lit(0.0))
        return F.greatest(F.lit(0.0), rate - change)

    return F.aggregate(taken, F.lit(1.0), move)


def fit_rates(rows: DataFrame, shares: list[float], total: float | None = None) -> list[np.ndarray]:
    """Projected-gradient steps that bring expected tokens to ``shares`` of ``total``.

    ``rows`` holds ``tokens`` and ``posterior``. ``total`` defaults to the tokens at
    hand. The gradient is scaled by the curvature of the squared distance over the
    documents whose rate isn't held at 0, so a handful of steps usually does. Targets out
    of reach are come as close to as steps still gain.
    """
    size = range(len(shares))
    p, t = [F.col("posterior")[k] for k in size], F.col("tokens")
    steps, best, kept, length, idle = [], np.inf, 0, 1.0, 0
    while len(steps) <= STEPS and idle < PATIENCE:
        moved = rows.select("tokens", "posterior", _rate(steps).alias("rate"))
        free = F.when(F.col("rate") > 0, t)
        got = moved.agg(
            F.sum(t), *[F.sum(t * p[k] * F.col("rate")) for k in size], *[F.sum(free * p[i] * p[j]) for i in size for j in size]
        ).first()
        if not got[0]:
            return []
        sums = np.array([x or 0.0 for x in got[1:]], float)
        goal = np.array(shares, float) / sum(shares) * (total or got[0])
        off, curve = sums[: len(size)] - goal, sums[len(size) :].reshape(len(size), len(size))
        distance = np.linalg.norm(off)
        better = distance < (1 - LEAST_GAIN) * best
        if better:
            best, kept = distance, len(steps)
        idle, length = (0, length) if better else (idle + 1, length / 2)
        if distance <= CLOSE_ENOUGH * np.linalg.norm(goal):
            break
        steps.append(length * np.linalg.pinv(curve, rcond=1e-9, hermitian=True) @ off)
    return steps[:kept]


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], total: float | None = None) -> DataFrame:
    """Rates for all documents: ``doc_id, text_key, tokens, posterior, rate, copies``.

    ``targets`` has each domain's share of the tokens. ``copies`` is the rate rounded
    up or down by a hash of id and text, so that the expected totals hold and a rerun
    gives the same mix.
    """
    domains = list(targets)
    rows = saved(posteriors(saved(measured(docs), "mix-measures"), labelled, domains), "mix-posteriors")
    rated = rows.withColumn("rate", _rate(fit_rates(rows, list(targets.values()), total)))
    draw = F.pmod(F.xxhash64("doc_id", "text_key", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")
    return rated.select("doc_id", "text_key", "tokens", "posterior", "rate", copies.alias("copies"))


def take_copies(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents, each as often as ``copies`` says. Most stay as they are; only the others move."""
    changed = mixed.where("copies <> 1").select("doc_id", F.col("text_key").alias("_text_key"), F.col("copies").alias("_copies")).distinct()
    changed = saved(changed, "mix-changed")
    maybe, rest = split_by_ids(docs, changed)
    found = matched(maybe.withColumn("_text_key", _text_key()), changed, ("doc_id", "_text_key"), "left")
    times = F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)).cast("int"))
    return rest.unionByName(found.withColumn("_copy", F.explode(times)).select(docs.columns))


#: The mix wanted of a training corpus, by the label that raters gave a document's quality.
QUALITY_TARGETS = {"good": 0.97, "poor": 0.03}


def quality_labels(labels: DataFrame) -> DataFrame:
    """Labelled rows as ``doc_id, domain``; rows without a quality have no domain."""
    domain = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def quality_mix(spark, sf_dir: str) -> DataFrame:
    """Rates for the ``documents`` table that bring good and poor text to their target shares."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    mixed = mix(docs, quality_labels(labels), QUALITY_TARGETS)
    named = [F.col("posterior")[k].alias(f"p_{d}") for k, d in enumerate(QUALITY_TARGETS)]
    return mixed.select("doc_id", "tokens", *named, "rate", "copies")
