"""Toxicity by a weighted finite-state grammar over clauses.

Five small transducers read a clause word by word, each with its own state. Two give
weight where their phrase stands: insults by how a word begins, threats by the words
before it. Their output is composed with three more: a target nearby raises a weight, a
negation before it or speech that is only reported lowers it. A text's score comes from
its matched clauses together, never from words by themselves.

Which words insult is learned from labelled documents, as word beginnings that occur in
toxic texts far more often than in others, so inflected forms are found as well. How
much weight makes a text toxic is learned from the same documents.
Context words are given below. Null and empty texts match nothing and get the prior
score. Without labels only threats give weight. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import exp, log1p

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xxhash import xxh3_64_intdigest

from ledgerlint.llm.storage import saved
from ledgerlint.llm.words import frees_memory

#: Context words in English, German, French and Spanish.
TARGETS = "you your you're he she they them these those people du dich ihr euch sie tu toi vous ils elles eux tú usted ustedes ellos".split()
NEGATIONS = "not no never isn't aren't wasn't don't nicht kein keine nie pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says claimed wrote called quoted reported sagte schrieb behauptete dit écrit affirmé dijo escribió afirmó".split()
#: Threats as words in a row, where ``*`` is whoever is threatened, and the words that each of them holds.
THREATENED = "you dich euch te vous".split()
THREATS = ["kill *", "hurt *", "hunt *", "burn *", "bring * um", "* umbringen", "* töten", "* tuer", "* voy a matar", "matar *"]
VIOLENCE = "kill hurt hunt burn bring umbringen töten tuer matar".split()
THREAT_WORDS = {tuple(t.replace("*", who).split()) for t in THREATS for who in THREATENED}

#: Weight of a threat; factors of a target within reach, a negation before and reported speech in the clause.
THREAT, TARGETED, NEGATED, REPORTED = 4.0, 1.25, 0.6, 0.8
#: Words that a target or a negation reaches.
REACH = 4
#: Lengths of word beginnings that are learned, and labelled documents learned from at most.
BEGINNINGS, LEARNED_DOCUMENTS = range(4, 9), 40_000
#: Evidence (twice the log-likelihood ratio) that a beginning needs.
EVIDENCE = 24.0
#: How much more often an entry must occur in toxic texts.
LIFT = 4.0
#: Slope and intercept used without labels, and the pull towards 0 when they are learned.
UNTRAINED, RIDGE = (2.0, -3.0), 0.01

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_ENDS = ".,;:!?\n|"
_CLAUSE = re.compile(f"[{CLAUSE_ENDS}]")


def threat(state: tuple[str, ...], word: str) -> tuple[tuple[str, ...], float]:
    """Gives weight to the word that completes a threat. The state holds the words before it."""
    read = (*state, word)
    return read[-3:], THREAT if any(read[-k:] in THREAT_WORDS for k in (2, 3, 4)) else 0.0


# The others map (state, tag) to (next state, factor). States count down the words a cue still reaches.


def target(state: int, tag: str) -> tuple[int, float]:
    """Raises what follows a target within reach."""
    return (REACH, 1.0) if tag == "target" else (max(state - 1, 0), TARGETED if state else 1.0)


def negation(state: int, tag: str) -> tuple[int, float]:
    """Lowers what follows a negation within reach."""
    return (REACH, 1.0) if tag == "negation" else (max(state - 1, 0), NEGATED if state else 1.0)


def reported(state: int, tag: str) -> tuple[int, float]:
    """Lowers what follows a verb of reported speech, up to the clause's end."""
    return (1, 1.0) if tag == "report" else (state, REPORTED if state else 1.0)


def compose(*machines):
    """One transducer whose state holds the machines' states and whose factor is their product."""

    def step(states: tuple[int, ...], tag: str) -> tuple[tuple[int, ...], float]:
        moved = [machine(state, tag) for machine, state in zip(machines, states)]
        factor = 1.0
        for _, f in moved:
            factor *= f
        return tuple(s for s, _ in moved), factor

    return step


GRAMMAR = compose(target, negation, reported)


def clause_weight(tags: list[tuple[str, float]]) -> float:
    """Weight of a clause given as ``(tag, weight)`` of its words; only insults and ends of threats have one."""
    states, total = (0, 0, 0), 0.0
    for tag, weight in tags:
        states, factor = GRAMMAR(states, tag)
        total += weight * factor
    return total


class Lexicon:
    """Finds the clauses that hold an insult or a threat, weighs them and scores texts.

    ``insults`` has each entry's weight, the best supported entry first. ``scale`` holds
    the slope and the intercept of the log-odds over the logarithm of a text's weight.
    """

    def __init__(self, insults: dict[str, float], scale: tuple[float, float]):
        self.insults, self.scale = insults, scale
        self.order = {entry: k for k, entry in enumerate(insults)}
        self.context = dict.fromkeys(TARGETS, "target") | dict.fromkeys(NEGATIONS, "negation") | dict.fromkeys(REPORTS, "report")
        self.search = ahocorasick.Automaton()
        for entry in [*insults, *VIOLENCE]:
            self.search.add_word(entry, len(entry))
        self.search.make_automaton()

    def insult(self, word: str) -> float:
        """The weight of the best supported entry that a word begins with."""
        known = [word[:k] for k in {*BEGINNINGS, len(word)} if word[:k] in self.order]
        return self.insults[min(known, key=self.order.__getitem__)] if known else 0.0

    def tags(self, clause: str) -> list[tuple[str, float]]:
        """Each word's tag and weight, from the transducers that give weight."""
        out, read = [], ()
        for word in _WORD.findall(clause):
            read, threatened = threat(read, word)
            weight = self.insult(word)
            out.append(("insult" if weight else self.context.get(word, "other"), weight + threatened))
        return out

    def weight(self, text: str) -> float:
        """Weight of all clauses of a lower-case text in which an insult or a word of threats begins."""
        total, done = 0.0, 0
        for end, size in self.search.iter(text):
            start = end - size + 1
            if start < done or (start and text[start - 1].isalpha()):
                continue
            first = max(done, *(text.rfind(mark, done, start) + 1 for mark in CLAUSE_ENDS))
            stop = _CLAUSE.search(text, end)
            done = stop.start() if stop else len(text)
            total += clause_weight(self.tags(text[first:done]))
        return total

    def score(self, text: str) -> float:
        """The probability that a lower-case text is toxic, from what its clauses weigh."""
        slope, base = self.scale
        odds = base + slope * log1p(self.weight(text))
        return 1 / (1 + exp(-min(max(odds, -30.0), 30.0)))


def _gist(text: str) -> int:
    """The same number for most near copies of a text: the least hash of four words in a row."""
    words = _WORD.findall(text)
    return min(xxh3_64_intdigest(" ".join(words[k : k + 4])) for k in range(max(1, len(words) - 3))) >> 1


@frees_memory
def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the labelled documents in which each word beginning occurs, by label."""
    seen = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = set(_WORD.findall(text))
            seen[toxic].update({w[:k] for w in words for k in BEGINNINGS if k <= len(w)} | words)
    for toxic, counts in enumerate(seen):
        names, held = list(counts), list(counts.values())
        for at in range(0, len(names), 50_000):
            part = held[at : at + 50_000]
            zeros = [0] * len(part)
            columns = [names[at : at + 50_000], part if toxic else zeros, zeros if toxic else part]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["entry", "toxic", "clean"])


def learn(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn insults from ``labels`` (``doc_id, toxic``) over at most ``LEARNED_DOCUMENTS`` documents.

    Of more labelled documents those with the smallest hashes of their id count, the
    same ones in each run. All counting is done by Spark; the driver gets the entries
    kept.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id")).limit(LEARNED_DOCUMENTS)
    texts = docs.where("text <> ''").select("doc_id", F.lower("text").alias("text")).join(F.broadcast(known), "doc_id")
    gist = F.pandas_udf(lambda texts: texts.map(_gist), "long")
    texts = texts.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"), gist("text").alias("gist"))
    # Of near copies the one with the smallest id counts; each task picks its own before any text moves.
    one = texts.groupBy("gist", "toxic").agg(F.min(F.struct("doc_id", "text")).alias("first"))
    learned = saved(one.select("first.text", "toxic"), "labelled-texts")
    sizes = learned.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    toxic, clean = sizes["toxic"], sizes["n"] - sizes["toxic"]
    if not toxic or not clean:
        return Lexicon({}, UNTRAINED)
    counts = learned.mapInArrow(_beginnings, "entry string, toxic long, clean long")
    counts = counts.groupBy("entry").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    share = toxic / (toxic + clean)
    rate_a, rate_b = (F.col("a") + 0.5) / (toxic + 1), (F.col("b") + 0.5) / (clean + 1)
    n = F.col("a") + F.col("b")
    in_clean = F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (n * (1 - share)))).otherwise(0.0)
    evidence = 2 * (F.col("a") * F.log(F.col("a") / (n * share)) + in_clean)
    kept = counts.where((F.col("a") > 2) & (rate_a > LIFT * rate_b))
    kept = kept.select("entry", F.log(rate_a / rate_b).alias("weight"), evidence.alias("evidence")).where(F.col("evidence") >= EVIDENCE)
    kept = kept.orderBy(F.desc("evidence"), F.length("entry"), "entry")
    found = Lexicon({r["entry"]: r["weight"] for r in kept.collect()}, UNTRAINED)
    return Lexicon(found.insults, fit_scale(learned, found))


def fit_scale(learned: DataFrame, lexicon: Lexicon) -> tuple[float, float]:
    """Slope and intercept of toxicity's log-odds over the logarithm of a text's weight, by logistic regression."""
    weight = _over_texts(lexicon, "weight")(F.col("text"))
    bins = learned.groupBy(F.round(F.log1p(weight), 1).alias("x"), "toxic").count().collect()
    x, y, n = (np.array([r[c] for r in bins], float) for c in ("x", "toxic", "count"))
    rows, fit = np.stack((x, np.ones(len(x))), axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ fit, -30, 30)))
        curve = (rows * (n * p * (1 - p))[:, None]).T @ rows + RIDGE * np.eye(2)
        fit = fit + np.linalg.solve(curve, rows.T @ (n * (y - p)) - RIDGE * fit)
    return max(float(fit[0]), 0.0), float(fit[1])


def _over_texts(lexicon: Lexicon, method: str):
    """A column function that applies one of the lexicon's methods to lower-case texts."""
    insults, scale = lexicon.insults, lexicon.scale

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = getattr(Lexicon(insults, scale), method)
        for texts in batches:
            yield texts.map(own).astype("float64")

    return F.pandas_udf(apply, "double")


def toxicity(lexicon: Lexicon) -> Column:
    """The score of a document from its whole text."""
    return _over_texts(lexicon, "score")(F.lower(F.coalesce("text", F.lit(""))))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` to all documents."""
    return docs.withColumn("score", toxicity(lexicon))


#: A document whose score reaches this is taken for toxic.
THRESHOLD = 0.3


def held_out():
    """Whether a document is kept for testing: the checksum of its id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxic_documents(spark, sf_dir: str) -> DataFrame:
    """Toxicity scores of the ``documents`` table, learned without the held-out quarter of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), learn(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
