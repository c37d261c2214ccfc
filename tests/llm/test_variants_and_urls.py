import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from ledgerlint.llm import spelling, url_filter
from ledgerlint.llm.spelling import pivots, spelling_variants
from ledgerlint.llm.token_alignment import align, align_tokens, token_pair
from ledgerlint.llm.url_filter import build_cascade, judge_urls, listed


def test_pivots_are_the_cheapest_disjoint_pair():
    draw = random.Random(4)
    for _ in range(200):
        places = sorted(draw.sample(range(9), draw.randrange(3, 7)))
        costs = [draw.randrange(9) for _ in places]
        cost = dict(zip(places, costs))
        a, b = pivots(places, costs)
        assert b - a >= 2 and cost[a] + cost[b] == min(cost[x] + cost[y] for x in places for y in places if y - x >= 2)


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain_variants(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            at = h % len(word)
            counts[word[:at] + word[at + 1 :] if h % 97 == 0 else word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return out


@pytest.mark.parametrize("most", [5_000, 3])
def test_spelling_variants_equal_brute_force(documents, monkeypatch, most):
    monkeypatch.setattr(spelling, "PART_ENTRIES", most)
    draw = random.Random(7)
    # Few letters, so that words repeat letter pairs and have many near words.
    words = ["".join(draw.choices("abÉé", k=draw.randrange(4, 9))) for _ in range(150)] + ["aaaaaa", "aaaaaaa", "abababab"]
    weights = [1 / (k + 1) for k in range(len(words))]
    rows = [(i, " ".join(draw.choices(words, weights, k=60)) + "-Ababa") for i in range(60)]
    rows += [(None, "ababa ababa"), (3, rows[3][1]), (3, rows[3][1]), (70, None), (71, ""), (72, "aaaaa" * 4000)]
    got = spelling_variants(documents(*rows)).collect()
    assert {tuple(r) for r in got} == plain_variants(rows) and len(got) == len(plain_variants(rows))


def test_no_words_no_variants(documents):
    assert spelling_variants(documents()).count() == 0
    assert spelling_variants(documents((1, "1 2 3"), (2, None))).count() == 0


def test_groups_end_where_both_sides_end():
    assert align([1, 3, 6], [3, 4, 6]) == [(slice(0, 2), slice(0, 1)), (slice(2, 3), slice(1, 3))]
    assert align([], []) == []


def plain_alignment(rows, pair):
    """The same numbers from whole texts and every boundary of either side."""
    found, held = [], Counter()
    for doc_id, text in rows:
        a = pair.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        bytes_a, bytes_b = [pair.bytes_a[i] for i in a], [pair.bytes_b[i] for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append((doc_id, 0, 0, [], []))
            continue
        ends_a, ends_b = np.cumsum([*map(len, bytes_a)]), np.cumsum([*map(len, bytes_b)])
        links = [(a[i], b[j]) for i, j in ((np.searchsorted(ends_a, e), np.searchsorted(ends_b, e)) for e in np.union1d(ends_a, ends_b))]
        held.update(set(links))
        cuts = np.intersect1d(ends_a, ends_b)
        parts = [np.split(ids, np.searchsorted(ends, cuts)[:-1] + 1) for ids, ends in ((a, ends_a), (b, ends_b))]
        found.append((doc_id, len(a), len(b), links, ["|".join(",".join(map(str, side)) for side in group) for group in zip(*parts)]))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    return sorted(
        (i, n_a, n_b, len(groups), len(links), sum(held[x] == highest[x[0]] for x in links), sum(held[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, n_a, n_b, links, groups in found
    )


def test_alignment_equals_whole_texts_in_one_piece(documents):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    # Texts made up to hold every kind of white space, control characters and special tokens' strings.
    texts = [
        "Plain words, and more words.", "two  blanks   three ", " lead\n\nlines\r\n next;\r\n\r\n  in\t\ttabs \t x", "\n", " ", "   \n ", "", None,
        "a\u00a0b \u3000c\u2028d \u0085e", "x\x1c y \x1c\x1dz \x00", "<|endoftext|> <s>x</s> <unk> <0x41>", "it's élève ß 中文。 😀👍🏽 e\u0301",
        "under ▁score", "Plain words, and more words.", "word " * 3000 + "end", "don't stop!!! 12345 6.7e-8 \\n {};\r }", "a \n b\n \n\tc \r d",
    ]
    draw = random.Random(1)
    texts += ["".join(draw.choices(["a", "The", " ", " ", "\n", "\t", "\r", ";", "é", "\u00a0", "7", "\x1f", "'s"], k=40)) for _ in range(60)]
    rows = [*enumerate(texts), (3, "again"), (3, "again")]
    got = align_tokens(documents(*rows), *files).collect()
    assert sorted(tuple(r) for r in got) == plain_alignment(rows, token_pair(*files))
    assert align_tokens(documents(), *files).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(400_000).selectExpr("concat('key', id) AS key")
    keys = spark.range(0, 800_000, 7).selectExpr("concat('key', id) AS key")
    levels = build_cascade(universe, keys)
    hashed = universe.select("key", url_filter._hashes(universe["key"]).alias("hashes")).toPandas()
    marks = listed(levels, np.stack(hashed["hashes"].to_numpy()).astype(np.int64))
    assert len(levels) > 2 and all(mark == (int(key[3:]) % 7 == 0) for key, mark in zip(hashed["key"], marks))


def test_the_longest_fitting_rule_decides(spark):
    rules = [
        ("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/es/ok", "allow"), ("net", "", "block"), ("net", "", "allow"),
        ("", "/", "block"), (None, "/", "block"), ("b.net", None, "allow"),
    ]
    rules = spark.createDataFrame(rules, "host string, path string, action string")
    urls = {
        "https://WWW.Example.org/es/x?q=/es/ok": ("www.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/es/ok": ("example.org", "/es/ok", "example.org/es/ok", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://a.net#x://y.org/": ("a.net", "", "net", "block"),
        "http://a.b.net/": ("a.b.net", "/", "b.net", "allow"),
        "//example.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"), "http:///es/": ("", "/es/", None, "allow"),
    }
    pages = [(k // 2, url, "clash") for k, url in enumerate(urls)] + [(None, "http://a.net", "clash")]
    pages = spark.createDataFrame(pages, "page_id long, url string, rule string")
    got = Counter(tuple(r) for r in judge_urls(pages, rules).collect())
    assert got == Counter([*((k // 2, *want) for k, want in enumerate(urls.values())), (None, "a.net", "", "net", "block")])
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
