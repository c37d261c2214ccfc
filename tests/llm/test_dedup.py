import hashlib
import random
import re
from collections import defaultdict

import pytest

from ledgerlint.llm.exact_dedup import directory, find_exact_copies, remove_exact_copies
from ledgerlint.llm.grouping import components
from ledgerlint.llm.near_dedup import find_near_copies, without_near_copies
from ledgerlint.llm.selection import with_ids, without_ids


def test_exact_copies_ignore_white_space_runs(documents):
    docs = documents((5, "a  b"), (3, "a\n\tb"), (9, "a b "), (1, None), (2, ""), (7, "a b"), (7, "a b"))
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_exact_copies(docs).collect()}
    assert rows == {(5, 3, 4, False), (3, 3, 4, True), (7, 3, 4, False), (9, 9, 1, True), (1, 1, 2, True), (2, 1, 2, False)}
    assert sorted(r.doc_id for r in remove_exact_copies(docs).collect()) == [1, 3, 9]


def test_repeated_rows_leave_one(documents):
    kept = remove_exact_copies(documents((1, "same"), (1, "same"), (1, "other"), (None, "same")))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "other"), (1, "same")]


def test_copies_go_though_another_text_shares_their_id(documents):
    kept = remove_exact_copies(documents((1, "a"), (5, "a"), (5, "b"), (6, "b"), (None, "c"), (None, "c"), (None, "b")))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(1, "a"), (5, "b"), (None, "c")]


@pytest.mark.parametrize("capacity", [3, 20_000])
def test_exact_copies_equal_brute_force(documents, capacity):
    draw = random.Random(capacity)
    texts = ["".join(draw.choices("ab \t\n\u00a0", k=draw.randrange(5))) for _ in range(300)] + [None] * 5 + ["hot  text"] * 150
    rows = [(k * 37 % 1009, text) for k, text in enumerate(texts)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    got = find_exact_copies(documents(*rows), capacity).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_full_buckets_split(spark):
    keys = [k << 61 for k in (0, 1, 2, 3)] + [(1 << 60) + k for k in range(5)]
    entries = spark.createDataFrame([(k - (1 << 64) if k >> 63 else k,) for k in keys], "key long")
    rows = directory(entries, capacity=2, bits=4).collect()
    depths = {r.slot: r.depth for r in rows}
    # Slot 1 holds five keys that share all four bits; the slots beside it split only as far as needed.
    assert depths[1] == 4 and depths[0] == 4 and depths[4] == depths[6] == 2


def test_empty_tables(documents):
    assert find_exact_copies(documents()).count() == 0
    assert find_near_copies(documents()).count() == 0


def brute_force(rows, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {(i, len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_equal_brute_force(documents, percent):
    draw = random.Random(percent)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    rows = [(1000, None), (1001, " "), (1002, "two words"), (1003, "two words"), (1004, "two words more")]
    for group in range(12):
        base = [word() for _ in range(draw.choice([6, 12, 40, 300]))]
        for _ in range(7):
            text = list(base)
            for _ in range(draw.randrange(0, max(2, len(base) // 30))):
                text[draw.randrange(len(text))] = word()
            rows.append((len(rows) * 7 % 997, " ".join(text)))
    found = find_near_copies(documents(*rows), percent)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows, percent)


def test_texts_that_share_an_id_are_told_apart(documents):
    words = [f"w{k}" for k in range(100)]
    text, copy, other = " ".join(words), " ".join([*words[:-1], "new"]), " ".join(reversed(words))
    docs = documents((1, text), (5, copy), (5, other), (7, other + " more"), (8, text), (8, copy))
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns and sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, text), (5, other)]


def test_the_smallest_id_is_kept_in_all_its_rows(documents):
    words = [f"w{k}" for k in range(100)]
    docs = documents((1, " ".join(words)), (1, " ".join([*words[:-1], "new"])), (2, " ".join(words))).withColumnRenamed("count", "text_key")
    assert sorted((r.doc_id, r.component_id, r.kept) for r in find_near_copies(docs).collect()) == [(1, 1, True), (1, 1, True), (2, 1, False)]
    assert without_near_copies(docs).columns == docs.columns and without_near_copies(docs).count() == 1


def test_near_dedup_keeps_texts_without_an_id(documents):
    words = [f"w{k}" for k in range(100)]
    text, copy, other = " ".join(words), " ".join([*words[:-1], "new"]), " ".join(reversed(words))
    docs = documents((4, text), (None, copy), (None, other), (None, other), (None, other + " more"), (None, None))
    found = find_near_copies(docs)
    assert found.count() == 6 and {r.component_id for r in found.collect()} == {4, None}
    kept = [r.text for r in without_near_copies(docs).collect()]
    assert text in kept and None in kept and copy not in kept and len(set(kept)) == 3


def test_large_groups_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr("ledgerlint.llm.near_dedup.SKETCH_BLOCK", 8)
    monkeypatch.setattr("ledgerlint.llm.near_dedup.SET_BLOCK", 5)
    base = [f"w{k}" for k in range(200)]
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(60)]
    assert {r.component_id for r in find_near_copies(documents(*rows)).collect()} == {0}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    groups = defaultdict(int)
    for r in components(spark.createDataFrame(links, "a long, b long")).collect():
        groups[r.component] += 1
    assert sorted(groups.values()) == [30, 41]


def test_selection_by_ids(documents, spark):
    docs = documents(*((i, str(i)) for i in range(50)), (None, "none"))
    ids = spark.createDataFrame([(3,), (40,), (99,)], "doc_id long")
    assert sorted(r.doc_id for r in with_ids(docs, ids).collect()) == [3, 40]
    assert without_ids(docs, ids).count() == 49
