import hashlib
import zlib

import numpy as np
from pyspark.sql import functions as F

from ledgerlint.llm.packing import WINDOW, choose_cuts, pack_documents, possible_cuts
from ledgerlint.llm.shard_ring import assign_shards
from ledgerlint.llm.storage import new_folder
from ledgerlint.llm.token_shards import PerfectHash, read_digests, read_ids, write_shards
from ledgerlint.llm.warc import archive_pages, lookup, read_records, sort_key, url_key


def pages(spark, *rows):
    return spark.createDataFrame(list(rows), "page_id long, url string, html string")


def test_archive_round_trip(spark):
    long, short = "é" * 600, "short"
    rows = [
        (1, "http://www.b.example/x?q=1", long), (-4, "http://a.example/", long), (9, None, long), (3, "http://a.example/\nodd url", None),
        (5, "http://a.example/", short), (6, "", short), (2, "http://a.example/deep", "\r\n\r\n" + long),
    ]
    captures, index, folder = archive_pages(pages(spark, *rows))
    got = {r.page_id: r for r in read_records(captures, folder).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = html == long and page_id != 9
        assert got[page_id].record_type == ("revisit" if revisit else "response")
        assert got[page_id].refers_to == (9 if revisit else None)
        assert got[page_id].payload == (None if revisit else data)
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    asked = spark.createDataFrame([("example,a)/ ",), ("example,zz)/ ",)], "key string")
    found = lookup(index, folder, asked)
    assert sorted(r.page_id for r in read_records(found, folder).collect()) == [-4, 5]


def test_only_the_repeated_payload_of_a_shared_id_is_a_revisit(spark):
    same, other = "a" * 2000, "b" * 2000
    captures, _, folder = archive_pages(pages(spark, (9, "http://a.example/", same), (5, "http://b.example/", same), (5, "http://c.example/", other)))
    got = {(r.page_id, r.record_type, r.payload and r.payload.decode()) for r in read_records(captures, folder).collect()}
    assert got == {(9, "response", same), (5, "revisit", None), (5, "response", other)}


def test_pages_without_an_id_are_archived(spark):
    same, big = "a" * 2000, 2**60 + 1
    rows = [(big, "http://a.example/", same), (None, "http://a.example/", same), (None, "http://a.example/", "one"), (None, None, "two")]
    captures, index, folder = archive_pages(pages(spark, *rows))
    found = lookup(index, folder, captures.select(sort_key().alias("key")))
    got = [(r.page_id, r.refers_to, r.payload and r.payload.decode()) for r in read_records(found, folder).collect()]
    assert sorted(got, key=str) == sorted([(big, None, same), (None, big, None), (None, None, "one"), (None, None, "two")], key=str)


def test_every_capture_is_found_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("ledgerlint.llm.warc.BLOCK_CAPTURES", 3)
    rows = [(i, f"http://h{i % 7}.example/{i % 3}", f"page {i}") for i in range(100)]
    _, index, folder = archive_pages(pages(spark, *rows))
    keys = spark.createDataFrame([(f"{url_key(u)} ",) for u in {r[1] for r in rows}], "key string")
    assert sorted(r.page_id for r in read_records(lookup(index, folder, keys), folder).collect()) == list(range(100))


def test_empty_archive(spark):
    captures, index, folder = archive_pages(pages(spark))
    assert captures.count() == 0 and read_records(lookup(index, folder, captures.select(F.lit("x").alias("key"))), folder).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 5000)
    assert sorted(PerfectHash.of(keys).places(keys)) == list(range(5000))


def test_token_shards_round_trip(documents, tokenizer, spark):
    from tokenizers import Tokenizer

    rows = [(7, "some words here"), (-2, None), (30, "more, words."), (12, ""), (8, "repeated"), (8, "repeated twice")]
    folder = new_folder(spark, "test-tokens")
    shards = write_shards(documents(*rows), folder, tokenizer, end_id=1)
    encode, start, want = Tokenizer.from_file(tokenizer), 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array(encode.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want.append((doc_id, len(ids), zlib.crc32(ids.tobytes())))
    got = read_digests(shards, folder).orderBy("start").collect()
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sorted(want)
    for r in got:
        assert r.start == start
        start += r.n_tokens
    held = {key for r in shards.collect() for key, _, _ in read_ids(folder, r.shard, np.array([7, 8, 9, 1000]))}
    assert held == {7, 8}


def test_texts_without_an_id_are_packed_and_sharded_first(documents, tokenizer, spark):
    big = 2**60 + 1
    docs = documents((big, "last"), (None, "no id"), (None, "none here either"), (-3, "some words"))
    pieces = pack_documents(docs, tokenizer, end_id=2).orderBy("sequence_id", "offset").collect()
    assert [p.doc_id for p in pieces] == [None, None, -3, big]
    folder = new_folder(spark, "test-tokens")
    got = read_digests(write_shards(docs, folder, tokenizer, end_id=2), folder).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, -3, big]
    assert sorted(r.ids_crc32 for r in got) == sorted(p.ids_crc32 for p in pieces)
    assert [r.start for r in got] == [sum(q.n_tokens for q in got[:k]) for k in range(4)]


def test_cuts_cost_least():
    draw = np.random.default_rng(3)
    for _ in range(30):
        places = [0, *np.cumsum(draw.integers(1, 9, 12)).tolist()]
        costs = [0, *draw.integers(0, 6, 11).tolist(), 0]
        best = [0] + [10**9] * 12
        for j in range(1, 13):
            best[j] = min(best[i] + 16 - (places[j] - places[i]) + costs[j] for i in range(j) if places[j] - places[i] <= 16)
        cuts = choose_cuts(places, costs, 16)
        cost = sum(16 - (b - a) for a, b in zip(cuts, cuts[1:])) + sum(costs[places.index(c)] for c in cuts[1:])
        assert cost == best[-1]


def test_every_sentence_end_is_a_possible_cut():
    ids = np.array([5, 1, 5, 1, 1, 5, 5, 1, 5])
    ends = np.arange(6) == 1
    assert possible_cuts(ids, ends, np.array([4, 9])) == ([0, 2, 4, 5, 8, 9], [0, 8, 0, 8, 8, 0])


def test_packing_keeps_every_token_in_order(documents, tokenizer):
    rows = [(1, "one sentence. " * 900), (2, None), (3, "unbroken " * 9000), (4, "end"), (4, "end")]
    pieces = pack_documents(documents(*rows), tokenizer, end_id=2).orderBy("sequence_id", "offset").collect()
    at = {}
    for p in pieces:
        assert p.offset == at.get(p.sequence_id, 0) and p.offset + p.length <= WINDOW
        at[p.sequence_id] = p.offset + p.length
    for doc in (1, 2, 3):
        mine = [p for p in pieces if p.doc_id == doc]
        assert [p.start for p in mine] == [sum(q.length for q in mine[:k]) for k in range(len(mine))]
        assert sum(p.length for p in mine) == mine[0].doc_tokens
    assert [p.doc_id for p in pieces] == sorted(p.doc_id for p in pieces)


def test_shards_are_even_and_moves_are_few(documents, spark):
    docs = documents(*((i, "x" * (i % 5)) for i in range(2000)), *((5, "hot") for _ in range(1003)), (None, None))
    before, after = (assign_shards(docs, n).collect() for n in (8, 9))
    for rows, shards in ((before, 8), (after, 9)):
        slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(shards)]
        assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    old = {r.doc_id: r.shard for r in before if r.doc_id != 5}
    assert sum(old[r.doc_id] != r.shard for r in after if r.doc_id != 5) < 0.45 * len(old)
    assert assign_shards(documents()).count() == 0
