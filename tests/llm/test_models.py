import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlint.llm.licenses import NOTICES, align, scan_licenses
from ledgerlint.llm.mixing import mix, take_copies
from ledgerlint.llm.topk import scaled, top_k
from ledgerlint.llm.toxicity import Lexicon, clause_weight, learn, score_toxicity


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = [(int(i), [float(x) for x in draw.normal(size=8)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None] * 4), (302, [float("nan")] * 8), (303, rows[0][1]), (304, [float("inf")] * 8)]
    vectors = scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = top_k(vectors, vectors.where("vec_id % 100 = 0"), k=7).collect()
    held = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    assert 300 not in held and 303 in held and len(held) == 301
    for query in (0, 100, 200):
        scores = sorted((-int(held[query] @ v), i) for i, v in held.items() if i != query)[:7]
        assert [(r.rank, -r.score, r.vec_id) for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == [(k + 1, *s) for k, s in enumerate(scores)]


def test_top_k_of_few_and_no_rows(spark):
    make = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<double>")
    assert top_k(make([]), make([])).count() == 0
    few = make([(0, [1.0, 2.0]), (1, [3.0, -1.0])])
    assert [(r.query_id, r.vec_id, r.score) for r in top_k(few, few.where("vec_id = 0")).collect()] == [(0, 1, 1)]


def test_top_k_leaves_out_a_single_longer_vector(spark):
    make = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<double>")
    vectors = make([(0, [1.0, 2.0]), (1, [3.0, -1.0]), (2, [1.0, 1.0]), (3, [9.0, 9.0, 9.0])])
    got = top_k(vectors, vectors.where("vec_id IN (0, 3)")).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(0, 2, 3), (0, 1, 1)]


def test_a_missing_id_changes_no_other_id(spark):
    big = 2**60 + 1
    vectors = spark.createDataFrame([(big, [1.0, 2.0]), (None, [9.0, 9.0]), (5, [1.0, 1.0])], "vec_id long, vector array<double>")
    assert sorted((r.query_id, r.vec_id, r.score) for r in top_k(vectors, vectors).collect()) == [(5, big, 3), (big, 5, 3)]


def test_copies_are_told_apart_by_text(documents, spark):
    docs = documents((1, "a"), (1, "b"), (2, "c"), (2, "d"), (None, "e"), (None, "f"))
    asked = [(1, "a", 0), (1, "b", 2), (2, "c", 1), (2, "d", 0), (None, "e", 0), (None, "f", 3)]
    mixed = spark.createDataFrame(asked, "doc_id long, text string, copies long").select("doc_id", F.xxhash64("text").alias("text_key"), "copies")
    assert "".join(sorted(r.text for r in take_copies(docs, mixed).collect())) == "bbcfff"


def test_mix_reaches_its_targets(documents, spark):
    good = [(i, f"Plain words about number {i} that follow each other. " * (1 + i % 4)) for i in range(200)]
    poor = [(i, "### $$$ %%% " * (5 + i % 9)) for i in range(200, 300)]
    docs = documents(*good, *poor, (900, None))
    labels = spark.createDataFrame([(i, "good" if i < 200 else "poor") for i in range(0, 300, 2)] + [(5000, None)], "doc_id long, domain string")
    mixed = mix(docs, labels, {"good": 0.9, "poor": 0.1})
    tokens = [F.sum(F.col("tokens") * F.col("posterior")[k] * F.col("rate")) for k in (0, 1)]
    good_sum, poor_sum = mixed.agg(*tokens).first()
    total = mixed.agg(F.sum("tokens")).first()[0]
    assert good_sum == pytest.approx(0.9 * total, rel=1e-3) and poor_sum == pytest.approx(0.1 * total, rel=1e-2)
    assert mixed.where("rate < 0").count() == 0
    assert take_copies(docs, mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix(documents(), labels, {"good": 1.0}).count() == 0


def test_alignment_anchors_on_unique_words():
    notice = "you may use this work under the terms of the license".split()
    text = "now you may use or share this work under terms of the license today".split()
    assert [text[a] for a, _ in align(text, notice)] == [notice[b] for _, b in align(text, notice)]
    assert len(align(text, notice)) == len(notice) - 1


def test_notices_are_found_each_time(documents):
    filler = "the version of this work is the same " * 40
    docs = documents(
        (1, filler + NOTICES["MIT"] + filler + "released under\nthe MIT license " + filler), (2, filler), (3, None), (4, ""),
        (5, NOTICES["Apache-2.0-header"].replace("distributed", "handed out")), (6, NOTICES["CC-BY-NC-4.0"]),
    )
    got = sorted((r.doc_id, r.license) for r in scan_licenses(docs).collect())
    assert got == [(1, "MIT"), (1, "MIT"), (5, "Apache-2.0-header"), (6, "CC-BY-NC-4.0")]


def test_notices_of_other_licenses_are_not_taken_for_known_ones(documents):
    docs = documents(
        (1, "Released under the BSD License."), (2, "This work is licensed under the GNU General Public License, version 2."),
        (3, "Licensed under CC BY-ND 4.0."), (4, "Released under the BSD License. Released under the MIT License."),
        (5, "This work is licensed under the GNU General Public License v3"), (6, "Released under the BSD or MIT License."),
        (7, "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0."),
    )
    got = sorted((r.doc_id, r.license) for r in scan_licenses(docs).collect())
    assert got == [(2, "GPL-2.0"), (3, "CC-BY-ND-4.0"), (4, "MIT"), (5, "GPL-3.0"), (6, "MIT"), (7, "CC-BY-4.0"), (7, "CC-BY-NC-4.0"), (7, "CC-BY-SA-4.0")]


def test_headers_and_full_texts_of_common_licenses(documents):
    header = """This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU {} License as published by
        # the Free Software Foundation, either version {} of the License, or
        # (at your option) any later version."""
    full = """GNU {} LICENSE\nVersion {}\nCopyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
        Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.\n{}"""
    docs = documents(
        (1, header.format("General Public", 3)), (2, header.format("General Public", 2)), (3, header.format("Lesser General Public", 2.1)),
        (4, header.format("Affero General Public", 3)),
        (5, full.format("GENERAL PUBLIC", "3, 29 June 2007", "Preamble\nThe GNU General Public License is a free, copyleft license for")),
        (6, full.format("LESSER GENERAL PUBLIC", "3, 29 June 2007", "This version of the GNU Lesser General Public License incorporates")),
        (7, "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    )
    got = [r.license for r in scan_licenses(docs).orderBy("doc_id").collect()]
    assert got == ["GPL-3.0-grant", "GPL-2.0-grant", "LGPL-2.1-grant", "AGPL-3.0-grant", "GPL-3.0-text", "LGPL-3.0-text", "ISC-text"]


def test_tags_names_and_short_lines(documents):
    expected = {
        "Licensed under Apache 2.0": "Apache-2.0-short", "// SPDX-License-Identifier: MIT": "MIT-tag", "SPDX-License-Identifier: MIT-0": "MIT-0-tag",
        "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-tag", "SPDX-License-Identifier: EUPL-1.2": None, "Licensed under MIT-0": "MIT-0-short",
        "under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0-name",
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": "CC-BY-NC-SA-3.0-name",
        "Creative Commons Attribution-Non-Commercial 4.0": None, "Released under the MIT No Attribution License.": "MIT-0",
        "The BSD variants were licensed under many names": None,
    }
    rows = [(k, text) for k, text in enumerate(expected)]
    got = {r.doc_id: r.license for r in scan_licenses(documents(*rows)).collect()}
    assert [got.get(k) for k, _ in rows] == list(expected.values())
    assert scan_licenses(documents()).count() == 0


def test_bsd_variants_are_told_apart(documents):
    source, binary, advertising, names = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are "
        "met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n",
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.\n",
        "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes "
        "software developed by the authors.\n",
        "4. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission.\n",
    )
    end = "THIS SOFTWARE IS PROVIDED AS IS"
    docs = documents((1, source + end), (2, source + binary + end), (3, source + binary + names + end), (4, source + binary + advertising + names + end))
    got = [r.license for r in scan_licenses(docs).orderBy("doc_id").collect()]
    assert got == ["BSD", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"]


def test_context_changes_an_insults_weight():
    plain, insult = [("other", 0.0)], [("insult", 2.0)]
    assert clause_weight(plain * 3) == 0
    assert clause_weight([("target", 0.0), *insult]) > clause_weight(insult) > clause_weight([("negation", 0.0), *insult])
    assert clause_weight([("report", 0.0), *plain * 9, *insult]) < clause_weight(insult)
    assert clause_weight([("negation", 0.0), *plain * 9, *insult]) == clause_weight(insult)


def test_a_clause_is_read_from_its_start():
    # A made-up word stands for an insult in this test.
    lexicon = Lexicon({"zork": 2.0}, (1.0, -2.0))
    for gap in (10, 2000):
        assert lexicon.weight("one, he said " + "x " * gap + "zorkling") == pytest.approx(1.6)
        assert lexicon.weight("he said, " + "x " * gap + "zorkling") == pytest.approx(2.0)


def test_threats_weigh_where_they_stand():
    lexicon = Lexicon({}, (1.0, -2.0))
    assert lexicon.weight("i will kill you") == lexicon.weight("i will kill you over a game of chess") > 0
    calm = "i will never kill you"
    assert lexicon.weight(calm) == lexicon.weight(calm + " over a game of chess") < lexicon.weight("i will kill you")
    assert lexicon.weight("ich bring dich um") > 0 and lexicon.weight("ich bring dich nach hause") == lexicon.weight("they kill time") == 0


def test_toxicity_is_learned_from_labels(documents, spark):
    # Made-up words stand for insults in this test.
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("aeioubdfg", k=5))
    rows = [(i, " ".join([*(word() for _ in range(30)), *(["zorkling", "zorklings"] if i % 4 == 0 else []), word()])) for i in range(400)]
    docs = documents(*rows, (1000, None), (1001, ""))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(301, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, learn(docs, labels)).collect()}
    assert len(scores) == 402 and all((scores[i] > 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert scores[1000] < 0.3 and scores[1001] < 0.3
    assert learn(documents(), labels).insults == {} and Lexicon({}, (1.0, -2.0)).score("text") < 0.3
