"""The corpus pipeline over a small table with shared and missing ids and clashing column names."""

import random

import corpus_pipeline
from corpus_pipeline import STAGES
from tests.conftest import write_tables


def test_each_text_comes_through_once(spark, tmp_path):
    # Made-up words stand for insults in this test.
    draw = random.Random(6)
    plain = [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(40)) + "." for _ in range(60)]
    rude = [text + " zorkling zorklings" for text in plain[:30]]
    near = plain[50][:-1] + "x."
    rows = [*((k, text) for k, text in enumerate(plain)), *((100 + k, text) for k, text in enumerate(rude))]
    rows += [(7, "a text that shares an id with another one"), (None, "a text without an id"), (None, plain[3]), (8, plain[4]), (300, near), (301, None)]
    docs = spark.createDataFrame([(i, t, "kept", 0.5) for i, t in rows], "doc_id long, text string, text_key string, score double")
    labels = spark.createDataFrame([*((k, 1, 0) for k in range(60)), *((100 + k, 1, 1) for k in range(30))], "doc_id long, quality int, toxic int")
    folder = write_tables(spark, tmp_path, {"documents": docs, "labels": labels})
    for name, stage in STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "text_key", "score"], name
    want = [*plain, "a text that shares an id with another one", "a text without an id"]
    left = [r.text for r in docs.collect() if r.text]
    assert sorted(left) == sorted(want) and {r.score for r in docs.collect()} == {0.5}
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.where("offset < 0 OR length < 1").count() == 0 and pieces.count() > 0
