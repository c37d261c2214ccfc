import os

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def documents(spark):
    """Documents from ``(doc_id, text)`` pairs, with an extra column of a clashing name."""

    def make(*rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, count string")

    return make
