import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture()
def documents(spark):
    """Makes a documents table from texts; ids count from 1, and a column clashes with the operators' own names."""

    def make(texts, langs=None):
        rows = [(i + 1, t, (langs or {}).get(i + 1), "kept") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, repeats string")

    return make
