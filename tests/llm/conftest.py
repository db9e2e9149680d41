import os

import pytest

DOCS = "doc_id long, text string, lang string, n_words string"


@pytest.fixture(scope="session")
def vocabulary_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs(spark):
    """Small corpora; every row has extra columns, one named like a result."""

    def make(rows):
        return spark.createDataFrame([(i, t, "xx", "clash") for i, t in rows], DOCS)

    return make
