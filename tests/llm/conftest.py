import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts with the edge cases every operator must take."""
    passage = " ".join(f"word{i}" for i in range(120))
    return [None, "", " \n ", "a", "Same text.", "Same text.", "same text.", passage, passage + " end", "x" * 30000,
            "It's <|endoftext|> ΟΔΟΣ ½ é", "one two three", "ab " * 4000, passage, "\x1c tab\tend"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with extra columns whose names operators use themselves."""
    rows = [(i, t, None, i % 3, "k") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string, n int, key string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
