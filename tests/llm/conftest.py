import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, fingerprint string, ids string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty and repeated ones, odd characters, a long one; extra columns with taken names."""
    texts = ["the quick brown fox jumps over the lazy dog", None, "", " ", "a\n  b \n", "Grüße an 東京 😀 <|endoftext|> <s>",
             "word " * 30_000 + "x" * 5_000, "the quick brown fox jumps over the lazy dog"]
    rows = [(i, t, "en", None, None, 0.5, "f", "i") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
