import pytest

# Made up for the tests: texts with odd content, copies and a repeated row, beside a clashing column.
LONG = " ".join(f"word{i}" for i in range(3000))
TEXTS = [None, "", "  \n ", "The quick brown fox jumps over the lazy dog today", "The quick brown fox jumps over the lazy dog today", LONG, LONG + " end", "12 34 !?", "Ärger über Öl <|endoftext|> 🙂 x"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 3}" if i else None, 7.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, source string, score double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
