import pytest

#: Made-up texts for the tests: odd spaces and characters, repeats, empty and null ones.
TEXTS = [
    "The cat's hat, isn't it?  Two  spaces\tand a tab.\nNext line  wide", "", None, " ", "\n\n", "word", "a b c d",
    "Ünïcödé ß 日本語 … é", "<|endoftext|> in the middle <|endoftext|>", "x" * 5000, "don't 're 'll'd '!'s 12ab34", "▁mark ▁▁",
] + [" ".join(f"w{(i * i + j) % 97}" for i in range(300)) for j in (0, 0, 1)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Repeated ids and rows, a null id, and columns named like results."""
    rows = [(i, t, "x", 7) for i, t in enumerate(TEXTS)] + [(3, "again", "x", 7), (0, TEXTS[0], "x", 7), (None, "no id", "x", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_lines int").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, score string, n_lines int")
