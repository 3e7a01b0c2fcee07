import pytest

LONG = "Anna met two old friends near the harbour and they talked about ships. "


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls in every column, empty, blank, short and long texts, repeated rows and a clashing column."""
    rows = [(1, "", "en", 1), (2, None, None, 2), (None, "a b", "en", 3), (4, " \n\t ", None, None),
            (5, LONG * 30, "en", 5), (5, LONG * 30, "en", 5), (6, "x" * 70_000, "de", 6),
            (7, "Ünï <|endoftext|> côdé mix\x1cend ΑΣ 123 it's", "fr", 7), (8, LONG * 2000, "en", 8)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
