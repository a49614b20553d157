import pytest


@pytest.fixture
def docs(spark):
    """Makes a documents table, with further columns whose names operators use themselves."""
    def make(texts, start=0):
        rows = [(i, t, "en", "a", None, "x", "y") for i, t in enumerate(texts, start)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, dropped string, score string")
    return make
