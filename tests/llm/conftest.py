import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with columns whose names clash with results."""
    def build(rows):
        return spark.createDataFrame([(i, t, "x", 7, None) for i, t in rows],
                                     "doc_id long, text string, items string, n_words int, score double")
    return build
