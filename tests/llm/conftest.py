import pytest

DOCUMENTS = "doc_id long, text string, lang string, fp string, component string"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, numbered from 0, with columns whose names operators use too."""
    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in zip(ids, texts)], DOCUMENTS)
    return make
