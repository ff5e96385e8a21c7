import pytest


@pytest.fixture()
def texts(spark):
    """Turn texts into a table of documents, numbered from 0, with columns that clash with working names."""

    def build(values):
        rows = [(i, value, "en", "web", i) for i, value in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id long, text string, label string, _digest string, n long")

    return build
