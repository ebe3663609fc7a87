import pytest


@pytest.fixture()
def docs(spark):
    """Turns texts into rows of (doc_id, text) with extra columns that share names with results."""
    def make(texts, ids=None):
        rows = [(i, t, "x", -1.0) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, shard string, score double")
    return make
