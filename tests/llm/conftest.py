import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table with a clashing and an unrelated extra column."""
    def build(rows):
        return spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, score string")
    return build
