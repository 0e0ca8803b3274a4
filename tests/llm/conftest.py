import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table from (doc_id, text) pairs."""

    def build(rows):
        full = [(i, t, "en", "web", len(t) if t is not None else None) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return build
