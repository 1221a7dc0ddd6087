import pytest


@pytest.fixture(scope="module")
def docs_of(spark):
    """Builds a documents table from (doc_id, text) pairs, spread over a few partitions."""
    def build(rows, partitions=3):
        rows = [(i, t, "en", "s", None) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(
            partitions)
    return build
