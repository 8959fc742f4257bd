import pytest


@pytest.fixture()
def documents(spark):
    """Makes a documents table of (doc_id, text) rows; other columns are made up and
    include names that the operators use themselves."""

    def make(texts, source="a", partitions=3):
        rows = [
            (i if isinstance(i, (int, type(None))) else None, t, "en", source if isinstance(source, str) else source[k], len(t or ""), 0, 0)
            for k, (i, t) in enumerate(texts)
        ]
        schema = "doc_id long, text string, lang string, source string, n_chars long, size long, digest long"
        return spark.createDataFrame(rows, schema).repartition(partitions)

    return make
