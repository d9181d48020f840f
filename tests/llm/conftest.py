import pytest


@pytest.fixture
def texts(spark):
    """Build a documents table from texts, numbered from 1, with a column that operators do not expect."""

    def build(*rows):
        return spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows, 1)], "doc_id long, text string, start string")

    return build
