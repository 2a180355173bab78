"""Small tables with everything that real ones may hold."""

import pytest

from odd_rows import ROWS

@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents, with columns named like those that the operators add."""
    return spark.createDataFrame([(*r, 0, "x", 1.0) for r in ROWS],
                                 "doc_id long, text string, lang string, source string, id int, row string, score double").repartition(3)


@pytest.fixture(scope="session")
def none(docs):
    return docs.limit(0)
