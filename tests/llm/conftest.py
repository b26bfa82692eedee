import pytest

COLUMNS = "doc_id long, text string, score double, component_id long, key string, n long, kept string, sequence_id long"


@pytest.fixture
def made_documents(spark):
    """Invented rows with what real tables hold now and then: NULLs, empty and very
    long texts, repeated rows, and columns named like the operators' own."""
    texts = [
        (1, "The cat sat on the mat, and the dog lay by the door of the old house."),
        (1, "The cat sat on the mat, and the dog lay by the door of the old house."),
        (2, "the CAT sat on the mat, and the dog lay by the door of the old house."),
        (3, None),
        (4, ""),
        (5, "word " * 60_000),
        (6, "x" * 50_000),
        (7, "two words"),
        (8, " \n\t "),
        (None, "A row without an id."),
        (None, None),
    ]
    return spark.createDataFrame([(i, t, 0.5, 9, "k", 3, "no", 4) for i, t in texts], COLUMNS)


@pytest.fixture
def no_documents(made_documents):
    return made_documents.limit(0)
