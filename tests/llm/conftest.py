import random

import pytest

# Invented syllables; all texts of these tests are made up.
SYLLABLES = "ba ko ri tes mun la vor shi den pau lek to".split()


@pytest.fixture
def words():
    """A function that makes n random words, the same ones for the same seed."""

    def make(n, seed=0):
        rng = random.Random(seed)
        return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]

    return make


@pytest.fixture
def docs(spark):
    """A function that makes a documents table, with columns whose names operators use themselves."""

    def make(texts):
        rows = [(i, t, None if i % 5 == 4 else "en", float(i), i % 3, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, n long, key string").repartition(3)

    return make


ODD = [None, "", " \n\t ", "one", "one two three four", "é ß 日本", "\n\n", "one"]


@pytest.fixture
def odd():
    """Null, empty, blank, short and repeated texts."""
    return list(ODD)
