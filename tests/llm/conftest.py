import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size int, key string"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bcdfglmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up texts with odd rows: nulls, blanks, copies, repeated ids, a very long word and clashing columns."""
    base = words(300, 1)
    texts = [(i, words(60 + i, 100 + i)) for i in range(1, 30)]
    texts += [(40, base), (41, base), (42, base.replace(" ", "  ", 3) + " end"), (43, base[:900] + words(150, 2)),
              (50, None), (51, ""), (52, " \n\t "), (53, "one two"), (54, "One TWO"), (55, "x" * 5000), (56, "naïve 😀\tword"),
              (57, words(20, 7)), (57, words(20, 8)), (None, words(20, 9)), (58, base), (58, base)]
    rows = [(i, t, ("en", None)[n % 7 == 0], ("a", "b", None)[n % 3], n, "k") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
