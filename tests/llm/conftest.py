import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Made-up documents with copies, near copies, shared passages, runs, and odd rows."""
    rnd = random.Random(3)
    words = lambda n: [f"w{rnd.randrange(4000)}" for _ in range(n)]
    base = [words(120) for _ in range(12)]
    out = []
    for i in range(150):
        t = list(rnd.choice(base))
        kind = i % 5
        if kind == 1:
            t[rnd.randrange(len(t))] = "changed"
        elif kind == 2:
            t = words(60) + t[20:20 + rnd.randrange(5, 60)] + words(60)
        elif kind == 3:
            t = words(rnd.randrange(1, 40)) + ["same"] * rnd.randrange(60) + ["x", "y"] * rnd.randrange(30)
        elif kind == 4:
            t = words(150)
        out.append((i, "\n".join(" ".join(t[k:k + 9]) for k in range(0, len(t), 9))))
    return out + [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "One"), (905, "long " + "z" * 300_000)]


@pytest.fixture
def docs(spark, texts):
    """The documents with extra columns whose names clash with results, one row twice, and one without an id."""
    rows = [(i, t, "src%d" % (len(t or "") % 3) if i % 7 else None, "n", "w") for i, t in texts]
    rows += [rows[3], (None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string, words string").repartition(3)


@pytest.fixture
def no_docs(docs):
    return docs.where("false")
