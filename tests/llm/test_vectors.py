"""Vector searches against brute force over all pairs."""

import numpy as np
import pytest

from sparkfit.llm.hard_negatives import hard_negatives
from sparkfit.llm.vector_search import nearest
from tests.llm.conftest import same_rows

VECTORS = "vec_id long, embedding array<float>, label int, vector string, id int"


def usable(rows, scale, labelled=False):
    """(id, whole-number vector, label) of the rows that take part."""
    return [(i, np.floor(scale * np.array(v, np.float32).astype(float)), label) for i, v, label, *_ in rows
            if i is not None and v is not None and None not in v and np.isfinite(v).all() and not (labelled and label is None)]


def dot(a, b):
    n = min(len(a), len(b))
    return int(a[:n] @ b[:n])


def made_up_vectors():
    """Random vectors, many copies of one, negated ones, and rows that cannot be used; all made up for the tests."""
    rng = np.random.default_rng(3)
    centre = rng.normal(size=12)
    vectors = [rng.normal(size=12) * 0.3 + (i % 3) * 0.1 * centre for i in range(260)] + [centre] * 90 + [-centre, centre * 0] * 4
    rows = [(i, [float(x) for x in np.float32(v)], int(rng.integers(0, 4)), "x", i % 5) for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 12, [float("nan")] + [0.5] * 11, [float("inf")] * 12, [1.0, 2.0], [1.5] * 14]
    rows += [(1000 + 10 * i, v, i % 2, None, None) for i, v in enumerate(odd)]
    return [*rows, (None, rows[0][1], 1, "x", 1), (1100, rows[5][1], None, "x", 1)]


@pytest.fixture(scope="module", params=["odd", "few", "empty", "small"])
def vectors(request, spark, small):
    if request.param == "small":
        rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
        return rows, spark.read.parquet(f"{small}/embeddings.parquet")
    rows = made_up_vectors()[:{"odd": 999, "few": 4, "empty": 0}[request.param]]
    return rows, spark.createDataFrame(rows, VECTORS)


def test_nearest_agrees_with_all_pairs(vectors):
    rows, df = vectors
    known, expected = usable(rows, 1024), []
    for i, v, _ in known:
        if i % 10 == 0:
            others = sorted((-dot(v, w), j) for j, w, _ in known if j != i)[:7]
            expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(others, 1)]
    same_rows(nearest(df, df.where("vec_id % 10 = 0"), k=7), expected)


@pytest.mark.parametrize("closeness", [(80, 100), (99, 100), (0, 1)])
def test_hard_negatives_agree_with_all_pairs(vectors, closeness):
    rows, df = vectors
    known, expected = usable(rows, 256, labelled=True), []
    for i, v, label in known:
        if i % 10:
            continue
        scored = sorted((-dot(v, w), j, other) for j, w, other in known if j != i)
        for p, like, _ in [s for s in scored if s[2] == label][:3]:
            close = [(s, j) for s, j, other in scored if other != label and closeness[0] * -p <= closeness[1] * -s <= closeness[1] * -p]
            expected += [(i, like, rank, j, -p, -s) for rank, (s, j) in enumerate(close[:4], 1)]
    same_rows(hard_negatives(df, df.where("vec_id % 10 = 0"), 3, 4, closeness), expected)
