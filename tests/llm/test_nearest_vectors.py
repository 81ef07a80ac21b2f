"""Vector search against all inner products, on small made-up vectors."""

import numpy as np
import pytest

from cellflow.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, leaf int"


def made(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)


def truth(rows, query, k):
    """The nearest by comparing with every vector in double precision."""
    own = np.array(dict(rows)[query], np.float32).astype(float)
    scores = {i: float((own * np.array(v, np.float32).astype(float)).sum()) for i, v in rows if i != query}
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]


def found(frame, query):
    return [(r.vec_id, r.score) for r in frame if r.query_id == query]


def test_one_leaf_is_searched_exactly(spark):
    random = np.random.default_rng(1)
    rows = [(i, (random.standard_normal(5) * (i % 4 + 1)).tolist()) for i in range(90)]
    rows += [(100 + i, rows[3][1]) for i in range(40)]                       # copies of one vector
    odd = [(200, None), (201, [0.0] * 5), (202, [1.0, None, 1.0, 1.0, 1.0]), (203, [float("nan")] * 5),
           (204, [float("inf")] * 5), (205, [9.0]), (None, [9.0] * 5), rows[0]]
    table = made(spark, rows + odd)
    got = nearest_vectors(table, table.where("vec_id % 3 = 0 or vec_id > 198"), k=7).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in got} == {i for i, _ in rows if i % 3 == 0}
    for query in (0, 3, 33, 102, 138):
        want = truth(rows, query, 7)
        assert [i for i, _ in found(got, query)] == [i for i, _ in want]
        assert [s for _, s in found(got, query)] == pytest.approx([s for _, s in want], abs=1e-12)
    assert [r["rank"] for r in got if r.query_id == 3] == list(range(1, 8))


def test_few_and_no_vectors(spark):
    table = made(spark, [(1, [1.0, 0.0]), (2, [1.0, 1.0])])
    assert [(r.query_id, r.vec_id) for r in nearest_vectors(table, table.where("vec_id = 1")).collect()] == [(1, 2)]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
    assert nearest_vectors(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("lengths", [1.0, 3.0])
def test_a_forest_finds_nine_of_ten_neighbours(spark, lengths):
    random = np.random.default_rng(2)
    centres = random.standard_normal((30, 16))
    vectors = centres[random.integers(0, 30, 4000)] + 0.6 * random.standard_normal((4000, 16))
    vectors *= random.uniform(1, lengths, 4000)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = made(spark, rows)
    got = nearest_vectors(table, table.where("vec_id % 50 = 0"), k=10, leaf=128).collect()
    share = [len({i for i, _ in truth(rows, q, 10)} & {i for i, _ in found(got, q)}) / 10 for q in range(0, 4000, 50)]
    assert len(got) == 800 and np.mean(share) >= 0.9
