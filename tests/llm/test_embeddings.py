import numpy as np
import pytest

from tradelens.llm.embeddings import distinct_vectors, embedding_groups, linked_vectors

SCHEMA = "vec_id long, embedding array<double>, node string"


def expected(rows, min_cosine=0.9):
    usable = {
        i: np.array(v) / np.linalg.norm(v)
        for i, v, _ in rows
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    }
    near = {
        i: {j for j in usable if j != i and len(usable[i]) == len(usable[j]) and usable[i] @ usable[j] >= min_cosine}
        for i in usable
    }
    found = set()
    for i, _, _ in rows:
        reached, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        found.add((i, len(near.get(i, ())), min(reached), min(reached) == i))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 8))
    rows = [(i, (centres[i % 20] + rng.normal(size=8) * 0.25).tolist(), "x") for i in range(300)]
    rows += [(i, rows[7][1], None) for i in range(300, 340)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, 0.0], [2.0, 0.0]]
    return rows + [(400 + i, vector, "x") for i, vector in enumerate(odd)]


@pytest.mark.parametrize("options", [{}, {"cell_rows": 40, "block_rows": 16}])
def test_groups_equal_brute_force(spark, rows, options):
    found = embedding_groups(spark.createDataFrame(rows, SCHEMA), **options).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows)


def test_empty_table(spark):
    assert embedding_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_are_compared_once(spark):
    """Eight near vectors in many blocks: every vector's links add up to the other seven, so no pair is met twice."""
    rows = [(i, [10.0, float(i), 1.0]) for i in range(8)] + [(8, [0.0, 0.0, -1.0])]
    nodes = distinct_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = linked_vectors(nodes, 0.5, cell_rows=3, block_rows=2).where("b is null").groupBy("a").sum("links").collect()
    assert [r[1] for r in found] == [7] * 8


def test_null_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0]), (5, [1.0, 0.1]), (5, [1.0, 0.1]), (3, [0.0, 1.0]), (None, [-1.0, 0.0]), (None, None)]
    found = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 2, 5, True), (5, 2, 5, True), (5, 2, 5, True), (3, 0, 3, True), (None, 0, None, True), (None, 0, None, True)], key=str
    )
