"""Near vectors against all cosines."""

import numpy as np
import pytest

from pricefeed.llm.near_vectors import joined, near_vectors


def all_cosines(vectors, cosine):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    links = unit @ unit.T >= cosine
    np.fill_diagonal(links, False)
    component = np.arange(len(vectors))
    while True:
        least = np.minimum(component, np.where(links, component, len(vectors)).min(axis=1))
        if (least == component).all():
            return {n: (int(links[n].sum()), int(component[n])) for n in range(len(vectors))}
        component = least


@pytest.mark.parametrize("kind", ["float", "double"])
def test_clusters_copies_and_borderline_pairs(spark, kind):
    random = np.random.default_rng(5)
    centres = np.repeat(random.normal(size=(40, 40)), 10, axis=0)
    vectors = centres + random.normal(size=centres.shape) * random.choice([0, 0.2, 0.33, 0.5], len(centres))[:, None]
    vectors = random.permutation(np.concatenate([vectors, vectors[:50], vectors[:30] * 8])).astype(np.float32)
    rows = spark.createDataFrame([(n, vector.tolist()) for n, vector in enumerate(vectors)], f"vec_id long, embedding array<{kind}>")
    found = {row.vec_id: (row.n_links, row.component_id) for row in near_vectors(rows, pack=90).collect()}
    assert found == all_cosines(vectors, 0.9)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1e300, 0.0]), (3, [1.0, 0.6]), (3, [1.0, 0.6]), (4, [1.0]), (5, None), (6, []), (7, [0.0, 0.0]), (8, [nan, 1.0]), (9, [inf, 1.0]), (10, [None, 1.0]), (None, [1.0, 0.0]), (11, [1.0, 0.3])]
    vectors = spark.createDataFrame([(*row, 7) for row in rows], "vec_id long, embedding array<double>, id long")
    found = sorted((tuple(row) for row in near_vectors(vectors).collect()), key=str)
    alone = [(n, 0, n, True) for n in (4, 5, 6, 7, 8, 9, 10)]
    assert found == sorted([(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (3, 2, 1, False), (11, 4, 1, False), (None, 0, None, True), *alone], key=str)
    assert near_vectors(vectors.limit(0)).count() == 0


def test_labels_reach_along_paths():
    links = np.eye(5, dtype=bool) | np.eye(5, k=1, dtype=bool)
    a, b = joined(np.array([9, 8, 7, 6, 5]), np.array([14, 13, 12, 11, 10]), links)
    assert set(a) | set(b) == {5}
