"""Vector operators against brute force over made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from melodex.llm import neighbours, vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def data(spark):
    rnd = np.random.default_rng(1)
    base = rnd.normal(size=(120, 32))
    near = base[:40].repeat(4, axis=0) + rnd.normal(size=(160, 32)) * 0.1
    x = np.concatenate([base, near, base[:10], base[:1].repeat(30, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [None, [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] + [1.0] * 31]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    return spark.createDataFrame(rows, SCHEMA), unit @ unit.T


def test_links_equal_brute_force(spark, data):
    df, cosines = data
    got = {r.vec_id: r for r in vectors.similar_vectors(df).collect()}
    linked = cosines >= 0.95
    group = np.arange(len(linked))
    for _ in range(len(linked)):
        group = np.where(linked, group[None, :], len(linked)).min(axis=1)
    for i in range(len(linked)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum() - 1, group[i], group[i] == i)
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(1000, 1005))
    assert vectors.similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbours_find_nine_of_ten(spark, data):
    df, cosines = data
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0, k=5, centroids=8).collect()
    hits = total = 0
    for q in range(0, len(cosines), 10):
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(cosines[q, r.vec_id], abs=1e-12) for r in mine)
        best = sorted((-round(c, 12), i) for i, c in enumerate(cosines[q]) if i != q)[:5]
        hits += len({i for _, i in best} & {r.vec_id for r in mine})
        total += 5
    assert hits >= 0.9 * total and len({r.query_id for r in found}) == total // 5
    assert neighbours.nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_longer_vectors_get_the_tables_they_need(spark):
    needed = [vectors.tables_needed(n, 0.95, 2, 7, 1 / 50_000) for n in (64, 384, 1024)]
    assert needed[0] == 6 < needed[1] <= needed[2]
    for n, tables in zip((64, 384, 1024), needed):
        assert vectors.missed_share(n, 0.95, 2, 8) ** tables < 1 / 25_000
    rows = [(i, [float((i // 2 * 7 + j * j) % 11 - 5) + i % 2 / 100 for j in range(n)]) for i, n in enumerate([384, 384, 64, 64, 3, 3, 1, 1])]
    got = vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (1, i // 2 * 2) for i in range(8)}
