import numpy as np

from slidewatch.llm import neighbours


def expected(rows, count):
    good = [(i, np.array(v, float)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    out = {}
    for i, query in good:
        if i % 100 == 0:
            far = sorted((float(np.sqrt(((query - v) ** 2).sum())), j) for j, v in good if j != i and len(v) == len(query))
            out[i] = [(rank + 1, j, round(d, 9)) for rank, (d, j) in enumerate(far[:count])]
    return {i: found for i, found in out.items() if found}


def test_search_equals_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 300)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 4)
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(1500)]  # few values, so many ties and copies
    rows += [(1500, None), (1600, [0.0] * 4), (1700, [1.0, None, 2.0, 0.0]), (1800, [float("nan"), 1.0, 1.0, 1.0]), (1900, [float("inf"), 1.0, 1.0, 1.0]),
             (2000, []), (2100, [1.0, 2.0]), (2101, [1.0, 3.0]), (2200, [5.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {}
    for r in neighbours.neighbour_report(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, round(r.score, 9)))
    assert got == expected(rows, neighbours.NEIGHBOURS)


def test_relaxed_search_compares_less_and_finds_most():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(4000, 8))
    order, radius = neighbours.build_tree(vectors)
    queries, ids = rng.normal(size=(50, 8)), np.full(50, -1)
    found, work = {}, {}
    for relax in (1.0, 1.5):
        search = neighbours.Search(order, vectors[order], radius, 10, relax)
        compare, work[relax] = search._compare, 0

        def counted(low, high, rows, relax=relax, compare=compare):
            work[relax] += (high - low) * len(rows)
            return compare(low, high, rows)

        search._compare = counted
        found[relax] = search.nearest(ids, queries)[1]
    exact = np.argsort(np.linalg.norm(queries[:, None] - vectors[None], axis=2), axis=1)[:, :10]
    assert (found[1.0] == exact).all()
    recall = np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found[1.5], exact)])
    assert recall >= 0.9 and work[1.5] < work[1.0] < 50 * 4000


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert neighbours.neighbour_report(spark, str(tmp_path)).count() == 0
