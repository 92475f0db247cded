import numpy as np

from slidewatch.llm import near_vectors


def expected(rows):
    good = {i: np.array(v, float) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    near = {i: {j for j, w in good.items() if j != i and len(v) == len(w) and v @ w / (np.linalg.norm(v) * np.linalg.norm(w)) >= 0.95} for i, v in good.items()}
    out = {}
    for i in {i for i, _ in rows if i is not None}:
        seen, todo = {i}, [i]
        while todo:
            more = near.get(todo.pop(), set()) - seen
            seen |= more
            todo += more
        out[i] = (len(near.get(i, ())), min(seen), min(seen) == i)
    return out


def test_groups_equal_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 40)
    monkeypatch.setattr(near_vectors, "PART_ROWS", 16)
    monkeypatch.setattr(near_vectors, "FAN", 3)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 12))
    vectors = centres[rng.integers(0, 40, 900)] + rng.normal(size=(900, 12)) * rng.choice([0.05, 0.25, 1.0], 900)[:, None]
    vectors[600:660] = vectors[600]  # copies
    vectors[700:710] = vectors[700] * np.arange(1, 11)[:, None]  # one direction, many lengths
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    rows += [(1000, None), (1001, [0.0] * 12), (1002, [1.0, None]), (1003, [float("nan"), 1.0]), (1004, []), (1005, [1.0, 0.0]), (1006, [2.0, 0.1]),
             (1007, [0.0, -3.0]), (1008, [-0.0, -1.0]), (1009, [5.0]), (1010, [-5.0]), (None, [1.0, 0.0])]
    # a column of the given table may have the name of one made on the way
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + rows[:30]], "vec_id long, embedding array<float>, copies string")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vector_report(spark, str(tmp_path)).collect()}
    assert got == expected(rows)


def test_far_intervals_are_left_out(spark):
    ends = [(b, [b / 4.0] + [0.0] * 7, [b / 4.0 + 0.2] + [0.0] * 7) for b in range(40)]
    blocks = spark.createDataFrame(ends, "block long, low array<double>, high array<double>")
    got = {(r.one, r.two) for r in near_vectors.near_intervals(blocks, 40, 0.35).collect()}
    assert got == {(a, b) for a in range(40) for b in range(a, 40) if (b - a) / 4 - 0.2 <= 0.35}


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert near_vectors.near_vector_report(spark, str(tmp_path)).count() == 0
