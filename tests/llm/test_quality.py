import zlib

import numpy as np

from slidewatch.llm import quality


def test_network_learns_and_its_probabilities_are_honest():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, quality.SIZE))
    chance = 1 / (1 + np.exp(-3 * np.abs(features[:, 0]) - 3 * features[:, 2] + 2))
    labels = (rng.random(6000) < chance).astype(int)
    net = quality.Network.fitted(features[:5000], labels[:5000])
    scores = net.scores(features[5000:])
    assert ((scores > 0.5) == (chance[5000:] > 0.5)).mean() > 0.8
    high = scores > 0.7
    assert abs(scores[high].mean() - labels[5000:][high].mean()) < 0.12


def test_network_with_one_class_or_no_rows():
    rows = np.ones((5, quality.SIZE))
    assert quality.Network.fitted(rows, np.ones(5, int)).scores(rows).min() > 0.99
    assert quality.Network.fitted(rows, np.zeros(5, int)).scores(rows).max() < 0.01
    assert (quality.Network.fitted(rows[:0], np.zeros(0, int)).scores(rows) == 0.5).all()


def test_report_tells_shouting_from_prose_on_documents_kept_aside(spark, tmp_path):
    rng = np.random.default_rng(1)
    words = ["river", "hill", "rain", "road", "town", "slope", "after", "the", "a", "of"]
    docs, labels = [(10_000, None, 1, 5.0), (10_001, "", 1, 5.0)], [(10_000, 1), (10_001, None), (77_777, 0)]
    for i in range(600):
        text = " ".join(rng.choice(words, rng.integers(5, 60)))
        docs.append((i, text if i % 3 else text.upper().replace(" ", "!! "), 1, 5.0))
        labels.append((i, int(i % 3 > 0)))
    spark.createDataFrame(docs, "doc_id long, text string, features int, score double").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = {r.doc_id: r for r in quality.quality_report(spark, str(tmp_path)).collect()}
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows.values())
    aside = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert [i for i in range(600) if rows[i].held_out] == aside
    assert np.mean([rows[i].predicted == int(i % 3 > 0) for i in aside]) > 0.97
    full = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert quality.scored(full, spark.read.parquet(str(tmp_path / "labels.parquet"))).columns == ["doc_id", "text", "features", "score"]
    assert quality.scored(full.where("false"), spark.read.parquet(str(tmp_path / "labels.parquet"))).count() == 0
