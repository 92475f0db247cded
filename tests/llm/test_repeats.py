import hashlib
import random

import numpy as np

from slidewatch.llm import repeats


def expected(texts):
    owners = {}
    data = [(t or "").encode() for t in texts]
    for i, d in enumerate(data):
        for at in range(len(d) - 49):
            owners.setdefault(d[at:at + 50], i)
    rows = {}
    for i, d in enumerate(data):
        removed = np.zeros(len(d) + 2, bool)
        for at in range(len(d) - 49):
            if owners[d[at:at + 50]] < i:
                removed[at + 1:at + 51] = True
        kept = bytes(b for b, gone in zip(d, removed[1:]) if not gone)
        rows[i] = (len(d), int(removed.sum()), int((np.diff(removed.astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return rows


def texts():
    rng = random.Random(12)
    words = ["river ", "hill ", "é", "a", "b", "the ", "rain\n", "De "]
    passages = ["".join(rng.choices(words, k=rng.randrange(10, 80))) for _ in range(12)]
    found = [None, "", "short", "x" * 49, "x" * 50, "x" * 51, "y" * 400, "y" * 90, "De " * 300, "De " * 200 + "end", "ab" * 100, "q" + "ab" * 60]
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            part = rng.choice(passages)
            at = rng.randrange(len(part))
            parts += ["".join(rng.choices(words, k=rng.randrange(20))), rng.choice([part, part[at:], part[:at], part[:at] + "#" + part[at:]])]
        found.append("".join(parts))
    return found + found[20:40]


def test_common_prefixes_equal_those_of_sorted_suffixes():
    rng = np.random.default_rng(3)
    for size, kinds in ((1, 2), (40, 1), (500, 2), (3000, 4)):
        text = rng.integers(1, 1 + kinds, size).astype(np.uint8)
        text = np.concatenate([text, text[:size // 2], [255]]).astype(np.uint8)
        order = repeats.suffix_order(text)
        common = repeats.common_prefixes(text[order - 1])
        suffixes = [text[i:].tobytes() for i in order]
        for i in range(1, len(order)):
            a, b = suffixes[i - 1], suffixes[i]
            same = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert common[i] == min(same, 50)


def test_report_equals_brute_force(spark, tmp_path, monkeypatch):
    rows = texts()
    spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    for limit in (repeats.SHARD_BYTES, 5000):  # in one shard and in several
        monkeypatch.setattr(repeats, "SHARD_BYTES", limit)
        got = {r.doc_id: tuple(r)[1:] for r in repeats.repeated_text_report(spark, str(tmp_path)).collect()}
        want = expected(rows)
        assert {i: r for i, r in got.items() if r != want[i]} == {} and len(got) == len(rows)


def test_a_passage_that_very_many_documents_share_is_dealt_out(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    passage = "The river rose above its banks after a week of heavy rain, and the road was closed."
    rows = ["".join(rng.choices("abcdefgh ", k=60)) + passage + "".join(rng.choices("abcdefgh ", k=60)) for _ in range(600)]
    rows += rows[:20] + texts()
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(repeats, "KEY_BYTES", 8000)
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    for shards in (1, 3):
        sizes = {}
        for row in repeats.sent_pieces(docs, shards).where(f"shard >= 0 and shard < {shards}").collect():
            for key, grams in zip(repeats._unpacked_numbers(row.key).tolist(), repeats._unpacked_numbers(row.grams).tolist()):
                sizes[key] = sizes.get(key, 0) + grams + 49
        assert 0 < max(sizes.values()) <= 8000
    for limit, key_bytes in ((repeats.SHARD_BYTES, 8000), (5000, 8000), (5000, 0)):  # with 0, every key is dealt out
        monkeypatch.setattr(repeats, "SHARD_BYTES", limit)
        monkeypatch.setattr(repeats, "KEY_BYTES", key_bytes)
        got = {r.doc_id: tuple(r)[1:] for r in repeats.repeated_text_report(spark, str(tmp_path)).collect()}
        assert got == expected(rows)
    none = repeats.Pieces.joined([])
    assert len(repeats._rejoined(none).key) == 0


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert repeats.repeated_text_report(spark, str(tmp_path)).count() == 0
