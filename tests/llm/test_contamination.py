import hashlib
import random
import re
import tracemalloc

import pyarrow as pa

from slidewatch.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=13):
    doc, hit, found = words(text), set(), set()
    for item, content in items:
        test = words(content)
        for i in range(max(len(test) - window + 1, min(len(test), 1))):
            part = test[i:i + window]
            for at in range(len(doc) - len(part) + 1):
                if doc[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(doc)


def tables():
    rng = random.Random(11)
    some = ["the", "of", "And", "é1", "x", "SIX", "7", "ton"]
    items = [(i, " ".join(rng.choices(some, k=rng.choice([2, 5, 13, 14, 30])))) for i in range(12)]
    items += [(90, None), (91, ""), (92, "..."), (10, items[10][1]), (None, "the of"), (93, "zzz"), (94, items[3][1])]
    texts = [None, "", "!?", "zzz", "zzz. " * 40, "the"]
    for _ in range(60):
        parts = [" ".join(rng.choices(some, k=rng.randrange(1, 200)))]
        parts += [rng.choice(items[:12])[1].upper().replace(" ", rng.choice([", ", "\n", "-"])) for _ in range(rng.randrange(3))]
        rng.shuffle(parts)
        texts.append(" ".join(parts))
    return items, texts


def test_report_equals_brute_force(spark, tmp_path, monkeypatch):
    items, texts = tables()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for limit in (contamination.TEST_BYTES, 300):  # in one pass and in several
        monkeypatch.setattr(contamination, "TEST_BYTES", limit)
        got = {r.doc_id: tuple(r)[1:] for r in contamination.contamination_report(spark, str(tmp_path)).collect()}
        known = [(i, t) for i, t in items if i is not None]
        assert got == {i: expected(t, known) for i, t in enumerate(texts)}


def test_passages_are_as_long_as_the_texts_agree():
    item = " ".join(f"w{i}" for i in range(40))
    text = "before " + " ".join(f"W{i}" for i in range(5, 30)) + " after"
    found = contamination.TestTexts.of([(4, item)], 13).matches(pa.array([text]))
    assert found == [[{"item_id": 4, "item_word": 5, "doc_word": 1, "words": 25}]]


def test_passages_equal_brute_force():
    rng = random.Random(5)
    for _ in range(60):
        items = [(i % 4, " ".join(rng.choices("ab", k=rng.randrange(1, 25)))) for i in range(5)]
        texts = [" ".join(rng.choices("abc", weights=[5, 5, 1], k=rng.randrange(40))) for _ in range(4)]
        expect = []
        for text in texts:
            doc, found = text.split(), []
            for item, content in items:
                test = content.split()
                for i in range(len(test)):
                    for j in range(len(doc)):
                        n = 0
                        while i + n < len(test) and j + n < len(doc) and test[i + n] == doc[j + n]:
                            n += 1
                        if n >= min(4, len(test)) and not (i and j and test[i - 1] == doc[j - 1]):
                            found.append((item, i, j, n))
            expect.append(sorted(found))
        got = contamination.TestTexts.of(items, 4).matches(pa.array(texts))
        assert [sorted(tuple(m.values()) for m in text) for text in got] == expect


def test_repeats_on_both_sides_take_memory_by_their_length():
    test = contamination.TestTexts.of([(1, "0 " * 4000)], 13)
    tracemalloc.start()
    found = test.matches(pa.array(["0 " * 200_000]))[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 200_000 - 12 + 4000 - 13 and max(m["words"] for m in found) == 4000
    assert peak < 300 << 20  # all pairs of places would take over 6 GB


def test_removal_keeps_columns_and_clean_documents(spark):
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    docs = spark.createDataFrame([(1, None, "a"), (2, "x one two three four", "b"), (3, "one two", "c")], "doc_id long, text string, judged string")
    kept = contamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert contamination.remove_contaminated(docs, items.where("false")).count() == 3
    assert contamination.remove_contaminated(docs.where("false"), items).count() == 0
