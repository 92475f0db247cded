import random
import re

from slidewatch.llm import near_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def families():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n\t", "one two", "One  two", "one two three", "a\x00b", "a b", "x\xa0y z", "É é"]
    for size in (1, 2, 5, 60):
        for _ in range(4):
            base = rng.choices(words, k=rng.randrange(40, 160))
            for _ in range(size):
                copy = list(base)
                for _ in range(rng.randrange(5)):
                    copy[rng.randrange(len(copy))] = rng.choice(words)
                texts.append(" ".join(copy) if rng.random() < 0.8 else "\n".join(copy).upper())
    rng.shuffle(texts)
    return texts


def test_groups_equal_comparing_all_pairs(spark, tmp_path, monkeypatch):
    texts = families()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for limit in (near_copies.GROUP_SHINGLES, 1500):  # groups whole, and split into blocks
        monkeypatch.setattr(near_copies, "GROUP_SHINGLES", limit)
        rows = near_copies.near_copy_report(spark, str(tmp_path)).collect()
        assert len(rows) == len(texts)
        assert {r.doc_id: tuple(r)[1:] for r in rows} == expected(texts)


def test_removal_keeps_one_of_each_group_and_all_columns(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(4, text, 1), (2, text + " end", 2), (3, "other", 3), (None, text, 4), (5, None, 5)], "doc_id long, text string, component int")
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.component for r in kept.collect()) == [2, 3, 4, 5]
    assert near_copies.without_near_copies(docs.where("false")).count() == 0


def test_long_words_of_a_regular_pattern_differ(spark):
    """Texts of two words each that only a sum of powers takes for the same."""
    flips = ["ab"[bin(i).count("1") % 2] for i in range(2048)]
    words = "".join(flips), "".join("ba"["ab".index(c)] for c in flips)
    docs = spark.createDataFrame([(i, w + " end") for i, w in enumerate(words)], "doc_id long, text string")
    assert {r.component_id for r in near_copies.near_copy_groups(docs).collect()} == {0, 1}


def test_repeated_ids_lose_no_text_that_stands_alone(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text), (2, text), (2, "all alone"), (3, text), (3, text)], "doc_id long, text string")
    assert sorted(r.text for r in near_copies.without_near_copies(docs).collect()) == sorted([text, text, "all alone"])
