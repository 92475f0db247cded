import random
import re
from collections import Counter

from slidewatch.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    count = {w: n for w, n in Counter(w for t in lower for w in re.findall(r"[a-zÀ-ÿ]+", t)).items() if len(w) >= 5 and n >= 3}
    close = {w: [v for v in count if near(v, w)] for w in count}
    form = {w: min(c, key=lambda v: (-count[v], v)) for w, c in close.items() if c}
    form = {w: f for w, f in form.items() if count[f] >= 2 * count[w]}
    out = set()
    for w in count:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, count[w], len(close[w]), count.get(form.get(w))))
    return out


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE", 50)
    monkeypatch.setattr(spelling, "SPELLED", 64)
    rng = random.Random(5)
    # few letters, so that words have many neighbours and runs of equal letters; made up for the test
    pool = ["".join(rng.choice("abÀé") for _ in range(rng.randrange(4, 9))) for _ in range(400)] + ["aaaaa", "aaaaaa", "aaaaaaa", "Straße", "strasse"]
    texts = [" ,-1\n"[rng.randrange(5)].join(rng.choices(pool, [1 / (i + 1) for i in range(len(pool))], k=rng.randrange(300))) for _ in range(60)]
    texts += ["AAAAA Aaaaa ÀÉÀÉÀÉ", None, "", "x" * 5000 + " " + "x" * 4999, *["x" * 5000 + " " + "x" * 4999] * 3]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = [tuple(r) for r in spelling.variants(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(texts)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([(1, None), (2, "a b c")], "doc_id long, text string")).count() == 0
    assert spelling.variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
