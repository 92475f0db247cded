import hashlib
import random
import re

from slidewatch.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# All addresses and numbers here are made up for the tests.
SAMPLES = [
    None, "", "plain", "é mail a.b@c.example.com, a@b@c.d x@y.z_q@r.s", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "4111 1111-1111 1111 and 4111111111111112",
    "+1 (743) 555-3824 +49.30-1234567) +1 2", "1 2 " * 4000, "a." * 3000 + "b@c." + "d." * 3000 + "e", "9" * 20000, "5" + " 0" * 11,
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(len(p.lstrip("0")) < 4 and int(p[-9:]) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def expected(text):
    found = [(m.start(), order, kind, m.end()) for order, (kind, pattern) in enumerate(PATTERNS.items()) for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_report_equals_the_plain_patterns(spark, tmp_path):
    rng = random.Random(6)
    parts = ["a", "b.c", "@", ".", "12", "255", "4111111111111111", "+1", " ", "-", "(", "é", "%", "555", "0", "\n"]
    texts = SAMPLES + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in personal_data.personal_data_report(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        spans, row = expected(text), rows[doc_id]
        assert [s for s in row.spans.split(",") if s and not s.startswith("term")] == spans, text
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in spans) for k in PATTERNS]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_words_that_reveal_an_address_are_marked_everywhere(spark):
    rows = [(i, f"common words {i} and more common words") for i in range(200)]
    rows += [(200, "common Write to Ferdinand at f@example.com today"), (201, "today ask ferdinand: f@example.com or more"), (202, "Only FERDINAND was there"),
             (203, None), (204, "")]
    found = personal_data.with_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in personal_data.sanitised(found).collect()}
    assert texts[200] == "common Write to [term] at [email] [term]"  # only documents with the address say today
    assert texts[202] == "Only [term] was there"
    assert texts[5] == rows[5][1] and texts[203] is None and texts[204] == ""


def test_two_contexts_are_enough_for_every_word(spark):
    names = ["name" + "".join(chr(97 + int(d)) for d in str(i)) for i in range(3000)]
    rows = [(2 * i + k, f"{side} with {name} at {name[4:]}@example.com {side} more") for i, name in enumerate(names) for k, side in enumerate(("here", "there"))]
    found = personal_data.revealing_words(spark.createDataFrame(rows, "doc_id long, text string"))
    words = {word for row in found.collect() for word in row.words}
    assert set(names) - words == set()


def test_words_at_the_ends_of_a_text_count(spark):
    rows = [(i, f"common words {i} and more common words") for i in range(200)]
    rows += [(200, "Ferdinand f@example.com"), (201, "Ferdinand f@example.com and more"), (202, "g@example.com Gertrud"), (203, "more g@example.com Gertrud")]
    found = personal_data.with_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in personal_data.sanitised(found).collect()}
    assert [texts[i] for i in (200, 201, 202, 203)] == ["[term] [email]", "[term] [email] and more", "[email] [term]", "more [email] [term]"]


def test_a_name_far_from_its_address_is_marked(spark):
    filler = "common words and more common words " * 10
    rows = [(i, f"{filler}{i}") for i in range(200)]
    rows += [(200, f"Ferdinand {filler}more f@example.com"), (201, f"Ferdinand {filler}words f@example.com")]
    found = personal_data.with_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in personal_data.sanitised(found).collect()}
    assert texts[200] == f"[term] {filler}more [email]" and texts[201] == f"[term] {filler}words [email]"
    assert texts[5] == rows[5][1]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert personal_data.personal_data_report(spark, str(tmp_path)).count() == 0
