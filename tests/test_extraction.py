import json

from pyspark.sql import functions as F

from slidewatch.operators.extraction import (
    extract_records, extraction_budget, extraction_prompts, parse_replies, quarantine_replies,
)
from slidewatch.schemas import ARTICLE_SCHEMA

GOOD = json.dumps({"landslide_report": "yes", "source_name": "S", "locations": [{"nearby": ""}, {"nearby": "x"}]})


def replies(spark):
    rows = [
        (1, GOOD, None), (2, "  " + GOOD + "\n", None), (3, "```json\n" + GOOD + "\n```", None),
        (4, "{'landslide_report': 'yes'}", None), (5, GOOD[:-5], None), (6, "", None), (7, None, "timeout"),
        (8, GOOD + " trailing", None), (9, json.dumps({"landslide_report": 5, "locations": "x"}), None),
        (10, json.dumps({"landslide_report": "Yes", "locations": [1]}), None), (11, "[1, 2]", None),
        (12, GOOD, "quota"),
    ]
    return spark.createDataFrame(rows, "reply_id long, reply string, error string").withColumn(
        "article_url", F.lit("u"))


def test_parse_replies_strictness(spark):
    got = {r.reply_id: (r.valid, r.landslide_report, r.n_locations) for r in parse_replies(replies(spark)).collect()}
    assert got[1] == (True, "yes", 2) and got[2] == (True, "yes", 2)
    for bad in (3, 4, 5, 6, 7, 8, 11, 12):
        assert got[bad] == (False, None, None), bad
    assert got[9] == (True, None, None)
    assert got[10] == (True, "Yes", 1)


def test_quarantine_reasons(spark):
    got = {r.reply_id: r.reason for r in quarantine_replies(replies(spark)).collect()}
    assert got == {1: None, 2: None, 3: "fenced", 4: "not_json", 5: "not_json", 6: "empty", 7: "call_error",
                   8: "not_json", 9: "bad_shape", 10: "bad_shape", 11: "not_json", 12: "call_error"}


def articles(spark, rows):
    return spark.createDataFrame([(l, "t", "p", "s", c, None) for l, c in rows], ARTICLE_SCHEMA)


def test_budget_law_with_repeats_at_boundary(spark):
    a = articles(spark, [("b", "x"), ("a", "x"), ("b", "x"), ("b", "x"), ("c", None), ("d", ""), ("e", " ")])
    for n in (0, 1, 2, 3, 10):
        got = [(r.link, r.selected) for r in extraction_budget(a, n).collect()]
        assert len(got) == 5
        assert sum(s for _, s in got) == min(n, 5)
    got = sorted((r.link, r.selected) for r in extraction_budget(a, 2).collect())
    assert got == [("a", True), ("b", False), ("b", False), ("b", True), ("e", False)]


class FlakyModel:
    def generate(self, prompt):
        if "boom" in prompt:
            raise RuntimeError("model failed")
        return '{"landslide_report": "no", "locations": []}'


def test_model_calls_isolate_failures(spark):
    a = articles(spark, [("a", "fine text"), ("b", "boom"), ("c", None)])
    prompts = extraction_prompts(a)
    out = {r.link: (r.reply, r.error) for r in extract_records(prompts, FlakyModel, "fake").collect()}
    assert set(out) == {"a", "b"}
    assert out["a"][1] is None and out["a"][0].startswith("{")
    assert out["b"][0] is None and "model failed" in out["b"][1]
