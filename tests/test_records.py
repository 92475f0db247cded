"""Records from model replies. URLs, texts and replies are made up for the test."""

import json

from pyspark.sql import functions as F
from slidewatch.plans import jobs
from slidewatch.schemas import ARTICLE_SCHEMA

PAGES = "url string, final_url string, status int, fetched_at timestamp"
REPLIES = "reply_id long, article_url string, requested_at timestamp, reply string, error string"


def typed(spark, rows, schema):
    """``rows`` with their times given as text."""
    text = spark.createDataFrame(rows, schema.replace("timestamp", "string"))
    return text.select(*[F.to_timestamp(c.split()[0]).alias(c.split()[0]) if c.endswith("timestamp") else c.split()[0] for c in schema.split(", ")])


def test_waiting_articles_get_their_record_and_all_rows_pass(spark, tmp_path):
    old = {"landslide_report": "yes", "source_name": "S", "locations": [{"village_name/town_name": "Old Village", "location": "[1, 2]"}, {}]}
    unsure = {"landslide_report": "Yes", "source_name": None, "locations": None}
    articles = [("k", "x", old), ("k2", "", unsure), ("n", None, None), ("n", "", None), ("l", "text", None), ("l", "text", None),
                ("https://p/a?utm_y=1", "text", None), ("b", " ", None), ("odd", "text", None)]
    spark.createDataFrame([(u, "t", "p", "s", text, rec) for u, text, rec in articles], ARTICLE_SCHEMA).write.parquet(str(tmp_path / "articles.parquet"))
    typed(spark, [("l", "https://p/a?utm_x=1", 200, "2024-01-01")], PAGES).write.parquet(str(tmp_path / "page_responses.parquet"))
    good = {"landslide_report": "yes", "source_name": 7, "locations": [{"village_name/town_name": "Near Kelum", "pincode": 781001}, {"village_name/town_name": 5}, "odd"]}
    replies = [(1, "https://p/a", "2024-01-01", json.dumps(good | {"landslide_report": "no"}), None), (2, "https://p/a", "2024-01-02", json.dumps(good), None),
               (3, "https://p/a", "2024-01-03", json.dumps(good)[:-3], None), (4, "https://p/a", "2024-01-04", "{}", "late"), (5, "b", "2024-01-01", "```{}```", None),
               (6, "odd", "2024-01-01", '{"landslide_report": "no", "locations": {}}', None)]
    typed(spark, replies, REPLIES).write.parquet(str(tmp_path / "model_replies.parquet"))
    got = sorted(((r.link, r.outcome, r.landslide_report, r.source_name, r.places) for r in jobs.extract_incidents(spark, str(tmp_path)).collect()), key=repr)
    new = ("ok", "yes", None, ["Kelum", "", ""])
    assert got == sorted([("k", "kept", "yes", "S", ["Old", ""]), ("k2", "kept", "Yes", None, []), ("n", "no_text", None, None, None), ("n", "no_text", None, None, None),
                          ("l", *new), ("l", *new), ("https://p/a?utm_y=1", *new), ("b", "failed", None, None, None), ("odd", "ok", "no", None, [])], key=repr)
