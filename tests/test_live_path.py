"""Stages that call outside services, with made-up clients, and the tables written between them."""

import json
import time

from pyspark.sql import functions as F

from slidewatch.operators.extraction import extract_records
from slidewatch.operators.geocode import replies_from_fetches, reply_per_query
from slidewatch.operators.pages import main_text_of, paragraph_text_of, with_article_text
from slidewatch.sources.fetch import fetch


class EchoModel:
    def generate(self, prompt):
        return prompt.upper()


class OnePlaceGeocoder:
    def get(self, url):
        if "nowhere" in url:
            raise TimeoutError("no answer")
        items = [{"position": {"lat": 1.5, "lng": 2.5}, "scoring": {"queryScore": 0.8}}]
        return {"status": 200, "final_url": url, "body": json.dumps({"items": items})}


def test_model_calls_are_spread_after_a_limit_and_paced(spark):
    prompts = spark.range(40).select(F.col("id").cast("string").alias("link"), F.lit("p").alias("prompt")).orderBy("link").limit(12)
    calls = extract_records(prompts, EchoModel, "echo", partitions=4)
    assert calls.withColumn("task", F.spark_partition_id()).select("task").distinct().count() > 1
    start = time.monotonic()
    rows = extract_records(prompts, EchoModel, "echo", partitions=1, max_per_second=10).collect()
    assert len(rows) == 12 and {r.reply for r in rows} == {"P"}
    assert time.monotonic() - start >= 1.1


def test_fetched_geocoder_answers_serve_as_replies(spark):
    requests = spark.createDataFrame([("kelum", "https://geo.example/?q=kelum"), ("nowhere", "https://geo.example/?q=nowhere")], "query string, url string")
    replies = replies_from_fetches(requests, fetch(requests, OnePlaceGeocoder))
    found = [(r["query"], r.geocode_status, r.lat, r.lon) for r in reply_per_query(replies).collect()]
    assert found == [("kelum", "ok", 1.5, 2.5)]


def test_article_text_is_the_main_body_or_else_the_paragraphs(spark):
    bodies = [
        (1, "<body><nav><p>Menu</p></nav><article><p>Slope &amp; road\ngave way.</p></article></body>"),
        (2, "<body><nav><p>Only &lt;here&gt;\nfound</p></nav></body>"),
        (3, ""),
        (4, None),
    ]
    pages = spark.createDataFrame(bodies, "id int, body string")
    rows = with_article_text(pages).select(
        "*", main_text_of(F.col("body")).alias("main"), paragraph_text_of(F.col("body")).alias("paragraphs")).orderBy("id").collect()
    assert [r.text_source for r in rows] == ["main", "paragraphs", "paragraphs", None]
    assert [r.contents for r in rows] == [r.main if r.main is not None else r.paragraphs for r in rows]
    assert rows[0].contents == "Slope & road gave way." and rows[1].contents == " Only <here> found"
