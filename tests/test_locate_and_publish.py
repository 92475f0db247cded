"""Both ways to coordinates, and publishing with an account. Places and replies are made up for the test."""

import json

import pytest

from slidewatch.operators.inventory import publish_each
from slidewatch.plans import jobs
from slidewatch.schemas import ARTICLE_SCHEMA

DATE = "Mon, 15 Jan 2024 08:00:00 GMT"
SEARCHES = "reply_id long, query string, seed_lat double, seed_lon double, radius_m int, requested_at timestamp, status int, body string"


LOCATIONS = [(None, "not_geocoded"), ("soon", "unreadable"), ("[]", "no_match"), ('{"lat": "", "lon": ""}', "no_match"), ("[1, 2]", None), ('[1, ""]', "half_location"),
             ("[91, 2]", "out_of_range"), ("[1, -180.5]", "out_of_range"), ('[-90, "180"]', None)]


def test_every_mention_is_accounted_for(spark, tmp_path):
    articles = [(link, "t", date, "s", "x", {"landslide_report": "no", "locations": [{"state_name": "Lekshi", "location": at} for at, _ in LOCATIONS]})
                for link, date in (("u", DATE), ("v", "soon"))]
    spark.createDataFrame(articles, ARTICLE_SCHEMA).write.parquet(str(tmp_path / "articles.parquet"))
    got = {(r.link, r.pos): (r.stored, r.issue) for r in jobs.publish_report(spark, str(tmp_path)).collect()}
    unsent = ("not_geocoded", "unreadable", "no_match")
    assert got == {(u, i): (issue not in unsent, issue or (None if u == "u" else "no_date")) for u in "uv" for i, (_, issue) in enumerate(LOCATIONS)}
