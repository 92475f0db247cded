"""Inputs that are nearly well formed. All of them are made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from slidewatch.functions.dates import parse_published
from slidewatch.functions.geo import location_parts, parsed_location
from slidewatch.functions.json import strict_json
from slidewatch.operators import feeds, pages


def column(spark, values, made):
    rows = spark.createDataFrame(list(enumerate(values)), "i long, x string")
    return [r.y for r in rows.select("i", made(F.col("x")).alias("y")).orderBy("i").collect()]


def test_json_is_one_whole_value(spark):
    texts = ['{"a": 1}', ' \u00a0{"a": 1}\n', '{"a": 1}] and more', '{"a": 1} x', '{"a": 1}, 2', "", None]
    assert column(spark, texts, lambda c: strict_json(c).isNotNull()) == [True, True] + [False] * 5


def test_locations_with_more_after_them_are_invalid(spark):
    texts = ["[25.1, 93.0]", "[25.1, 93.0]] junk", '{"lat": "1", "lon": 2}', None]
    assert column(spark, texts, lambda c: location_parts(c, parsed_location(c))[0]) == ["list", "invalid", "object", None]


def test_publication_times_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        seconds = column(spark, ["Mon, 15 Jan 2024 08:00:00 GMT"], lambda c: F.unix_seconds(parse_published(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == [int(dt.datetime(2024, 1, 15, 8, tzinfo=dt.timezone.utc).timestamp())]


def test_short_sentences_and_noscript_paragraphs(spark):
    html = ("<body><nav>Home</nav><article><p>Heavy rain fell on the hills above the town all through the night.</p>"
            "<p>Three people died in Kelum village.</p><p><a href='x'>Read also this</a></p></article></body>")
    assert "Three people died in Kelum village." in column(spark, [html], pages.main_text_of)[0]
    assert "Read also" not in column(spark, [html], pages.main_text_of)[0]
    assert column(spark, ["<p>a</p><noscript><p>b</p></noscript><script><p>c</p></script>"], pages.paragraph_text_of) == [" a b"]


def test_feeds_end_with_their_root(spark):
    rss = "<rss><channel><title>t</title><item><link>l</link></item></channel></rss>"
    rows = spark.createDataFrame([(1, 200, rss + "\n<!-- x -->"), (2, 200, rss + " more")], "response_id long, status int, body string")
    assert [r.feed_ok for r in feeds.with_feed(rows).orderBy("response_id").collect()] == [True, False]


def test_hosts_of_unusual_urls(spark):
    urls = ["https://A.example/x|y z", "http://a_b.example:80/", "https://u:p@c.example?q=@d", "mailto:x", None]
    assert column(spark, urls, pages.host_of) == ["a.example", "a_b.example", "c.example", None, None]
