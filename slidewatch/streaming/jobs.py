"""Streaming jobs. Each takes a streaming DataFrame and returns the stateful
aggregation to run with ``run_update``; the final table over a whole input equals the
batch result whatever the arrival order, because every aggregate is order-free
(count, min, max_by with a total order)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewatch.functions.dates import utc_date
from slidewatch.operators.feeds import with_feed
from slidewatch.operators.geocode import call_status, with_items

PAGE_LATEST_KEYS = ["url"]
PAGE_LATEST_COLUMNS = ["url", "final_url", "fetched_at", "fetches"]


def page_stream_latest(pages: DataFrame) -> DataFrame:
    """Per aggregator link: the latest status-200 fetch (final URL and time) and the
    count of all its fetches. Late fetches replace the current one when newer."""
    ok = F.col("status") == 200
    agg = pages.groupBy("url").agg(
        F.max_by(F.struct("final_url", "fetched_at"), F.when(ok, F.struct("fetched_at", "final_url"))).alias("b"),
        F.count(F.lit(1)).alias("fetches"),
    )
    return agg.where(F.col("b").isNotNull()).select(
        "url", F.col("b.final_url").alias("final_url"), F.col("b.fetched_at").alias("fetched_at"), "fetches")


FEED_DEDUP_KEYS = ["link"]
FEED_DEDUP_COLUMNS = ["link", "first_seen", "n_feeds", "title"]


def feed_stream_dedup(responses: DataFrame) -> DataFrame:
    """Each item link once: first fetch time of a feed holding it, number of distinct
    feeds holding it, and its title from the earliest such feed.

    Within a feed only the first occurrence of a link counts, so counting rows per link
    counts distinct responses without a distinct aggregate."""
    parsed = with_feed(responses).where("feed_ok")
    items = F.col("feed.channel.item")
    links = F.transform(items, lambda x: x.getField("link"))
    firsts = F.filter(
        F.transform(items, lambda x, i: F.struct(i.alias("pos"), x.getField("link").alias("link"),
                                                   x.getField("title").alias("title"))),
        lambda s: s.getField("link").isNotNull() & (F.array_position(links, s.getField("link")) == s.getField("pos") + 1),
    )
    rows = parsed.select("response_id", "fetched_at", F.explode(firsts).alias("e")).select(
        "response_id", "fetched_at", "e.link", "e.title", F.col("e.pos").alias("entry_pos"))
    return rows.groupBy("link").agg(
        F.min("fetched_at").alias("first_seen"),
        F.count(F.lit(1)).alias("n_feeds"),
        F.min_by("title", F.struct("fetched_at", "response_id", "entry_pos")).alias("title"),
    )


HOURLY_KEYS = ["window_start"]
HOURLY_COLUMNS = ["window_start", "n_fetches", "n_ok", "n_failed"]


def fetch_hourly_windows(pages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Page fetch outcomes per tumbling hour of fetch time. Without a watermark every
    late row still updates its window."""
    if watermark:
        pages = pages.withWatermark("fetched_at", watermark)
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    agg = pages.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(ok, 1)).alias("n_ok"),
        F.count(F.when(~ok, 1)).alias("n_failed"),
    )
    return agg.select(F.col("w.start").alias("window_start"), "n_fetches", "n_ok", "n_failed")


REPLY_KEYS = ["article_url"]
REPLY_COLUMNS = ["article_url", "reply_id", "requested_at", "reply"]


def reply_stream_latest(replies: DataFrame) -> DataFrame:
    """Current reply per article: the latest non-null reply (larger reply_id on a tie)."""
    agg = replies.where(F.col("reply").isNotNull()).groupBy("article_url").agg(
        F.max_by(F.struct("reply_id", "requested_at", "reply"), F.struct("requested_at", "reply_id")).alias("b"))
    return agg.select("article_url", "b.reply_id", "b.requested_at", "b.reply")


GEOCODE_STATUS_KEYS = ["day"]
GEOCODE_STATUS_COLUMNS = ["day", "n_calls", "n_error", "n_empty", "n_ok"]


def geocode_stream_status(replies: DataFrame) -> DataFrame:
    """Geocoder calls per UTC day of request: failures, empty answers and the rest."""
    calls = with_items(replies).select(utc_date(F.col("requested_at")).alias("day"), call_status().alias("outcome"))
    return calls.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_calls"),
        *[F.count(F.when(F.col("outcome") == outcome, 1)).alias(f"n_{outcome}") for outcome in ("error", "empty", "ok")])


# Reference SQL (DuckDB) for the final tables over the whole input.
PAGE_STREAM_LATEST_SQL = """
WITH ok AS (SELECT url, final_url, fetched_at,
                   row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, final_url DESC) AS rn
            FROM page_responses WHERE status = 200)
SELECT ok.url, ok.final_url, ok.fetched_at::TIMESTAMP AS fetched_at, c.fetches
FROM ok JOIN (SELECT url, count(*) AS fetches FROM page_responses GROUP BY url) c USING (url) WHERE ok.rn = 1
"""

FETCH_HOURLY_WINDOWS_SQL = """
SELECT date_trunc('hour', fetched_at::TIMESTAMP) AS window_start, count(*) AS n_fetches,
  count(*) FILTER (WHERE status = 200) AS n_ok, count(*) FILTER (WHERE status IS NULL OR status <> 200) AS n_failed
FROM page_responses GROUP BY 1
"""

REPLY_STREAM_LATEST_SQL = """
SELECT article_url, reply_id, requested_at::TIMESTAMP AS requested_at, reply FROM (
  SELECT *, row_number() OVER (PARTITION BY article_url ORDER BY requested_at DESC, reply_id DESC) AS rn
  FROM model_replies WHERE reply IS NOT NULL) WHERE rn = 1
"""

GEOCODE_STREAM_STATUS_SQL = """
WITH g AS (SELECT requested_at::TIMESTAMP::DATE AS day,
                  status <> 200 OR body IS NULL OR NOT json_valid(body) AS error,
                  CASE WHEN json_valid(body) THEN coalesce(json_array_length(body, '$.items'), 0) ELSE 0 END AS n
           FROM geocode_replies)
SELECT day, count(*) AS n_calls, count(*) FILTER (WHERE error) AS n_error,
  count(*) FILTER (WHERE NOT error AND n = 0) AS n_empty, count(*) FILTER (WHERE NOT error AND n > 0) AS n_ok
FROM g GROUP BY day
"""
