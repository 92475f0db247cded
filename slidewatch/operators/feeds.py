"""Archived news-search feeds: validation, channel metadata and item rows.

RSS bodies are parsed once per row with ``from_xml`` against a declared schema, which
decodes XML entities and CDATA and keeps items in document order. Nothing leaves the
row until items are exploded, so this stage needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewatch.functions.dates import parse_published
from slidewatch.functions.text import repair_mojibake, unescape_html
from slidewatch.schemas import RSS_SCHEMA, XML_OPTIONS
from slidewatch.session import materialize

# Name of the root element, after an optional XML declaration, doctype and comments.
_ROOT_TAG = r"^\s*(?:<\?xml[^>]*\?>\s*)?(?:<!--(?s:.*?)-->\s*|<!DOCTYPE[^>]*>\s*)*<([A-Za-z_][\w.:-]*)"


# Only white space, comments and processing instructions may follow the root element.
_ROOT_END = r"</rss\s*>\s*(?:<!--(?s:.*?)-->\s*|<\?(?s:.*?)\?>\s*)*$"


def parsed_feed(body: Column) -> Column:
    return F.from_xml(body, RSS_SCHEMA, XML_OPTIONS)


def with_feed(responses: DataFrame) -> DataFrame:
    """Adds ``feed`` (the parsed RSS struct) and ``feed_ok``: status 200 and a body that
    parses as RSS XML with a channel."""
    df = responses.withColumn("feed", F.when(F.col("status") == 200, parsed_feed(F.col("body"))))
    ok = (
        (F.col("status") == 200)
        & F.col("feed._corrupt_record").isNull()
        & F.col("feed.channel").isNotNull()
        & (F.regexp_extract(F.col("body"), _ROOT_TAG, 1) == "rss")
        & F.col("body").rlike(_ROOT_END)
    )
    return df.withColumn("feed_ok", F.coalesce(ok, F.lit(False)))


def n_items(feed: Column) -> Column:
    return F.coalesce(F.size(feed.getField("channel").getField("item")), F.lit(0))


def feed_entries(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per item of every successfully fetched feed, with its position.

    Nothing is deduplicated: one link in two feeds, or in two fetches of one request,
    gives separate rows. Text is element text with XML decoded, HTML left as it is.
    """
    df = with_feed(responses).where("feed_ok")
    return df.select(
        "response_id", *keep,
        F.posexplode("feed.channel.item").alias("entry_pos", "item"),
    ).select(
        "response_id", *keep,
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.col("item.title").alias("title"),
        F.col("item.link").alias("link"),
        F.col("item.pubDate").alias("published"),
        F.col("item.description").alias("summary"),
    )


def feed_channels(responses: DataFrame) -> DataFrame:
    """One metadata row per successfully fetched feed, including feeds with no items."""
    return with_feed(responses).where("feed_ok").select(
        "response_id",
        F.col("feed.channel.title").alias("title"),
        F.col("feed.channel.description").alias("description"),
        F.col("feed.channel.link").alias("link"),
        n_items(F.col("feed")).cast("int").alias("n_items"),
    )


def unescape_feed_text(entries: DataFrame) -> DataFrame:
    """Decode HTML character references once in item titles and summaries."""
    return entries.select(
        "response_id", "entry_pos",
        unescape_html(F.col("title")).alias("title"),
        unescape_html(F.col("summary")).alias("summary"),
    )


def repair_titles(entries: DataFrame) -> DataFrame:
    """Repair titles whose UTF-8 bytes were read as Latin-1; flag what changed."""
    fixed = repair_mojibake(F.col("title"))
    return entries.select(
        "response_id", "entry_pos",
        fixed.getField("text").alias("title"),
        fixed.getField("repaired").alias("repaired"),
    )


def _window_dates(url: Column):
    q = F.url_decode(F.coalesce(F.try_parse_url(url, F.lit("QUERY"), F.lit("q")), F.lit("")))
    after = F.regexp_extract(q, r"after:(\d{4}-\d{2}-\d{2})", 1)
    before = F.regexp_extract(q, r"before:(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.nullif(after, F.lit(""))), F.try_to_date(F.nullif(before, F.lit("")))


def validate_search_responses(responses: DataFrame) -> DataFrame:
    """Check each archived search fetch before parsing.

    check is the first that applies: http_error, no_body, not_rss, window_mismatch
    (the after:/before: dates in the request's q differ from the stored window), ok.
    n_items is the channel's item count when the body parses as RSS.
    """
    df = responses.withColumn("feed", parsed_feed(F.col("body")))
    rss = (
        F.col("feed._corrupt_record").isNull()
        & F.col("feed.channel").isNotNull()
        & (F.regexp_extract(F.col("body"), _ROOT_TAG, 1) == "rss")
        & F.col("body").rlike(_ROOT_END)
    )
    after, before = _window_dates(F.col("request_url"))
    same_window = after.eqNullSafe(F.col("window_start")) & before.eqNullSafe(F.col("window_end"))
    check = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("http_error"))
        .when(F.col("body").isNull() | (F.col("body") == ""), F.lit("no_body"))
        .when(~F.coalesce(rss, F.lit(False)), F.lit("not_rss"))
        .when(~same_window, F.lit("window_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return df.select(
        "response_id",
        check.alias("check"),
        F.when(F.coalesce(rss, F.lit(False)), n_items(F.col("feed"))).cast("int").alias("n_items"),
    )


def feed_coverage(responses: DataFrame) -> DataFrame:
    """How well each region and month was searched.

    n_fetches rows; n_ok parsable 200 rows; n_items of the latest ok row (greatest
    fetched_at, then response_id); n_links distinct item links over all ok rows.

    Each body is parsed once into a compact row (counts and the feed's distinct links,
    no body), stored, and both aggregates read that.
    """
    per_row = materialize(with_feed(responses).select(
        "state", "window_start", "fetched_at", "response_id", "feed_ok",
        F.when(F.col("feed_ok"), n_items(F.col("feed"))).alias("items"),
        F.when(F.col("feed_ok"), F.array_distinct(F.col("feed.channel.item.link"))).alias("links"),
    ), "feed-rows")
    counts = per_row.groupBy("state", "window_start").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("feed_ok"), 1)).alias("n_ok"),
        F.max_by("items", F.when(F.col("feed_ok"), F.struct("fetched_at", "response_id"))).alias("n_items"),
    )
    links = (
        per_row.where("feed_ok")
        .select("state", "window_start", F.explode("links").alias("link"))
        .where(F.col("link").isNotNull())
        .groupBy("state", "window_start")
        .agg(F.count_distinct("link").alias("n_links"))
    )
    return counts.join(links, ["state", "window_start"], "left").select(
        "state", "window_start", "n_fetches", "n_ok",
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def feed_overlap(responses: DataFrame) -> DataFrame:
    """How much each region and month's searches overlap with other searches.

    Each search (request URL) counts with its latest parsable 200 response, as a
    harvest reads it. Per stored state and window_start: n_items, the items of those
    feeds; n_links, their distinct links; n_shared, the links that also appear in the
    feed of a different search; share_shared = n_shared / n_links (null with no
    links). Links are counted per (group, link) and per link with partial aggregates,
    so a link found by very many searches never gathers its rows in one task.
    """
    parsed = with_feed(responses).where("feed_ok")
    latest = parsed.groupBy("request_url").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    entries = feed_entries(responses.join(latest, ["request_url", "response_id"], "left_semi"),
                           keep=("request_url", "state", "window_start"))
    per_link = entries.groupBy("state", "window_start", "link").agg(F.count(F.lit(1)).alias("copies"))
    searches = (entries.where(F.col("link").isNotNull()).select("link", "request_url").distinct()
                .groupBy("link").agg(F.count(F.lit(1)).alias("n_searches")))
    counts = per_link.join(searches, "link", "left").groupBy("state", "window_start").agg(
        F.sum("copies").alias("n_items"),
        F.count("link").alias("n_links"),
        F.count(F.when(F.col("n_searches") > 1, 1)).alias("n_shared"),
    )
    return counts.select(
        "state", "window_start", F.col("n_items").cast("long").alias("n_items"), "n_links", "n_shared",
        F.when(F.col("n_links") > 0, F.col("n_shared") / F.col("n_links")).alias("share_shared"))


def first_published(entries: DataFrame) -> DataFrame:
    """Earliest parsable pubDate per item link."""
    return (
        entries.select("link", parse_published(F.col("published")).alias("published"))
        .where(F.col("published").isNotNull() & F.col("link").isNotNull())
        .groupBy("link").agg(F.min("published").alias("published"))
    )
