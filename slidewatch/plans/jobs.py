"""Runnable jobs: each takes a session and the folder holding the raw tables
(``<base_dir>/<table>.parquet``) and returns a DataFrame. Jobs that write (stage
tables, snapshots, stores, streaming state) write under a fresh folder in the shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewatch.functions.dates import parse_published as parse_published_expr
from slidewatch.operators import (
    extraction, feeds, gazetteer, geocode, hotspots, incidents, inventory, mentions, nearest, pages, poi, ranking,
    records, reports, search, seeds, takedown as takedowns, windows,
)
from slidewatch.plans import stages
from slidewatch.schemas import RECORD_STRUCT
from slidewatch.session import run_folder
from slidewatch.sources import sinks
from slidewatch.sources.tables import load_gazetteer as load_gazetteer_table
from slidewatch.sources.tables import read_table, region_list as region_list_of
from slidewatch.streaming import alerts
from slidewatch.streaming import jobs as streams
from slidewatch.streaming.keyed import KeyedUpsert, read_keyed, run_update, stream_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _inventory(spark, base_dir):
    return inventory.inventory_rows(_t(spark, base_dir, "articles"))


# Harvest --------------------------------------------------------------------------------

def region_list(spark, base_dir):
    """Region names and languages as the harvest uses them; the blank unnamed column is dropped."""
    return region_list_of(_t(spark, base_dir, "regions"))


def weekly_windows(spark, base_dir, year=2024, month=7, n=4):
    """Monday-to-Sunday search windows for every region, n weeks from the first Monday of a month."""
    return windows.weekly_windows(_t(spark, base_dir, "regions"), year, month, n)


def monthly_windows(spark, base_dir, year=2024, month=7, n=2):
    """Calendar-month search windows for every region, n months from a given month."""
    return windows.monthly_windows(_t(spark, base_dir, "regions"), year, month, n)


def yearly_windows(spark, base_dir, year=2022, n=3):
    """Whole-year search windows (1 January to 31 December) for every region."""
    return windows.yearly_windows(_t(spark, base_dir, "regions"), year, n)


def search_requests(spark, base_dir, year=2024, month=7, n=2):
    """One news-search request per region and monthly window: search phrase and full URL."""
    return search.search_requests(_t(spark, base_dir, "regions"), year, month, n)


def missing_searches(spark, base_dir, year=2024, month=7, n=2):
    """Planned searches with no successful archived response, with how often each was tried."""
    planned = search.search_requests(_t(spark, base_dir, "regions"), year, month, n)
    return search.missing_searches(planned, _t(spark, base_dir, "search_responses"))


def validate_search_responses(spark, base_dir):
    """Checks every archived search fetch and writes the failing ones to a quarantine
    table beside the checked table."""
    sr = _t(spark, base_dir, "search_responses")
    checked = feeds.validate_search_responses(sr)
    out = run_folder(spark, "search-checks")
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    sr.join(stored.where(F.col("check") != "ok"), "response_id").write.mode("overwrite").parquet(f"{out}/quarantine")
    return stored


def feed_entries(spark, base_dir):
    """Every item of every parsable search feed, with its position; nothing deduplicated."""
    return feeds.feed_entries(_t(spark, base_dir, "search_responses"))


def feed_channels(spark, base_dir):
    """One metadata row per parsable search feed, including feeds with no items."""
    return feeds.feed_channels(_t(spark, base_dir, "search_responses"))


def unescape_feed_text(spark, base_dir):
    """Feed item titles and summaries with HTML character references decoded once."""
    return feeds.unescape_feed_text(feeds.feed_entries(_t(spark, base_dir, "search_responses")))


def repair_mojibake(spark, base_dir):
    """Feed item titles with UTF-8 text that was read as Latin-1 repaired, flagged when changed."""
    return feeds.repair_titles(feeds.feed_entries(_t(spark, base_dir, "search_responses")))


def feed_coverage(spark, base_dir):
    """Per region and month: fetches, successful fetches, items of the latest feed and distinct links."""
    return feeds.feed_coverage(_t(spark, base_dir, "search_responses"))


def feed_overlap(spark, base_dir):
    """Per region and month: feed items and links, and how many links other searches also found."""
    return feeds.feed_overlap(_t(spark, base_dir, "search_responses"))


def resolved_links(spark, base_dir):
    """Each aggregator link with the URL its latest successful fetch reached."""
    return pages.resolved_links(_t(spark, base_dir, "page_responses"))


def paragraph_text(spark, base_dir):
    """Article text of each fetched page as its paragraphs, each with a leading space."""
    return pages.paragraph_text(_t(spark, base_dir, "page_responses"))


def main_text(spark, base_dir):
    """Main article body of each fetched page without navigation, asides or footers."""
    return pages.main_text(_t(spark, base_dir, "page_responses"))


def article_contents(spark, base_dir):
    """Feed items with their article text: main body when present, else paragraphs."""
    entries = feeds.feed_entries(_t(spark, base_dir, "search_responses"))
    texts = pages.with_article_text(pages.latest_ok_fetch(_t(spark, base_dir, "page_responses"))).select(
        F.col("url").alias("link"), "final_url", "text_source", "contents")
    return entries.join(texts, "link", "left").select(
        "response_id", "entry_pos", "link", "final_url", "text_source", "contents")


def harvest_news(spark, base_dir, year=2024, month=7, n=2):
    """Whole harvest; writes the article stage table and returns it."""
    df = stages.harvest(_t(spark, base_dir, "regions"), _t(spark, base_dir, "search_responses"),
                        _t(spark, base_dir, "page_responses"), year, month, n)
    return sinks.write_stage(df, f"{run_folder(spark, 'harvest')}/articles")


def resume_harvest(spark, base_dir):
    """Feed item links that still need a page fetch, with attempts so far."""
    entries = feeds.feed_entries(_t(spark, base_dir, "search_responses"))
    return pages.resume_harvest(entries, _t(spark, base_dir, "page_responses"))


def fetch_failure_report(spark, base_dir):
    """Page fetch outcomes per publisher host: successes, consent pages, 404s, 5xx and timeouts."""
    return pages.fetch_failure_report(_t(spark, base_dir, "page_responses"))


def late_fetches(spark, base_dir, days=30):
    """Page fetches made more than ``days`` after their item was published, with the delay in hours."""
    published = feeds.first_published(feeds.feed_entries(_t(spark, base_dir, "search_responses")))
    return pages.late_fetches(_t(spark, base_dir, "page_responses"), published, days)


def fetch_latency_quantiles(spark, base_dir):
    """Approximate median and 95th percentile of hours from publication to fetch, per host."""
    published = feeds.first_published(feeds.feed_entries(_t(spark, base_dir, "search_responses")))
    return pages.fetch_latency_quantiles(_t(spark, base_dir, "page_responses"), published)


# Extraction -------------------------------------------------------------------------------

def load_article_file(spark, base_dir):
    """Each article stage row numbered among identical copies, with its stage and mention count."""
    return mentions.load_article_file(_t(spark, base_dir, "articles"))


def stage_progress(spark, base_dir):
    """Rows and distinct links of the article stage table at each stage."""
    return mentions.stage_progress(_t(spark, base_dir, "articles"))


def article_dedup(spark, base_dir):
    """One article per link: number of copies, furthest stage and a title from that stage."""
    return mentions.article_dedup(_t(spark, base_dir, "articles"))


def resume_extraction(spark, base_dir):
    """Articles still waiting for a model call: no record yet and non-empty text."""
    return extraction.pending_articles(_t(spark, base_dir, "articles")).select("link", "contents_chars")


def extraction_budget(spark, base_dir, n=1500):
    """Pending articles with whether they fit into this run's budget of ``n`` model calls."""
    return extraction.extraction_budget(_t(spark, base_dir, "articles"), n)


def rank_pending(spark, base_dir):
    """Articles with text, scored by how likely it is a landslide report, so that model calls go where they pay."""
    return ranking.rank_pending(_t(spark, base_dir, "articles"))


def extraction_prompts(spark, base_dir):
    """One extraction prompt per pending article."""
    return extraction.extraction_prompts(_t(spark, base_dir, "articles"))


def extract_incidents(spark, base_dir):
    """Whole extraction from stored replies: writes the next stage table, confirmed records cleaned,
    and returns each article's outcome and places."""
    found = records.with_records(_t(spark, base_dir, "articles"), _t(spark, base_dir, "page_responses"), _t(spark, base_dir, "model_replies"))
    stored = sinks.write_stage(stages.clean_records(found), f"{run_folder(spark, 'extracted')}/articles")
    rec = F.col("landslide_record")
    places = F.transform(rec.getField("locations"), lambda m: m.getField("village_name/town_name"))
    return stored.select("link", "outcome", rec.getField("landslide_report").alias("landslide_report"), rec.getField("source_name").alias("source_name"),
                         F.when(rec.isNotNull(), F.coalesce(places, F.array().cast("array<string>"))).alias("places"))


def parse_replies(spark, base_dir):
    """Each stored model reply parsed as an incident record; invalid replies give nulls."""
    return extraction.parse_replies(_t(spark, base_dir, "model_replies"))


def quarantine_replies(spark, base_dir):
    """Validates stored replies; writes accepted and quarantined replies (with reason)."""
    mr = _t(spark, base_dir, "model_replies")
    checked = extraction.quarantine_reason(mr)
    out = run_folder(spark, "replies")
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    stored.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/accepted")
    stored.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantined")
    return stored.select("reply_id", F.col("reason").isNull().alias("accepted"), "reason")


def latest_model_reply(spark, base_dir):
    """One reply per article: the latest valid one, with the number of calls made."""
    return extraction.latest_model_reply(_t(spark, base_dir, "model_replies"))


def reply_quality_report(spark, base_dir):
    """Per model and month: calls, failures, invalid replies and flag values."""
    return extraction.reply_quality_report(_t(spark, base_dir, "model_replies"))


def confirmed_reports(spark, base_dir):
    """Articles with a record, whether it is flagged exactly 'yes', and its mention count."""
    return mentions.confirmed_reports(_t(spark, base_dir, "articles"))


# Mentions and geocoding -----------------------------------------------------------------------

def explode_mentions(spark, base_dir):
    """One row per place mention of every incident record, with its position."""
    return mentions.explode_mentions(_t(spark, base_dir, "articles"))


def blank_mention_nulls(spark, base_dir):
    """Confirmed mentions with every null or absent field turned into ''."""
    return mentions.blank_mention_nulls(_t(spark, base_dir, "articles"))


def unsupported_names(spark, base_dir):
    """Place names that the model gave for a confirmed mention but the article's text doesn't have."""
    return mentions.unsupported_names(_t(spark, base_dir, "articles"))


def clean_place_names(spark, base_dir):
    """Confirmed mentions with generic place words removed from their name fields."""
    return mentions.clean_place_names(_t(spark, base_dir, "articles"))


def geocode_addresses(spark, base_dir):
    """The geocoder address query of each confirmed mention."""
    return geocode.geocode_addresses(_t(spark, base_dir, "articles"))


def resume_geocode(spark, base_dir):
    """Confirmed mentions that still have no stored location."""
    return mentions.resume_geocode(_t(spark, base_dir, "articles"))


def load_gazetteer(spark, base_dir):
    """The postal gazetteer with text kept as text and coordinates typed where they parse."""
    return load_gazetteer_table(_t(spark, base_dir, "postal_offices"))


def gazetteer_dedup(spark, base_dir):
    """Postal offices listed more than once under new ids collapsed into one each."""
    return gazetteer.gazetteer_dedup(_t(spark, base_dir, "postal_offices"))


def strip_punctuation_keys(spark, base_dir):
    """Office names with ASCII punctuation deleted, as match keys."""
    return gazetteer.punctuation_keys(_t(spark, base_dir, "postal_offices"))


def gazetteer_matches(spark, base_dir):
    """Every office whose name contains a confirmed mention's place name, ignoring case."""
    return gazetteer.gazetteer_matches(_t(spark, base_dir, "articles"), _t(spark, base_dir, "postal_offices"))


def place_hierarchy(spark, base_dir):
    """Per searched place name: the region, district and office paths of its matches."""
    return gazetteer.place_hierarchy(_t(spark, base_dir, "articles"), _t(spark, base_dir, "postal_offices"))


def subsequence_matches(spark, base_dir):
    """Place and office pairs of one region where the place is a subsequence of the office name."""
    return gazetteer.subsequence_matches(_t(spark, base_dir, "articles"), _t(spark, base_dir, "postal_offices"))


def gazetteer_geocode(spark, base_dir):
    """Scored candidate coordinates for confirmed mentions from matching gazetteer offices."""
    return gazetteer.gazetteer_geocode(_t(spark, base_dir, "articles"), _t(spark, base_dir, "postal_offices"))


def choose_seeds(spark, base_dir):
    """The postal office to start each confirmed mention's nearby search from."""
    return seeds.choose_seeds(_t(spark, base_dir, "articles"), _t(spark, base_dir, "postal_offices"))


def geocode_candidates(spark, base_dir):
    """Candidate coordinates and scores from each stored geocoder reply."""
    return geocode.geocode_candidates(_t(spark, base_dir, "geocode_replies"))


def best_geocode(spark, base_dir):
    """The best coordinates of each stored geocoder reply, with ok, empty or error."""
    return geocode.best_geocode(_t(spark, base_dir, "geocode_replies"))


def geocode_cache(spark, base_dir):
    """Per distinct address query: the reply to reuse and how often it was asked."""
    return geocode.geocode_cache(_t(spark, base_dir, "geocode_replies"))


def geocode_mentions(spark, base_dir):
    """Geocodes confirmed mentions from archived replies; also writes the geocoded
    stage table, where only mentions without a stored location were looked up."""
    a, gr = _t(spark, base_dir, "articles"), _t(spark, base_dir, "geocode_replies")
    stages.geocode(a, gr).write.mode("overwrite").parquet(f"{run_folder(spark, 'geocoded')}/articles")
    return geocode.geocode_mentions(a, gr).select(
        "link", "pos", "query", "geocode_status", "lat", "lon", "state_name")


def locate_mentions(spark, base_dir):
    """Geocodes every confirmed mention by its nearby search or else its address; also writes the
    geocoded stage table and appends located mentions to the inventory."""
    out = run_folder(spark, "located")
    return stages.locate(*(_t(spark, base_dir, t) for t in ("articles", "geocode_replies", "poi_replies", "nearby_searches")),
                         f"{out}/articles", f"{out}/inventory")


def nest_mentions(spark, base_dir):
    """Confirmed articles with their geocoded mentions nested back in position order."""
    return geocode.nest_mentions(_t(spark, base_dir, "articles"), _t(spark, base_dir, "geocode_replies"))


def route_mentions(spark, base_dir):
    """Each nearby search routed to nearby search (usable seed) or address geocoding."""
    return poi.route_mentions(_t(spark, base_dir, "poi_replies"))


def poi_candidates(spark, base_dir):
    """Point-of-interest rows from each stored nearby-search reply."""
    return poi.poi_candidates(_t(spark, base_dir, "poi_replies")).drop("query")


def name_similarity(spark, base_dir):
    """Ratcliff/Obershelp similarity of each point of interest's name to its searched place."""
    return poi.name_similarity(_t(spark, base_dir, "poi_replies"))


def nearby_pois(spark, base_dir):
    """Every known point of interest within each seed's radius, with its distance."""
    return poi.nearby_pois(_t(spark, base_dir, "poi_replies")).drop("query")


def top_pois(spark, base_dir, k=10):
    """At most ``k`` nearby points of interest per seed, by name similarity, then distance."""
    return poi.top_pois(_t(spark, base_dir, "poi_replies"), k)


def best_poi(spark, base_dir):
    """Coordinates for each nearby search: the best-named result, else the seed."""
    return poi.best_poi(_t(spark, base_dir, "poi_replies"))


# Publish -----------------------------------------------------------------------------------

def normalize_coordinates(spark, base_dir):
    """Each mention's stored location read into numeric latitude and longitude."""
    return inventory.normalize_coordinates(_t(spark, base_dir, "articles")).drop("state_name")


def located_mentions(spark, base_dir):
    """Mentions whose location has at least one usable coordinate."""
    return inventory.located_mentions(_t(spark, base_dir, "articles"))


def parse_published(spark, base_dir):
    """Each article's publication text parsed into a timestamp."""
    a = _t(spark, base_dir, "articles")
    return a.select("link", "published", parse_published_expr(F.col("published")).alias("date"))


def publish_inventory(spark, base_dir):
    """Writes the article table and appends the month-partitioned inventory; returns the
    run's inventory rows."""
    out = run_folder(spark, "publish")
    inv, _ = stages.publish(_t(spark, base_dir, "articles"), f"{out}/articles", f"{out}/inventory")
    return inv


def publish_report(spark, base_dir):
    """Sends the inventory row by row to a JSON store; says of every mention whether it is stored, and
    what is wrong with it."""
    out, run = run_folder(spark, "publish-report"), uuid.uuid4().hex
    sent = inventory.publish_each(_t(spark, base_dir, "articles"), lambda: sinks.JsonBatchStore(f"{out}/inventory", run), f"{out}/outcomes")
    return sent.drop("error")


def store_inventory(spark, base_dir):
    """Appends the inventory to a store partitioned by publication month; rows per month."""
    path = f"{run_folder(spark, 'inventory-store')}/inventory"
    return inventory.store_inventory(_inventory(spark, base_dir), path)


def store_articles(spark, base_dir, batch_size=100, pause_s=0.0):
    """Appends every article row, nested record included, to a JSON batch store."""
    out = run_folder(spark, "article-store")
    root, run = f"{out}/articles", uuid.uuid4().hex
    stats = sinks.store_documents(_t(spark, base_dir, "articles"), lambda: sinks.JsonBatchStore(root, run),
                                  f"{out}/writers", batch_size=batch_size, pause_s=pause_s)
    return sinks.store_totals(stats).select("rows_written", "rows_failed", "batches")


def retract_urls(spark, base_dir):
    """Writes an inventory snapshot without retracted URLs; rows removed per URL."""
    snapshot = f"{run_folder(spark, 'inventory')}/v=000001"
    return inventory.retract_urls(_inventory(spark, base_dir), _t(spark, base_dir, "retractions"), snapshot)


def takedown(spark, base_dir):
    """Removes retracted stories: writes pages, model replies, articles and inventory without them, and reports
    the rows removed per requested URL."""
    requests, pages_, replies, articles = (_t(spark, base_dir, t) for t in ("retractions", "page_responses", "model_replies", "articles"))
    retracted = takedowns.retracted_urls(pages_, requests)
    out = run_folder(spark, "takedown")
    sinks.write_stage(takedowns.without_retracted(pages_, "url", retracted), f"{out}/page_responses.parquet")
    sinks.write_stage(takedowns.without_retracted(replies, "article_url", retracted), f"{out}/model_replies.parquet")
    kept = sinks.write_stage(takedowns.without_retracted(articles, "link", retracted), f"{out}/articles.parquet")
    sinks.write_stage(inventory.inventory_rows(kept), f"{out}/inventory.parquet")
    return takedowns.takedown_report(requests, retracted, pages=pages_, replies=replies.select(F.col("article_url").alias("url")),
                                     articles=articles.select(F.col("link").alias("url")), inventory=inventory.inventory_rows(articles))


def delete_by_url(spark, base_dir, url=None):
    """Removes the rows of one URL (by default the smallest URL in the inventory)."""
    inv = _inventory(spark, base_dir)
    if url is None:
        url = inv.agg(F.min("url")).first()[0]
    snapshot = f"{run_folder(spark, 'inventory')}/v=000001"
    return inventory.delete_by_url(inv, url, snapshot)


def inventory_upsert(spark, base_dir):
    """Merges the publish run into an empty inventory twice; the second merge adds
    nothing. Each merge writes a new snapshot."""
    run = _inventory(spark, base_dir)
    base = run_folder(spark, "inventory")
    empty = spark.createDataFrame([], "url string, lat double, lon double, state string, date timestamp")
    current = empty
    for version in (1, 2):
        path = sinks.write_snapshot(inventory.merge_inventory(current, run), base, version)
        current = spark.read.parquet(path)
    return current


def monthly_incident_counts(spark, base_dir):
    """Inventory rows and distinct articles per region and publication month."""
    return reports.monthly_incident_counts(_inventory(spark, base_dir))


def state_incident_summary(spark, base_dir):
    """Per region: confirmed articles, their mentions and the located ones."""
    return reports.state_incident_summary(_t(spark, base_dir, "articles"))


def trigger_breakdown(spark, base_dir):
    """Share of confirmed mentions by stated triggering factor."""
    return reports.trigger_breakdown(_t(spark, base_dir, "articles"))


def publisher_ranking(spark, base_dir, k=10):
    """Top ``k`` source names by distinct confirmed articles."""
    return reports.publisher_ranking(_t(spark, base_dir, "articles"), k)


def distinct_places_approx(spark, base_dir):
    """Approximate number of distinct cleaned place names per region."""
    return reports.distinct_places_approx(_t(spark, base_dir, "articles"))


def frequent_places(spark, base_dir, k=20):
    """Approximate most-mentioned place names with their counts."""
    return reports.frequent_places(_t(spark, base_dir, "articles"), k)


def geocode_agreement(spark, base_dir):
    """Per region: how far offline gazetteer coordinates lie from the stored geocoder's."""
    return reports.geocode_agreement(_t(spark, base_dir, "articles"), _t(spark, base_dir, "postal_offices"),
                                     _t(spark, base_dir, "geocode_replies"))


def incident_groups(spark, base_dir):
    """Inventory points grouped into incidents: close in space and time, taken transitively."""
    return incidents.incident_groups(_inventory(spark, base_dir))


def incident_catalogue(spark, base_dir):
    """One row per landslide incident: regions, stated date, casualties and number of sources."""
    return incidents.incident_catalogue(_t(spark, base_dir, "articles"))


def landslide_hotspots(spark, base_dir, size=0.5):
    """Grid cells with incidents or postal offices, and how strongly incidents cluster around each."""
    groups = incidents.incident_groups(_inventory(spark, base_dir))
    return hotspots.hotspots(groups.select(F.col("anchor_lat").alias("lat"), F.col("anchor_lon").alias("lon")),
                             load_gazetteer_table(_t(spark, base_dir, "postal_offices")), size)


def source_reliability(spark, base_dir):
    """Per source name: confirmed reports, their mentions and the share with usable coordinates."""
    return reports.source_reliability(_t(spark, base_dir, "articles"))


def quiet_months(spark, base_dir):
    """Region-months whose searches found items but that have no confirmed report."""
    return reports.quiet_months(_t(spark, base_dir, "search_responses"), _t(spark, base_dir, "page_responses"), _t(spark, base_dir, "articles"))


def nearest_office(spark, base_dir):
    """Each mapped point of the inventory with its nearest postal office, at any distance."""
    return nearest.nearest_office(_inventory(spark, base_dir), load_gazetteer_table(_t(spark, base_dir, "postal_offices")))


def incident_region_summary(spark, base_dir):
    """Incidents per region and year of their first report: counts, points, multi-article
    incidents, the largest and the longest-running."""
    return incidents.incident_region_summary(_inventory(spark, base_dir))


def end_to_end_inventory(spark, base_dir, year=2024, month=7, n=2):
    """Harvest, extraction from stored replies, geocoding and publish, each stage
    written before the next reads it."""
    out = run_folder(spark, "end-to-end")
    harvested = stages.harvest(_t(spark, base_dir, "regions"), _t(spark, base_dir, "search_responses"),
                               _t(spark, base_dir, "page_responses"), year, month, n)
    listed = sinks.write_stage(harvested.select("link", "title", "published", "summary", "contents").withColumn(
        "landslide_record", F.lit(None).cast(RECORD_STRUCT)), f"{out}/listed")
    extracted = sinks.write_stage(stages.extract(listed, _t(spark, base_dir, "model_replies")), f"{out}/extracted")
    geocoded = sinks.write_stage(stages.geocode(extracted, _t(spark, base_dir, "geocode_replies")), f"{out}/geocoded")
    inv, _ = stages.publish(geocoded, f"{out}/articles", f"{out}/inventory")
    return inv


# Streaming ---------------------------------------------------------------------------------

def _stream(spark, base_dir, table, job, keys, columns):
    schema = _t(spark, base_dir, table).schema
    path = f"{base_dir}/{table}.parquet"
    # a table is either one file, picked from its folder by name, or a folder of files
    single = any(name.endswith(f"/{table}.parquet") for name in spark.read.parquet(path).inputFiles())
    src = stream_table(spark, base_dir, schema, file_glob=f"{table}.parquet") if single else stream_table(spark, path, schema)
    out = run_folder(spark, f"stream-{table}")
    changes = job(src)
    KeyedUpsert(f"{out}/table")(spark.createDataFrame([], changes.schema), -1)  # an empty table to begin with
    run_update(changes, f"{out}/table", f"{out}/checkpoint")
    return read_keyed(spark, f"{out}/table", keys, columns)


def page_stream_latest(spark, base_dir):
    """Streaming: the latest successful fetch per aggregator link, late fetches included."""
    return _stream(spark, base_dir, "page_responses", streams.page_stream_latest,
                   streams.PAGE_LATEST_KEYS, streams.PAGE_LATEST_COLUMNS)


def feed_stream_dedup(spark, base_dir):
    """Streaming: each item link once, when first seen and in how many feeds."""
    return _stream(spark, base_dir, "search_responses", streams.feed_stream_dedup,
                   streams.FEED_DEDUP_KEYS, streams.FEED_DEDUP_COLUMNS)


def fetch_hourly_windows(spark, base_dir):
    """Streaming: page fetch outcomes in one-hour windows of fetch time."""
    return _stream(spark, base_dir, "page_responses", streams.fetch_hourly_windows,
                   streams.HOURLY_KEYS, streams.HOURLY_COLUMNS)


def reply_stream_latest(spark, base_dir):
    """Streaming: the current reply per article as model calls arrive."""
    return _stream(spark, base_dir, "model_replies", streams.reply_stream_latest,
                   streams.REPLY_KEYS, streams.REPLY_COLUMNS)


def district_alert_stream(spark, base_dir):
    """Streaming: landslide episodes per district, opened by a first report after three quiet days."""
    return alerts.episodes(_stream(spark, base_dir, "model_replies", alerts.district_alerts, alerts.ALERTS_KEYS, alerts.ALERTS_COLUMNS))


def geocode_stream_status(spark, base_dir):
    """Streaming: geocoder calls, failures and empty answers per day."""
    return _stream(spark, base_dir, "geocode_replies", streams.geocode_stream_status,
                   streams.GEOCODE_STATUS_KEYS, streams.GEOCODE_STATUS_COLUMNS)
