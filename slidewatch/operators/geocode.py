"""Address geocoding from archived geocoder replies.

Each reply body is parsed once, in ``with_items``; the best candidate of a reply is
chosen inside its row with ``array_max``, so no shuffle is needed for it. Mentions meet
replies through their address query with a skew-safe left join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewatch.functions.json import strict_json, variant_number
from slidewatch.operators.gazetteer import ADDRESS_ROWS_SQL, address_parts
from slidewatch.operators.joins import CHUNK, COPIES, collapse_copies, restore_copies, skew_join
from slidewatch.operators.mentions import cleaned_mentions
from slidewatch.session import materialize

ROWS_PER_TASK = 2_000_000


def address_query(place: Column, district: Column, pin: Column, state: Column, branch: Column) -> Column:
    """Geocoder query: name+district+region, name+pincode+region or name+region, joined
    by '+' with spaces turned into '+'. Empty parts are still joined."""
    q = (
        F.when(branch == "district", F.concat_ws("+", place, district, state))
        .when(branch == "pincode", F.concat_ws("+", place, pin, state))
        .otherwise(F.concat_ws("+", place, state))
    )
    return F.replace(q, F.lit(" "), F.lit("+"))


def mentions_with_query(articles: DataFrame, keep: tuple[str, ...] = ("link",)) -> DataFrame:
    m = address_parts(cleaned_mentions(articles, keep=keep, extra=("pincode", "location")))
    return m.withColumn("query", address_query(F.col("place"), F.col("district_name"), F.col("pin"),
                                               F.col("state_name"), F.col("branch")))


def geocode_addresses(articles: DataFrame) -> DataFrame:
    return mentions_with_query(articles).select("link", "pos", "query")


def with_items(replies: DataFrame) -> DataFrame:
    """Adds ``parses``, whether the body is one JSON value, and ``items``, its candidates as
    (score, lat, lon); null when it has no list of items. A part that is no number is null and
    leaves the rest of its reply as it is."""
    v = strict_json(F.col("body"))
    items = F.transform(F.try_variant_get(v, "$.items", "array<variant>"), lambda x: F.struct(
        variant_number(x, "$.scoring.queryScore").alias("score"),
        variant_number(x, "$.position.lat").alias("lat"), variant_number(x, "$.position.lng").alias("lon")))
    return replies.withColumn("parses", v.isNotNull()).withColumn("items", items)


def call_status() -> Column:
    """'error' (not status 200, or a body that does not parse), 'empty' (no items) or 'ok' of
    a reply ``with_items``."""
    return (F.when(~F.coalesce((F.col("status") == 200) & F.col("parses"), F.lit(False)), "error")
            .when(F.coalesce(F.size("items"), F.lit(0)) <= 0, "empty").otherwise("ok"))


def geocode_candidates(replies: DataFrame) -> DataFrame:
    """One row per item of every status-200 reply whose body parses as JSON."""
    df = with_items(replies.where(F.col("status") == 200))
    return df.select("reply_id", "query", F.posexplode("items").alias("cand_pos", "it")).select(
        "reply_id", "query", F.col("cand_pos").cast("int").alias("cand_pos"), "it.score", "it.lat", "it.lon")


def best_item(items: Column) -> Column:
    """Highest-scoring item (null scores rank lowest, the first listed wins a tie) as
    struct(score, lat, lon); null for a null or empty list."""
    keyed = F.transform(items, lambda x, i: F.struct(
        x.getField("score").isNotNull().alias("has"),
        F.coalesce(x.getField("score"), F.lit(0.0)).alias("s"),
        (-i).alias("neg_pos"),
        x.getField("score").alias("score"), x.getField("lat").alias("lat"), x.getField("lon").alias("lon"),
    ))
    return F.array_max(keyed)


def best_geocode(replies: DataFrame) -> DataFrame:
    """Best coordinates per reply: status error (not 200, or a body that does not
    parse), empty (no items) or ok with the top candidate's position and score."""
    df = with_items(replies).withColumn("b", best_item(F.col("items")))
    status = call_status()
    ok = status == "ok"
    return df.select(
        "reply_id", status.alias("status"),
        F.when(ok, F.col("b.lat")).alias("lat"),
        F.when(ok, F.col("b.lon")).alias("lon"),
        F.when(ok, F.col("b.score")).alias("score"),
    )


def geocode_cache(replies: DataFrame) -> DataFrame:
    """Per distinct query: the reply to reuse (latest status-200 row, larger reply_id on a
    tie), how often the query was asked and how often it succeeded."""
    ok = F.col("status") == 200
    return replies.groupBy("query").agg(
        F.max_by("reply_id", F.when(ok, F.struct("requested_at", "reply_id"))).alias("reply_id"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(ok, 1)).alias("n_ok"),
    )


def reply_per_query(replies: DataFrame) -> DataFrame:
    """For each query with a status-200 reply: the latest one's best item and status."""
    ok = replies.where(F.col("status") == 200)
    latest = ok.groupBy("query").agg(
        F.max_by(F.struct("reply_id", "body"), F.struct("requested_at", "reply_id")).alias("x"))
    b = best_item(F.col("items"))
    has_items = F.coalesce(F.size("items"), F.lit(0)) > 0
    return with_items(latest.select("query", "x.reply_id", "x.body")).select(
        "query", "reply_id",
        F.when(has_items, "ok").otherwise("empty").alias("geocode_status"),
        F.when(has_items, b.getField("lat")).alias("lat"),
        F.when(has_items, b.getField("lon")).alias("lon"),
    )


def geocode_mentions(articles: DataFrame, replies: DataFrame, keep: tuple[str, ...] = ("link",),
                     rows_per_task: int = ROWS_PER_TASK, pending_only: bool = False) -> DataFrame:
    """Confirmed mentions with the best coordinates of the latest status-200 reply for
    their address: ok; empty when that reply has no items; error when no 200 reply
    exists (kept apart from empty so errors can be retried).

    With ``pending_only`` mentions that already hold a stored location are skipped
    before the lookup.
    """
    m = mentions_with_query(articles, keep=keep)
    if pending_only:
        m = m.where(F.col("location").isNull())
    # Repeated article rows repeat their mentions; merge the copies so a hot address
    # can be spread over tasks, and restore them after the lookup.
    m = collapse_copies(m.select(*keep, "pos", "query", "state_name", "place", "location"))
    per_query = reply_per_query(replies)
    joined = skew_join(m, per_query, ["query"], how="left", rows_per_task=rows_per_task)
    return restore_copies(joined.select(
        *keep, "pos", "query",
        F.coalesce("geocode_status", F.lit("error")).alias("geocode_status"),
        "lat", "lon", "state_name", "place", "location", CHUNK, COPIES,
    ))


def location_json(lat: Column, lon: Column) -> Column:
    """Stored location text for a geocoded mention: '[lat, lon]', or '[]' when none."""
    return F.when(lat.isNotNull() | lon.isNotNull(),
                  F.to_json(F.array(lat.cast("double"), lon.cast("double")))).otherwise(F.lit("[]"))


def nest_mentions(articles: DataFrame, replies: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Confirmed article rows (repeats kept) with their geocoded mentions nested back in
    position order.

    Identical (link, record) rows are grouped first (a partial aggregate), so a row
    repeated many times is geocoded once; mentions are regrouped per distinct row,
    which holds one article's list, then copies are restored.
    """
    rec = F.col("landslide_record")
    yes = articles.where(F.coalesce(rec.getField("landslide_report") == "yes", F.lit(False)))
    distinct_rows = materialize(yes.groupBy("link", "landslide_record").agg(
        F.count(F.lit(1)).alias("_copies")).withColumn(
        "akey", F.sha2(F.to_json(F.struct("link", "landslide_record")), 256)))
    geo = geocode_mentions(distinct_rows.select("akey", "link", "landslide_record"), replies,
                           keep=("akey",), rows_per_task=rows_per_task)
    nested = geo.groupBy("akey").agg(F.array_sort(F.collect_list(F.struct(
        "pos", "place", "geocode_status", "lat", "lon"))).alias("mentions"))
    empty = F.array().cast("array<struct<pos:int,place:string,geocode_status:string,lat:double,lon:double>>")
    out = distinct_rows.join(nested, "akey", "left")
    return out.select(
        "link", F.coalesce("mentions", empty).alias("mentions"),
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


def hosted_geocode_requests(articles: DataFrame, base_url: str) -> DataFrame:
    """Distinct geocoder request URLs (credentials are added by the transport)."""
    return geocode_addresses(articles).select("query").distinct().select(
        "query", F.concat(F.lit(base_url), F.replace(F.url_encode("query"), F.lit("%2B"), F.lit("+"))).alias("url"))


def replies_from_fetches(requests: DataFrame, fetched: DataFrame) -> DataFrame:
    """Fetched answers to ``hosted_geocode_requests`` as geocoder replies, in the columns that
    ``geocode_mentions`` and the reply reports read. A reply's id is a hash of its URL and time.
    Store ``fetched`` first, so that reading the replies doesn't call the geocoder again."""
    return requests.join(fetched, "url").select(
        F.xxhash64("url", "fetched_at").alias("reply_id"), "query", F.col("fetched_at").alias("requested_at"),
        "status", "body")


# Reference SQL (DuckDB) for the geocoding jobs.
GEOCODE_CANDIDATES_SQL = """
WITH g AS (SELECT *, CASE WHEN json_valid(body) THEN coalesce(json_array_length(body, '$.items'), 0) ELSE 0 END AS n
           FROM geocode_replies WHERE status = 200)
SELECT g.reply_id, g.query, r.i::INTEGER AS cand_pos,
  TRY_CAST(json_extract(g.body, '$.items[' || r.i || '].scoring.queryScore') AS DOUBLE) AS score,
  TRY_CAST(json_extract(g.body, '$.items[' || r.i || '].position.lat') AS DOUBLE) AS lat,
  TRY_CAST(json_extract(g.body, '$.items[' || r.i || '].position.lng') AS DOUBLE) AS lon
FROM g, range(CAST(g.n AS BIGINT)) r(i)
"""

BEST_GEOCODE_SQL = f"""
WITH c AS ({GEOCODE_CANDIDATES_SQL}),
b AS (SELECT reply_id, lat, lon, score,
             row_number() OVER (PARTITION BY reply_id ORDER BY score IS NULL, score DESC, cand_pos) AS rn FROM c)
SELECT g.reply_id,
  CASE WHEN g.status <> 200 OR g.body IS NULL OR NOT json_valid(g.body) THEN 'error'
       WHEN coalesce(json_array_length(g.body, '$.items'), 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
  b.lat, b.lon, b.score
FROM geocode_replies g LEFT JOIN b ON b.reply_id = g.reply_id AND b.rn = 1
"""

GEOCODE_CACHE_SQL = """
WITH ok AS (SELECT query, reply_id,
                   row_number() OVER (PARTITION BY query ORDER BY requested_at DESC, reply_id DESC) AS rn
            FROM geocode_replies WHERE status = 200),
q AS (SELECT query, count(*) AS n_requests, count(*) FILTER (WHERE status = 200) AS n_ok
      FROM geocode_replies GROUP BY query)
SELECT q.query, ok.reply_id, q.n_requests, q.n_ok FROM q LEFT JOIN ok ON ok.query = q.query AND ok.rn = 1
"""

GEOCODE_ADDRESSES_SQL = f"WITH a AS ({ADDRESS_ROWS_SQL}) SELECT link, pos, query FROM a"

GEOCODE_MENTIONS_SQL = f"""
WITH a AS ({ADDRESS_ROWS_SQL}),
latest AS (SELECT query, reply_id, body,
                  row_number() OVER (PARTITION BY query ORDER BY requested_at DESC, reply_id DESC) AS rn
           FROM geocode_replies WHERE status = 200),
r AS (SELECT query, reply_id, CASE WHEN json_valid(body) THEN coalesce(json_array_length(body, '$.items'), 0)
                                   ELSE 0 END AS n_items
      FROM latest WHERE rn = 1),
c AS ({GEOCODE_CANDIDATES_SQL}),
b AS (SELECT reply_id, lat, lon,
             row_number() OVER (PARTITION BY reply_id ORDER BY score IS NULL, score DESC, cand_pos) AS rn FROM c)
SELECT a.link, a.pos, a.query,
  CASE WHEN r.reply_id IS NULL THEN 'error' WHEN r.n_items = 0 THEN 'empty' ELSE 'ok' END AS geocode_status,
  CASE WHEN r.n_items > 0 THEN b.lat END AS lat, CASE WHEN r.n_items > 0 THEN b.lon END AS lon, a.state_name
FROM a LEFT JOIN r ON r.query = a.query LEFT JOIN b ON b.reply_id = r.reply_id AND b.rn = 1
"""
