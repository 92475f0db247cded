"""The flat landslide inventory: coordinates, publish rows, retractions and merges.

The inventory is written as immutable snapshots (a new folder per change) instead of
being edited in place; Parquet has no DELETE, and a snapshot can be re-run safely.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewatch.functions.dates import month_key, parse_published, published_sql
from slidewatch.functions.geo import location_parts, parsed_location
from slidewatch.functions.json import DECIMAL_TEXT
from slidewatch.operators.mentions import MENTION_ROWS_SQL, is_confirmed
from slidewatch.session import materialize
from slidewatch.sources.sinks import append_partitioned, store_rows

IDENTITY = ("url", "lat", "lon", "state")


def mention_locations(articles: DataFrame, keep: tuple[str, ...] = ("link",),
                      confirmed_only: bool = False) -> DataFrame:
    """One row per mention: ``keep``, ``pos``, the mention's ``state_name`` and
    ``location`` as stored, and ``parsed`` (see ``parsed_location``).

    The location is parsed inside the explode, once per mention. A filter on the
    coordinates can then not be pushed below the parse and inline it again.
    """
    rec = F.col("landslide_record")
    df = articles.where(rec.isNotNull())
    if confirmed_only:
        df = df.where(is_confirmed(rec.getField("landslide_report")))
    mentions = F.transform(rec.getField("locations"), lambda m: F.struct(
        m.getField("state_name").alias("state_name"), m.getField("location").alias("location"),
        parsed_location(m.getField("location")).alias("parsed")))
    return df.select(*keep, F.posexplode(mentions).alias("pos", "m")).select(
        *keep, F.col("pos").cast("int").alias("pos"), "m.state_name", "m.location", "m.parsed")


def normalize_coordinates(articles: DataFrame, keep: tuple[str, ...] = ("link",)) -> DataFrame:
    """Every mention (any flag) with its stored location read as form, lat, lon."""
    form, lat, lon = location_parts(F.col("location"), F.col("parsed"))
    return mention_locations(articles, keep).select(
        *keep, "pos", form.alias("form"), lat.alias("lat"), lon.alias("lon"), "state_name")


def located_mentions(articles: DataFrame) -> DataFrame:
    """Mentions whose location is a list or object with at least one usable part."""
    c = normalize_coordinates(articles)
    return c.where(F.col("form").isin("list", "object") & (F.col("lat").isNotNull() | F.col("lon").isNotNull())) \
        .select("link", "pos", "lat", "lon", "state_name")


def inventory_rows(articles: DataFrame) -> DataFrame:
    """(url, date, lat, lon, state) per located mention of any record; date is the
    article's publication time (null when unparsable); the flag is not rechecked."""
    c = normalize_coordinates(articles, keep=("link", "published"))
    kept = c.where(F.col("form").isin("list", "object") & (F.col("lat").isNotNull() | F.col("lon").isNotNull()))
    return kept.select(
        F.col("link").alias("url"), parse_published(F.col("published")).alias("date"),
        "lat", "lon", F.col("state_name").alias("state"),
    )


def with_month(inventory: DataFrame) -> DataFrame:
    return inventory.withColumn("month", month_key(F.col("date")))


def store_inventory(inventory: DataFrame, path: str) -> DataFrame:
    """Append inventory rows partitioned by publication month (null date: the null
    partition) and return rows written per month. The write is all or nothing: if it fails,
    it raises. For a store that may refuse single rows, see ``publish_each``."""
    staged = materialize(with_month(inventory), "inventory-run")
    append_partitioned(staged, path, "month")
    return staged.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


def publish_each(articles: DataFrame, client_factory: Callable, outcomes_path: str, batch_size: int = 100) -> DataFrame:
    """Sends the inventory row of every located mention to a store, and accounts for every mention.

    Returns link, pos, stored, issue and the store's error. ``issue`` says why a mention isn't stored:
    'not_geocoded' (no location), 'unreadable' (neither a list nor an object), 'no_match' (no usable
    coordinate) or 'refused' (by the store); or what is wrong with a stored one: 'half_location' (one
    coordinate is missing), 'out_of_range' or 'no_date'; else it is null. Outcomes are written to
    ``outcomes_path`` and read from there, so reading them again sends nothing.
    """
    m = normalize_coordinates(articles, keep=("link", "published")).withColumn("date", parse_published(F.col("published")))
    lat, lon = F.col("lat"), F.col("lon")
    why_not = (F.when(F.col("form").isNull(), "not_geocoded").when(F.col("form") == "invalid", "unreadable")
               .when(lat.isNull() & lon.isNull(), "no_match"))
    flaw = (F.when(lat.isNull() | lon.isNull(), "half_location").when(~lat.between(-90, 90) | ~lon.between(-180, 180), "out_of_range")
            .when(F.col("date").isNull(), "no_date"))
    row = F.to_json(F.struct(F.col("link").alias("url"), "date", "lat", "lon", F.col("state_name").alias("state")))
    sent = store_rows(m.select("link", "pos", why_not.alias("why_not"), flaw.alias("flaw"), F.when(why_not.isNull(), row).alias("doc")),
                      "doc", client_factory, outcomes_path, batch_size)
    refused = F.when(~F.col("stored"), "refused")
    return sent.select("link", "pos", "stored", F.coalesce("why_not", refused, "flaw").alias("issue"), "error")


def removal_counts(inventory: DataFrame, urls: DataFrame) -> DataFrame:
    """Per distinct URL of ``urls``: how many inventory rows carry exactly that URL."""
    targets = urls.select("url").where(F.col("url").isNotNull()).distinct()
    counts = inventory.groupBy("url").agg(F.count(F.lit(1)).alias("removed"))
    return targets.join(counts, "url", "left").select(
        "url", F.coalesce("removed", F.lit(0)).cast("long").alias("removed"))


def without_urls(inventory: DataFrame, urls: DataFrame) -> DataFrame:
    return inventory.join(urls.select("url").distinct(), "url", "left_anti")


def retract_urls(inventory: DataFrame, retractions: DataFrame, snapshot_path: str) -> DataFrame:
    """Write a snapshot without every row whose URL is retracted (exact text; repeated
    requests act once) and report rows removed per retraction URL."""
    without_urls(inventory, retractions).write.mode("overwrite").parquet(snapshot_path)
    return removal_counts(inventory, retractions)


def delete_by_url(inventory: DataFrame, url: str, snapshot_path: str) -> DataFrame:
    """Write a snapshot without the rows of one exact URL; report how many were removed."""
    spark = inventory.sparkSession
    target = spark.createDataFrame([(url,)], "url string")
    return retract_urls(inventory, target, snapshot_path)


def merge_inventory(previous: DataFrame, run: DataFrame) -> DataFrame:
    """Upsert a publish run into an inventory keyed by (url, lat, lon, state), nulls
    equal to nulls. Identities in the run take its latest non-null date; others keep
    theirs. Merging the same run again changes nothing."""
    new = run.groupBy(*IDENTITY).agg(F.max("date").alias("date"))
    cond = [previous[c].eqNullSafe(new[c]) for c in IDENTITY]
    kept = previous.join(new, cond, "left_anti").select(*IDENTITY, "date")
    return new.select(*IDENTITY, "date").unionByName(kept)


def _number_sql(j: str) -> str:
    text = f"trim(json_extract_string({j}, '$'))"
    return (f"CASE WHEN json_type({j}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST({j} AS DOUBLE) "
            f"WHEN json_type({j}) = 'VARCHAR' AND regexp_full_match({text}, '{DECIMAL_TEXT}') "
            f"THEN TRY_CAST({text} AS DOUBLE) END")


# Reference SQL (DuckDB) for the coordinate and inventory jobs.
COORDINATES_SQL = f"""
WITH mr AS ({MENTION_ROWS_SQL}),
c AS (
  SELECT link, published, pos, confirmed, m.state_name AS state_name, m.location AS loc,
    CASE WHEN m.location IS NULL THEN NULL
         WHEN json_valid(m.location) AND json_type(m.location) = 'ARRAY' THEN 'list'
         WHEN json_valid(m.location) AND json_type(m.location) = 'OBJECT' THEN 'object'
         ELSE 'invalid' END AS form
  FROM mr),
p AS (
  SELECT *,
    CASE form WHEN 'list' THEN json_extract(loc, '$[0]') WHEN 'object' THEN json_extract(loc, '$.lat') END AS jlat,
    CASE form WHEN 'list' THEN json_extract(loc, '$[1]') WHEN 'object' THEN json_extract(loc, '$.lon') END AS jlon
  FROM c)
SELECT link, published, pos, confirmed, state_name, form, {_number_sql('jlat')} AS lat, {_number_sql('jlon')} AS lon FROM p
"""

NORMALIZE_COORDINATES_SQL = f"WITH k AS ({COORDINATES_SQL}) SELECT link, pos, form, lat, lon FROM k"

LOCATED_MENTIONS_SQL = f"""
WITH k AS ({COORDINATES_SQL})
SELECT link, pos, lat, lon, state_name FROM k
WHERE form IN ('list', 'object') AND (lat IS NOT NULL OR lon IS NOT NULL)
"""

INVENTORY_ROWS_SQL = f"""
WITH k AS ({COORDINATES_SQL})
SELECT link AS url, {published_sql('published')} AS date, lat, lon, state_name AS state FROM k
WHERE form IN ('list', 'object') AND (lat IS NOT NULL OR lon IS NOT NULL)
"""

STORE_INVENTORY_SQL = f"""
WITH inv AS ({INVENTORY_ROWS_SQL})
SELECT strftime(date, '%Y-%m') AS month, count(*) AS rows FROM inv GROUP BY ALL
"""

RETRACT_URLS_SQL = f"""
WITH inv AS ({INVENTORY_ROWS_SQL}), t AS (SELECT DISTINCT url FROM retractions)
SELECT t.url, count(inv.url) AS removed FROM t LEFT JOIN inv ON inv.url = t.url GROUP BY t.url
"""

DELETE_BY_URL_SQL = f"""
WITH inv AS ({INVENTORY_ROWS_SQL}), t AS (SELECT min(url) AS url FROM inv)
SELECT t.url, count(inv.url) AS removed FROM t LEFT JOIN inv ON inv.url = t.url GROUP BY t.url
"""

INVENTORY_UPSERT_SQL = f"""
WITH inv AS ({INVENTORY_ROWS_SQL})
SELECT url, lat, lon, state, max(date) AS date FROM inv GROUP BY url, lat, lon, state
"""
