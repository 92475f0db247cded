"""Incident records and their place mentions.

A mention is one element of ``landslide_record.locations``. Mentions are exploded with
their position, so nesting them back (see ``nest_mentions``) restores the order.
Repeated article rows stay repeated: every job here is row-wise or a posexplode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewatch.functions.text import blank_if_null, clean_place, collapse_ws, occurs_in
from slidewatch.schemas import CLEANED_KEYS, MENTION_KEYS, PLAIN_NAMES


def plain(key: str) -> str:
    return PLAIN_NAMES.get(key, key)


def is_confirmed(report: Column) -> Column:
    """Only the exact flag 'yes' confirms a report ('Yes', ' yes', 'true' do not)."""
    return F.coalesce(report == "yes", F.lit(False))


def confirmed_reports(articles: DataFrame) -> DataFrame:
    """Every article row with a record, flagged confirmed or not, with its list length."""
    rec = F.col("landslide_record")
    return articles.where(rec.isNotNull()).select(
        "link",
        is_confirmed(rec.getField("landslide_report")).alias("confirmed"),
        F.coalesce(F.size(rec.getField("locations")), F.lit(0)).cast("int").alias("n_locations"),
    )


def explode_raw(articles: DataFrame, confirmed_only: bool = False,
                keep: tuple[str, ...] = ("link",)) -> DataFrame:
    """One row per mention: ``keep`` columns, ``pos`` and the stored struct ``m``.

    A null or empty list gives no rows; repeated article rows repeat their mentions.
    """
    rec = F.col("landslide_record")
    df = articles.where(rec.isNotNull())
    if confirmed_only:
        df = df.where(is_confirmed(rec.getField("landslide_report")))
    return df.select(
        *keep,
        is_confirmed(rec.getField("landslide_report")).alias("confirmed"),
        F.posexplode(rec.getField("locations")).alias("pos", "m"),
    ).withColumn("pos", F.col("pos").cast("int"))


def explode_mentions(articles: DataFrame) -> DataFrame:
    """Mentions of every record (any flag) with the fields used downstream."""
    m = F.col("m")
    return explode_raw(articles).select(
        "link", "pos",
        m.getField("village_name/town_name").alias("place"),
        m.getField("district_name").alias("district_name"),
        m.getField("state_name").alias("state_name"),
        m.getField("location").alias("location"),
        "confirmed",
    )


def blank_mention_nulls(articles: DataFrame) -> DataFrame:
    """Confirmed mentions with every null or absent field of the fourteen made ''."""
    m = F.col("m")
    return explode_raw(articles, confirmed_only=True).select(
        "link", "pos", *[blank_if_null(m.getField(k)).alias(plain(k)) for k in MENTION_KEYS]
    )


def cleaned_mentions(articles: DataFrame, keep: tuple[str, ...] = ("link",),
                     extra: tuple[str, ...] = ("pincode", "location")) -> DataFrame:
    """Confirmed mentions, nulls blanked, the five name fields cleaned of generic
    place words. ``extra`` stored fields are carried as stored."""
    m = F.col("m")
    cols = []
    for k in MENTION_KEYS:
        v = blank_if_null(m.getField(k))
        cols.append((clean_place(v) if k in CLEANED_KEYS else v).alias(plain(k)))
    return explode_raw(articles, confirmed_only=True, keep=keep).select(
        *keep, "pos", *cols, *[m.getField(k).alias(k) for k in extra]
    )


def clean_place_names(articles: DataFrame) -> DataFrame:
    return cleaned_mentions(articles).select(
        "link", "pos", "nearby", "place", "area_name", "district_name", "state_name")


def unsupported_names(articles: DataFrame) -> DataFrame:
    """Place names of confirmed mentions that the article's own text doesn't have: link, pos, field and name.

    A name is there if it stands in the text as stored, or without generic place words, as a whole; case
    and kinds of white space don't matter. Names of generic words alone are not checked, nor are articles
    without text. Each article is searched where it lies, so no text is copied per mention.
    """
    rec = F.col("landslide_record")
    plain_text = F.lower(collapse_ws(F.col("contents")))
    rows = articles.where(is_confirmed(rec.getField("landslide_report"))).select("link", plain_text.alias("text"), rec.getField("locations").alias("l")).where("text != ''")

    def missing(m: Column) -> Column:
        names = F.array(*[F.struct(F.lit(plain(k)).alias("field"), blank_if_null(m.getField(k)).alias("name")) for k in CLEANED_KEYS])

        def lacks(n: Column) -> Column:
            stored, cleaned = (F.lower(collapse_ws(c)) for c in (n["name"], clean_place(n["name"])))
            return (cleaned != "") & ~occurs_in(cleaned, F.col("text")) & ~occurs_in(stored, F.col("text"))

        return F.filter(names, lacks)

    return rows.select("link", F.posexplode(F.transform("l", missing)).alias("pos", "missing")).select(
        "link", F.col("pos").cast("int").alias("pos"), F.explode("missing").alias("n")).select("link", "pos", "n.field", "n.name")


def resume_geocode(articles: DataFrame) -> DataFrame:
    """Confirmed mentions with no stored location yet; '[]' counts as done."""
    m = F.col("m")
    return (
        explode_raw(articles, confirmed_only=True)
        .where(m.getField("location").isNull())
        .select("link", "pos", m.getField("village_name/town_name").alias("place"))
    )


STAGE_ORDER = ("listed", "fetched", "extracted", "geocoded")


def stage_rank(articles_rec: Column, contents: Column) -> Column:
    """How far an article row has progressed, as an index into ``STAGE_ORDER``:
    geocoded when any mention holds a stored location, else extracted when it has a
    record, else fetched when it has text (even empty), else listed."""
    locs = articles_rec.getField("locations")
    return (
        F.when(F.coalesce(F.exists(locs, lambda x: x.getField("location").isNotNull()), F.lit(False)), 3)
        .when(articles_rec.isNotNull(), 2)
        .when(contents.isNotNull(), 1)
        .otherwise(0)
    )


def stage_name(rank: Column) -> Column:
    return F.get(F.array(*[F.lit(s) for s in STAGE_ORDER]), rank)


def row_key(df: DataFrame) -> Column:
    """SHA-256 of the whole row as JSON: equal exactly when the rows are equal."""
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])), 256)


def load_article_file(articles: DataFrame) -> DataFrame:
    """One row per article row: a number telling identical rows apart, its stage and
    list length.

    Identical rows are grouped on a key of the whole row plus the few output columns,
    so the shuffle carries no article text, and the partial aggregate collapses a row
    repeated very often map-side; copies are then numbered 1..n.
    """
    rec = F.col("landslide_record")
    per_row = articles.select(
        row_key(articles).alias("_row"), "link",
        stage_name(stage_rank(rec, F.col("contents"))).alias("stage"),
        F.coalesce(F.size(rec.getField("locations")), F.lit(0)).cast("int").alias("n_locations"),
    )
    grouped = per_row.groupBy("_row", "link", "stage", "n_locations").agg(F.count(F.lit(1)).alias("_copies"))
    return grouped.select(
        "link",
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("occurrence"),
        "stage", "n_locations",
    )


def stage_progress(articles: DataFrame) -> DataFrame:
    """Rows and distinct links of the article stage table at each stage, every stage
    listed (zero when none), to watch a run advance."""
    rec = F.col("landslide_record")
    per_row = articles.select("link", stage_rank(rec, F.col("contents")).alias("rank"))
    counts = per_row.groupBy("rank").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("link").alias("n_links"))
    stages = articles.sparkSession.range(len(STAGE_ORDER)).select(F.col("id").cast("int").alias("rank"))
    return stages.join(F.broadcast(counts), "rank", "left").select(
        stage_name(F.col("rank")).alias("stage"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def article_dedup(articles: DataFrame) -> DataFrame:
    """One article per link: copies, the furthest stage, and a title from that stage."""
    per_row = articles.select("link", "title", stage_rank(F.col("landslide_record"), F.col("contents")).alias("rank"))
    agg = per_row.groupBy("link").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("rank").alias("rank"),
        F.max_by("title", F.struct("rank", "title")).alias("title"),
    )
    return agg.select("link", "copies", stage_name(F.col("rank")).alias("stage"), "title")


# Reference SQL (DuckDB, tables as views under their own names) stating what the jobs
# above return. MENTION_ROWS is one row per element of an article's locations list.
MENTION_ROWS_SQL = """
SELECT a.link, a.published, r.i::INTEGER AS pos,
       coalesce(a.landslide_record.landslide_report = 'yes', false) AS confirmed,
       a.landslide_record.locations[r.i + 1] AS m
FROM articles a, range(CAST(coalesce(len(a.landslide_record.locations), 0) AS BIGINT)) r(i)
WHERE a.landslide_record IS NOT NULL
"""

CONFIRMED_REPORTS_SQL = """
SELECT link, coalesce(landslide_record.landslide_report = 'yes', false) AS confirmed,
       coalesce(len(landslide_record.locations), 0)::INTEGER AS n_locations
FROM articles WHERE landslide_record IS NOT NULL
"""

EXPLODE_MENTIONS_SQL = f"""
WITH mr AS ({MENTION_ROWS_SQL})
SELECT link, pos, m."village_name/town_name" AS place, m.district_name, m.state_name, m.location, confirmed
FROM mr
"""

BLANK_MENTION_NULLS_SQL = f"""
WITH mr AS ({MENTION_ROWS_SQL})
SELECT link, pos,
  coalesce(m.nearby, '') AS nearby, coalesce(m.road_name, '') AS road_name,
  coalesce(m."village/town", '') AS place_kind, coalesce(m."village_name/town_name", '') AS place,
  coalesce(m.area_name, '') AS area_name, coalesce(m.district_name, '') AS district_name,
  coalesce(m.state_name, '') AS state_name, coalesce(m.landslide_type, '') AS landslide_type,
  coalesce(m.casualty_description, '') AS casualty_description, coalesce(m.landslide_size, '') AS landslide_size,
  coalesce(m.triggering_factor, '') AS triggering_factor,
  coalesce(m.infrastructural_damage, '') AS infrastructural_damage,
  coalesce(m.date, '') AS date, coalesce(m.time, '') AS time
FROM mr WHERE confirmed
"""

RESUME_GEOCODE_SQL = f"""
WITH mr AS ({MENTION_ROWS_SQL})
SELECT link, pos, m."village_name/town_name" AS place FROM mr WHERE confirmed AND m.location IS NULL
"""

LOAD_ARTICLE_FILE_SQL = """
SELECT link,
  row_number() OVER (PARTITION BY link, title, published, summary, contents, landslide_record)::INTEGER AS occurrence,
  CASE WHEN coalesce(len(list_filter(landslide_record.locations, lambda x: x.location IS NOT NULL)), 0) > 0 THEN 'geocoded'
       WHEN landslide_record IS NOT NULL THEN 'extracted'
       WHEN contents IS NOT NULL THEN 'fetched' ELSE 'listed' END AS stage,
  coalesce(len(landslide_record.locations), 0)::INTEGER AS n_locations
FROM articles
"""

STAGE_PROGRESS_SQL = """
WITH s AS (
  SELECT link,
    CASE WHEN coalesce(len(list_filter(landslide_record.locations, lambda x: x.location IS NOT NULL)), 0) > 0 THEN 'geocoded'
         WHEN landslide_record IS NOT NULL THEN 'extracted'
         WHEN contents IS NOT NULL THEN 'fetched' ELSE 'listed' END AS stage
  FROM articles),
stages(stage) AS (VALUES ('listed'), ('fetched'), ('extracted'), ('geocoded'))
SELECT st.stage, count(s.link) AS n_rows, count(DISTINCT s.link) AS n_links
FROM stages st LEFT JOIN s ON s.stage = st.stage
GROUP BY st.stage
"""
