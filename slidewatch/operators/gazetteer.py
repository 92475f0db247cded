"""Postal gazetteer jobs: loading, de-duplication, match keys, and the two text joins
between mention place names and office names.

Both joins are blocked equi-joins with an exact check afterwards, never a nested
loop: a name can only be inside an office name if every one of its n-grams (or
characters) is too, so each name is joined on its rarest one, and hot keys are split
by ``skew_join``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewatch.functions.similarity import is_subsequence
from slidewatch.functions.text import clean_place_sql, collapse_ws, strip_ascii_punct
from slidewatch.operators.joins import CHUNK, COPIES, collapse_copies, restore_copies, skew_join
from slidewatch.operators.mentions import MENTION_ROWS_SQL, cleaned_mentions
from slidewatch.session import materialize
from slidewatch.sources.tables import LOAD_GAZETTEER_SQL, load_gazetteer

ROWS_PER_TASK = 2_000_000
MAX_SPLITS = 256


def gazetteer_dedup(postal: DataFrame) -> DataFrame:
    """Collapse offices listed more than once: identity is (office_name, district,
    state_name) trimmed, white space collapsed and lower-cased. The smallest id
    survives with its pincode; rows with other pincodes or coordinates still merge."""
    ident = [F.lower(collapse_ws(F.col(c))).alias(f"k_{c}") for c in ("office_name", "district", "state_name")]
    return postal.select(*ident, "office_id", "pincode").groupBy("k_office_name", "k_district", "k_state_name").agg(
        F.min("office_id").alias("office_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min_by("pincode", "office_id").alias("pincode"),
    ).select("office_id", "copies", "pincode")


def punctuation_keys(postal: DataFrame) -> DataFrame:
    """Match key per office: the name with ASCII punctuation deleted."""
    return postal.select("office_id", strip_ascii_punct(F.col("office_name")).alias("name_key"))


def kgrams(s: Column, k: int) -> Column:
    """Distinct substrings of length ``k`` of ``s``; empty when ``s`` is shorter."""
    return F.when(
        F.length(s) >= k,
        F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(s) - k + 1),
                                     lambda i: F.substring(s, i, F.lit(k)))),
    ).otherwise(F.array().cast("array<string>"))


def substring_matches(names: DataFrame, offices: DataFrame, k: int = 3,
                      rows_per_task: int = ROWS_PER_TASK, max_splits: int = MAX_SPLITS) -> DataFrame:
    """(name, office_id) for every office whose lower-cased ``office_name`` contains the
    lower-cased ``name`` as a literal substring. Empty names match nothing.

    Offices are indexed by their distinct k-grams; a name of at least k characters is
    joined on its rarest k-gram (a missing one proves it matches nothing), a shorter
    name on itself against the offices' shorter grams. Every candidate is then checked
    with ``contains``, so the result is exact.
    """
    # Distinct names feed the short-name keys, the name grams and the final check.
    n = materialize(names.select("name").where(F.length("name") > 0).distinct()
                    .withColumn("lname", F.lower("name")))
    o = offices.select("office_id", F.lower("office_name").alias("ltext"))
    long_index = o.select("office_id", "ltext", F.explode(kgrams(F.col("ltext"), k)).alias("gram"))
    short_keys = n.where(F.length("lname") < k).select(F.col("lname").alias("gram")).distinct()
    shorter = F.array_distinct(F.flatten(F.array(*[kgrams(F.col("ltext"), j) for j in range(1, k)])))
    short_index = o.select("office_id", "ltext", F.explode(shorter).alias("gram")).join(
        short_keys, "gram", "left_semi")
    index = long_index.unionByName(short_index)

    freq = index.groupBy("gram").agg(F.count(F.lit(1)).alias("cnt"))
    name_grams = n.select(
        "name", "lname",
        F.explode(F.when(F.length("lname") >= k, kgrams(F.col("lname"), k)).otherwise(F.array("lname"))).alias("gram"),
    )
    chosen = (
        name_grams.join(freq, "gram", "left")
        .withColumn("cnt", F.coalesce("cnt", F.lit(0)))
        .groupBy("name", "lname")
        .agg(F.min_by("gram", F.struct("cnt", "gram")).alias("gram"), F.min("cnt").alias("cnt"))
        .where(F.col("cnt") > 0)
        .select("gram", "name", "lname")
    )
    pairs = skew_join(index, chosen, ["gram"], rows_per_task=rows_per_task, max_splits=max_splits)
    return pairs.where(F.col("ltext").contains(F.col("lname"))).select("name", "office_id")


def chars(s: Column) -> Column:
    """Distinct characters of ``s``."""
    return F.array_distinct(F.filter(F.split(s, ""), lambda ch: ch != ""))


def same_text(a: Column, b: Column) -> Column:
    """Equal ignoring case and surrounding spaces."""
    return F.lower(F.trim(a)) == F.lower(F.trim(b))


def place_names(articles: DataFrame) -> DataFrame:
    """Distinct non-empty cleaned place names of confirmed mentions."""
    return cleaned_mentions(articles, extra=()).select(F.col("place").alias("name")).where(
        F.col("name") != "").distinct()


def gazetteer_matches(articles: DataFrame, postal: DataFrame, **kw) -> DataFrame:
    return substring_matches(place_names(articles), postal, **kw)


def place_hierarchy(articles: DataFrame, postal: DataFrame, **kw) -> DataFrame:
    """Per searched name: the sorted (state, district, office) path of every match, or an
    empty list. Equal states are not merged."""
    names = materialize(place_names(articles))
    matches = substring_matches(names, postal, **kw)
    paths = matches.join(postal.select("office_id", "state_name", "district", "office_name"), "office_id")
    grouped = paths.groupBy("name").agg(F.array_sort(F.collect_list(F.struct(
        F.col("state_name").alias("state"), F.col("district").alias("district"),
        F.col("office_name").alias("office")))).alias("paths"))
    empty = F.array().cast("array<struct<state:string,district:string,office:string>>")
    return names.join(grouped, "name", "left").select("name", F.coalesce("paths", empty).alias("paths"))


def subsequence_matches(articles: DataFrame, postal: DataFrame,
                        rows_per_task: int = ROWS_PER_TASK, max_splits: int = MAX_SPLITS) -> DataFrame:
    """(place, state_name, office_id) where, within one region (lower(trim) equal), the
    place is a case-sensitive subsequence of the office name. An empty place matches
    every office of its region.

    Offices are indexed by (region, character); each place joins on its rarest
    character within its region, then the fold in ``is_subsequence`` checks order.
    """
    places = materialize(cleaned_mentions(articles, extra=()).select("place", "state_name").distinct().withColumn(
        "region", F.lower(F.trim("state_name"))))
    offices = postal.select("office_id", "office_name", F.lower(F.trim("state_name")).alias("region"))
    index = offices.select("region", "office_id", "office_name", F.explode(chars(F.col("office_name"))).alias("ch"))
    freq = index.groupBy("region", "ch").agg(F.count(F.lit(1)).alias("cnt"))
    place_chars = places.where(F.col("place") != "").select(
        "place", "state_name", "region", F.explode(chars(F.col("place"))).alias("ch"))
    chosen = (
        place_chars.join(freq, ["region", "ch"], "left").withColumn("cnt", F.coalesce("cnt", F.lit(0)))
        .groupBy("place", "state_name", "region")
        .agg(F.min_by("ch", F.struct("cnt", "ch")).alias("ch"), F.min("cnt").alias("cnt"))
        .where(F.col("cnt") > 0).select("region", "ch", "place", "state_name")
    )
    pairs = skew_join(index, chosen, ["region", "ch"], rows_per_task=rows_per_task, max_splits=max_splits)
    found = pairs.where(is_subsequence(F.col("place"), F.col("office_name"))).select("place", "state_name", "office_id")
    empty = places.where(F.col("place") == "").select("place", "state_name", "region")
    everyone = skew_join(offices.select("region", "office_id"), empty, ["region"],
                         rows_per_task=rows_per_task, max_splits=max_splits)
    return found.unionByName(everyone.select("place", "state_name", "office_id"))


def address_parts(m: DataFrame) -> DataFrame:
    """Adds the chosen address branch of each cleaned mention: 'district' when the
    district is non-empty, else 'pincode' when the pincode is, else 'plain'."""
    pin = F.coalesce(F.col("pincode"), F.lit(""))
    branch = F.when(F.col("district_name") != "", "district").when(pin != "", "pincode").otherwise("plain")
    return m.withColumn("pin", pin).withColumn("branch", branch)


def gazetteer_geocode(articles: DataFrame, postal: DataFrame,
                      rows_per_task: int = ROWS_PER_TASK, max_splits: int = MAX_SPLITS) -> DataFrame:
    """Offline geocoding: scored candidate coordinates for each confirmed mention from
    offices whose name contains its place name.

    score is the share of the address's non-empty parts (place, then district or
    pincode, then region) that agree with the office, ignoring case and surrounding
    spaces; the place always agrees.
    """
    # The cleaned mentions give the names to match and are the split side of the join
    # back; clean them once.
    m = materialize(collapse_copies(address_parts(cleaned_mentions(articles, extra=("pincode",))).select(
        "link", "pos", "place", "district_name", "state_name", "pin", "branch")))
    matches = substring_matches(m.select(F.col("place").alias("name")), postal,
                                rows_per_task=rows_per_task, max_splits=max_splits)
    gaz = load_gazetteer(postal).select(
        "office_id", F.col("district").alias("o_district"), F.col("state_name").alias("o_state"),
        F.col("pincode").alias("o_pin"), "lat", "lon")
    cands = matches.join(gaz, "office_id").withColumnRenamed("name", "place")
    joined = skew_join(m, cands, ["place"], rows_per_task=rows_per_task, max_splits=max_splits)
    has_state = F.col("state_name") != ""
    agree = (
        F.lit(1)
        + F.when((F.col("branch") == "district") & same_text(F.col("district_name"), F.col("o_district")), 1).otherwise(0)
        + F.when((F.col("branch") == "pincode") & (F.trim("pin") == F.trim("o_pin")), 1).otherwise(0)
        + F.when(has_state & same_text(F.col("state_name"), F.col("o_state")), 1).otherwise(0)
    )
    parts = F.lit(1) + F.when(F.col("branch") != "plain", 1).otherwise(0) + F.when(has_state, 1).otherwise(0)
    return restore_copies(joined.select(
        "link", "pos", "office_id", (agree / parts).alias("score"), "lat", "lon", CHUNK, COPIES))


# Reference SQL (DuckDB) for the gazetteer jobs.
GAZETTEER_DEDUP_SQL = """
WITH k AS (
  SELECT office_id, pincode,
    lower(trim(regexp_replace(office_name, '\\s+', ' ', 'g'))) AS k1,
    lower(trim(regexp_replace(district, '\\s+', ' ', 'g'))) AS k2,
    lower(trim(regexp_replace(state_name, '\\s+', ' ', 'g'))) AS k3
  FROM postal_offices)
SELECT min(office_id) AS office_id, count(*) AS copies, arg_min(pincode, office_id) AS pincode FROM k GROUP BY k1, k2, k3
"""

STRIP_PUNCTUATION_KEYS_SQL = """
SELECT office_id, regexp_replace(office_name, '[!-/:-@\\[-`{-~]', '', 'g') AS name_key FROM postal_offices
"""

PLACE_NAMES_SQL = f"""
WITH mr AS ({MENTION_ROWS_SQL})
SELECT DISTINCT {clean_place_sql('m."village_name/town_name"')} AS name FROM mr WHERE confirmed
"""

GAZETTEER_MATCHES_SQL = f"""
WITH n AS ({PLACE_NAMES_SQL})
SELECT n.name, o.office_id FROM n JOIN postal_offices o ON contains(lower(o.office_name), lower(n.name))
WHERE n.name <> ''
"""

SUBSEQUENCE_MATCHES_SQL = f"""
WITH mr AS ({MENTION_ROWS_SQL}),
p AS (SELECT DISTINCT {clean_place_sql('m."village_name/town_name"')} AS place,
             {clean_place_sql('m.state_name')} AS state_name FROM mr WHERE confirmed)
SELECT p.place, p.state_name, o.office_id
FROM p JOIN postal_offices o ON lower(trim(p.state_name)) = lower(trim(o.state_name))
WHERE regexp_full_match(o.office_name,
        '.*' || array_to_string(list_transform(string_split(p.place, ''), lambda c: regexp_escape(c)), '.*') || '.*')
"""

ADDRESS_ROWS_SQL = f"""
WITH mr AS ({MENTION_ROWS_SQL}),
c AS (SELECT link, pos, {clean_place_sql('m."village_name/town_name"')} AS place,
             {clean_place_sql('m.district_name')} AS district_name, {clean_place_sql('m.state_name')} AS state_name,
             coalesce(m.pincode, '') AS pin
      FROM mr WHERE confirmed),
b AS (SELECT *, CASE WHEN district_name <> '' THEN 'district' WHEN pin <> '' THEN 'pincode' ELSE 'plain' END AS branch
      FROM c)
SELECT *, replace(CASE branch WHEN 'district' THEN concat_ws('+', place, district_name, state_name)
                              WHEN 'pincode' THEN concat_ws('+', place, pin, state_name)
                              ELSE concat_ws('+', place, state_name) END, ' ', '+') AS query
FROM b
"""

GAZETTEER_GEOCODE_SQL = f"""
WITH a AS ({ADDRESS_ROWS_SQL}), g AS ({LOAD_GAZETTEER_SQL})
SELECT a.link, a.pos, g.office_id,
  (1 + CASE WHEN a.branch = 'district' AND lower(trim(a.district_name)) = lower(trim(g.district)) THEN 1 ELSE 0 END
     + CASE WHEN a.branch = 'pincode' AND trim(a.pin) = trim(g.pincode) THEN 1 ELSE 0 END
     + CASE WHEN a.state_name <> '' AND lower(trim(a.state_name)) = lower(trim(g.state_name)) THEN 1 ELSE 0 END
  )::DOUBLE / (1 + CASE WHEN a.branch <> 'plain' THEN 1 ELSE 0 END + CASE WHEN a.state_name <> '' THEN 1 ELSE 0 END)
  AS score,
  g.lat, g.lon
FROM a JOIN g ON a.place <> '' AND contains(lower(g.office_name), lower(a.place))
"""
