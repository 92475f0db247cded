"""Nearby point-of-interest search from archived replies: routing, candidates, name
similarity, the radius join, top-k and the best match per search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slidewatch.functions.geo import nan_to_null, usable
from slidewatch.functions.json import strict_json, variant_number, variant_string
from slidewatch.functions.similarity import ratcliff_obershelp, ratcliff_obershelp_each
from slidewatch.operators.best_named import best_named_within_radius
from slidewatch.operators.joins import skew_join
from slidewatch.operators.spatial import with_distance, within_radius
from slidewatch.session import materialize


def route_mentions(poi_replies: DataFrame) -> DataFrame:
    """'nearby' when both seed parts are usable (non-null, not NaN), else 'address'."""
    nearby = usable(F.col("seed_lat")) & usable(F.col("seed_lon"))
    return poi_replies.select("reply_id", F.when(nearby, "nearby").otherwise("address").alias("route"))


def with_results(poi_replies: DataFrame) -> DataFrame:
    """Adds ``results``: the points (name, lat, lon) of a status-200 reply whose body is one JSON
    value with a list of results; else null. A part of another type is null and leaves the
    rest of its reply as it is."""
    v = F.when(F.col("status") == 200, strict_json(F.col("body")))
    return poi_replies.withColumn("results", F.transform(F.try_variant_get(v, "$.results", "array<variant>"), lambda x: F.struct(
        variant_string(x, "$.poi.name").alias("name"),
        variant_number(x, "$.position.lat").alias("lat"), variant_number(x, "$.position.lon").alias("lon"))))


def poi_candidates(poi_replies: DataFrame) -> DataFrame:
    """One row per result of every status-200 reply whose body parses as JSON."""
    return with_results(poi_replies).select("reply_id", "query", F.posexplode("results").alias("result_pos", "x")).select(
        "reply_id", "query", F.col("result_pos").cast("int").alias("result_pos"), "x.name", "x.lat", "x.lon")


def scored_pairs(pairs: DataFrame, a: str, b: str, out: str = "score",
                 rows_per_task: int = 2_000_000) -> DataFrame:
    """Adds the Ratcliff/Obershelp score of lower(a) against lower(b), computed once per
    distinct pair in the Python workers and joined back."""
    keyed = pairs.withColumn("_a", F.lower(F.col(a))).withColumn("_b", F.lower(F.col(b)))
    distinct = keyed.select("_a", "_b").where(F.col("_a").isNotNull() & F.col("_b").isNotNull()).distinct()
    scores = distinct.withColumn(out, ratcliff_obershelp(F.col("_a"), F.col("_b")))
    return skew_join(keyed, scores, ["_a", "_b"], how="left", rows_per_task=rows_per_task).drop("_a", "_b")


def name_similarity(poi_replies: DataFrame) -> DataFrame:
    c = poi_candidates(poi_replies)
    return scored_pairs(c, "query", "name").select(
        "reply_id", "result_pos", F.col("name").alias("poi_name"), "score")


def seeds(poi_replies: DataFrame) -> DataFrame:
    """Searches routed to nearby search, as radius-join seeds."""
    nearby = usable(F.col("seed_lat")) & usable(F.col("seed_lon"))
    return poi_replies.where(nearby).select(
        "reply_id", "query", F.col("seed_lat").alias("s_lat"), F.col("seed_lon").alias("s_lon"),
        F.col("radius_m").cast("double").alias("radius_m"))


def known_points(poi_replies: DataFrame) -> DataFrame:
    """Distinct (name, lat, lon) over every reply's results with all three set."""
    return poi_candidates(poi_replies).select("name", "lat", "lon").where(
        F.col("name").isNotNull() & usable(F.col("lat")) & usable(F.col("lon"))).distinct()


def nearby_pois(poi_replies: DataFrame, cell_deg: float = 0.2, best: int | None = None, **kw) -> DataFrame:
    """Every known point within each seed's radius, with its great-circle distance.

    With ``best`` a seed gets only the points that can be among its ``best`` ones by similarity of
    name (``score``, as in ``name_similarity``), then distance, and a few more. They are found without
    listing all of them.
    """
    pts = known_points(poi_replies).select("name", "lat", "lon", F.col("lat").alias("p_lat"),
                                           F.col("lon").alias("p_lon"))
    columns = ["reply_id", "query", "name", "lat", "lon", "distance_m"]
    if best is None:
        return within_radius(seeds(poi_replies), pts, cell_deg=cell_deg, **kw).select(columns)
    # Points are counted by cell before they are dealt out; store them rather than parse every reply twice.
    found = best_named_within_radius(seeds(poi_replies), materialize(pts), best, cell_deg=cell_deg, **kw)
    return with_distance(found).select(*columns, "score")


def top_pois(poi_replies: DataFrame, k: int = 10, cell_deg: float = 0.5, **kw) -> DataFrame:
    """At most ``k`` nearby points per seed, by name similarity, then distance, then
    name, lat, lon. The row_number filter is planned as a per-partition group limit
    before the shuffle."""
    scored = nearby_pois(poi_replies, cell_deg, best=k, **kw)
    w = Window.partitionBy("reply_id").orderBy(
        F.col("score").desc_nulls_last(), "distance_m", "name", "lat", "lon")
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "reply_id", F.col("rank").cast("int").alias("rank"), "name", "lat", "lon", "score", "distance_m")


def best_poi(poi_replies: DataFrame, keep: tuple[str, ...] = ("reply_id",)) -> DataFrame:
    """Per search: the result whose name best matches the place ('poi'), ties to the
    first listed; else the seed ('seed'), NaN parts as null. Chosen inside each row.
    ``keep`` names the columns carried along."""
    df = with_results(poi_replies)
    results = F.col("results")
    use_poi = F.coalesce(F.size(results), F.lit(0)) > 0
    names = F.transform(results, lambda x: F.lower(x.getField("name")))
    df = df.withColumn("scores", F.when(use_poi, ratcliff_obershelp_each(F.lower(F.col("query")), names)))
    keyed = F.transform(results, lambda x, i: F.struct(
        F.get(F.col("scores"), i).isNotNull().alias("has"),
        F.coalesce(F.get(F.col("scores"), i), F.lit(0.0)).alias("s"),
        (-i).alias("neg_pos"),
        x.getField("lat").alias("lat"), x.getField("lon").alias("lon"),
    ))
    best = F.array_max(keyed)
    return df.select(
        *keep,
        F.when(use_poi, "poi").otherwise("seed").alias("source"),
        F.when(use_poi, best.getField("lat")).otherwise(nan_to_null(F.col("seed_lat"))).alias("lat"),
        F.when(use_poi, best.getField("lon")).otherwise(nan_to_null(F.col("seed_lon"))).alias("lon"),
    )


def searched_places(poi_replies: DataFrame, searches: DataFrame) -> DataFrame:
    """link, pos, source, lat and lon of each mention that a nearby search was made for.

    ``searches`` (reply_id, link, pos) tells which search served which mention. Only searches with a
    usable seed count. Of several, a successful one goes first, then the latest, then the
    larger reply_id; a failed or empty one gives its seed.
    """
    usable_seed = poi_replies.where(usable(F.col("seed_lat")) & usable(F.col("seed_lon")))
    fields = ("query", "seed_lat", "seed_lon", "status", "body")
    order = F.struct(F.coalesce(F.col("status") == 200, F.lit(False)), "requested_at", "reply_id")
    best = searches.select("reply_id", "link", "pos").join(usable_seed, "reply_id").groupBy("link", "pos").agg(F.max_by(F.struct(*fields), order).alias("r"))
    return best_poi(best.select("link", "pos", "r.*"), keep=("link", "pos"))


# Reference SQL (DuckDB) for routing and reply parsing.
ROUTE_MENTIONS_SQL = """
SELECT reply_id, CASE WHEN seed_lat IS NOT NULL AND NOT isnan(seed_lat) AND seed_lon IS NOT NULL
                            AND NOT isnan(seed_lon) THEN 'nearby' ELSE 'address' END AS route
FROM poi_replies
"""

POI_CANDIDATES_SQL = """
WITH g AS (SELECT *, CASE WHEN json_valid(body) THEN coalesce(json_array_length(body, '$.results'), 0) ELSE 0 END AS n
           FROM poi_replies WHERE status = 200)
SELECT g.reply_id, r.i::INTEGER AS result_pos,
  json_extract_string(g.body, '$.results[' || r.i || '].poi.name') AS name,
  TRY_CAST(json_extract(g.body, '$.results[' || r.i || '].position.lat') AS DOUBLE) AS lat,
  TRY_CAST(json_extract(g.body, '$.results[' || r.i || '].position.lon') AS DOUBLE) AS lon
FROM g, range(CAST(g.n AS BIGINT)) r(i)
"""
