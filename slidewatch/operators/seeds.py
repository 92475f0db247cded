"""Seed coordinates for nearby search: of equally fitting postal offices, the one closest to the article's other places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewatch.functions.geo import haversine_m
from slidewatch.operators.gazetteer import gazetteer_geocode
from slidewatch.operators.joins import skew_join
from slidewatch.operators.mentions import explode_raw

#: Sums of distances that differ by no more than this many metres are equal.
TIE_M = 1.0


def _sums(own: Column, others: Column) -> Column:
    """The candidates ``own``, each with ``m``: its distances to the nearest candidate of each of ``others``, added up."""
    def away(c: Column) -> Column:
        def nearest(o: Column) -> Column:
            return F.array_min(F.transform(o["offices"], lambda d: haversine_m(c["lat"], c["lon"], d["lat"], d["lon"])))

        return F.aggregate(others, F.lit(0.0), lambda total, o: total + nearest(o))

    return F.transform(own, lambda c: F.struct(c["office_id"].alias("office_id"), c["lat"].alias("lat"), c["lon"].alias("lon"), away(c).alias("m")))


def choose_seeds(articles: DataFrame, postal: DataFrame) -> DataFrame:
    """link, pos, n_candidates, office_id, lat and lon of every confirmed mention; repeated articles repeat theirs.

    Candidates are the offices of ``gazetteer_geocode`` on the map that agree best with the mention's address. Their
    distances to the article's other places decide, then the smallest office_id. Without
    candidates the office is null. Each distinct record is decided once, however many articles hold it.
    """
    keyed = articles.withColumn("record", F.sha2(F.to_json("landslide_record"), 256))
    records = keyed.select(F.col("record").alias("link"), "landslide_record").where("link is not null").dropDuplicates(["link"])
    on_map = gazetteer_geocode(records, postal).where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    fits = on_map.groupBy("link", "pos", "score").agg(F.array_sort(F.collect_list(F.struct("office_id", "lat", "lon"))).alias("offices"))
    best = fits.groupBy("link", "pos").agg(F.max_by("offices", "score").alias("offices"))
    places = best.groupBy("link").agg(F.collect_list(F.struct("pos", "offices")).alias("places"))
    each = places.select("link", "places", F.explode("places").alias("p")).select(
        F.col("link").alias("record"), "p.pos", F.size("p.offices").cast("long").alias("n_candidates"),
        _sums(F.col("p.offices"), F.filter("places", lambda o: o["pos"] != F.col("p.pos"))).alias("sums"))
    least = F.array_min(F.transform("sums", lambda c: c["m"]))
    near = each.withColumn("least", least).select(
        "record", "pos", "n_candidates", F.array_min(F.filter("sums", lambda c: c["m"] <= F.col("least") + TIE_M)).alias("c"))
    mentions = explode_raw(keyed, confirmed_only=True, keep=("link", "record")).select("link", "record", "pos")
    return skew_join(mentions, near, ["record", "pos"], "left").select(
        "link", "pos", F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"), "c.office_id", "c.lat", "c.lon")
