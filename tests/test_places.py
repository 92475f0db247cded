"""Jobs on places with their expected results. Places and replies are made up for the test."""

import json

from pyspark.sql import functions as F

from slidewatch.operators.gazetteer import place_hierarchy
from slidewatch.operators.geocode import nest_mentions
from slidewatch.operators.poi import top_pois
from slidewatch.schemas import ARTICLE_SCHEMA
from slidewatch.sources.tables import read_gazetteer_csv


def articles_with(spark, *rows):
    return spark.createDataFrame([(link, "t", "p", "s", "x", {"landslide_report": flag, "source_name": "", "locations": [
        {"village_name/town_name": n, "district_name": "", "state_name": "Lek"} for n in names]}) for link, flag, names in rows], ARTICLE_SCHEMA)


def test_paths_of_every_match(spark):
    offices = spark.createDataFrame([(1, "Kelum B.O", "D2", "LEK"), (2, "New kelum S.O", "D1", "LEK"), (3, "Kelum B.O", "D2", "LEK"), (4, "Zed H.O", "D1", "Far")],
                                    "office_id long, office_name string, district string, state_name string")
    articles = articles_with(spark, ("u", "yes", ["Kelum Village", "Omega", "kelum"]), ("v", "no", ["Zed"]))
    got = {r.name: [tuple(p) for p in r.paths] for r in place_hierarchy(articles, offices).collect()}
    paths = [("LEK", "D1", "New kelum S.O"), ("LEK", "D2", "Kelum B.O"), ("LEK", "D2", "Kelum B.O")]
    assert got == {"Kelum": paths, "kelum": paths, "Omega": []}


def test_mentions_go_back_in_their_order(spark):
    names = [f"P{i}" for i in range(12)]
    articles = articles_with(spark, ("u", "yes", names), ("u", "yes", names), ("v", "yes", []), ("w", "no", names))
    replies = spark.createDataFrame([(i, f"P{i}+Lek", 200, json.dumps({"items": [{"position": {"lat": i, "lng": -i}}] if i % 3 else []})) for i in range(11)],
                                    "reply_id long, query string, status int, body string").withColumn("requested_at", F.current_timestamp())
    got = sorted(((r.link, [tuple(m) for m in r.mentions]) for r in nest_mentions(articles, replies).collect()), key=lambda r: r[0])
    nested = [(i, f"P{i}", "ok", float(i), float(-i)) if i % 3 and i < 11 else (i, f"P{i}", "error" if i == 11 else "empty", None, None) for i in range(12)]
    assert got == [("u", nested), ("u", nested), ("v", [])]


def test_the_best_named_points_nearby(spark):
    points = [("Kelum", 0.1), ("Kelum", 0.05), ("Kelum Bazar", 0.01), ("Zed", 0.0), ("Kelum", 1.0)]
    body = json.dumps({"results": [{"poi": {"name": n}, "position": {"lat": lat, "lon": 0}} for n, lat in points]})
    searches = spark.createDataFrame([(1, "kelum", 0.0, 0.0, 20_000, 200, body), (2, "zed", 1.0, 0.0, 20_000, 403, None), (3, "zed", float("nan"), 0.0, 20_000, 200, None)],
                                     "reply_id long, query string, seed_lat double, seed_lon double, radius_m int, status int, body string")
    got = [(r.reply_id, r["rank"], r["name"], r.lat) for r in top_pois(searches, k=3).orderBy("reply_id", "rank").collect()]
    assert got == [(1, 1, "Kelum", 0.05), (1, 2, "Kelum", 0.1), (1, 3, "Kelum Bazar", 0.01), (2, 1, "Kelum", 1.0)]


def test_offices_without_ids_get_the_same_ones_in_every_scan(spark, tmp_path):
    rows = ["Kelum B.O,NA,D", "Kelum B.O,NA,D", "Zed S.O,,E"]
    ids = []
    for name, lines in (("a", rows), ("b", rows[::-1])):
        (tmp_path / name).write_text("\n".join(["OfficeName,Pincode,District", *lines]))
        ids.append(sorted((r.office_name, r.pincode, r.office_id) for r in read_gazetteer_csv(spark, str(tmp_path / name)).collect()))
    assert ids[0] == ids[1] and len({i for *_, i in ids[0]}) == 3
