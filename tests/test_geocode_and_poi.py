import json

import pytest
from pyspark.sql import functions as F

from slidewatch.functions.dates import month_key
from slidewatch.functions.similarity import is_subsequence, ratcliff_obershelp
from slidewatch.operators.geocode import best_geocode, geocode_candidates, geocode_mentions, reply_per_query
from slidewatch.operators.poi import best_poi, route_mentions
from slidewatch.schemas import ARTICLE_SCHEMA, MENTION_KEYS
from slidewatch.streaming.jobs import geocode_stream_status


def body(*scores):
    return json.dumps({"items": [{"position": {"lat": i, "lng": 10 + i}, "scoring": {"queryScore": s}}
                                 for i, s in enumerate(scores)]})


def test_best_geocode_ties_and_statuses(spark):
    rows = [(1, 200, body(0.5, 0.9, 0.9)), (2, 200, body(None, None)), (3, 200, body(None, 0.1)),
            (4, 200, '{"items": []}'), (5, 200, '{"error": "x"}'), (6, 429, body(1.0)), (7, 200, "not json")]
    df = spark.createDataFrame(rows, "reply_id long, status int, body string")
    got = {r.reply_id: (r.status, r.lat, r.score) for r in best_geocode(df).collect()}
    assert got == {1: ("ok", 1.0, 0.9), 2: ("ok", 0.0, None), 3: ("ok", 1.0, 0.1), 4: ("empty", None, None),
                   5: ("empty", None, None), 6: ("error", None, None), 7: ("error", None, None)}


def mention(place, district, state, pincode=None):
    d = {k: "" for k in MENTION_KEYS}
    d.update({"village_name/town_name": place, "district_name": district, "state_name": state,
              "pincode": pincode, "location": None})
    return d


def test_geocode_mentions_statuses(spark):
    rec = {"landslide_report": "yes", "source_name": "",
           "locations": [mention("Near Kelum Village", "Ruk District", "Lekshi"), mention("Zed", "", "Lekshi", "123456"),
                         mention("Ome", None, "Lekshi")]}
    a = spark.createDataFrame([("u", "t", "p", "s", "c", rec)], ARTICLE_SCHEMA)
    replies = spark.createDataFrame([
        (1, "Kelum+Ruk+Lekshi", "2024-01-01 00:00:00", 200, body(0.2, 0.8)),
        (2, "Kelum+Ruk+Lekshi", "2024-02-01 00:00:00", 200, body(0.9)),
        (3, "Zed+123456+Lekshi", "2024-01-01 00:00:00", 200, '{"items": []}'),
        (4, "Ome+Lekshi", "2024-01-01 00:00:00", 429, "{}"),
    ], "reply_id long, query string, t string, status int, body string").withColumn("requested_at", F.to_timestamp("t"))
    got = {r.pos: (r.query, r.geocode_status, r.lat) for r in geocode_mentions(a, replies).collect()}
    assert got == {0: ("Kelum+Ruk+Lekshi", "ok", 0.0), 1: ("Zed+123456+Lekshi", "empty", None),
                   2: ("Ome+Lekshi", "error", None)}


@pytest.mark.parametrize("a,b,score", [("haflong", "haflong bazar", 0.7), ("tide", "diet", 0.25),
                                       ("diet", "tide", 0.5), ("", "", 1.0), ("kelum", "kelum bazar", 0.625)])
def test_similarity(spark, a, b, score):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert df.select(ratcliff_obershelp(F.col("a"), F.col("b"))).first()[0] == pytest.approx(score)


def test_subsequence(spark):
    df = spark.createDataFrame([("hfg", "haflong"), ("gfh", "haflong"), ("", "haflong"), ("hfg", "Haflong"),
                                ("aa", "a"), ("ab", "xaxb")], "n string, h string")
    assert [r[0] for r in df.select(is_subsequence(F.col("n"), F.col("h"))).collect()] == [
        True, False, True, False, False, True]


def test_routes_and_best_poi(spark):
    res = {"results": [{"poi": {"name": "Kelum Bazar"}, "position": {"lat": 1.0, "lon": 2.0}},
                       {"poi": {"name": "Kelum"}, "position": {"lat": 3.0, "lon": 4.0}},
                       {"poi": {"name": "Kelum"}, "position": {"lat": 5.0, "lon": 6.0}}]}
    df = spark.createDataFrame([
        (1, "kelum", 10.0, 20.0, 200, json.dumps(res)),
        (2, "kelum", float("nan"), 20.0, 200, '{"results": []}'),
        (3, "kelum", 10.0, 20.0, 403, '{"errorText": "x"}'),
    ], "reply_id long, query string, seed_lat double, seed_lon double, status int, body string")
    assert {r.reply_id: r.route for r in route_mentions(df).collect()} == {1: "nearby", 2: "address", 3: "nearby"}
    got = {r.reply_id: (r.source, r.lat, r.lon) for r in best_poi(df).collect()}
    assert got == {1: ("poi", 3.0, 4.0), 2: ("seed", None, 20.0), 3: ("seed", 10.0, 20.0)}


def test_odd_replies_are_read_strictly_but_completely(spark):
    item = '{"position": {"lat": "1.0", "lng": 2}, "scoring": {"queryScore": 0.5}}'
    bodies = {1: "[]", 2: '{"items": [%s, {"position": {"lat": "x", "lng": true}}, 7]}' % item, 3: '{"items": [%s]} more' % item,
              4: '{"items": {}}', 5: None, 6: '{"items": [%s], "items": []}' % item}
    df = spark.createDataFrame([(i, f"q{i}", "2024-01-01", 200, b) for i, b in bodies.items()],
                               "reply_id long, query string, t string, status int, body string").withColumn("requested_at", F.to_timestamp("t"))
    got = {r.reply_id: (r.status, r.lat, r.lon) for r in best_geocode(df).collect()}
    assert got == {1: ("empty", None, None), 2: ("ok", 1.0, 2.0), 3: ("error", None, None), 4: ("empty", None, None),
                   5: ("error", None, None), 6: ("error", None, None)}
    assert [(r.cand_pos, r.lat, r.lon) for r in geocode_candidates(df).orderBy("cand_pos").collect()] == [(0, 1.0, 2.0), (1, None, None), (2, None, None)]
    found = {r["query"]: (r.geocode_status, r.lat) for r in reply_per_query(df).collect()}
    assert found == {"q1": ("empty", None), "q2": ("ok", 1.0), "q3": ("empty", None), "q4": ("empty", None), "q5": ("empty", None), "q6": ("empty", None)}


def test_one_odd_coordinate_leaves_the_other_points(spark):
    body = '{"results": [{"poi": {"name": "Zed"}, "position": {"lat": "7.5", "lon": 8}}, {"poi": {"name": "Kelum"}, "position": {"lat": [], "lon": 4}}]}'
    df = spark.createDataFrame([(1, "kelum", 10.0, 20.0, 200, body), (2, "zed", 10.0, 20.0, 200, body), (3, "zed", 10.0, 20.0, 200, body + "]")],
                               "reply_id long, query string, seed_lat double, seed_lon double, status int, body string")
    got = {r.reply_id: (r.source, r.lat, r.lon) for r in best_poi(df).collect()}
    assert got == {1: ("poi", None, 4.0), 2: ("poi", 7.5, 8.0), 3: ("seed", 10.0, 20.0)}


def test_days_and_months_are_utc(spark):
    df = spark.createDataFrame([(1, 200, "{}")], "reply_id long, status int, body string").withColumn("requested_at", F.timestamp_micros(F.lit(1704059999000000)))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # there, the new year has begun
    try:
        assert str(geocode_stream_status(df).first().day) == "2023-12-31"
        assert df.select(month_key(F.col("requested_at"))).first()[0] == "2023-12"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
