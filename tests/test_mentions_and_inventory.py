from datetime import datetime

from pyspark.sql import functions as F

from slidewatch.operators.inventory import (
    delete_by_url, inventory_rows, merge_inventory, normalize_coordinates, retract_urls, store_inventory,
)
from slidewatch.operators.mentions import (
    article_dedup, blank_mention_nulls, clean_place_names, confirmed_reports, explode_mentions, load_article_file,
)
from slidewatch.schemas import ARTICLE_SCHEMA, MENTION_KEYS


def loc(place, state=None, location=None, district=None):
    d = {k: None for k in MENTION_KEYS}
    d.update({"village_name/town_name": place, "state_name": state, "district_name": district,
              "pincode": None, "location": location})
    return d


def rec(flag, locs):
    return {"landslide_report": flag, "source_name": "S", "locations": locs}


def articles(spark):
    rows = [
        ("u1", "t", "Fri, 5 Jan 2024 08:00:00 UTC", "s", "c",
         rec("yes", [loc("Near Kelumpur Town", "Lekshi", "[25.1, 93.0]"), loc(None, None, '{"lat": 25.1, "lon": 93}')])),
        ("u1", "t", "Fri, 5 Jan 2024 08:00:00 UTC", "s", "c",
         rec("yes", [loc("Near Kelumpur Town", "Lekshi", "[25.1, 93.0]"), loc(None, None, '{"lat": 25.1, "lon": 93}')])),
        ("u2", "t", "Fri, 30 Feb 2024 08:00:00 UTC", "s", None,
         rec("Yes", [loc("A", "X", '["", ""]'), loc("B", "X", "[]"), loc("C", "X", '[25.1, ""]'), loc("D", "X", "bad")])),
        ("u3", "t", "p", "s", "", rec("yes", None)),
        ("u4", "t", "p", "s", None, None),
    ]
    return spark.createDataFrame(rows, ARTICLE_SCHEMA)


def test_confirmed_and_explode(spark):
    a = articles(spark)
    c = sorted((r.link, r.confirmed, r.n_locations) for r in confirmed_reports(a).collect())
    assert c == [("u1", True, 2), ("u1", True, 2), ("u2", False, 4), ("u3", True, 0)]
    e = explode_mentions(a)
    assert e.count() == 8
    assert sorted(r.pos for r in e.where("link = 'u2'").collect()) == [0, 1, 2, 3]


def test_blank_and_clean(spark):
    b = blank_mention_nulls(articles(spark)).collect()
    assert len(b) == 4 and all(v is not None for r in b for v in r)
    c = sorted((r.pos, r.place, r.state_name) for r in clean_place_names(articles(spark)).collect())
    assert c == [(0, "Kelumpur", "Lekshi"), (0, "Kelumpur", "Lekshi"), (1, "", ""), (1, "", "")]


def test_article_file_occurrences(spark):
    got = sorted((r.link, r.occurrence, r.stage) for r in load_article_file(articles(spark)).collect())
    assert got == [("u1", 1, "geocoded"), ("u1", 2, "geocoded"), ("u2", 1, "geocoded"),
                   ("u3", 1, "extracted"), ("u4", 1, "listed")]


def test_coordinates_and_inventory(spark):
    n = {(r.link, r.pos): (r.form, r.lat, r.lon) for r in normalize_coordinates(articles(spark)).collect()}
    assert n[("u1", 0)] == ("list", 25.1, 93.0) and n[("u1", 1)] == ("object", 25.1, 93.0)
    assert n[("u2", 0)] == ("list", None, None) and n[("u2", 1)] == ("list", None, None)
    assert n[("u2", 2)] == ("list", 25.1, None) and n[("u2", 3)] == ("invalid", None, None)
    inv = sorted(((r.url, r.date, r.lat, r.lon, r.state) for r in inventory_rows(articles(spark)).collect()),
                 key=repr)
    d = datetime(2024, 1, 5, 8)
    expected = [("u1", d, 25.1, 93.0, "Lekshi")] * 2 + [("u1", d, 25.1, 93.0, None)] * 2 + [("u2", None, 25.1, None, "X")]
    assert inv == sorted(expected, key=repr)


def test_location_forms(spark):
    texts = [
        '[25.1, 93.0]', '{"lat": 25.1, "lon": 93}', '[" 25.5 ", "93"]', '{"lon": 93.5, "lat": "-1e1"}',
        '[]', '["", ""]', '{"lat": "", "lon": ""}', '[25.1, ""]', '[true, null]', '[[1], {"a": 2}]',
        '"25.1"', '7', 'bad', '[1, 2] [3]', '  [1.5, 2.5]  ', '{"lat": "NaN", "lon": "x"}', None,
    ]
    a = spark.createDataFrame(
        [("u", "t", "p", "s", "c", rec("yes", [loc(f"P{i}", "X", t) for i, t in enumerate(texts)]))], ARTICLE_SCHEMA)
    got = {r.pos: (r.form, r.lat, r.lon) for r in normalize_coordinates(a).collect()}
    assert [got[i] for i in range(len(texts))] == [
        ("list", 25.1, 93.0), ("object", 25.1, 93.0), ("list", 25.5, 93.0), ("object", -10.0, 93.5),
        ("list", None, None), ("list", None, None), ("object", None, None), ("list", 25.1, None),
        ("list", None, None), ("list", None, None),
        ("invalid", None, None), ("invalid", None, None), ("invalid", None, None), ("invalid", None, None),
        ("list", 1.5, 2.5), ("object", None, None), (None, None, None),
    ]


def test_delete_retract_and_store(spark, scratch):
    inv = inventory_rows(articles(spark))
    d = delete_by_url(inv, "u1", f"{scratch}/v1").collect()
    assert [(r.url, r.removed) for r in d] == [("u1", 4)]
    assert spark.read.parquet(f"{scratch}/v1").count() == 1
    rt = spark.createDataFrame([("u2",), ("u2",), ("u9",), ("U1",)], "url string")
    got = {r.url: r.removed for r in retract_urls(inv, rt, f"{scratch}/v2").collect()}
    assert got == {"u2": 1, "u9": 0, "U1": 0}
    report = {r.month: r.rows for r in store_inventory(inv, f"{scratch}/store").collect()}
    assert report == {"2024-01": 4, None: 1}
    back = spark.read.parquet(f"{scratch}/store")
    assert back.count() == 5 and back.where(F.col("month").isNull()).count() == 1


def test_upsert_is_idempotent(spark):
    run = inventory_rows(articles(spark))
    empty = spark.createDataFrame([], "url string, lat double, lon double, state string, date timestamp")
    once = merge_inventory(empty, run)
    twice = merge_inventory(once, run)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert once.count() == 3


def test_article_dedup_keeps_the_furthest_stage(spark):
    rows = [
        ("u1", "listed title", "p", "s", None, None),
        ("u1", "geocoded title", "p", "s", "c", rec("no", [loc("A", "X", "[1, 2]")])),
        ("u1", "extracted title", "p", "s", "c", rec("yes", [loc("A", "X")])),
        ("U1", "other case", "p", "s", "", None),
        ("u2", "only", "p", "s", None, None),
    ]
    got = {r.link: (r.copies, r.stage, r.title) for r in article_dedup(spark.createDataFrame(rows, ARTICLE_SCHEMA)).collect()}
    assert got == {"u1": (3, "geocoded", "geocoded title"), "U1": (1, "fetched", "other case"),
                   "u2": (1, "listed", "only")}
