import json
import math
from datetime import datetime

from slidewatch.operators.mentions import stage_progress
from slidewatch.schemas import ARTICLE_SCHEMA, EARTH_RADIUS_M, MENTION_KEYS

POSTAL = ("office_id long, office_name string, pincode string, district string, state_name string, "
          "latitude string, longitude string")
REPLIES = "reply_id long, query string, requested_at timestamp, status int, body string"


def loc(place, district, state, location=None):
    d = {k: None for k in MENTION_KEYS}
    d.update({"village_name/town_name": place, "district_name": district, "state_name": state,
              "pincode": None, "location": location})
    return d


def article(link, flag, locs, contents="text"):
    rec = None if flag is None else {"landslide_report": flag, "source_name": "S", "locations": locs}
    return (link, "t", "Fri, 5 Jan 2024 08:00:00 GMT", "s", contents, rec)


def km(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h)) / 1000


def reply(i, query, lat, lng):
    body = json.dumps({"items": [{"position": {"lat": lat, "lng": lng}, "scoring": {"queryScore": 0.9}}]})
    return (i, query, datetime(2024, 2, 1), 200, body)


def test_stage_progress_lists_every_stage(spark):
    rows = [
        article("a", "yes", [loc("P", "", "S", "[1, 2]")]), article("a", "yes", [loc("P", "", "S", "[1, 2]")]),
        article("b", "no", [loc("P", "", "S")]), article("c", None, None, contents=""),
        article("c", None, None, contents=None),
    ]
    got = {r.stage: (r.n_rows, r.n_links) for r in stage_progress(spark.createDataFrame(rows, ARTICLE_SCHEMA)).collect()}
    assert got == {"geocoded": (2, 1), "extracted": (1, 1), "fetched": (1, 1), "listed": (1, 1)}
    empty = stage_progress(spark.createDataFrame([], ARTICLE_SCHEMA)).collect()
    assert sorted((r.stage, r.n_rows, r.n_links) for r in empty) == [
        ("extracted", 0, 0), ("fetched", 0, 0), ("geocoded", 0, 0), ("listed", 0, 0)]
