import math
import random

from pyspark.sql import functions as F

from slidewatch.operators.gazetteer import substring_matches
from slidewatch.operators.incidents import incident_groups, incident_region_summary
from slidewatch.operators.joins import collapse_copies, restore_copies, skew_join
from slidewatch.operators.spatial import within_radius
from slidewatch.schemas import EARTH_RADIUS_M


def haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def test_skew_join_equals_plain_join(spark):
    big = spark.createDataFrame([(k % 3 if k % 2 else 0, k) for k in range(400)], "k int, v int")
    small = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c"), (5, "d")], "k int, w string")
    plain = sorted(map(tuple, big.join(small, "k").collect()))
    for how in ("inner", "left"):
        salted = sorted(map(tuple, skew_join(big, small, ["k"], how=how, rows_per_task=7, max_splits=5)
                            .select("k", "v", "w").collect()), key=repr)
        expected = plain if how == "inner" else sorted(
            map(tuple, big.join(small, "k", "left").select("k", "v", "w").collect()), key=repr)
        assert salted == sorted(expected, key=repr)


def test_hot_copies_spread_and_restore(spark):
    # One row repeated 1,000 times holds most of the table; a null key and a cold key ride along.
    rows = [(0, "hot")] * 1000 + [(1, "cold"), (None, "nokey"), (0, "warm"), (0, "warm")]
    big = spark.createDataFrame(rows, "k int, v string")
    small = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c")], "k int, w string")
    collapsed = collapse_copies(big, copies_per_row=64)
    hot = collapsed.where("v = 'hot'").collect()
    assert len(hot) == 16 and sum(r._copies for r in hot) == 1000
    assert restore_copies(collapsed).count() == big.count()
    for how in ("inner", "left"):
        got = restore_copies(skew_join(collapsed, small, ["k"], how=how, rows_per_task=50, max_splits=8))
        expected = big.join(small, "k", how)
        assert sorted(map(tuple, got.select("k", "v", "w").collect()), key=repr) == \
            sorted(map(tuple, expected.select("k", "v", "w").collect()), key=repr)


def test_substring_matches_equal_brute_force(spark):
    # Made-up office and place names for the test.
    offices = ["Haflong S.O", "Sao", "Kelum B.O", "Kelumpur H.O", "a", "Ab Bazar S.O", "Tuwa.bari", "ÉCOLE S.O"]
    names = ["s.o", "Kelum", "ab", "a", "", "x", "Haflong", "tuwa.", "école", "zz", "o"]
    o = spark.createDataFrame(list(enumerate(offices)), "office_id long, office_name string")
    n = spark.createDataFrame([(x,) for x in names], "name string")
    expected = sorted((x, i) for x in names if x for i, off in enumerate(offices) if x.lower() in off.lower())
    for rpt in (1, 2_000_000):
        got = sorted(map(tuple, substring_matches(n, o, rows_per_task=rpt, max_splits=4).collect()))
        assert got == expected


def test_radius_join_equals_brute_force(spark):
    rnd = random.Random(7)
    seeds = [(i, rnd.uniform(-89, 89), rnd.uniform(-180, 180), rnd.choice([5_000.0, 20_000.0, 300_000.0]))
             for i in range(40)]
    seeds += [(100, 34.0, 77.19, 20_000.0), (101, 0.0, 179.95, 20_000.0), (102, 89.95, 10.0, 20_000.0)]
    pts = []
    for i, lat, lon, _ in seeds:
        for j in range(6):
            pts.append((f"p{i}-{j}", max(-90.0, min(90.0, lat + rnd.uniform(-0.3, 0.3))),
                        ((lon + rnd.uniform(-0.3, 0.3) + 180) % 360) - 180))
    pts += [("ladakh", 34.0, 77.401), ("east", 0.0, -179.95), ("pole", 89.99, -170.0)]
    s = spark.createDataFrame(seeds, "sid int, s_lat double, s_lon double, radius_m double")
    p = spark.createDataFrame(pts, "name string, p_lat double, p_lon double")
    expected = sorted((i, n) for i, a, b, r in seeds for n, c, d in pts if haversine(a, b, c, d) <= r)
    got = within_radius(s, p, cell_deg=0.2, rows_per_task=3, max_splits=4)
    assert sorted((r.sid, r.name) for r in got.collect()) == expected
    assert (100, "ladakh") in expected and (101, "east") in expected and (102, "pole") in expected


def union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return [find(x) for x in range(n)]


def groups(labels, n):
    return sorted(sorted(k for k in range(n) if labels[k] == g) for g in set(labels.values()))


def test_a_place_reported_daily_for_years_is_one_incident(spark):
    days = spark.range(1826).select(
        F.concat(F.lit("u"), "id").alias("url"), F.timestamp_seconds(F.col("id") * 86400 + 1_600_000_000).alias("date"),
        F.lit(25.0).alias("lat"), F.lit(93.0).alias("lon"), F.lit("X").alias("state"))
    assert [r.n_points for r in incident_groups(days).collect()] == [1826]


def test_incident_groups_chain(spark):
    rows = [
        ("a", "2024-01-01 00:00:00", 25.0, 93.0), ("b", "2024-01-03 00:00:00", 25.03, 93.0),
        ("c", "2024-01-05 12:00:00", 25.06, 93.0), ("d", "2024-01-20 00:00:00", 25.0, 93.0),
        ("e", "2024-01-01 00:00:00", 26.0, 93.0), ("a", "2024-01-01 00:00:00", 25.0, 93.0),
        ("f", None, 25.0, 93.0),
    ]
    inv = spark.createDataFrame(rows, "url string, t string, lat double, lon double").select(
        "url", F.to_timestamp("t").alias("date"), "lat", "lon", F.lit("X").alias("state"))
    got = sorted((r.anchor_url, r.n_points, r.n_urls) for r in incident_groups(inv).collect())
    assert got == [("a", 3, 3), ("d", 1, 1), ("e", 1, 1)]


def test_incident_groups_equal_brute_force_with_hot_places(spark):
    # Made-up reports: most share a few coordinates (a hot place reported by many
    # articles), dates spread over weeks, so same-place nodes chain across buckets.
    rnd = random.Random(11)
    places = [(25.0, 93.0), (25.03, 93.0), (25.2, 93.4), (-33.9, 151.2), (0.0, 179.99), (0.0, -179.99)]
    rows = []
    for i in range(160):
        lat, lon = places[rnd.randrange(len(places))] if i % 5 else (25.0 + rnd.random() / 10, 93.0)
        rows.append((f"u{rnd.randrange(40)}", rnd.randrange(0, 40 * 86400, 3600 * 7), lat, lon))
    inv = spark.createDataFrame(rows, "url string, s long, lat double, lon double").select(
        "url", F.timestamp_seconds("s").alias("date"), "lat", "lon")
    pts = sorted(set(rows), key=lambda p: (p[1], p[0], p[2], p[3]))
    for radius, days in ((5000.0, 3.0), (5000.0, 0.5), (20000.0, 0.0)):
        edges = [(i, j) for i in range(len(pts)) for j in range(i + 1, len(pts))
                 if abs(pts[i][1] - pts[j][1]) <= days * 86400
                 and haversine(pts[i][2], pts[i][3], pts[j][2], pts[j][3]) <= radius]
        roots = union_find(len(pts), edges)
        expected = sorted((pts[r][0], sum(1 for x in roots if x == r)) for r in set(roots))
        got = sorted((row.anchor_url, row.n_points) for row in incident_groups(inv, radius, days).collect())
        assert got == expected, (radius, days)


def test_incident_region_summary(spark):
    rows = [
        ("a", "2024-01-01 00:00:00", 25.0, 93.0, " lekshi"), ("b", "2024-01-03 00:00:00", 25.03, 93.0, "LEKSHI"),
        ("c", "2024-01-05 12:00:00", 25.06, 93.0, None), ("d", "2024-01-20 00:00:00", 25.0, 93.0, "Lekshi"),
        ("e", "2023-12-31 00:00:00", 26.0, 93.0, None), ("a", "2024-01-01 00:00:00", 25.0, 93.0, "Benboruk"),
        ("f", None, 25.0, 93.0, "Lekshi"),
    ]
    inv = spark.createDataFrame(rows, "url string, t string, lat double, lon double, state string").select(
        "url", F.to_timestamp("t").alias("date"), "lat", "lon", "state")
    got = {(r.region, r.year): (r.n_incidents, r.n_points, r.n_multi_article, r.max_points, r.max_span_days)
           for r in incident_region_summary(inv).collect()}
    # a, b and c chain into one incident anchored at a, whose rows disagree on the state
    # (the least wins); d stands alone in Lekshi; e has no state.
    assert got == {("BENBORUK", 2024): (1, 3, 1, 3, 4.5), ("LEKSHI", 2024): (1, 1, 0, 1, 0.0),
                   ("", 2023): (1, 1, 0, 1, 0.0)}
