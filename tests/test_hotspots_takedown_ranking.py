"""Hot spots, takedowns and the ranking of waiting articles. All rows are made up for the test."""

import math
import random
import statistics

import pytest

from slidewatch.operators.hotspots import hotspots
from slidewatch.operators.ranking import rank_pending
from test_catalogue import articles_of


def brute_force_hotspots(incidents, places, size):
    def cell(lat, lon):
        return math.floor(lat / size), math.floor((-180 if lon == 180 else lon) / size)

    on_map = [[p for p in rows if None not in p and abs(p[0]) <= 90 and abs(p[1]) <= 180] for rows in (incidents, places)]
    counts = {cell(*p): 0 for rows in on_map for p in rows}
    for p in on_map[0]:
        counts[cell(*p)] += 1
    n, width = len(counts), round(360 / size)
    mean, dev = statistics.fmean(counts.values()), statistics.pstdev(counts.values())
    out = {}
    for (row, col), own in counts.items():
        near = [c for (r, q), c in counts.items() if abs(r - row) <= 1 and min((q - col) % width, (col - q) % width) <= 1]
        k = len(near)
        out[row, col] = own, (sum(near) - mean * k) / (dev * math.sqrt((n * k - k * k) / (n - 1))) if dev and k < n else None
    return out


def test_hotspots_equal_brute_force(spark):
    rng = random.Random(3)
    edges = [(90.0, 180.0), (-90.0, -180.0), (10.0, 179.9), (10.0, -179.9), (None, 5.0), (5.0, None), (91.0, 0.0), (0.0, 180.5)]
    incidents = [(rng.gauss(10, 3), rng.choice([-179.5, 179.5, 178.0]) + rng.random() / 3) for _ in range(80)] + edges
    places = [(rng.uniform(0, 20), rng.choice([-180, 176]) + rng.uniform(0, 4)) for _ in range(60)] + edges
    schema = "lat double, lon double"
    for size in (0.5, 4.0):
        got = {(r.cell_row, r.cell_col): (r.n_incidents, r.z) for r in hotspots(spark.createDataFrame(incidents, schema), spark.createDataFrame(places, schema), size).collect()}
        want = brute_force_hotspots(incidents, places, size)
        assert got.keys() == want.keys()
        for cell, (n, z) in want.items():
            assert got[cell] == (n, pytest.approx(z))


def test_an_even_spread_has_no_hotspots(spark):
    one = spark.createDataFrame([(1.0, 1.0), (50.0, 50.0)], "lat double, lon double")
    assert sorted(tuple(r) for r in hotspots(one, one).collect()) == [(2, 2, 1, None), (100, 100, 1, None)]
    assert hotspots(one.where("false"), one.where("false")).count() == 0


def test_waiting_articles_are_ranked_by_their_text(spark):
    rng = random.Random(8)
    both, slides = "road rain town police river market late film".split(), "landslide debris slope".split()
    rows = []
    for i in range(240):
        flag = ("yes", "no", None)[i % 3]
        about = i % 2 if flag is None else flag == "yes"
        text = " ".join(rng.choices(both, k=rng.randrange(5, 60)) + (rng.choices(slides, k=2) if about else []))
        rows.append((f"{i}-{about:d}", 1, text, flag, "", None))
    rows += [("copy-1", 1, rows[0][2], "yes", "", None), ("none", 1, None, "yes", "", None), ("empty", 1, "", None, "", None), ("digits", 1, "12 34", None, "", None)]
    got = {r.link: (r.confirmed, r.score) for r in rank_pending(articles_of(spark, rows)).collect()}
    assert got.keys() == {r[0] for r in rows} - {"none", "empty"} and got["copy-1"] == got["0-1"]
    assert all(0 <= score <= 1 for _, score in got.values())
    for known in (True, False):
        scores = {kind: [s for link, (confirmed, s) in got.items() if (confirmed is not None) == known and link.endswith(kind)] for kind in ("-1", "-0")}
        pairs = [(a > b) + (a == b) / 2 for a in scores["-1"] for b in scores["-0"]]
        assert statistics.fmean(pairs) > 0.95
    # the score of an example does not depend on what its own text was judged to be
    turned = [(*r[:3], "no" if r[2] == rows[0][2] else r[3], *r[4:]) for r in rows]
    assert {r.link: r.score for r in rank_pending(articles_of(spark, turned)).collect()}["0-1"] == pytest.approx(got["0-1"][1], abs=1e-12)


def test_ranking_without_examples_of_both_kinds(spark):
    some = articles_of(spark, [("a", 1, "x", "yes", "", None), ("b", 1, "y", None, "", None)])
    assert {r.link: r.score for r in rank_pending(some).collect()} == {"a": 0.5, "b": 0.5}
    assert rank_pending(some.where("false")).count() == 0
