"""Seeds of nearby searches against a brute-force version. Articles and offices are made up for the test."""

import math
import random

from slidewatch.operators.gazetteer import gazetteer_geocode
from slidewatch.operators.seeds import choose_seeds
from test_catalogue import articles_of


def metres(a, b):
    (la, lo), (lb, lp) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(h))


def test_seeds_equal_brute_force(spark):
    rng = random.Random(4)
    names = ["Kelum", "Zed", "Mirgor", "Lek"]
    offices = [(i, f"{rng.choice(names)} {rng.choice(['BO', 'SO'])}", "1", rng.choice("PQ"), "S", str(rng.choice([10, 10.2, 11, 12, 95])), str(rng.choice([90, 91, "NA"]))) for i in range(60)]
    offices.append((99, "Kelum BO", "1", "P", "S", offices[0][5], offices[0][6]))
    postal = spark.createDataFrame(offices, "office_id long, office_name string, pincode string, district string, state_name string, latitude string, longitude string")
    rows = []
    for i in range(25):
        places = [{"village_name/town_name": rng.choice([*names, "Nowhere", ""]), "district_name": rng.choice("PQ"), "state_name": "S"} for _ in range(rng.randrange(4))]
        rows.append((f"a{i}", 1, "x", rng.choice(["yes", "yes", "no"]), "", places))
    rows.append(("lone", 1, "x", "yes", "", [{"village_name/town_name": "Zed"}]))
    found = {}
    for r in gazetteer_geocode(articles_of(spark, rows), postal).collect():
        if r.lat is not None and r.lon is not None and abs(r.lat) <= 90:
            found.setdefault((r.link, r.pos), []).append(r)
    best = {k: [r for r in v if r.score == max(x.score for x in v)] for k, v in found.items()}
    expect = []
    for link, _, _, flag, _, places in rows + rows[:5]:
        for pos in range(len(places) if flag == "yes" else 0):
            own = best.get((link, pos), [])
            sums = {r.office_id: sum(min(metres((r.lat, r.lon), (o.lat, o.lon)) for o in v) for (l, p), v in best.items() if l == link and p != pos) for r in own}
            expect.append((link, pos, len(own), min((i for i in sums if sums[i] <= min(sums.values()) + 1), default=None)))
    got = choose_seeds(articles_of(spark, rows + rows[:5]), postal).collect()
    assert sorted(map(repr, expect)) == sorted(repr(tuple(r)[:4]) for r in got)
    assert all((r.lat is None) == (r.office_id is None) for r in got)
