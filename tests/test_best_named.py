"""The best-named points of dense areas against brute force. Places are made up for the test."""

import json
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slidewatch.operators.poi import nearby_pois, scored_pairs, top_pois


@pytest.fixture(scope="module")
def searches(spark):
    rng = random.Random(5)
    name = lambda: "".join(rng.choices(["Ke", "lum", "pa", "ni", "É", "zed", " "], k=rng.randrange(1, 6))) + rng.choice(["", " Bazar", " School" + " of Art" * 12])
    around = lambda lat, lon: (lat + rng.choice([0, rng.uniform(-0.2, 0.2)]), (lon + rng.uniform(-0.2, 0.2) + 180) % 360 - 180)
    rows = []
    for i in range(160):
        places = [(name(), *around(*rng.choice([(20.0, 180.0), (89.95, 0.0)]))) for _ in range(4)]
        body = json.dumps({"results": [{"poi": {"name": n}, "position": {"lat": lat, "lon": lon}} for n, lat, lon in places]})
        query = None if i == 7 else name() + "x" * (70 if i == 8 else 0)
        rows.append((i // 2 if i < 4 else i, query, *around(*rng.choice([(20.0, 180.0), (89.95, 0.0)])), rng.choice([0, 9_000, 20_000, 30_000_000]), 200, body))
    return spark.createDataFrame(rows, "reply_id long, query string, seed_lat double, seed_lon double, radius_m int, status int, body string").localCheckpoint()


@pytest.mark.parametrize("rows_per_task", [50_000, 40])
def test_the_same_points_as_of_all_pairs(searches, rows_per_task):
    order = Window.partitionBy("reply_id").orderBy(F.col("score").desc_nulls_last(), "distance_m", "name", "lat", "lon")
    every = scored_pairs(nearby_pois(searches, cell_deg=20), "query", "name").withColumn("rank", F.row_number().over(order)).where("rank <= 3")
    columns = ["reply_id", "rank", "name", "lat", "lon", "score", "distance_m"]
    got = top_pois(searches, k=3, cell_deg=20, rows_per_task=rows_per_task, max_splits=3)
    assert sorted(map(repr, got.select(columns).collect())) == sorted(map(repr, every.select(columns).collect()))


def test_few_pairs_leave_a_dense_area(searches):
    near = searches.where("seed_lat < 80").withColumn("radius_m", F.lit(60_000)).localCheckpoint()
    assert nearby_pois(near, cell_deg=7).count() > 50 * near.count()
    assert nearby_pois(near, cell_deg=7, best=3).count() <= 8 * near.count()
