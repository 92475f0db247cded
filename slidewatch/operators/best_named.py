"""The best-named points around each seed, found without listing all that lie around it.

In a dense area the points within reach of the seeds grow with the square of the table. So the
points of a grid cell are held together, each seed is compared with them in turn, and only the
few that can be among its best leave the cell.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slidewatch.functions.similarity import ratio
from slidewatch.operators.joins import split_both
from slidewatch.operators.spatial import in_cells
from slidewatch.schemas import EARTH_RADIUS_M

#: Characters of a name that are compared before its similarity is computed; the rest counts as equal.
WIDTH = 64
#: Distances here may differ from the exact ones by rounding, so points are kept up to a metre beyond.
SLACK_M = 1.0
ROWS_OUT = 10_000


def _on_sphere(lat, lon) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        lat, lon = np.radians(lat), np.radians(lon)
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1)


class NamedPoints:
    """Points with lower-case names, ready to be compared with one seed after another."""

    def __init__(self, names: list[str], lat: np.ndarray, lon: np.ndarray):
        self.names, self.places = names, _on_sphere(lat, lon)
        self.lengths = np.array([len(name) for name in names])
        width = max(1, min(WIDTH, int(self.lengths.max())))
        text = "".join(name[:width].ljust(width, "\0") for name in names)
        letters, codes = np.unique(np.frombuffer(text.encode("utf-32-le"), "<u4"), return_inverse=True)
        self.letters = {chr(letter): i for i, letter in enumerate(letters.tolist())}
        self.codes = np.ascontiguousarray(codes.reshape(-1, width).astype(np.int32).T)

    def most_similar(self, text: str, rows: np.ndarray) -> np.ndarray:
        """What the similarity of ``text`` to the names of ``rows`` can be at most.

        Matching blocks are a common subsequence, whose greatest length is found for all names at once, a
        bit for each character of ``text`` (Hyyro, "Bit-parallel LCS-length computation revisited", 2004).
        """
        where = np.zeros(len(self.letters), np.uint64)
        for i, letter in enumerate(text[:WIDTH]):
            if letter in self.letters:
                where[self.letters[letter]] |= np.uint64(1 << i)
        free = np.full(len(rows), ~np.uint64(0))
        lengths = self.lengths[rows]
        for codes in self.codes[:max(1, int(lengths.max()))]:
            met = free & where[codes[rows]]
            free = (free + met) | (free - met)
        common = np.bitwise_count(~free) + np.maximum(lengths - WIDTH, 0) + max(len(text) - WIDTH, 0)
        total = lengths + len(text)
        return np.where(total > 0, 2.0 * common / np.maximum(total, 1), 1.0)

    def best(self, lat: float, lon: float, radius_m: float, text: str | None, k: int) -> list[tuple[int, float | None]]:
        """The points, and their similarity, that can be among the ``k`` best within the radius, by similarity of name, then distance;
        some more where they are equal or at the edge. Without ``text`` all names are equal."""
        reach = 2 * np.sin(min((radius_m + SLACK_M) / (2 * EARTH_RADIUS_M), np.pi / 2))
        chords = np.sqrt(((self.places - _on_sphere(lat, lon)) ** 2).sum(axis=1))
        near = np.flatnonzero(chords <= reach)
        if len(near) <= k:
            return [(point, ratio(text, self.names[point])) for point in near.tolist()]
        away = (2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chords[near] / 2, 1))).tolist()
        most = np.zeros(len(near)) if text is None else self.most_similar(text, near)
        scores: dict[str, float] = {}
        seen: list[tuple[float, float, int]] = []
        highest: list[float] = []  # the k highest scores of points that surely lie inside
        limits = most.tolist()
        for i in np.argsort(-most, kind="stable").tolist():
            if len(highest) == k and limits[i] < highest[0]:
                break
            name = self.names[near[i]]
            if name not in scores:
                scores[name] = 0.0 if text is None else ratio(text, name)
            seen.append((-scores[name], away[i], int(near[i])))
            if away[i] <= radius_m - SLACK_M:
                (heapq.heappush if len(highest) < k else heapq.heappushpop)(highest, scores[name])
        inside = heapq.nsmallest(k, (x[:2] for x in seen if x[1] <= radius_m - SLACK_M))
        last = (inside[-1][0], inside[-1][1] + SLACK_M) if len(inside) == k else (0.0, np.inf)
        return [(point, None if text is None else -least) for least, distance, point in seen if (least, distance) <= last]


def _best_of_cells(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows come cell by cell, in each its points first. Only the points of one cell are held."""
    cell, held, points = None, [], None
    seeds_out, points_out, scores = [], [], []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.concat_arrays(seeds_out), pa.concat_arrays(points_out), pa.array(scores, pa.float64())], ["seed", "point", "score"])

    for batch in batches:
        if not len(batch):
            continue
        keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in range(5)])
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            *key, is_seed = keys[start].tolist()
            rows = batch.slice(start, stop - start)
            if not is_seed:
                if key != cell:
                    cell, held = key, []
                held.append(rows)
                points = None
                continue
            if key != cell:
                continue
            if points is None:
                table = pa.Table.from_batches(held).combine_chunks()
                around = table["point"].combine_chunks()
                points = NamedPoints(table["text"].to_pylist(), table["lat"].to_numpy(), table["lon"].to_numpy())
            asked = zip(*(rows.column(c).to_pylist() for c in ("lat", "lon", "radius_m", "text")))
            for i, (lat, lon, radius_m, text) in enumerate(asked):
                if found := points.best(lat, lon, radius_m, text, k):
                    seeds_out.append(rows.column("seed").take(pa.array([i] * len(found))))
                    points_out.append(around.take(pa.array([point for point, _ in found])))
                    scores.extend(score for _, score in found)
                if len(scores) >= ROWS_OUT:
                    yield packed()
                    seeds_out, points_out, scores = [], [], []
    if scores:
        yield packed()


def best_named_within_radius(seeds: DataFrame, points: DataFrame, k: int, cell_deg: float = 0.5,
                             rows_per_task: int = 50_000, max_splits: int = 256) -> DataFrame:
    """Pairs of ``within_radius`` that can be among their seed's ``k`` best by the similarity of lower(query)
    to lower(name), then distance: at least those, and at most a few times as many. Adds that similarity as ``score``.

    ``seeds`` has columns query, s_lat, s_lon and radius_m, ``points`` name, p_lat and p_lon; both may
    have others. A pair just outside the radius may be among them.
    """
    pts, probes = in_cells(seeds, points, cell_deg)
    on = ["cy", "cx"]
    pts, probes = split_both(pts, probes, on, rows_per_task, max_splits)
    cell = [*on, "_left", "_right"]
    rows = pts.select(
        *cell, F.lit(False).alias("is_seed"), F.lower("name").alias("text"), F.col("p_lat").alias("lat"), F.col("p_lon").alias("lon"),
        F.lit(None).cast("double").alias("radius_m"), F.lit(None).cast(seeds.schema).alias("seed"), F.struct(*points.columns).alias("point"),
    ).unionByName(probes.select(
        *cell, F.lit(True).alias("is_seed"), F.lower("query").alias("text"), F.col("s_lat").alias("lat"), F.col("s_lon").alias("lon"),
        "radius_m", F.struct(*seeds.columns).alias("seed"), F.lit(None).cast(points.schema).alias("point")))
    out = T.StructType([T.StructField("seed", seeds.schema), T.StructField("point", points.schema), T.StructField("score", T.DoubleType())])
    dealt = rows.repartition(*cell).sortWithinPartitions(*cell, "is_seed")
    return dealt.mapInArrow(lambda batches: _best_of_cells(batches, k), out).select("seed.*", "point.*", "score")
