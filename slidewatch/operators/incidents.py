"""Incident grouping: inventory points linked when close in space and time, taken
transitively (connected components).

Edges come from a grid join in space and time (never all pairs of a group), and the
components from iterative contraction: every node points at its smallest neighbour,
pointers are shortcut once, and edges are rewritten between the new labels until
none are left. Each round is checkpointed to the shared checkpoint folder so the
lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewatch.functions.dates import parse_published
from slidewatch.functions.geo import haversine_m, location_parts, parsed_location, usable
from slidewatch.functions.text import region_key, strip_ws
from slidewatch.operators.components import connected_components
from slidewatch.operators.joins import skew_join
from slidewatch.operators.spatial import cover_cells, grid, point_cell
from slidewatch.session import checkpoint_root, materialize

DAY_S = 86_400


def proximity_edges(sites: DataFrame, radius_m: float, max_days: float, cell_deg: float | None = None,
                    rows_per_task: int = 2_000_000) -> DataFrame:
    """(src, dst) with src < dst for sites within ``radius_m`` and ``max_days``.

    ``sites`` has node, lat, lon and the node's time span lo, hi (equal for a single
    point). Two spans are within ``max_days`` when max(0, max(lo) - min(hi)) is; that
    is exact for the nodes ``incident_nodes`` builds, whose members all share one time
    bucket of width ``max_days``. Each site lives in one (space cell, time bucket) of
    that width; its search box covers the neighbouring cells and buckets.
    """
    cell, n_lon = grid(cell_deg or max(radius_m / 111_000.0, 1e-4))
    width = _bucket_s(max_days)
    lo_s, hi_s = F.unix_seconds(F.col("lo")), F.unix_seconds(F.col("hi"))
    cy, cx = point_cell(F.col("lat"), F.col("lon"), cell, n_lon)
    home = sites.select(F.col("node").alias("dst"), F.col("lo").alias("d_lo"), F.col("hi").alias("d_hi"),
                        F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"), cy.alias("cy"), cx.alias("cx"),
                        F.floor(lo_s / width).alias("tb"))
    first = F.floor((lo_s - max_days * DAY_S) / width)
    last = F.floor((hi_s + max_days * DAY_S) / width)
    probe = sites.select(
        F.col("node").alias("src"), F.col("lo").alias("s_lo"), F.col("hi").alias("s_hi"),
        F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"),
        F.explode(cover_cells(F.col("lat"), F.col("lon"), F.lit(float(radius_m)), cell, n_lon)).alias("c"),
        F.explode(F.sequence(first, last)).alias("tb"),
    ).select("*", F.col("c.cy").alias("cy"), F.col("c.cx").alias("cx")).drop("c")
    pairs = skew_join(home, probe, ["cy", "cx", "tb"], rows_per_task=rows_per_task)
    gap = F.greatest(F.lit(0), F.greatest(F.unix_micros("s_lo"), F.unix_micros("d_lo"))
                     - F.least(F.unix_micros("s_hi"), F.unix_micros("d_hi")))
    close = (
        (F.col("src") < F.col("dst"))
        & (haversine_m(F.col("s_lat"), F.col("s_lon"), F.col("d_lat"), F.col("d_lon")) <= radius_m)
        & (gap <= int(max_days * DAY_S * 1_000_000))
    )
    return pairs.where(close).select("src", "dst")


def _bucket_s(max_days: float) -> float:
    """Time bucket width in seconds: the gap itself, or one day when the gap is 0."""
    return (max_days if max_days > 0 else 1.0) * DAY_S


def _node_bucket(date, max_days: float):
    """The time bucket a point's node is keyed by: its gap-wide bucket, or the exact
    time when the gap is 0."""
    if max_days > 0:
        return F.floor(F.unix_seconds(date) / F.lit(_bucket_s(max_days)))
    return F.unix_micros(date)


def incident_nodes(points: DataFrame, max_days: float) -> DataFrame:
    """Graph nodes for ``points`` (date, lat, lon): points at the same coordinates whose
    dates fall in one bucket of width ``max_days`` are all within the gap of each other
    and at distance 0, so they form one node with its span lo..hi. A place reported by
    very many articles thus gives one node per bucket, not one per report. With a gap
    of 0 only identical points merge.

    Returns lat, lon, tb, lo, hi and ``node`` = struct(lo, lat, lon), unique per node.
    """
    keyed = points.select("lat", "lon", _node_bucket(F.col("date"), max_days).alias("tb"), "date")
    nodes = keyed.groupBy("lat", "lon", "tb").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return nodes.withColumn("node", F.struct("lo", "lat", "lon"))


def incident_members(inventory: DataFrame, radius_m: float = 5000.0, max_days: float = 3.0,
                     cell_deg: float | None = None, rows_per_task: int = 2_000_000) -> DataFrame:
    """url, date, lat and lon of each distinct inventory point with the ``label`` of its group: points
    linked within ``radius_m`` metres and ``max_days`` days, transitively. Points with a null part
    belong to no group."""
    checkpoint_root(inventory.sparkSession)
    # The points feed the node list, both sides of the grid join, its hot-cell count
    # and the final membership join; materialize them once instead of re-deriving the
    # inventory for each.
    points = inventory.select("url", "date", "lat", "lon").where(
        F.col("url").isNotNull() & F.col("date").isNotNull() & usable(F.col("lat")) & usable(F.col("lon"))
    ).distinct().checkpoint()
    nodes = materialize(incident_nodes(points, max_days), "incident-nodes")
    edges = proximity_edges(nodes, radius_m, max_days, cell_deg, rows_per_task)
    groups = connected_components(edges.select("src", "dst"))
    labels = nodes.select("node").join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    keyed = nodes.join(labels, "node").select("lat", "lon", "tb", "label")
    return points.withColumn("tb", _node_bucket(F.col("date"), max_days)).join(keyed, ["lat", "lon", "tb"]).drop("tb")


def incident_groups(inventory: DataFrame, radius_m: float = 5000.0, max_days: float = 3.0, **kw) -> DataFrame:
    """One row per group of ``incident_members``. The anchor is the member least by (date, url,
    lat, lon)."""
    g = incident_members(inventory, radius_m, max_days, **kw).groupBy("label").agg(
        F.min(F.struct("date", "url", "lat", "lon")).alias("a"),
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("url").alias("n_urls"),
        F.max("date").alias("last_date"),
    )
    return g.select(
        F.col("a.url").alias("anchor_url"), F.col("a.date").alias("anchor_date"),
        F.col("a.lat").alias("anchor_lat"), F.col("a.lon").alias("anchor_lon"),
        "n_points", "n_urls", "last_date",
    )


STATED_DATE = r"(?i)^(\d{1,2}) (January|February|March|April|May|June|July|August|September|October|November|December) (\d{4})$"


def stated_date(text: Column) -> Column:
    """The date in text such as '02 June 2024'; null for other text and impossible dates."""
    t = strip_ws(text)
    return F.when(t.rlike(STATED_DATE), F.try_to_date(F.initcap(t), "d MMMM yyyy"))


def stated_number(text: Column, word: str) -> Column:
    """The greatest whole number directly before ``word``, in any case: 12 for '3 Dead, later 12 dead'."""
    found = F.regexp_extract_all(text, F.lit(rf"(?iU)(?<![\d.,])(\d{{1,3}}(?:,\d{{3}})+|\d+)\s+{word}\b"), 1)
    return F.array_max(F.transform(found, lambda n: F.replace(n, F.lit(",")).try_cast("bigint")))


def incident_catalogue(articles: DataFrame, **kw) -> DataFrame:
    """A row for each landslide incident, a group of ``incident_groups`` named by its anchor, with what
    its mentions say: regions, the earliest stated date, the highest stated numbers of dead and injured (never
    added up, because articles repeat each other) and the number of sources."""
    rec = F.col("landslide_record")
    mentions = F.transform(rec.getField("locations"), lambda m: F.struct(
        m.getField("location").alias("location"), parsed_location(m.getField("location")).alias("parsed"),
        region_key(m.getField("state_name")).alias("region"), stated_date(m.getField("date")).alias("event_date"),
        *[stated_number(m.getField("casualty_description"), w).alias(w) for w in ("dead", "injured")]))
    rows = articles.select(F.col("link").alias("url"), parse_published(F.col("published")).alias("date"),
                           F.nullif(strip_ws(rec.getField("source_name")), F.lit("")).alias("source"), F.explode(mentions).alias("m"))
    _, lat, lon = location_parts(F.col("m.location"), F.col("m.parsed"))
    # repeated articles say the same again
    said = materialize(rows.select("url", "date", lat.alias("lat"), lon.alias("lon"), "source", "m.region", "m.event_date", "m.dead", "m.injured").distinct(), "said-of-places")
    members = materialize(incident_members(said, **kw), "incident-members")
    facts = members.join(said, ["url", "date", "lat", "lon"]).groupBy("label").agg(
        F.min(F.struct("date", "url", "lat", "lon")).alias("a"), F.array_sort(F.collect_set(F.nullif("region", F.lit("")))).alias("regions"),
        F.min("event_date").alias("event_date"), F.max("dead").alias("dead"), F.max("injured").alias("injured"), F.count_distinct("source").alias("n_sources"))
    return facts.select(*[F.col(f"a.{c}").alias(f"anchor_{c}") for c in ("url", "date", "lat", "lon")], "regions", "event_date", "dead", "injured", "n_sources")


def incident_region_summary(inventory: DataFrame, radius_m: float = 5000.0, max_days: float = 3.0,
                            **kw) -> DataFrame:
    """Incidents per region and year of their first report.

    Incidents are the groups of ``incident_groups``. An incident's region is that of
    its anchor (first) report: the upper-cased, trimmed state of the anchor's inventory
    rows, the least one when they disagree ('' when none has a state). Per region and
    year: incidents, points, incidents reported by more than one article, the largest
    incident's points and the longest span in days from first to last report.
    """
    groups = incident_groups(inventory, radius_m, max_days, **kw)
    states = inventory.select(
        F.col("url").alias("anchor_url"), F.col("date").alias("anchor_date"), F.col("lat").alias("anchor_lat"),
        F.col("lon").alias("anchor_lon"), F.coalesce(F.upper(F.trim("state")), F.lit("")).alias("region"),
    ).groupBy("anchor_url", "anchor_date", "anchor_lat", "anchor_lon").agg(F.min("region").alias("region"))
    keyed = groups.join(states, ["anchor_url", "anchor_date", "anchor_lat", "anchor_lon"], "left")
    span = (F.unix_micros("last_date") - F.unix_micros("anchor_date")) / F.lit(DAY_S * 1_000_000)
    return keyed.groupBy(F.coalesce("region", F.lit("")).alias("region"),
                         F.year("anchor_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.sum("n_points").cast("long").alias("n_points"),
        F.count(F.when(F.col("n_urls") > 1, 1)).alias("n_multi_article"),
        F.max("n_points").alias("max_points"),
        F.max(span).alias("max_span_days"),
    )
