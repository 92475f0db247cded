"""Landslide episodes per district, kept up to date while model replies arrive in any order.

A district's reports belong to one episode while each comes soon after the one before. The state of a
district is its list of episodes, so a late report can extend one, open one, or join two.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from slidewatch.functions.json import variant_string
from slidewatch.functions.text import blank_if_null, clean_place
from slidewatch.operators.extraction import with_validity

QUIET = timedelta(days=3)

ALERTS_KEYS = ["district", "state"]
ALERTS_COLUMNS = ["district", "state", "episodes", "opened"]
_SHOWN = "array<struct<first_at:bigint,last_at:bigint,first_reply_id:bigint,n_articles:bigint>>"


def district_reports(replies: DataFrame) -> DataFrame:
    """district, state, at (microseconds), reply_id and article_url of each district that a valid reply
    confirms a landslide in, once per reply. Names are cleaned and in upper case."""
    yes = with_validity(replies).where("valid").where(variant_string(F.col("v"), "$.landslide_report") == "yes")

    def name(x, key):
        return F.upper(clean_place(blank_if_null(variant_string(x, f"$.{key}"))))

    places = F.transform(F.try_variant_get("v", "$.locations", "array<variant>"), lambda x: F.struct(
        name(x, "district_name").alias("district"), name(x, "state_name").alias("state")))
    return yes.select(F.explode(F.array_distinct(places)).alias("p"), F.unix_micros("requested_at").alias("at"), "reply_id", "article_url").select(
        "p.district", "p.state", "at", "reply_id", "article_url").where("district != ''")


def joined(episodes: list[tuple], quiet: int) -> list[tuple]:
    """Episodes (first_at, last_at, first_reply_id, articles) with those put together that lie less than
    ``quiet`` apart."""
    out: list[tuple] = []
    for first, last, reply, articles in sorted(episodes, key=lambda e: (e[0], e[2])):
        if out and first - out[-1][1] < quiet:
            begun = out[-1]
            begun[3].update(articles)
            out[-1] = (begun[0], max(begun[1], last), begun[2], begun[3])
        else:
            out.append((first, last, reply, set(articles)))
    return out


def district_alerts(replies: DataFrame, quiet: timedelta = QUIET) -> DataFrame:
    """Per district and state that a batch has reports of: all its episodes so far, and ``opened``, those that
    this batch opened; each of the latter is an alert. Run it with ``run_update``.

    Batches replayed after a failure start from the state before them, and replace what they
    wrote, so no episode is lost or told twice. A district's state holds the URLs of its articles.
    """
    gap = quiet // timedelta(microseconds=1)

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = [(*e[:3], set(e[3])) for e in zip(*state.get)] if state.exists else []
        episodes = before
        for rows in batches:
            episodes = joined([*episodes, *((at, at, reply, {url}) for at, reply, url in zip(rows["at"], rows["reply_id"], rows["article_url"]))], gap)
        state.update(tuple([list(map(int, c)) for c in list(zip(*episodes))[:3]] + [[sorted(e[3]) for e in episodes]]))
        shown = [{"first_at": int(f), "last_at": int(l), "first_reply_id": int(r), "n_articles": len(a)} for f, l, r, a in episodes]
        opened = [s for s in shown if not any(s["first_at"] <= f and l <= s["last_at"] for f, l, *_ in before)]
        yield pd.DataFrame({"district": [key[0]], "state": [key[1]], "episodes": [shown], "opened": [opened]})

    return district_reports(replies).groupBy("district", "state").applyInPandasWithState(
        update, f"district string, state string, episodes {_SHOWN}, opened {_SHOWN}",
        "first_at array<bigint>, last_at array<bigint>, first_reply_id array<bigint>, articles array<array<string>>",
        "update", GroupStateTimeout.NoTimeout)


def episodes(current: DataFrame, column: str = "episodes") -> DataFrame:
    """A row per episode of the districts in ``current``."""
    return current.select("district", "state", F.explode(column).alias("e")).select(
        "district", "state", F.timestamp_micros("e.first_at").alias("first_at"), F.timestamp_micros("e.last_at").alias("last_at"), "e.first_reply_id", "e.n_articles")
