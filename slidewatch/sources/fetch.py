"""Outside calls (feeds, pages, hosted geocoders) as a distributed, paced job.

A *transport* is any object with ``get(url) -> mapping`` whose result may hold
``final_url``, ``status``, ``body`` and ``content_type``; an exception becomes the row's
``error``. The transport is built on each executor by a picklable factory, so
credentials stay inside it and never travel in a URL column.

Calls are at-least-once: a retried task repeats its calls. Write the result to a table
before anything reads it, so a recomputed plan does not call again.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = (
    "url string, final_url string, status int, content_type string, body string, "
    "error string, fetched_at timestamp"
)


def _call_all(transport_factory: Callable, max_per_second: float | None):
    def run(batches):
        transport = transport_factory()
        gap = 1.0 / max_per_second if max_per_second else 0.0
        last = 0.0
        for pdf in batches:
            out = []
            for url in pdf["url"]:
                if gap:
                    wait = last + gap - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                row = {"url": url, "final_url": None, "status": None, "content_type": None,
                       "body": None, "error": None}
                try:
                    reply = transport.get(url) or {}
                    row["final_url"] = reply.get("final_url")
                    row["status"] = reply.get("status")
                    row["content_type"] = reply.get("content_type")
                    row["body"] = reply.get("body")
                except Exception as exc:
                    row["error"] = f"{type(exc).__name__}: {exc}"
                row["fetched_at"] = datetime.now(timezone.utc).replace(tzinfo=None)
                out.append(row)
            frame = pd.DataFrame(out, columns=["url", "final_url", "status", "content_type",
                                               "body", "error", "fetched_at"])
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    return run


def fetch(urls: DataFrame, transport_factory: Callable, url_col: str = "url",
          partitions: int | None = None, max_per_second: float | None = None) -> DataFrame:
    """Fetch each distinct, non-null URL once; one result row per URL.

    ``partitions`` fixes the number of concurrent callers, and ``max_per_second`` is each
    caller's share of the rate limit, so the total rate is their product.
    """
    todo = urls.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    if partitions:
        todo = todo.repartition(partitions, "url")
    return todo.mapInPandas(_call_all(transport_factory, max_per_second), FETCH_SCHEMA)


def pending_urls(urls: DataFrame, done: DataFrame, url_col: str = "url") -> DataFrame:
    """URLs with no successful (status 200) row in ``done``; a rerun skips finished work."""
    ok = done.where(F.col("status") == 200).select(F.col("url").alias(url_col))
    return urls.join(ok, url_col, "left_anti")
