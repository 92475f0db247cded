"""One run against live services: what the stored tables still lack is asked for, once.

``open_requests`` lists every request that has no useful answer yet: searches, pages, model calls and
address lookups. ``live_run`` sends each through the client of its service and appends the answers to an
archive that has the stored tables' own columns, so the next run reads them like any other answer.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewatch.operators.extraction import INSTRUCTIONS, answer_template, resume_extraction, with_validity
from slidewatch.operators.feeds import feed_entries
from slidewatch.operators.geocode import mentions_with_query
from slidewatch.operators.pages import resume_harvest
from slidewatch.operators.records import article_urls, with_article_url
from slidewatch.operators.search import missing_searches, search_requests
from slidewatch.session import materialize

SERVICES = ("search", "page", "model", "geocoder")
#: Answers that a caller holds before it passes them on.
HELD = 50


def _open(asked: DataFrame, archived: DataFrame) -> DataFrame:
    """Requests without a useful answer. ``archived`` has request and useful, a row per attempt."""
    tried = archived.groupBy("request").agg(F.count("*").alias("attempts"), F.bool_or("useful").alias("done"))
    return asked.join(tried, "request", "left").where(~F.coalesce("done", F.lit(False))).withColumn("attempts", F.coalesce("attempts", F.lit(0)))


def open_requests(tables: Mapping[str, DataFrame], year: int = 2024, month: int = 7, n: int = 2) -> DataFrame:
    """service, request, attempts (stored rows of that request) and prompt (of a model call) of every
    request still open in ``tables``, by name.

    Open are: planned searches without a successful response; item links of stored feeds without a
    successful page fetch; URLs of waiting articles without a valid model reply; and address
    queries of confirmed mentions without a location and without a successful geocoder reply. Answers
    to these may open further requests, for the next run.
    """
    articles = tables["articles"]
    searches = missing_searches(search_requests(tables["regions"], year, month, n), tables["search_responses"]).withColumnRenamed("url", "request")
    pages = resume_harvest(feed_entries(tables["search_responses"]), tables["page_responses"]).withColumnRenamed("link", "request")

    # rows of one article may differ in their text; the longest is sent
    longest = F.max_by("contents", F.struct(F.length("contents"), "contents")).alias("contents")
    texts = resume_extraction(articles).groupBy("link").agg(longest)
    texts = with_article_url(texts, article_urls(tables["page_responses"])).groupBy(F.col("article_url").alias("request")).agg(longest)
    prompts = texts.select("request", F.concat_ws("\n", F.lit(INSTRUCTIONS), "contents", F.lit(answer_template())).alias("prompt"))
    models = _open(prompts, with_validity(tables["model_replies"]).select(F.col("article_url").alias("request"), F.col("valid").alias("useful")))

    queries = mentions_with_query(articles).where(F.col("location").isNull()).select(F.col("query").alias("request")).distinct()
    places = _open(queries, tables["geocode_replies"].select(F.col("query").alias("request"), (F.col("status") == 200).alias("useful")))

    found = {"search": searches, "page": pages, "model": models, "geocoder": places}
    rows = [found[s].select(F.lit(s).alias("service"), "request", F.col("attempts").cast("long").alias("attempts"),
                            F.col("prompt") if s == "model" else F.lit(None).cast("string").alias("prompt")) for s in SERVICES]
    return rows[0].union(rows[1]).union(rows[2]).union(rows[3])


ANSWERS = ("service string, request string, requested_at timestamp, final_url string, status int, content_type string, "
           "body string, error string")


def send(requests: DataFrame, clients: Mapping[str, Callable], callers: int = 8, max_per_second: float | None = None) -> DataFrame:
    """An answer for each of ``requests``. Write it before reading it: every read calls again.

    ``clients`` has a picklable factory for each service. A model has ``generate(prompt) -> str``; the others
    have ``get(request) -> mapping`` with final_url, status, content_type and body. An exception becomes the
    ``error`` of its own request. ``callers`` work at once, with ``max_per_second`` calls in all, whatever the
    services. A task that is run again repeats its calls.
    """
    gap = callers / max_per_second if max_per_second else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        built, due, held = {}, 0.0, []
        columns = [c.split()[0] for c in ANSWERS.split(", ")]

        def answered() -> pd.DataFrame:
            return pd.DataFrame(held, columns=columns).astype({"status": "Int32"})

        for batch in batches:
            for service, request, prompt in zip(batch["service"], batch["request"], batch["prompt"]):
                time.sleep(max(0.0, due - time.monotonic()))
                due = time.monotonic() + gap
                answer = dict.fromkeys(columns) | {"service": service, "request": request, "requested_at": datetime.now(timezone.utc).replace(tzinfo=None)}
                try:
                    client = built.get(service) or built.setdefault(service, clients[service]())
                    got = {"body": client.generate(prompt)} if service == "model" else client.get(request) or {}
                    answer |= {c: got.get(c) for c in ("final_url", "status", "content_type", "body")}
                except Exception as exc:
                    answer["error"] = f"{type(exc).__name__}: {exc}"
                held.append(answer)
                if len(held) == HELD:
                    yield answered()
                    held.clear()
        if held:
            yield answered()

    return requests.select("service", "request", "prompt").repartition(callers).mapInPandas(run, ANSWERS)


def as_stored_tables(answers: DataFrame, planned: DataFrame, model_name: str) -> dict[str, DataFrame]:
    """``answers`` in the columns of the four tables that they belong to. ``planned`` (url, state, start_date,
    end_date) tells what a search was for. An answer's id is a hash of its request and time."""
    answer_id = F.xxhash64("service", "request", "requested_at")

    def of(service: str) -> DataFrame:
        return answers.where(F.col("service") == service)

    windows = planned.groupBy(F.col("url").alias("request")).agg(F.min(F.struct("state", "start_date", "end_date")).alias("w"))
    return {
        "search_responses": of("search").join(windows, "request").select(
            answer_id.alias("response_id"), F.col("request").alias("request_url"), "w.state", F.col("w.start_date").alias("window_start"),
            F.col("w.end_date").alias("window_end"), F.col("requested_at").alias("fetched_at"), "status", "body"),
        "page_responses": of("page").select(
            F.col("request").alias("url"), "final_url", "status", F.col("requested_at").alias("fetched_at"), "content_type", "body", "error"),
        "model_replies": of("model").select(
            answer_id.alias("reply_id"), F.col("request").alias("article_url"), F.lit(model_name).alias("model"), "requested_at",
            F.col("body").alias("reply"), "error"),
        "geocode_replies": of("geocoder").select(answer_id.alias("reply_id"), F.col("request").alias("query"), "requested_at", "status", "body"),
    }


def live_run(tables: Mapping[str, DataFrame], clients: Mapping[str, Callable], archive: str, model_name: str = "model",
             callers: int = 8, max_per_second: float | None = None, year: int = 2024, month: int = 7, n: int = 2) -> DataFrame:
    """Sends every open request once and appends the answers to ``<archive>/<table>``; returns the
    requests as they were open before (service, request, attempts).

    Raw answers and errors are stored in full before anything reads them. To go on from here, read
    each table together with its part of the archive: requests that succeeded are then done.
    """
    requests = materialize(open_requests(tables, year, month, n), "open-requests")
    answers = materialize(send(requests, clients, callers, max_per_second), "live-answers")
    planned = search_requests(tables["regions"], year, month, n)
    for name, rows in as_stored_tables(answers, planned, model_name).items():
        rows.write.mode("append").parquet(f"{archive}/{name}")
    return requests.select("service", "request", "attempts")
