"""Incident extraction: what still needs a model call, the per-run budget, prompts,
the batched model calls, and validation of stored replies.

Model replies are stored raw before they are parsed; parsing is a pure function of the
stored text, so reruns and replays never call the model again.
"""

from __future__ import annotations

import json
import time
from datetime import datetime, timezone
from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewatch.functions.dates import month_key
from slidewatch.functions.json import strict_json, variant_kind, variant_string
from slidewatch.schemas import JSON_OPTIONS, MENTION_KEYS, RECORD_STRUCT


def resume_extraction(articles: DataFrame) -> DataFrame:
    """Article rows still waiting for a model call: no record, and text that is neither
    null nor ''. White-space-only text is pending. Repeated rows each give a row."""
    pending = F.col("landslide_record").isNull() & F.col("contents").isNotNull() & (F.col("contents") != "")
    return articles.where(pending)


def pending_articles(articles: DataFrame) -> DataFrame:
    return resume_extraction(articles).select(
        "link", "contents", F.length("contents").cast("int").alias("contents_chars"))


def extraction_budget(articles: DataFrame, n: int = 1500) -> DataFrame:
    """Mark the first ``n`` pending rows, ordered by link then contents, as selected.

    The first n rows come from a top-n sort (TakeOrderedAndProject: each task keeps n
    rows, so the bound is n x tasks, never the whole table). The others are the exact
    multiset difference, so identical rows at the boundary split correctly.
    """
    pending = resume_extraction(articles).select(
        "link", "contents", F.sha2(F.col("contents"), 256).alias("h"))
    chosen = pending.orderBy("link", "contents").limit(n).select("link", "h")
    rest = pending.select("link", "h").exceptAll(chosen)
    return chosen.select("link", F.lit(True).alias("selected")).unionByName(
        rest.select("link", F.lit(False).alias("selected")))


def answer_template(keys=MENTION_KEYS) -> str:
    """The JSON answer template, generated from the mention keys."""
    location = {k: "" for k in keys}
    return json.dumps({"landslide_report": "", "source_name": "", "locations": [location]}, indent=2)


INSTRUCTIONS = (
    "You are given a news article. Decide whether it reports a landslide in India and "
    "fill in the JSON template below. Set \"landslide_report\" to \"yes\" or \"no\". Add one "
    "entry to \"locations\" for every place where a landslide happened. In \"village/town\" "
    "write \"village\" or \"town\". Copy any other detail the article gives into its field and "
    "leave a field as an empty string when the article does not say; never write null. "
    "Answer with the JSON object only."
)


def extraction_prompts(articles: DataFrame, instructions: str = INSTRUCTIONS,
                       template: str | None = None) -> DataFrame:
    """One prompt per pending article: instructions, article text and the JSON answer
    template joined by newlines."""
    tmpl = template if template is not None else answer_template()
    pending = resume_extraction(articles)
    prompt = F.concat_ws("\n", F.lit(instructions), F.col("contents"), F.lit(tmpl))
    return pending.select("link", prompt.alias("prompt"), F.length(prompt).cast("int").alias("prompt_chars"))


CALL_SCHEMA = "link string, model string, requested_at timestamp, reply string, error string"


def extract_records(prompts: DataFrame, model_factory: Callable, model_name: str,
                    partitions: int = 8, max_per_second: float | None = None) -> DataFrame:
    """Call the model once per prompt row, in Arrow batches on the executors.

    ``model_factory()`` builds a client with ``generate(prompt) -> str`` on each
    executor. A failure affects only its own row (``error`` set, ``reply`` null). Every
    attempt yields a row, so attempts, not only answers, count against the budget.
    Calls are at-least-once; write the result before parsing it.

    ``partitions`` is the number of concurrent callers (prompts that a limit left in one
    partition are spread over them), and ``max_per_second`` the rate limit of all together.
    """
    todo = prompts.select("link", "prompt").repartition(partitions)
    gap = partitions / max_per_second if max_per_second else 0.0

    def run(batches):
        model = model_factory()
        due = 0.0
        for pdf in batches:
            out = []
            for link, prompt in zip(pdf["link"], pdf["prompt"]):
                time.sleep(max(0.0, due - time.monotonic()))
                due = time.monotonic() + gap
                row = {"link": link, "model": model_name, "reply": None, "error": None}
                try:
                    row["reply"] = model.generate(prompt)
                except Exception as exc:
                    row["error"] = f"{type(exc).__name__}: {exc}"
                row["requested_at"] = datetime.now(timezone.utc).replace(tzinfo=None)
                out.append(row)
            yield pd.DataFrame(out, columns=["link", "model", "requested_at", "reply", "error"])

    return todo.mapInPandas(run, CALL_SCHEMA)


def with_validity(replies: DataFrame) -> DataFrame:
    """Adds the parsed reply ``v`` (VARIANT) and ``valid``: no call error and the
    reply, apart from surrounding white space, is exactly one strict JSON object."""
    v = F.when(F.col("error").isNull(), strict_json(F.col("reply")))
    df = replies.withColumn("v", v)
    return df.withColumn("valid", F.coalesce(variant_kind(F.col("v")) == "object", F.lit(False)))


def _n_locations(v: Column) -> Column:
    return F.array_size(F.try_variant_get(v, "$.locations", "array<variant>")).cast("int")


def parse_replies(replies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each stored reply parsed as an incident record; invalid replies give nulls.
    ``keep`` names stored columns to carry along."""
    df = with_validity(replies)
    valid = F.col("valid")
    return df.select(
        "reply_id", "article_url", *keep, "valid",
        F.when(valid, variant_string(F.col("v"), "$.landslide_report")).alias("landslide_report"),
        F.when(valid, variant_string(F.col("v"), "$.source_name")).alias("source_name"),
        F.when(valid, _n_locations(F.col("v"))).alias("n_locations"),
    )


def quarantine_reason(replies: DataFrame) -> DataFrame:
    """Adds ``reason``: the first of call_error, empty, fenced, not_json, bad_shape
    that applies, or null when the reply is a well-formed incident record."""
    df = with_validity(replies)
    reply = F.col("reply")
    trimmed = F.regexp_replace(reply, r"^(?U)[\s\x1c-\x1f]+", "")
    v = F.col("v")
    report_kind = variant_kind(F.try_variant_get(v, "$.landslide_report", "variant"))
    locs = F.try_variant_get(v, "$.locations", "array<variant>")
    bad_shape = (
        (F.coalesce(report_kind, F.lit("")) != "string")
        | locs.isNull()
        | F.exists(locs, lambda x: F.coalesce(variant_kind(x), F.lit("")) != "object")
    )
    reason = (
        F.when(F.col("error").isNotNull(), "call_error")
        .when(reply.isNull() | reply.rlike(r"^(?U)[\s\x1c-\x1f]*$"), "empty")
        .when(trimmed.startswith("```"), "fenced")
        .when(~F.col("valid"), "not_json")
        .when(bad_shape, "bad_shape")
    )
    return df.withColumn("reason", reason).drop("v", "valid")


def quarantine_replies(replies: DataFrame) -> DataFrame:
    return quarantine_reason(replies).select(
        "reply_id", F.col("reason").isNull().alias("accepted"), "reason")


def latest_model_reply(replies: DataFrame) -> DataFrame:
    """Per article: the latest valid reply (ties: larger reply_id), and the call count."""
    df = parse_replies(replies, keep=("requested_at",))
    order = F.when(F.col("valid"), F.struct("requested_at", "reply_id"))
    best = F.max_by(F.struct("reply_id", "landslide_report"), order)
    return df.groupBy("article_url").agg(best.alias("b"), F.count(F.lit(1)).alias("n_calls")).select(
        "article_url", F.col("b.reply_id").alias("reply_id"), "n_calls",
        F.col("b.landslide_report").alias("landslide_report"))


def reply_quality_report(replies: DataFrame) -> DataFrame:
    """Per model and request month: calls, failures, invalid replies and flag values."""
    parsed = parse_replies(replies, keep=("model", "requested_at", "error"))
    flag = F.col("landslide_report")
    return parsed.groupBy("model", month_key(F.col("requested_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("n_errors"),
        F.count(F.when(~F.col("valid") & F.col("error").isNull(), 1)).alias("n_invalid"),
        F.count(F.when(F.col("valid") & (flag == "yes"), 1)).alias("n_yes"),
        F.count(F.when(F.col("valid") & (flag == "no"), 1)).alias("n_no"),
        F.count(F.when(F.col("valid") & ~F.coalesce(flag.isin("yes", "no"), F.lit(False)), 1)).alias("n_other_flag"),
    )


def record_of(reply: Column) -> Column:
    """The stored reply as an incident record struct (string fields as text)."""
    return F.from_json(reply, RECORD_STRUCT, {k: v for k, v in JSON_OPTIONS.items()
                                              if k not in ("columnNameOfCorruptRecord",)})


def records_from_replies(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Attach to each article without a record the latest valid stored reply for its
    link, parsed as a record. Articles that already have one keep it."""
    valid = with_validity(replies).where("valid")
    latest = valid.groupBy(F.col("article_url").alias("link")).agg(
        F.max_by("reply", F.struct("requested_at", "reply_id")).alias("reply"))
    joined = articles.join(latest, "link", "left")
    return joined.withColumn(
        "landslide_record",
        F.coalesce(F.col("landslide_record"), record_of(F.col("reply"))),
    ).drop("reply")



# Reference SQL (DuckDB) for the extraction jobs.
RESUME_EXTRACTION_SQL = """
SELECT link, length(contents)::INTEGER AS contents_chars FROM articles
WHERE landslide_record IS NULL AND contents IS NOT NULL AND contents <> ''
"""

EXTRACTION_BUDGET_1500_SQL = """
SELECT link, row_number() OVER (ORDER BY link, contents) <= 1500 AS selected FROM articles
WHERE landslide_record IS NULL AND contents IS NOT NULL AND contents <> ''
"""

VALID_REPLIES_SQL = """
SELECT *, CASE WHEN error IS NULL AND reply IS NOT NULL AND json_valid(reply) THEN json_type(reply) = 'OBJECT'
               ELSE false END AS valid
FROM model_replies
"""

PARSE_REPLIES_SQL = f"""
WITH v AS ({VALID_REPLIES_SQL})
SELECT reply_id, article_url, valid,
  CASE WHEN valid AND json_type(reply, '$.landslide_report') = 'VARCHAR'
       THEN json_extract_string(reply, '$.landslide_report') END AS landslide_report,
  CASE WHEN valid AND json_type(reply, '$.source_name') = 'VARCHAR'
       THEN json_extract_string(reply, '$.source_name') END AS source_name,
  CASE WHEN valid AND json_type(reply, '$.locations') = 'ARRAY'
       THEN json_array_length(reply, '$.locations')::INTEGER END AS n_locations
FROM v
"""

REPLY_QUALITY_REPORT_SQL = f"""
WITH p AS ({PARSE_REPLIES_SQL})
SELECT r.model, strftime(r.requested_at, '%Y-%m') AS month, count(*) AS n_calls,
  count(*) FILTER (WHERE r.error IS NOT NULL) AS n_errors,
  count(*) FILTER (WHERE NOT p.valid AND r.error IS NULL) AS n_invalid,
  count(*) FILTER (WHERE p.valid AND p.landslide_report = 'yes') AS n_yes,
  count(*) FILTER (WHERE p.valid AND p.landslide_report = 'no') AS n_no,
  count(*) FILTER (WHERE p.valid AND coalesce(p.landslide_report NOT IN ('yes', 'no'), true)) AS n_other_flag
FROM model_replies r JOIN p USING (reply_id) GROUP BY ALL
"""

LATEST_MODEL_REPLY_SQL = f"""
WITH p AS ({PARSE_REPLIES_SQL}),
ranked AS (SELECT p.*, row_number() OVER (PARTITION BY p.article_url ORDER BY r.requested_at DESC, p.reply_id DESC) AS rn
           FROM p JOIN model_replies r USING (reply_id) WHERE p.valid)
SELECT a.article_url, ranked.reply_id, a.n_calls, ranked.landslide_report
FROM (SELECT article_url, count(*) AS n_calls FROM model_replies GROUP BY 1) a
LEFT JOIN ranked ON ranked.article_url = a.article_url AND ranked.rn = 1
"""
