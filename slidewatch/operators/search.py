"""News-search planning: phrases, request URLs and the restart list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewatch.functions.text import WHITESPACE_RUN, form_encode
from slidewatch.operators.windows import monthly_windows

DEFAULT_TOPIC = "landslide reports"
DEFAULT_BASE_URL = "https://newsfeed.aggr.example/rss/search"


def search_phrase(state: Column, topic: str = DEFAULT_TOPIC) -> Column:
    """Lower-cased region plus topic, the whole word 'and' deleted, white space
    collapsed and trimmed: 'JAMMU AND KASHMIR' -> 'jammu kashmir landslide reports'."""
    raw = F.concat(F.lower(state), F.lit(" " + topic.lower()))
    no_and = F.regexp_replace(raw, r"(?U)\band\b", "")
    return F.trim(F.regexp_replace(no_and, WHITESPACE_RUN, " "))


def request_url(phrase: Column, start_date: Column | None, end_date: Column | None,
                country: str = "IN", language: str = "en",
                base_url: str = DEFAULT_BASE_URL) -> Column:
    """Search URL with q, hl, gl, ceid in that order. q gains ' after:START' and
    ' before:END' when given; every part is form-encoded."""
    q = phrase
    if start_date is not None:
        q = F.concat(q, F.when(start_date.isNotNull(), F.concat(F.lit(" after:"), start_date.cast("string"))).otherwise(F.lit("")))
    if end_date is not None:
        q = F.concat(q, F.when(end_date.isNotNull(), F.concat(F.lit(" before:"), end_date.cast("string"))).otherwise(F.lit("")))
    return F.concat(
        F.lit(base_url + "?q="), form_encode(q),
        F.lit("&hl="), form_encode(F.lit(language)),
        F.lit("&gl="), form_encode(F.lit(country)),
        F.lit("&ceid="), form_encode(F.lit(f"{country}:{language}")),
    )


def search_requests(regions: DataFrame, year: int = 2024, month: int = 7, n: int = 2,
                    topic: str = DEFAULT_TOPIC, country: str = "IN", language: str = "en",
                    base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One search per region row and calendar-month window, with phrase and URL."""
    w = monthly_windows(regions, year, month, n)
    phrase = search_phrase(F.col("state"), topic)
    return w.withColumn("phrase", phrase).withColumn(
        "url", request_url(F.col("phrase"), F.col("start_date"), F.col("end_date"),
                           country, language, base_url)
    )


def missing_searches(planned: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned URLs with no status-200 archived response, and how often each was tried.

    Attempts and success are found per request URL in one pass with a map-side
    partial aggregate before the shuffle, so a URL fetched many times costs one row
    per map task.
    """
    urls = planned.select("url").distinct()
    tried = responses.groupBy(F.col("request_url").alias("url")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.coalesce(F.col("status") == 200, F.lit(False))).alias("done"))
    return (
        urls.join(tried, "url", "left")
        .where(~F.coalesce(F.col("done"), F.lit(False)))
        .select("url", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))
    )


# Reference SQL (DuckDB) for July and August 2024. The encoding is spelled out for the
# characters a lower-case ASCII region phrase and ISO dates can hold.
SEARCH_REQUESTS_2024_07_X2_SQL = f"""
WITH w AS (
  SELECT r.state, g.i::INTEGER AS window_no, (DATE '2024-07-01' + INTERVAL (g.i) MONTH)::DATE AS start_date,
         last_day((DATE '2024-07-01' + INTERVAL (g.i) MONTH)::DATE) AS end_date,
         trim(regexp_replace(regexp_replace(lower(r.state) || ' {DEFAULT_TOPIC}', '\\band\\b', '', 'g'),
                             '\\s+', ' ', 'g')) AS phrase
  FROM regions r CROSS JOIN range(2) g(i))
SELECT state, window_no, start_date, end_date, phrase,
  '{DEFAULT_BASE_URL}?q=' || replace(replace(phrase || ' after:' || start_date || ' before:' || end_date, ':', '%3A'),
                                     ' ', '+') || '&hl=en&gl=IN&ceid=IN%3Aen' AS url
FROM w
"""

MISSING_SEARCHES_2024_07_X2_SQL = f"""
WITH planned AS (SELECT DISTINCT url FROM ({SEARCH_REQUESTS_2024_07_X2_SQL}))
SELECT p.url, count(s.request_url) AS attempts
FROM planned p LEFT JOIN search_responses s ON s.request_url = p.url
WHERE p.url NOT IN (SELECT request_url FROM search_responses WHERE status = 200)
GROUP BY p.url
"""
