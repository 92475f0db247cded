"""Archived page fetches: article text, link resolution and fetch reports.

Text extraction runs as JVM string functions on each row (regular expressions and
higher-order array functions); only HTML entities go through Python to be decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewatch.functions.text import unescape_html, unescape_html_or_null
from slidewatch.operators import spread
from slidewatch.schemas import CONSENT_PAGE

# Script and style elements and comments carry no text (and may hold a literal "</p>").
NON_CONTENT = (
    r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<!--.*?-->"
)
P_OPEN = r"(?i)<p(?=[\s>/])[^>]*>"
# A paragraph ends at </p>, or at the close of an enclosing block; the next <p> is
# handled by splitting on opening tags.
P_END_TO_TAIL = r"(?is)(?:</p\s*>|</(?:article|div|section|aside|main|footer|body)\s*>).*"
TAG = r"<[A-Za-z/!?][^>]*>"


def strip_non_content(html: Column) -> Column:
    return F.regexp_replace(html, NON_CONTENT, "")


def paragraphs(html: Column) -> Column:
    """Array of raw paragraph texts (tags removed, entities still encoded)."""
    parts = F.split(strip_non_content(html), P_OPEN)
    after_first = F.filter(parts, lambda x, i: i > 0)
    return F.transform(after_first, lambda x: F.regexp_replace(F.regexp_replace(x, P_END_TO_TAIL, ""), TAG, ""))


def paragraph_text_of(html: Column) -> Column:
    """Concatenation of ' ' + text of every paragraph, entities decoded once and CR/LF
    turned into spaces. No paragraph gives ''. ' a b c' for '<p>a\\nb</p><p><b>c</b></p>'."""
    return decoded_paragraphs(joined_paragraphs(paragraphs(html)))


def joined_paragraphs(paras: Column) -> Column:
    return F.array_join(F.transform(paras, lambda x: F.concat(F.lit(" "), x)), "")


def decoded_paragraphs(joined: Column) -> Column:
    return F.translate(unescape_html(joined), "\r\n", "  ")


def paragraph_text(pages: DataFrame) -> DataFrame:
    """Paragraph text of each page fetch with status 200 and a body."""
    ok = spread(pages.where((F.col("status") == 200) & F.col("body").isNotNull()))
    split = ok.select("url", "fetched_at", paragraphs(F.col("body")).alias("paras"))
    joined = split.select("url", "fetched_at", joined_paragraphs(F.col("paras")).alias("text"),
                          F.size("paras").cast("int").alias("n_paragraphs"))
    return joined.withColumn("text", decoded_paragraphs(F.col("text")))


# Main-text heuristic: page region and link density (Kohlschuetter, Fankhauser and
# Nejdl, "Boilerplate Detection using Shallow Text Features", WSDM 2010).
BOILERPLATE = (
    r"(?is)<(noscript|template|h[1-6]|nav|aside|footer|header|form|figure|menu|dialog)\b[^>]*>.*?</\1\s*>"
)
BLOCK_SPLIT = (
    r"(?i)</?(?:p|div|section|article|main|h[1-6]|li|ul|ol|dl|dt|dd|table|thead|tbody|tr|td|th"
    r"|blockquote|pre|br|hr|figcaption|header|footer|nav|aside|body|html)\b[^>]*>"
)
LINK_TEXT = r"(?is)<a\b[^>]*>(.*?)</a\s*>"


def inside(html: Column, tag: str) -> Column:
    """All that lies in elements of one name, nested ones included; '' when there are none. An
    element that isn't closed goes on to the end.

    Each tag of that name begins a piece. A piece is inside if more of the tags up to it open an
    element than close one; a closing tag too many closes nothing.
    """
    pieces = F.split(html, rf"(?i)(?=</?{tag}(?=[\s>/]))")

    def add(state: Column, piece: Column) -> Column:
        opens, closes = piece.rlike(rf"(?i)^<{tag}(?=[\s>/])"), piece.rlike(rf"(?i)^</{tag}(?=[\s>/])")
        depth = F.greatest(F.lit(0), state["depth"] + F.when(opens, 1).when(closes, -1).otherwise(0))
        return F.struct(depth.alias("depth"), F.when(depth > 0, F.array_append(state["kept"], piece)).otherwise(state["kept"]).alias("kept"))

    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("kept"))
    return F.aggregate(pieces, start, add, lambda state: F.array_join(state["kept"], ""))


def _region(html: Column) -> Column:
    return F.coalesce(*[F.nullif(inside(html, tag), F.lit("")) for tag in ("article", "main", "body")], html)


# Control characters used as markers: they are not white space, so they survive the
# white-space collapse, and they do not occur in page text.
LINK_OPEN, LINK_CLOSE, BLOCK_SEP = "\u0001", "\u0002", "\u001e"


def main_text_of(html: Column, max_link_density: float = 0.33) -> Column:
    """``main_markup_of`` with entities decoded once; null when no block qualifies."""
    return unescape_html_or_null(main_markup_of(html, max_link_density))


def main_markup_of(html: Column, max_link_density: float = 0.33) -> Column:
    """Main article body, entities still encoded: blocks of the <article>, <main> or <body>
    region with at most ``max_link_density`` of their characters in links, however short,
    joined by newlines. Navigation, asides, headers, footers and forms are removed first.
    '' when no block qualifies.

    Tags are handled in whole-document regular expression passes (link text and block
    boundaries become marker characters); only the per-block counting runs in lambdas.
    """
    r = F.regexp_replace(_region(strip_non_content(html)), BOILERPLATE, "")
    r = F.regexp_replace(r, LINK_TEXT, LINK_OPEN + "$1" + LINK_CLOSE)
    r = F.regexp_replace(r, BLOCK_SPLIT, BLOCK_SEP)
    r = F.regexp_replace(F.regexp_replace(r, TAG, ""), r"(?U)\s+", " ")
    blocks = F.split(r, BLOCK_SEP)

    def strip(b: Column) -> Column:
        links = F.regexp_extract_all(b, F.lit(LINK_OPEN + "([^" + LINK_CLOSE + "]*)" + LINK_CLOSE), 1)
        return F.struct(
            F.trim(F.translate(b, LINK_OPEN + LINK_CLOSE, "")).alias("text"),
            F.length(F.array_join(links, "")).alias("link_chars"),
        )

    def measure(m: Column) -> Column:
        text = m.getField("text")
        return F.struct(
            text.alias("text"),
            F.length(text).alias("chars"),
            m.getField("link_chars").alias("link_chars"),
        )

    measured = F.transform(F.transform(F.filter(blocks, lambda b: (b != "") & (b != " ")), strip), measure)
    kept = F.filter(
        measured,
        lambda m: (m["chars"] > 0)
        & (m["link_chars"] <= m["chars"] * max_link_density),
    )
    # Kept blocks are never empty, so '' means that none qualified.
    return F.array_join(F.transform(kept, lambda m: m["text"]), "\n")


def main_text(pages: DataFrame) -> DataFrame:
    """Main body of each page fetch with status 200 and a body; null when none."""
    ok = spread(pages.where((F.col("status") == 200) & F.col("body").isNotNull()))
    markup = ok.select("url", "fetched_at", main_markup_of(F.col("body")).alias("text"))
    return markup.withColumn("text", unescape_html_or_null(F.col("text")))


def with_article_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``contents``, the main body when there is one, else the paragraph text,
    and ``text_source``, which of the two it is ('main' or 'paragraphs'); both are null without
    a ``body``. The text is chosen first, so each page is decoded once.
    """
    main = pages.withColumn("main_markup", F.nullif(main_markup_of(F.col("body")), F.lit("")))
    chosen = main.withColumn("contents", F.coalesce("main_markup", joined_paragraphs(paragraphs(F.col("body")))))
    text = chosen.withColumn("contents", unescape_html(F.col("contents")))
    has_main = F.col("main_markup").isNotNull()
    return text.withColumn(
        "text_source", F.when(has_main, "main").when(F.col("contents").isNotNull(), "paragraphs"),
    ).withColumn(
        "contents", F.when(has_main, F.col("contents")).otherwise(F.translate("contents", "\r\n", "  ")),
    ).drop("main_markup")


def latest_ok_fetch(pages: DataFrame, with_body: bool = True) -> DataFrame:
    """Per aggregator link: the latest status-200 fetch with a final URL.

    An aggregate with max_by keeps one candidate per link per map task before the
    shuffle, so links fetched many times do not concentrate rows in one task.
    """
    ok = pages.where((F.col("status") == 200) & F.col("final_url").isNotNull())
    fields = ["final_url", "fetched_at"] + (["body"] if with_body else [])
    best = F.max_by(F.struct(*fields), F.struct("fetched_at", "final_url"))
    return ok.groupBy("url").agg(best.alias("best")).select("url", "best.*")


def resolved_links(pages: DataFrame) -> DataFrame:
    """Each distinct aggregator link -> the URL its latest successful fetch reached
    (the link itself when none succeeded)."""
    ok = (F.col("status") == 200) & F.col("final_url").isNotNull()
    # One aggregate per link: rows that are not successful fetches have a null
    # ordering value and are skipped by max_by.
    best = pages.groupBy("url").agg(
        F.max_by("final_url", F.when(ok, F.struct("fetched_at", "final_url"))).alias("final_url"))
    return best.select(
        "url",
        F.coalesce("final_url", "url").alias("link"),
        F.col("final_url").isNotNull().alias("resolved"),
    )


def resume_harvest(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Feed item links still needing a page fetch: no status-200 fetch yet.

    A 200 fetch that landed on a consent page counts as done. attempts and
    last_attempt describe every fetch of the link so far.
    """
    links = entries.select("link").where(F.col("link").isNotNull()).distinct()
    # One pass over the fetches gives attempts, the last attempt and whether any
    # succeeded, so the fetch table is read and shuffled once.
    tried = pages.groupBy(F.col("url").alias("link")).agg(
        F.count(F.lit(1)).alias("attempts"), F.max("fetched_at").alias("last_attempt"),
        F.bool_or(F.coalesce(F.col("status") == 200, F.lit(False))).alias("done"))
    return (
        links.join(tried, "link", "left")
        .where(~F.coalesce(F.col("done"), F.lit(False)))
        .select("link", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_attempt")
    )


def host_of(url: Column) -> Column:
    """Lower-cased host, also of URLs with characters that strict URL parsers refuse."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    return F.lower(F.nullif(host, F.lit("")))


def fetch_failure_report(pages: DataFrame, consent_page: str = CONSENT_PAGE) -> DataFrame:
    """Page fetch outcomes per publisher host (final URL, else the requested URL)."""
    host = host_of(F.coalesce("final_url", "url"))
    consent = F.col("final_url") == consent_page
    return pages.groupBy(host.alias("host")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when((F.col("status") == 200) & ~F.coalesce(consent, F.lit(False)), 1)).alias("n_ok"),
        F.count(F.when(consent, 1)).alias("n_consent"),
        F.count(F.when(F.col("status") == 404, 1)).alias("n_not_found"),
        F.count(F.when(F.col("status").between(500, 599), 1)).alias("n_server_error"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("n_timeout"),
    )


def _hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def fetch_lateness(pages: DataFrame, published: DataFrame) -> DataFrame:
    """Every page fetch of a link with a known publication time, with lateness in hours."""
    return pages.join(published.withColumnRenamed("link", "url"), "url").withColumn(
        "lateness_hours", _hours_between(F.col("fetched_at"), F.col("published")))


def late_fetches(pages: DataFrame, published: DataFrame, days: int = 30) -> DataFrame:
    """Page fetches made more than ``days`` after their item's publication."""
    df = fetch_lateness(pages.select("url", "fetched_at"), published)
    return df.where(F.col("lateness_hours") > days * 24).select(
        "url", "fetched_at", "published", "lateness_hours")


def fetch_latency_quantiles(pages: DataFrame, published: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of hours from publication to successful
    fetch, per publisher host. percentile_approx returns observed values with a rank
    error of at most n / accuracy."""
    ok = pages.where(F.col("status") == 200).select("url", "final_url", "fetched_at")
    df = fetch_lateness(ok, published).withColumn("host", host_of(F.col("final_url")))
    q = F.percentile_approx("lateness_hours", [0.5, 0.95], accuracy)
    return df.groupBy("host").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "host", "n", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p95_hours"))


# Reference SQL (DuckDB) for the fetch reports.
FETCH_FAILURE_REPORT_SQL = """
SELECT lower(regexp_extract(coalesce(final_url, url), '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]+)', 1)) AS host,
  count(*) AS n_fetches,
  count(*) FILTER (WHERE status = 200 AND coalesce(final_url <> 'https://consent.aggr.example/', true)) AS n_ok,
  count(*) FILTER (WHERE final_url = 'https://consent.aggr.example/') AS n_consent,
  count(*) FILTER (WHERE status = 404) AS n_not_found,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_server_error,
  count(*) FILTER (WHERE status IS NULL) AS n_timeout
FROM page_responses GROUP BY 1
"""

RESOLVED_LINKS_SQL = """
WITH ok AS (
  SELECT url, final_url, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, final_url DESC) AS rn
  FROM page_responses WHERE status = 200 AND final_url IS NOT NULL)
SELECT u.url, coalesce(ok.final_url, u.url) AS link, ok.final_url IS NOT NULL AS resolved
FROM (SELECT DISTINCT url FROM page_responses) u LEFT JOIN ok ON ok.url = u.url AND ok.rn = 1
"""
