from pyspark.sql import functions as F

from slidewatch.operators.feeds import (
    feed_channels, feed_coverage, feed_entries, feed_overlap, first_published, validate_search_responses,
)
from slidewatch.operators.pages import (
    fetch_latency_quantiles, late_fetches, main_text_of, paragraph_text, paragraph_text_of, resolved_links,
    resume_harvest,
)

RSS = ('<?xml version="1.0"?><rss version="2.0"><channel><title>T &amp;amp; U</title><link>L</link>'
       '<description>D</description>'
       '<item><title> A - Pub </title><link>https://a.example/1</link><pubDate>Mon, 15 Jan 2024 08:00:00 GMT</pubDate>'
       '<description><![CDATA[<b>x</b> &amp;]]></description></item>'
       '<item><title>B</title><link>https://a.example/1</link></item>'
       '</channel></rss>')
EMPTY = '<rss version="2.0"><channel><title>none</title></channel></rss>'


def responses(spark):
    url = "https://n.example/rss/search?q=x+after%3A2024-01-01+before%3A2024-01-31&hl=en"
    rows = [
        (1, url, 200, RSS, "2024-01-01", "2024-01-31"),
        (2, url, 200, EMPTY, "2024-01-01", "2024-01-31"),
        (3, url, 429, "<html><body>Too many requests</body></html>", "2024-01-01", "2024-01-31"),
        (4, url, 200, "<html><body>x</body></html>", "2024-01-01", "2024-01-31"),
        (5, url, 200, "<rss><channel><title>cut", "2024-01-01", "2024-01-31"),
        (6, url, 200, None, "2024-01-01", "2024-01-31"),
        (7, url, 200, EMPTY, "2024-02-01", "2024-02-29"),
    ]
    return spark.createDataFrame(rows, "response_id long, request_url string, status int, body string, "
                                       "ws string, we string").select(
        "response_id", "request_url", "status", "body", F.to_date("ws").alias("window_start"),
        F.to_date("we").alias("window_end"))


def test_entries_keep_text_and_duplicates(spark):
    e = feed_entries(responses(spark)).orderBy("response_id", "entry_pos").collect()
    assert [(r.response_id, r.entry_pos) for r in e] == [(1, 0), (1, 1)]
    assert e[0].title == " A - Pub " and e[0].summary == "<b>x</b> &amp;" and e[1].published is None
    assert e[0].link == e[1].link


def test_channels_include_empty_feeds(spark):
    c = {r.response_id: (r.title, r.n_items) for r in feed_channels(responses(spark)).collect()}
    assert c == {1: ("T &amp; U", 2), 2: ("none", 0), 7: ("none", 0)}


def test_validation_checks(spark):
    got = {r.response_id: (r.check, r.n_items) for r in validate_search_responses(responses(spark)).collect()}
    assert got == {1: ("ok", 2), 2: ("ok", 0), 3: ("http_error", None), 4: ("not_rss", None),
                   5: ("not_rss", None), 6: ("no_body", None), 7: ("window_mismatch", 0)}


def texts(spark, fn, html):
    return spark.createDataFrame([(h,) for h in html], "h string").select(fn(F.col("h"))).collect()


def test_paragraph_text_rules(spark):
    html = [
        "<p>a\nb</p><p><b>c</b></p>",
        "<div>no paragraphs</div>",
        "<head><script>var s='</p>';</script></head><body><P class=x>one<p>two</div>three</body>",
        "<p>&amp;amp;&nbsp;x</p><!-- <p>hidden</p> --><style>p{}</style>",
        "<pre>not a paragraph</pre><p>",
    ]
    got = [r[0] for r in texts(spark, paragraph_text_of, html)]
    assert got == [" a b c", "", " one two", " &amp;\xa0x", " "]


def test_paragraph_counts(spark):
    pages = spark.createDataFrame(
        [("u", "2024-01-01 00:00:00", 200, "<p>a</p><p></p>"), ("v", "2024-01-01 00:00:00", 404, "<p>x</p>")],
        "url string, t string, status int, body string").withColumn("fetched_at", F.to_timestamp("t"))
    got = [(r.url, r.text, r.n_paragraphs) for r in paragraph_text(pages).collect()]
    assert got == [("u", " a ", 2)]


def test_main_text_drops_boilerplate(spark):
    words = " ".join(["word"] * 12)
    html = [
        f"<body><nav><a href='/'>Home</a> {words}</nav><article><h1>T</h1><p>{words} &amp; more</p>"
        f"<p><a href='x'>{words}</a></p></article><footer>{words}</footer></body>",
        "<body><nav>menu</nav></body>", "<body><nav>menu</nav><p>short</p></body>",
    ]
    got = [r[0] for r in texts(spark, main_text_of, html)]
    assert got == [f"{words} & more", None, "short"]


def test_main_text_keeps_all_articles_and_what_follows_a_nested_one(spark):
    html = ["<body><nav>Menu</nav><article><p>One<article>Two</article><p>Three</article>between<ARTICLE class=x>Four</ARTICLE>after</body>",
            "<main>One<main>Two</main></main></main>out<main>Three", "</article><article/>One<articles>Two", "<body>One</body><body>Two"]
    assert [r[0] for r in texts(spark, main_text_of, html)] == ["One\nTwo\nThree\nFour", "One\nTwo\nThree", "OneTwo", "One\nTwo"]


def test_links_and_resume(spark):
    pages = spark.createDataFrame([
        ("a", "https://p.example/1?utm_source=x", 200, "2024-01-02 00:00:00"),
        ("a", "https://p.example/old", 200, "2024-01-01 00:00:00"),
        ("b", None, None, "2024-01-03 00:00:00"),
        ("b", "https://p.example/2", 404, "2024-01-04 00:00:00"),
        ("c", "https://consent.aggr.example/", 200, "2024-01-01 00:00:00"),
    ], "url string, final_url string, status int, t string").withColumn("fetched_at", F.to_timestamp("t"))
    got = {r.url: (r.link, r.resolved) for r in resolved_links(pages).collect()}
    assert got == {"a": ("https://p.example/1?utm_source=x", True), "b": ("b", False),
                   "c": ("https://consent.aggr.example/", True)}
    entries = spark.createDataFrame([("a",), ("b",), ("d",), ("b",)], "link string")
    pend = {r.link: (r.attempts, r.last_attempt is not None) for r in resume_harvest(entries, pages).collect()}
    assert pend == {"b": (2, True), "d": (0, False)}


def rss(*links):
    items = "".join(f"<item><title>t</title>{'' if l is None else f'<link>{l}</link>'}</item>" for l in links)
    return f'<?xml version="1.0"?><rss version="2.0"><channel><title>c</title>{items}</channel></rss>'


def test_feed_overlap_counts_latest_feed_per_search(spark):
    # Made-up search fetches: search q1 fetched twice (only the later one counts), q2 and
    # q3 share one link, q4's body is not XML, q5 has an item without a link.
    rows = [
        (1, "q1", "A", "2024-07-01", "2024-07-01 00:00:00", 200, rss("x", "gone")),
        (2, "q1", "A", "2024-07-01", "2024-07-02 00:00:00", 200, rss("x", "y", "y")),
        (3, "q2", "A", "2024-08-01", "2024-08-01 00:00:00", 200, rss("y", "z")),
        (4, "q3", "B", "2024-07-01", "2024-07-01 00:00:00", 200, rss("z")),
        (5, "q4", "B", "2024-07-01", "2024-07-03 00:00:00", 200, "<html>blocked</html>"),
        (6, "q5", "C", "2024-07-01", "2024-07-01 00:00:00", 200, rss(None, "w")),
    ]
    df = spark.createDataFrame(rows, "response_id long, request_url string, state string, ws string, "
                                     "fa string, status int, body string").select(
        "response_id", "request_url", "state", F.to_date("ws").alias("window_start"),
        F.to_timestamp("fa").alias("fetched_at"), "status", "body")
    got = {(r.state, str(r.window_start)): (r.n_items, r.n_links, r.n_shared, r.share_shared)
           for r in feed_overlap(df).collect()}
    assert got == {
        ("A", "2024-07-01"): (3, 2, 1, 0.5),
        ("A", "2024-08-01"): (2, 2, 2, 1.0),
        ("B", "2024-07-01"): (1, 1, 1, 1.0),
        ("C", "2024-07-01"): (2, 1, 0, 0.0),
    }


def test_feed_coverage_counts_fetches_items_and_links(spark):
    df = responses(spark).withColumn("state", F.lit("A")).withColumn(
        "fetched_at", F.timestamp_seconds(F.col("response_id") * 3600))
    got = {(r.state, str(r.window_start)): (r.n_fetches, r.n_ok, r.n_items, r.n_links)
           for r in feed_coverage(df).collect()}
    # January: six fetches, two parse (the later one is empty), one distinct link.
    assert got == {("A", "2024-01-01"): (6, 2, 0, 1), ("A", "2024-02-01"): (1, 1, 0, 0)}


def test_late_fetches_measure_from_first_publication(spark):
    published = first_published(feed_entries(responses(spark)))
    pages = spark.createDataFrame([
        ("https://a.example/1", "2024-03-01 00:00:00"), ("https://a.example/1", "2024-01-20 00:00:00"),
        ("https://a.example/1", "2024-03-01 00:00:00"), ("https://other.example/", "2025-01-01 00:00:00"),
    ], "url string, t string").select("url", F.to_timestamp("t").alias("fetched_at"))
    got = sorted((r.url, str(r.fetched_at), r.lateness_hours) for r in late_fetches(pages, published, 30).collect())
    assert got == [("https://a.example/1", "2024-03-01 00:00:00", 1096.0)] * 2


def test_latency_quantiles_are_observed_values_at_the_exact_rank(spark):
    published = spark.createDataFrame([("https://a.example/1", "2024-01-15 08:00:00"),
                                       ("https://a.example/2", "2024-01-15 08:00:00")],
                                      "link string, t string").select("link", F.to_timestamp("t").alias("published"))
    rows = [("https://a.example/1", "https://news.example/x", 200, h) for h in range(1, 11)]
    rows += [("https://a.example/1", "https://news.example/x", 404, 500),
             ("https://a.example/2", "https://Other.Example/y?utm_source=z", 200, -2)]
    pages = spark.createDataFrame(rows, "url string, final_url string, status int, h int").select(
        "url", "final_url", "status",
        (F.to_timestamp(F.lit("2024-01-15 08:00:00")) + F.make_interval(hours=F.col("h"))).alias("fetched_at"))
    got = {r.host: (r.n, r.p50_hours, r.p95_hours) for r in fetch_latency_quantiles(pages, published).collect()}
    # Ranks ceil(0.5 * 10) = 5 and ceil(0.95 * 10) = 10 of the hours 1..10.
    assert got == {"news.example": (10, 5.0, 10.0), "other.example": (1, -2.0, -2.0)}
