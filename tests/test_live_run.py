"""A live run against made-up clients, and a second one over what the first archived."""

import json

from slidewatch.plans import live
from slidewatch.schemas import ARTICLE_SCHEMA
from test_records import PAGES, REPLIES, typed

FEED = ("<rss><channel><item><title>t</title><link>https://aggr/1</link></item><item><link>https://aggr/2</link></item></channel></rss>")
SEARCHES = "response_id long, request_url string, state string, window_start date, window_end date, fetched_at timestamp, status int, body string"
LOOKUPS = "reply_id long, query string, requested_at timestamp, status int, body string"


class Web:
    def get(self, request):
        if request == "https://aggr/2":
            raise TimeoutError("no answer")
        return {"status": 200, "final_url": request, "body": "<rss><channel></channel></rss>"}


class Model:
    def generate(self, prompt):
        assert "some text" in prompt
        return '{"landslide_report": "no", "locations": []}'


def test_each_open_request_is_sent_once_and_then_done(spark, tmp_path):
    record = {"landslide_report": "yes", "locations": [{"village_name/town_name": n, "state_name": "Lekshi", "location": at} for n, at in
                                                       (("Kelum", None), ("Kelum", None), ("Zed", None), ("Ome", "[]"))]}
    articles = [("https://aggr/9", "some text", None), ("https://p/a", "some text, longer", None), ("m", "some text", None), ("r", "x", record)]
    tables = {
        "regions": spark.createDataFrame([("LEKSHI", None)], "state string, language_code string"),
        "search_responses": spark.createDataFrame([(1, "https://other", "LEKSHI", None, None, None, 200, FEED)], SEARCHES),
        "page_responses": typed(spark, [("https://aggr/9", "https://p/a?utm_x=1", 200, "2024-01-01"), ("https://aggr/1", None, 503, "2024-01-01")], PAGES)
        .selectExpr("url", "final_url", "status", "fetched_at", "'' AS content_type", "'' AS body", "'' AS error"),
        "model_replies": typed(spark, [(1, "https://p/a", "2024-01-01", "not json", None), (2, "m", "2024-01-01", "{}", None)], REPLIES)
        .selectExpr("reply_id", "article_url", "'x' AS model", "requested_at", "reply", "error"),
        "articles": spark.createDataFrame([(u, "t", "p", "s", text, rec) for u, text, rec in articles], ARTICLE_SCHEMA),
        "geocode_replies": typed(spark, [(1, "Zed+Lekshi", "2024-01-01", 200, json.dumps({"items": []})), (2, "Kelum+Lekshi", "2024-01-01", 429, None)], LOOKUPS),
    }
    clients = dict.fromkeys(("search", "page", "geocoder"), Web) | {"model": Model}
    sent = [tuple(r) for r in live.live_run(tables, clients, str(tmp_path / "archive"), max_per_second=1000).collect()]
    searches = [r for r in sent if r[0] == "search"]
    assert len(searches) == 2 and all(r[2] == 0 and "lekshi" in r[1] for r in searches)
    assert sorted(r for r in sent if r[0] != "search") == [("geocoder", "Kelum+Lekshi", 1), ("model", "https://p/a", 1), ("page", "https://aggr/1", 1), ("page", "https://aggr/2", 0)]

    archived = {name: spark.read.parquet(str(tmp_path / "archive" / name)) for name in ("search_responses", "page_responses", "model_replies", "geocode_replies")}
    assert all(archived[name].columns == tables[name].columns for name in archived)
    assert {(r.url, r.status, r.error) for r in archived["page_responses"].collect()} == {("https://aggr/1", 200, None), ("https://aggr/2", None, "TimeoutError: no answer")}
    # only the request that failed is still open
    again = live.open_requests(tables | {name: tables[name].unionByName(rows) for name, rows in archived.items()})
    assert [(r.service, r.request, r.attempts) for r in again.collect()] == [("page", "https://aggr/2", 1)]
