"""Episodes of a stream whose replies come late, twice or in pieces. Replies are made up for the test."""

import json
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from slidewatch.plans import jobs
from slidewatch.streaming import alerts
from slidewatch.streaming.keyed import read_keyed, run_update, stream_table

SCHEMA = "reply_id long, article_url string, requested_at timestamp, reply string, error string"


def reply(i, day, *districts, flag="yes", url=None):
    text = json.dumps({"landslide_report": flag, "locations": [{"district_name": d, "state_name": "Lekshi"} for d in districts]})
    return (i, url or f"u{i % 40}", datetime(2024, 1, 1) + timedelta(days=day), text, None)


def expected(rows):
    reports = {}
    for i, url, at, text, error in rows:
        found = json.loads(text)
        if error is None and found["landslide_report"] == "yes":
            for place in found["locations"]:
                if name := (place["district_name"] or "").replace("District", "").strip().upper():
                    reports.setdefault(name, set()).add((at, i, url))
    out = set()
    for name, own in reports.items():
        episode = []
        for report in sorted(own):
            if episode and report[0] - episode[-1][0] >= timedelta(days=3):
                out.add((name, episode[0][0], episode[-1][0], episode[0][1], len({u for *_, u in episode})))
                episode = []
            episode.append(report)
        out.add((name, episode[0][0], episode[-1][0], episode[0][1], len({u for *_, u in episode})))
    return out


def current(df):
    return {(r.district, r.first_at, r.last_at, r.first_reply_id, r.n_articles) for r in df.collect()}


def test_any_order_gives_the_same_episodes(spark, tmp_path):
    rng = random.Random(2)
    rows = [reply(i, rng.choice([rng.randrange(60), rng.random() * 60]), *rng.choices(["Kel", "kel District", "Zed", "", None], k=rng.randrange(3)), flag=rng.choice(["yes", "yes", "Yes"])) for i in range(150)]
    rng.shuffle(rows)
    land, table, checkpoint = (str(tmp_path / n) for n in ("land", "table", "checkpoint"))
    for part in range(5):  # each part comes after a restart
        spark.createDataFrame(rows[part * 30:part * 30 + 30], SCHEMA).coalesce(1).write.mode("append").parquet(land)
        run_update(alerts.district_alerts(stream_table(spark, land, spark.read.parquet(land).schema)), table, checkpoint)
        got = alerts.episodes(read_keyed(spark, table, alerts.ALERTS_KEYS, alerts.ALERTS_COLUMNS))
        assert current(got) == expected(rows[:part * 30 + 30])


def test_an_alert_is_given_once_when_an_episode_opens(spark, tmp_path):
    land, table, checkpoint = (str(tmp_path / n) for n in ("land", "table", "checkpoint"))
    opened = []
    # two episodes, then a report that joins them, then nothing new, then one before all others
    for rows in ([reply(1, 0, "Kel"), reply(2, 5, "Kel")], [reply(3, 2.5, "Kel")], [reply(4, 5, "Kel")], [reply(5, -9, "Kel")]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(land)
        run_update(alerts.district_alerts(stream_table(spark, land, spark.read.parquet(land).schema)), table, checkpoint)
        last = spark.read.parquet(table)
        last = last.where(F.col("_batch") == last.agg(F.max("_batch")).first()[0])
        opened.append(sorted(r.first_reply_id for r in alerts.episodes(last, "opened").collect()))
    assert opened == [[1, 2], [], [], [5]]


def test_streams_of_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "model_replies.parquet"))
    assert jobs.district_alert_stream(spark, str(tmp_path)).count() == 0
    single = tmp_path / "one-file"
    single.mkdir()
    spark.createDataFrame([], SCHEMA).toPandas().astype({"requested_at": "datetime64[us]"}).to_parquet(single / "model_replies.parquet")
    assert jobs.reply_stream_latest(spark, str(single)).count() == 0
