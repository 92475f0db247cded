from datetime import date, timedelta

from pyspark.sql import functions as F

from slidewatch.operators.search import missing_searches, search_phrase, search_requests
from slidewatch.operators.windows import monthly_windows, weekly_windows, yearly_windows
from slidewatch.sources.tables import read_regions_csv, region_list


def regions(spark):
    return spark.createDataFrame([("JAMMU AND KASHMIR", "en"), ("NAGALAND", None), ("NAGALAND", None)],
                                 "state string, language_code string")


def test_weekly_starts_on_monday(spark):
    w = weekly_windows(regions(spark), 2024, 1, 3).where(F.col("state") == "JAMMU AND KASHMIR").orderBy("window_no").collect()
    assert (w[0].start_date, w[0].end_date) == (date(2024, 1, 1), date(2024, 1, 7))
    w2 = weekly_windows(regions(spark), 2024, 2, 1).collect()[0]
    assert (w2.start_date, w2.end_date) == (date(2024, 2, 5), date(2024, 2, 11))
    for a, b in zip(w, w[1:]):
        assert b.start_date == a.end_date + timedelta(days=1)
        assert b.start_date.weekday() == 0


def test_monthly_across_year_end_and_leap_day(spark):
    w = monthly_windows(regions(spark), 2023, 12, 3).where(F.col("state") == "NAGALAND").collect()
    assert len(w) == 6
    ends = sorted({(r.window_no, r.start_date, r.end_date) for r in w})
    assert ends == [(0, date(2023, 12, 1), date(2023, 12, 31)), (1, date(2024, 1, 1), date(2024, 1, 31)),
                    (2, date(2024, 2, 1), date(2024, 2, 29))]


def test_zero_windows(spark):
    for df in (weekly_windows(regions(spark), 2024, 1, 0), monthly_windows(regions(spark), 2024, 1, 0),
               yearly_windows(regions(spark), 2024, 0)):
        assert df.count() == 0


def test_yearly(spark):
    w = yearly_windows(regions(spark), 2022, 2).where("state = 'NAGALAND'").collect()
    assert len(w) == 4 and {(r.start_date, r.end_date) for r in w} == {
        (date(2022, 1, 1), date(2022, 12, 31)), (date(2023, 1, 1), date(2023, 12, 31))}


def test_phrase_and_url(spark):
    df = spark.createDataFrame([("JAMMU AND KASHMIR",), ("NAGALAND",), ("ASSAM",), ("TIRDREBEN ",)], "state string")
    assert [r[0] for r in df.select(search_phrase(F.col("state"))).collect()] == [
        "jammu kashmir landslide reports", "nagaland landslide reports", "assam landslide reports",
        "tirdreben landslide reports"]
    req = search_requests(df.where("state = 'ASSAM'").withColumn("language_code", F.lit("en")), 2024, 1, 1).first()
    assert req.url.endswith("?q=assam+landslide+reports+after%3A2024-01-01+before%3A2024-01-31&hl=en&gl=IN&ceid=IN%3Aen")


def test_missing_searches(spark):
    planned = search_requests(regions(spark), 2024, 7, 1)
    urls = sorted({r.url for r in planned.collect()})
    responses = spark.createDataFrame(
        [(urls[0], 200), (urls[1], 503), (urls[1], 429)], "request_url string, status int")
    got = {r.url: r.attempts for r in missing_searches(planned, responses).collect()}
    assert got == {urls[1]: 2}


def test_region_csv(spark, scratch):
    path = f"{scratch}/states.csv"
    with open(path, "w") as f:
        f.write("State,,Language Code\nARUNACHAL PRADESH,,en\nASSAM,,\n")
    got = [tuple(r) for r in region_list(read_regions_csv(spark, path)).collect()]
    assert got == [("ARUNACHAL PRADESH", "en"), ("ASSAM", None)]
