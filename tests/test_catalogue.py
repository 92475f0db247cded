"""Catalogue, name check and source reports. Articles, names and numbers are made up for the test."""

from datetime import date

from pyspark.sql import functions as F

from slidewatch.functions.text import occurs_in
from slidewatch.operators.incidents import incident_catalogue, stated_date, stated_number
from slidewatch.operators.mentions import unsupported_names
from slidewatch.schemas import ARTICLE_SCHEMA


def articles_of(spark, rows):
    """``rows``: link, day of January 2024, contents, flag, source and mentions."""
    return spark.createDataFrame([(link, "t", f"Mon, {day:02} Jan 2024 08:00:00 GMT", "s", text, flag and {"landslide_report": flag, "source_name": source, "locations": places})
                                  for link, day, text, flag, source, places in rows], ARTICLE_SCHEMA)


def test_stated_dates_and_numbers(spark):
    dates = {" 02 June 2024 ": date(2024, 6, 2), "2 JUNE 2024": date(2024, 6, 2), "31 June 2024": None, "on 2 June 2024": None, "2 Jun 2024": None, "": None, None: None}
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "i int, t string").orderBy("i")
    assert [r[0] for r in df.select(stated_date(F.col("t"))).collect()] == list(dates.values())
    texts = {"3 dead, later 12 Dead": 12, "1,200 dead": 1200, "2.5 dead": None, "5 people dead": None, "7 deadly": None, "dead": None, None: None, "9" * 30 + " dead": None}
    df = spark.createDataFrame([(i, d) for i, d in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in df.select(stated_number(F.col("t"), "dead")).collect()] == list(texts.values())


def test_an_incident_gathers_what_its_mentions_say(spark):
    def place(lat, state=None, day=None, hurt=None):
        return {"location": f"[{lat}, 90]", "state_name": state, "date": day, "casualty_description": hurt}

    rows = [("a", 1, "x", "yes", " Post ", [place(10, "zed", "03 June 2024", "2 dead, 5 injured"), place(20, "Far")]),
            ("b", 3, "x", "no", "Times", [place(10.01, " Lek  shi", "02 June 2024", "4 dead"), {"location": "[]", "casualty_description": "99 dead"}]),
            ("c", 5, "x", "yes", "Post", [place(10.02, "", "soon", "3 injured")]), ("d", 20, "x", "yes", "", [place(10, None)])]
    got = {r.anchor_url + str(r.anchor_lat): tuple(r)[4:] for r in incident_catalogue(articles_of(spark, rows + rows)).collect()}
    assert got == {"a10.0": (["LEK SHI", "ZED"], date(2024, 6, 2), 4, 5, 2), "a20.0": (["FAR"], None, None, None, 1), "d10.0": ([], None, None, None, 0)}


def test_names_occur_only_as_a_whole(spark):
    text = "slide near kelum, two hurt. são-jé \\e(x). कि naïve2"
    names = {"kelum": True, "kel": False, "elum": False, "near kelum": True, "são-jé": True, "sao-jé": False, "sã": False, "\\e(x)": True, "(x)": False, "क": False, "naïve": False, "two hurt.": True, ".": True}
    df = spark.createDataFrame([(i, n, text) for i, n in enumerate(names)], "i int, n string, t string").orderBy("i")
    assert dict(zip(names, [r[0] for r in df.select(occurs_in(F.col("n"), F.col("t"))).collect()])) == names
    # a mark of the other normal form counts as a letter's neighbour, and \\E is no end of a name
    df = spark.createDataFrame([("jose", "josé b"), ("a\\Eb", "x a\\Eb y"), ("a\\Eb", "x ab y")], "n string, t string")
    assert [r[0] for r in df.select(occurs_in(F.col("n"), F.col("t"))).collect()] == [False, True, False]


def test_names_that_the_text_lacks(spark):
    places = [{"nearby": "Kel", "village_name/town_name": "Kelum Village", "area_name": "near", "district_name": "New  Zed", "state_name": None}, None, {"state_name": " MIRGOR "}]
    rows = [("a", 1, "Slide near Kelum, New Zed", "yes", "", places), ("b", 1, " ", "yes", "", places), ("c", 1, None, "yes", "", places), ("d", 1, "x", "Yes", "", places)]
    got = sorted(tuple(r) for r in unsupported_names(articles_of(spark, rows + rows[:1])).collect())
    assert got == [("a", 0, "nearby", "Kel")] * 2 + [("a", 2, "state_name", " MIRGOR ")] * 2
