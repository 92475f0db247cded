from datetime import datetime

import pytest
from pyspark.sql import functions as F

from slidewatch.functions.dates import parse_published
from slidewatch.functions.text import (
    clean_place, form_encode, repair_mojibake, strip_ascii_punct, unescape_html,
)


def one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_place_words(spark):
    got = one(spark, clean_place, ["Near Haflong Town", "Township", "City-side", "Village",
                                   "  near  Kelumpur\tTOWN ", "District", None])
    assert got == ["Haflong", "Township", "-side", "", "Kelumpur", "", None]


def test_clean_place_is_idempotent(spark):
    vals = ["Near Near Town Village x", "area-region zone", "Nearby vicinity of  city", "Kelum Bazar Area"]
    once = one(spark, clean_place, vals)
    twice = one(spark, clean_place, once)
    assert once == twice


def test_strip_punctuation(spark):
    assert one(spark, strip_ascii_punct, ["S.O (a)_$+’", "Haflong B.O"]) == ["SO a’", "Haflong BO"]


def test_form_encode(spark):
    got = one(spark, form_encode, ["assam landslide reports after:2024-01-01 before:2024-01-31", "a~b*c é"])
    assert got == ["assam+landslide+reports+after%3A2024-01-01+before%3A2024-01-31", "a~b%2Ac+%C3%A9"]


def test_unescape_once(spark):
    got = one(spark, unescape_html, ["A &amp;amp; B", "x&nbsp;y", "&#8217;&#x41;", "<a>&copy</a>", None])
    assert got == ["A &amp; B", "x y", "’A", "<a>©</a>", None]


def test_repair_mojibake(spark):
    df = spark.createDataFrame([("cafÃ©",), ("café",), ("it’s",), ("plain",), ("éé",), (None,)], "t string")
    got = [tuple(r) for r in df.select(repair_mojibake(F.col("t")).alias("r")).select("r.text", "r.repaired").collect()]
    assert got == [("café", True), ("café", False), ("it’s", False), ("plain", False),
                   ("éé", False), (None, False)]


@pytest.mark.parametrize("text,expected", [
    ("Mon, 15 Jan 2024 08:00:00 GMT", datetime(2024, 1, 15, 8, 0, 0)),
    ("Fri, 5 Jan 2024 08:00:00 UTC", datetime(2024, 1, 5, 8, 0, 0)),
    ("Fri, 30 Feb 2024 08:00:00 UTC", None),
    ("Fri, 5 Jan 2024 08:00:00 +0530", None),
    ("Fri, 5 jan 2024 08:00:00 UTC", None),
    ("5 Jan 2024 08:00:00 UTC", None),
    (None, None),
])
def test_parse_published(spark, text, expected):
    assert one(spark, parse_published, [text]) == [expected]
