"""Decoding of HTML character references. Texts are made up for the test."""

import html
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from slidewatch.functions import text
from slidewatch.operators import pages


def test_as_the_standard_library_decodes(spark):
    rng = random.Random(3)
    parts = ["&", "&amp;", "&amp", "&lt;", "&notit;", "&copy", "&#39;", "&#x1F600", "&#0;", "&#xD800;", "&#128;", "&Tab;", "&nosuch;", ";", "#", "a", " ", "\n", "é😀", "\0", "&" + "q" * 40 + ";"]
    texts = ["", None, "plain", "&amp;amp;lt;"] + ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(text.unescape_html(F.col("t"))).collect()]
    assert got == [t if t is None else html.unescape(t) for t in texts]


@pytest.mark.parametrize("job", [pages.main_text, pages.paragraph_text])
def test_long_pages_do_not_pass_through_python(spark, monkeypatch, job):
    def short_only(s: pd.Series) -> pd.Series:
        assert s.str.len().max() < 100
        return text._decoded_references(s)

    monkeypatch.setattr(text, "_references", F.pandas_udf(short_only, "array<string>"))
    words = "mud and stones " * 1000
    page = spark.createDataFrame([("u", 200, f"<body><p>A &amp; B {words}&copy;</p></body>")], "url string, status int, body string").withColumn("fetched_at", F.current_timestamp())
    assert job(page).first().text.strip() == f"A & B {words}©"
