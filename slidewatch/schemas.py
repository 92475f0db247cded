"""Declared schemas and the fixed vocabularies of the workload."""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen keys the extraction template asks for in each place mention, in template order.
MENTION_KEYS = (
    "nearby",
    "road_name",
    "village/town",
    "village_name/town_name",
    "area_name",
    "district_name",
    "state_name",
    "landslide_type",
    "casualty_description",
    "landslide_size",
    "triggering_factor",
    "infrastructural_damage",
    "date",
    "time",
)

# Stored key -> plain column name used in our outputs.
PLAIN_NAMES = {"village/town": "place_kind", "village_name/town_name": "place"}

# Mention fields whose generic place words are deleted before matching and geocoding.
CLEANED_KEYS = ("nearby", "village_name/town_name", "area_name", "district_name", "state_name")

# Generic place words deleted (whole word, any case) from mention names.
GENERIC_PLACE_WORDS = (
    "village", "hamlet", "settlement",
    "town", "city", "municipality",
    "locality", "neighborhood", "neighbourhood", "vicinity", "community",
    "area", "region", "zone", "district", "near",
)

LOCATION_STRUCT = T.StructType(
    [T.StructField(k, T.StringType()) for k in MENTION_KEYS]
    + [T.StructField("pincode", T.StringType()), T.StructField("location", T.StringType())]
)

RECORD_STRUCT = T.StructType(
    [
        T.StructField("landslide_report", T.StringType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("locations", T.ArrayType(LOCATION_STRUCT)),
    ]
)

ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("published", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("contents", T.StringType()),
        T.StructField("landslide_record", RECORD_STRUCT),
    ]
)

# RSS 2.0 as read by from_xml: the root <rss> element is the row.
RSS_SCHEMA = (
    "channel STRUCT<title STRING, link STRING, description STRING, "
    "item ARRAY<STRUCT<title STRING, link STRING, pubDate STRING, description STRING>>>, "
    "_corrupt_record STRING"
)

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("state", T.StringType()),
    ]
)

# Mean earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8

# The consent interstitial that some aggregator redirects land on.
CONSENT_PAGE = "https://consent.aggr.example/"
