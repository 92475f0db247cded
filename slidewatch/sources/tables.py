"""Table readers. Every reader takes its location as an argument."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewatch.functions.json import decimal_text
from slidewatch.schemas import ARTICLE_SCHEMA

TABLES = (
    "regions", "postal_offices", "search_responses", "page_responses", "model_replies",
    "articles", "geocode_replies", "poi_replies", "retractions",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<base_dir>/<name>.parquet``; Catalyst prunes columns and
    pushes filters into the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def region_list(regions: DataFrame) -> DataFrame:
    """The region list as the harvest uses it: name and language, as stored.

    The blank unnamed column of the source CSV is dropped; repeated rows are kept.
    """
    return regions.select("state", "language_code")


def read_regions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The region CSV (header 'State,,Language Code'); the blank header cell arrives
    as ``_c1`` and is dropped."""
    df = spark.read.option("header", True).csv(path)
    cols = {c.lower().strip(): c for c in df.columns}
    return df.select(
        F.col(f"`{cols['state']}`").alias("state"),
        F.col(f"`{cols['language code']}`").alias("language_code")
        if "language code" in cols else F.lit(None).cast("string").alias("language_code"),
    )


def load_gazetteer(postal: DataFrame) -> DataFrame:
    """Postal gazetteer with text kept as text and coordinates typed where they parse.

    'NA' and '' stay as text in the name and pincode columns; latitude and longitude
    become DOUBLE after trimming, null when they are not a decimal number.
    """
    return postal.select(
        "office_id", "office_name", "district", "state_name", "pincode",
        decimal_text(F.col("latitude")).alias("lat"),
        decimal_text(F.col("longitude")).alias("lon"),
    )


def read_gazetteer_csv(spark: SparkSession, path: str, columns: dict | None = None) -> DataFrame:
    """A gazetteer CSV read as text with no NA detection, renamed to our columns.

    ``columns`` maps source header -> our name; the default fits the postal file
    (OfficeName, Pincode, District, StateName, Latitude, Longitude). When the file has no ids,
    ``office_id`` is a hash of the row and of its number among equal rows, the same in every scan.
    """
    mapping = columns or {
        "OfficeName": "office_name", "Pincode": "pincode", "District": "district",
        "StateName": "state_name", "Latitude": "latitude", "Longitude": "longitude",
    }
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    present = [c for c in mapping if c in raw.columns]
    df = raw.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(mapping[c]) for c in present])
    for need in ("office_name", "pincode", "district", "state_name", "latitude", "longitude"):
        if need not in df.columns:
            df = df.withColumn(need, F.lit(""))
    if "office_id" not in df.columns:
        counted = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        numbered = counted.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_nth"))
        df = numbered.select(*df.columns, F.xxhash64(*df.columns, "_nth").alias("office_id"))
    return df


def read_article_file(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """An article stage file: a JSON array (``fmt='json'``, multi-line), JSON Lines
    (``'jsonl'``) or Parquet, read with the declared article schema."""
    if fmt == "parquet":
        return spark.read.schema(ARTICLE_SCHEMA).parquet(path)
    reader = spark.read.schema(ARTICLE_SCHEMA)
    if fmt == "json":
        reader = reader.option("multiLine", True)
    return reader.json(path)


# Reference SQL (DuckDB) for the readers.
REGION_LIST_SQL = "SELECT state, language_code FROM regions"

LOAD_GAZETTEER_SQL = """
SELECT office_id, office_name, district, state_name, pincode,
  CASE WHEN regexp_full_match(trim(latitude), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
       THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
  CASE WHEN regexp_full_match(trim(longitude), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
       THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
FROM postal_offices
"""
