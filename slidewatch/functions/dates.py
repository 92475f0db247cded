"""Publication time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'Mon, 15 Jan 2024 08:00:00 GMT': weekday, day, English month, year, time, zone word.
# The weekday is not checked, the zone word is ignored and the time is taken as UTC.
PUBLISHED_PATTERN = (
    r"^[A-Za-z]{3}, (\d{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"(\d{4}) (\d{2}:\d{2}:\d{2}) [A-Za-z]+$"
)


def parse_published(c: Column) -> Column:
    """RFC-822 style publication text -> TIMESTAMP, null when it does not fit.

    Numeric offsets such as +0530 and impossible dates such as 30 Feb give null.
    Spark cannot parse 'EEE', so the weekday is matched by the pattern and dropped.
    """
    parts = F.concat_ws(
        " ",
        F.regexp_extract(c, PUBLISHED_PATTERN, 1),
        F.regexp_extract(c, PUBLISHED_PATTERN, 2),
        F.regexp_extract(c, PUBLISHED_PATTERN, 3),
        F.regexp_extract(c, PUBLISHED_PATTERN, 4),
    )
    return F.when(c.rlike(PUBLISHED_PATTERN), F.try_to_timestamp(F.concat(parts, F.lit(" +0000")), F.lit("d MMM yyyy HH:mm:ss Z")))


def utc_date(ts: Column) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def month_key(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp in UTC; null stays null."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def published_sql(col: str) -> str:
    """The same parse as ``parse_published``, as a DuckDB expression over ``col``."""
    p = PUBLISHED_PATTERN
    parts = " || ' ' || ".join(f"regexp_extract({col}, '{p}', {i})" for i in (1, 2, 3, 4))
    return (f"CASE WHEN regexp_full_match({col}, '{p}') "
            f"THEN try_strptime({parts}, '%d %b %Y %H:%M:%S') END")


PARSE_PUBLISHED_SQL = f"SELECT link, published, {published_sql('published')} AS date FROM articles"
