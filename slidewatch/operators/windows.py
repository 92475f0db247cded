"""Search date windows for every region.

Windows are generated per region row with ``explode(sequence(..))`` rather than a join,
so every region row gets the same windows and repeated region rows repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_COLUMNS = ("state", "window_no", "start_date", "end_date")


def _numbered(regions: DataFrame, n: int) -> DataFrame:
    if n < 0:
        raise ValueError("n must be >= 0")
    if n == 0:
        return regions.select("state", F.lit(0).alias("window_no")).where(F.lit(False))
    return regions.select("state", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("window_no"))


def monthly_windows(regions: DataFrame, year: int, month: int, n: int) -> DataFrame:
    """``n`` calendar months from ``year``-``month``: first to last day, across year
    ends and leap days."""
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    df = _numbered(regions, n).withColumn("start_date", F.add_months(first, F.col("window_no")))
    return df.withColumn("end_date", F.last_day("start_date")).select(*WINDOW_COLUMNS)


def weekly_windows(regions: DataFrame, year: int, month: int, n: int) -> DataFrame:
    """``n`` Monday-to-Sunday weeks from the first Monday on or after day 1 of the month."""
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    monday = F.next_day(F.date_sub(first, 1), "Mon")
    df = _numbered(regions, n).withColumn("start_date", F.date_add(monday, F.col("window_no") * 7))
    return df.withColumn("end_date", F.date_add("start_date", 6)).select(*WINDOW_COLUMNS)


def yearly_windows(regions: DataFrame, year: int, n: int) -> DataFrame:
    """``n`` whole years from ``year``: 1 January to 31 December."""
    df = _numbered(regions, n)
    y = F.lit(year) + F.col("window_no")
    return df.select(
        "state", "window_no",
        F.make_date(y, F.lit(1), F.lit(1)).alias("start_date"),
        F.make_date(y, F.lit(12), F.lit(31)).alias("end_date"),
    )


# Reference SQL (DuckDB) for the windows of the registered jobs' parameters.
WEEKLY_WINDOWS_2024_07_X4_SQL = """
WITH p AS (SELECT DATE '2024-07-01' + ((8 - isodow(DATE '2024-07-01')) % 7)::INTEGER AS monday)
SELECT r.state, g.i::INTEGER AS window_no, p.monday + 7 * g.i::INTEGER AS start_date,
       p.monday + 7 * g.i::INTEGER + 6 AS end_date
FROM regions r CROSS JOIN p CROSS JOIN range(4) g(i)
"""

MONTHLY_WINDOWS_2024_07_X2_SQL = """
SELECT r.state, g.i::INTEGER AS window_no, (DATE '2024-07-01' + INTERVAL (g.i) MONTH)::DATE AS start_date,
       last_day((DATE '2024-07-01' + INTERVAL (g.i) MONTH)::DATE) AS end_date
FROM regions r CROSS JOIN range(2) g(i)
"""

YEARLY_WINDOWS_2022_X3_SQL = """
SELECT r.state, g.i::INTEGER AS window_no, make_date(2022 + g.i::INTEGER, 1, 1) AS start_date,
       make_date(2022 + g.i::INTEGER, 12, 31) AS end_date
FROM regions r CROSS JOIN range(3) g(i)
"""
