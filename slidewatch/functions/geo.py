"""Coordinate expressions: stored location parsing and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slidewatch.functions.json import closed, decimal_text
from slidewatch.schemas import EARTH_RADIUS_M


def parsed_location(location: Column) -> Column:
    """The stored location text parsed as JSON inside '[...]'; see ``location_parts``.
    Computed once per mention, where the mentions are exploded."""
    return F.when(closed(location), F.try_parse_json(F.concat(F.lit("["), location, F.lit("]"))))


def location_parts(location: Column, parsed: Column) -> tuple[Column, Column, Column]:
    """(form, lat, lon) of a stored location, given ``parsed_location`` of it.

    form is null for a null location, 'list' for a JSON array ``[lat, lon]``, 'object'
    for ``{"lat": .., "lon": ..}`` and 'invalid' otherwise (including text that is not
    exactly one JSON value). A part is a JSON number, or a string holding a decimal
    number after trimming; anything else (including '') is null.

    An array path finds nothing in an object and a key path nothing in an array, so
    one ``coalesce`` reads the part of either form. Reading it as text gives a number's
    digits or a string's content, and one decimal test covers both; booleans, nulls,
    nested values and blank text fail it.
    """
    single = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    v = F.when(single, F.try_variant_get(parsed, "$[0]", "variant"))
    kind = F.schema_of_variant(v)
    form = (
        F.when(location.isNull(), F.lit(None))
        .when(kind.startswith("ARRAY"), F.lit("list"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("invalid"))
    )

    def part(index: int, key: str) -> Column:
        return decimal_text(F.coalesce(F.try_variant_get(v, f"$[{index}]", "string"),
                                       F.try_variant_get(v, f"$.{key}", "string")))

    return form, part(0, "lat"), part(1, "lon")


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def usable(c: Column) -> Column:
    """A coordinate part that is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
