"""Strict JSON reading on top of Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, optionally with an exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def strict_json(c: Column) -> Column:
    """VARIANT of ``c`` when it is exactly one JSON value (surrounding JSON white space
    allowed), else null. An object that has a key twice has no one value for it, and counts
    as not valid.

    try_parse_json accepts trailing text, so the text is parsed inside '[...]': trailing
    values then make a longer array. Text that closes the bracket itself, such as
    '{}] and more', must also parse as the value of an object, which it can't.
    White space of any kind around the value is left out first.
    """
    c = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    wrapped = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    values = F.try_variant_get(wrapped, "$", "array<variant>")
    return F.when((F.array_size(values) == 1) & closed(c), F.try_variant_get(wrapped, "$[0]", "variant"))


def closed(c: Column) -> Column:
    """Whether the text is whole as the value of an object, with nothing after it."""
    return F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull()


def variant_kind(v: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean', 'null' or null for a VARIANT."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.rlike(_NUMERIC_TYPES), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def variant_string(v: Column, path: str) -> Column:
    """String at ``path`` only when the value there is a JSON string."""
    x = F.try_variant_get(v, path, "variant")
    return F.when(variant_kind(x) == "string", F.try_variant_get(x, "$", "string"))


def variant_number(v: Column, path: str) -> Column:
    """Number at ``path``, given as a JSON number or as a string holding one; else null."""
    return decimal_text(F.try_variant_get(v, path, "string"))


def decimal_text(c: Column) -> Column:
    """Text parsed as a decimal number after trimming; 'NA', '' and other text give null."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
