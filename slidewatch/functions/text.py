"""Text cleaning expressions, JVM-side except for HTML entity decoding."""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slidewatch.schemas import GENERIC_PLACE_WORDS

# Runs of Unicode white space; Java's (?U)\s misses the separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

#: What a name can't have next to it where it stands as a whole: letters, marks and digits.
WORD_PART = r"[\p{L}\p{M}\p{Nd}]"

GENERIC_WORDS_PATTERN = r"(?iU)\b(?:" + "|".join(GENERIC_PLACE_WORDS) + r")\b"


def collapse_ws(c: Column) -> Column:
    """Replace each run of Unicode white space by one space, then trim."""
    return F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))


def strip_ws(c: Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def occurs_in(name: Column, text: Column) -> Column:
    """Whether ``name`` stands in ``text`` as a whole. Both are compared as they are, accents and
    punctuation included. The name is looked for first, and only then what is next to it."""
    quoted = F.concat(F.lit("\\Q"), F.replace(name, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return F.rlike(text, F.concat(quoted, F.lit(f"(?<!{WORD_PART}"), quoted, F.lit(f")(?!{WORD_PART})")))


def clean_place(c: Column, pattern: str = GENERIC_WORDS_PATTERN) -> Column:
    """Delete generic place words (whole word, any case), collapse white space, trim.

    Word characters are Unicode letters, digits and underscore, so 'Township' keeps
    its 'Town' and 'City-side' becomes '-side'. Cleaning is idempotent.
    """
    return collapse_ws(F.regexp_replace(c, pattern, ""))


def words_pattern(words) -> str:
    """Whole-word, case-insensitive alternation over ``words``."""
    return r"(?iU)\b(?:" + "|".join(words) + r")\b"


def strip_ascii_punct(c: Column) -> Column:
    """Delete the 32 ASCII punctuation characters; nothing is inserted.

    Without (?U), Java's \\p{Punct} is exactly the ASCII set, so non-ASCII quotes stay.
    """
    return F.regexp_replace(c, r"\p{Punct}", "")


def form_encode(c: Column) -> Column:
    """application/x-www-form-urlencoded encoding of UTF-8 text.

    Keeps letters, digits and '_.-~', turns spaces into '+', and %XX-escapes every
    other byte. Spark's url_encode escapes '~' and keeps '*', so both are fixed up.
    """
    return F.replace(F.replace(F.url_encode(c), F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


#: What ``html.unescape`` takes for a character reference; none can hold another '&'.
REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"


@lru_cache(10_000)
def _decoded(reference: str) -> str:
    return html.unescape(reference)


def _decoded_references(s: pd.Series) -> pd.Series:
    references = re.compile(REFERENCE)
    return s.map(lambda x: [_decoded(r) for r in references.findall(x)] if isinstance(x, str) else None)


_references = F.pandas_udf(_decoded_references, T.ArrayType(T.StringType()))


def unescape_html(c: Column) -> Column:
    """Decode HTML character references once (named HTML5, decimal, hexadecimal).

    '&amp;amp;' becomes '&amp;'; tags stay as text. The HTML5 reference table lives in
    Python's standard library, so a pandas UDF decodes the references; the text around them
    stays in the JVM, so that Python's memory doesn't grow with the length of texts.
    ``c`` is read twice: where it is costly, make it a column first.
    """
    found = F.array_join(F.regexp_extract_all(c, F.lit(REFERENCE), F.lit(0)), "")
    pieces = F.zip_with(F.split(c, REFERENCE), _references(found), lambda text, decoded: F.concat(text, F.coalesce(decoded, F.lit(""))))
    return F.array_join(pieces, "")


def unescape_html_or_null(c: Column) -> Column:
    """``unescape_html``, with '' returned as null."""
    return F.nullif(unescape_html(c), F.lit(""))


LATIN1_ONLY = r"^[\x00-\xff]*[\x80-\xff][\x00-\xff]*$"


def repair_mojibake(c: Column) -> Column:
    """Struct(text, repaired): undo UTF-8 text that was decoded as Latin-1.

    Applies only when every character is at most U+00FF, at least one is above
    U+007F, and the Latin-1 bytes form valid UTF-8. Otherwise the text is unchanged.
    """
    candidate = F.when(
        c.rlike(LATIN1_ONLY),
        F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string")),
    )
    return F.struct(
        F.coalesce(candidate, c).alias("text"),
        (candidate.isNotNull() & c.isNotNull()).alias("repaired"),
    )


def blank_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def region_key(c: Column) -> Column:
    """Upper-cased, trimmed, white-space-collapsed region name; null and '' become ''."""
    return F.coalesce(F.upper(collapse_ws(c)), F.lit(""))


def clean_place_sql(col: str) -> str:
    """``clean_place`` over a nullable column blanked to '', as a DuckDB expression.
    DuckDB's regular expressions are RE2, whose word boundary and white space are ASCII."""
    words = "|".join(GENERIC_PLACE_WORDS)
    return (f"trim(regexp_replace(regexp_replace(coalesce({col}, ''), '(?i)\\b({words})\\b', '', 'g'), "
            f"'\\s+', ' ', 'g'))")
