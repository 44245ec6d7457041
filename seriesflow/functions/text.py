"""String clean-up expressions for raw exports and statistics records.

Everything here is a built-in Column expression, so it runs inside
whole-stage codegen with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters of the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break
# space, ogham space mark, en quad to hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space and
# ideographic space. Spark's one-argument trim() only removes ASCII spaces.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Dutch weekday names and their English translations, as used in the
# period labels of the statistics records.
DUTCH_WEEKDAYS: dict[str, str] = {
    "maandag": "Monday",
    "dinsdag": "Tuesday",
    "woensdag": "Wednesday",
    "donderdag": "Thursday",
    "vrijdag": "Friday",
    "zaterdag": "Saturday",
    "zondag": "Sunday",
}

# Dutch month names and their English translations.
DUTCH_MONTHS: dict[str, str] = {
    "januari": "January",
    "februari": "February",
    "maart": "March",
    "april": "April",
    "mei": "May",
    "juni": "June",
    "juli": "July",
    "augustus": "August",
    "september": "September",
    "oktober": "October",
    "november": "November",
    "december": "December",
}


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def strip_string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Strip surrounding white space from every string column of ``df``.

    Inner white space, case and accents are kept; a value made only of
    white space becomes the empty string. Other columns pass through.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType) and field.name not in exclude:
            cols.append(strip_whitespace(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def translate_tokens(col: Column | str, *mappings: dict[str, str]) -> Column:
    """Replace every occurrence of each key by its value, case-sensitively.

    Mappings are applied in order, and keys within a mapping in their
    insertion order. Matching is literal and also hits inside longer words.
    """
    c = F.col(col) if isinstance(col, str) else col
    for mapping in mappings:
        for source, target in mapping.items():
            c = F.replace(c, F.lit(source), F.lit(target))
    return c


def translate_period_label(col: Column | str) -> Column:
    """Dutch period label to English: weekdays first, then months."""
    return translate_tokens(strip_whitespace(col), DUTCH_WEEKDAYS, DUTCH_MONTHS)
