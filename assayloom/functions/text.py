"""String normalization for codes, names and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayloom.functions.columns import ColumnOrName, is_true

# Characters with the Unicode White_Space property. Spark's built-in trim removes only spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PADDING = r"\p{IsWhite_Space}*+"

# Case-sensitive placeholders that upstream tools emit for a missing key.
MISSING_KEY_TEXTS = ("", "nan", "None", "null")

UNKNOWN_NAME = "Unknown"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def folded(text: ColumnOrName) -> Column:
    """Normalize a code by trimming and lowercasing it."""
    return F.lower(trimmed(text))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def lower_in(text: ColumnOrName, *values: str) -> Column:
    """Check whether the lowercased, untrimmed text is in ``values``. The result is never null."""
    return is_true(F.lower(text).isin(*values))


def coalesce_or_unknown(*names: ColumnOrName) -> Column:
    """Return the first non-null name, falling back to ``Unknown``."""
    return F.coalesce(*names, F.lit(UNKNOWN_NAME))


def usable_key(text: ColumnOrName) -> Column:
    """Return the trimmed key, or null if it is a missing-value placeholder."""
    key = trimmed(text)
    return F.when(~key.isin(*MISSING_KEY_TEXTS), key)


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the trimmed names with a space. Return an empty string, never null, if both are missing."""
    return F.trim(F.concat_ws(" ", trimmed(first_name), trimmed(last_name)))


def display_name(
    first_name: ColumnOrName, last_name: ColumnOrName, username: ColumnOrName
) -> Column:
    """Return the full name, or the username if the full name is empty."""
    return F.coalesce(blank_to_null(full_name(first_name, last_name)), username)


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each sequence of letters: ``partially_paid`` becomes ``Partially_Paid``."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, F.initcap), "")
