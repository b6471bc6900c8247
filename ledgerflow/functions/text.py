"""Text rules for category columns.

Three rules apply to different columns of a transaction export:

* categories (type, channel, status, state): null becomes ``UNKNOWN``;
  otherwise strip white space and upper-case, so a blank value becomes ``''``;
* the merchant category code: as above, but blank also becomes ``UNKNOWN``;
* merchant name and device id: a value that is blank after stripping becomes
  ``UNKNOWN``; anything else, null included, is left untouched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() is true, in code-point
# order. Spark's plain trim() removes only the ASCII space, so stripping uses
# btrim() with this set.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN = "UNKNOWN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c).cast("string"), F.lit(UNICODE_WHITESPACE))


def clean_category(c: Column | str) -> Column:
    """Null to ``UNKNOWN``, else strip and upper-case (blank stays ``''``)."""
    return F.upper(strip(F.coalesce(_col(c).cast("string"), F.lit(UNKNOWN))))


def clean_code(c: Column | str) -> Column:
    """Strip and upper-case; null or blank becomes ``UNKNOWN``."""
    cleaned = F.upper(strip(_col(c)))
    return F.coalesce(F.nullif(cleaned, F.lit("")), F.lit(UNKNOWN))


def blank_to_unknown(c: Column | str) -> Column:
    """A value that is blank after stripping becomes ``UNKNOWN``; others are kept as is."""
    c = _col(c)
    return F.when(strip(c) == "", F.lit(UNKNOWN)).otherwise(c)


def loose_key(c: Column | str) -> Column:
    """Text for comparing names: one space for each run of white space, none at the ends, upper case."""
    spaced = F.translate(_col(c), UNICODE_WHITESPACE, " " * len(UNICODE_WHITESPACE))
    return F.upper(F.trim(F.regexp_replace(spaced, " +", " ")))


def is_blank(c: Column | str) -> Column:
    """True for a non-null value that is empty or only white space."""
    return strip(c) == ""
