"""Small text normalisations used by the content reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for text normalisation, as Python's str.isspace() sees it:
# tab, line feed, vertical tab, form feed, carriage return, the information
# separators U+001C-U+001F, next line U+0085 and every Unicode space separator
# (no-break spaces included). Java's \s alone is ASCII-only.
SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
_SPACE_RUN = SPACE_CLASS + "+"

# Host of an absolute http(s) URL: after '//', up to '/', '?', '#', ':' or the end.
_URL_HOST = r"(?i)^https?://([^/?#:]*)"


def squash_spaces(text: Column) -> Column:
    """Trim white space at both ends and turn every inner run into one space."""
    squashed = F.regexp_replace(text, _SPACE_RUN, " ")
    return F.regexp_replace(squashed, r"^ | $", "")


def link_host(url: Column) -> Column:
    """Lower-cased host of an absolute http or https URL; null for anything else."""
    host = F.regexp_extract(url, _URL_HOST, 1)
    return F.when(url.rlike(_URL_HOST), F.lower(host))
