"""Shared column expressions for text and URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def text_digest(column: str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of the text, treating null as an empty string."""
    return F.unhex(F.sha2(text_bytes(column), 256))


def url_host(column: str = "url") -> Column:
    """Extract the URL authority after the first ``://``, lowercasing only A-Z. Empty if ``://`` is missing."""
    return F.translate(_url_part(column, 1), ascii_uppercase, ascii_lowercase)


def url_path(column: str = "url") -> Column:
    """Extract the URL path, excluding the query string and fragment. Empty if ``://`` is missing."""
    return _url_part(column, 2)


def _url_part(column: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(column, F.lit("")), _HOST_AND_PATH, group)
