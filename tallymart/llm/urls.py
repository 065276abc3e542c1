"""URL component extraction. Nothing is decoded, and the host includes the port.

Every component is an empty string if the URL is null or has no `://`.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _part(url: Column | str, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to a `/`, `?` or `#`."""
    return lower_ascii(_part(url, 1))


def path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to a `?` or `#`."""
    return _part(url, 2)


def query(url: Column | str) -> Column:
    """Extract the query string, including the leading `?`, up to a `#`."""
    return _part(url, 3)
