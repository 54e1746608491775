"""Extract the host and path of a URL, either raw or canonicalized as a browser and server would interpret them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    translate,
    trim,
    url_decode,
)

from gleanery.functions.text import ascii_lower
from gleanery.functions.urls import resolve_url, url_path

# Host label separators: the ASCII full stop and its ideographic, fullwidth and halfwidth variants.
LABEL_SEPARATORS = ".。．｡"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def raw_parts(url: Column) -> tuple[Column, Column]:
    """Return the host (from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lowercased) and the raw path."""
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), regexp_extract(
        url, _HOST_AND_PATH_PATTERN, 2
    )


def canonical_parts(url: Column) -> tuple[Column, Column]:
    """Return the :func:`canonical_host` and :func:`canonical_path` of a URL.

    As in a browser, tabs, newlines and surrounding spaces are removed, backslashes are treated as slashes, and extra
    slashes after ``://`` are ignored.
    """
    cleaned_url = trim(translate(url, "\\\t\r\n", "/"))
    host, path = raw_parts(regexp_replace(cleaned_url, "^([^:/]*+://)/++", "$1"))
    return canonical_host(host), canonical_path(path)


def canonical_host(host: Column) -> Column:
    """Strip userinfo, port and empty labels, percent-decode and lowercase. Punycode and IPs are not converted."""
    hostname = regexp_replace(substring_index(host, "@", -1), r":[0-9]*+\z", "")
    labels = split(lower(_percent_decode(hostname, "/?#")), f"[{LABEL_SEPARATORS}]")
    return array_join(array_remove(labels, ""), ".")


def canonical_path(path: Column) -> Column:
    """Percent-decode, collapse repeated slashes, then resolve ``.`` and ``..``. An empty path becomes ``/``."""
    collapsed_path = regexp_replace(
        concat(lit("/"), _percent_decode(path, "?#")), "//++", "/"
    )
    # Append an empty query so that URL resolution does not trim trailing whitespace from the path.
    return url_path(resolve_url(lit("//host"), concat(collapsed_path, lit("?"))))


def _percent_decode(text: Column, delimiters: str) -> Column:
    """Percent-decode once, keeping ``delimiters`` encoded. ``+`` and any ``%`` outside an escape are preserved."""
    decoded = url_decode(
        replace(
            regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"), lit("+"), lit("%2B")
        )
    )
    for delimiter in delimiters:
        decoded = replace(decoded, lit(delimiter), lit(f"%{ord(delimiter):02X}"))
    return decoded
