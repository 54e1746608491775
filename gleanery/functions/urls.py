"""URL parsing and link resolution according to RFC 3986.

These use regexes rather than ``parse_url``, which fails on the spaces and invalid characters in real-world links.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_union,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN_PATTERN = f"(?:{_SCHEME_PATTERN})?+(?://[^/?#]*+)?+"
_URL_PARTS_PATTERN = f"(?s)^({_ORIGIN_PATTERN})([^?#]*+)(.*)"
_BRACKETED_HOST_PATTERN = r"(?:[^/?#\[\]]*@)?\[(?:[0-9A-Fa-f.]*:[0-9A-Fa-f:.]*|[vV][0-9A-Fa-f]+\.[^/?#\[\]]+)\](?::[0-9]*)?"
_MALFORMED_HOST_PATTERN = rf"^(?:{_SCHEME_PATTERN})?//(?=[^/?#]*[\[\]])(?!{_BRACKETED_HOST_PATTERN}(?:[/?#]|\z))"


def url_path(url: Column) -> Column:
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def url_host(url: Column) -> Column:
    """Return the host as written, without user info or port."""
    return regexp_extract(
        url, rf"^(?:{_SCHEME_PATTERN})?//(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", 1
    )


def last_segment(url: Column) -> Column:
    """Return the path segment after the last slash, which may be empty."""
    return substring_index(url_path(url), "/", -1)


def get_query_parameter(url: Column, name: str) -> Column:
    """Return the undecoded value of the first query parameter called ``name``, or null if there is none."""
    key = re.escape(name) + r"(?=[=&#]|\z)"
    pattern = rf"^[^?#]*+\?(?:(?!{key})[^&#]*+&)*+{key}=?([^&#]*)"
    return get(regexp_extract_all(url, lit(pattern), 1), 0)


def set_query_parameter(url: Column, name: Column, value: Column) -> Column:
    """Replace a query parameter in place, or append it if missing, and drop the URL's fragment."""
    new_param = concat(name, lit("="), value)
    params = transform(
        _split_query_parameters(url),
        lambda param: when(substring_index(param, "=", 1) == name, new_param).otherwise(
            param
        ),
    )
    return _replace_query(url, array_union(params, array(new_param)))


def sort_query_parameters(url: Column) -> Column:
    """Sort the query parameters and drop the fragment, so that equivalent request URLs compare equal."""
    return _replace_query(url, sort_array(_split_query_parameters(url)))


def _split_query_parameters(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&"), "")


def _replace_query(url: Column, params: Column) -> Column:
    return concat(regexp_extract(url, "^[^?#]*", 0), lit("?"), array_join(params, "&"))


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL, or return null if the host is malformed.

    Surrounding whitespace is trimmed from the link and dot segments are removed. Nothing else is normalised.
    """
    link = regexp_replace(href, r"(?U)^\s++|(?<!\s)\s++\z", "")
    merged = _bind_once(
        link, lambda trimmed: concat(_inherited_base_prefix(base, trimmed), trimmed)
    )
    return _bind_once(
        merged,
        lambda url: when(
            ~url.rlike(_MALFORMED_HOST_PATTERN), _remove_dot_segments(url)
        ),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def _inherited_base_prefix(base: Column, link: Column) -> Column:
    """Return the prefix of ``base`` that a relative link inherits."""
    origin = regexp_extract(base, _URL_PARTS_PATTERN, 1)
    directory = regexp_extract(url_path(base), "(?s)^/(.*/)", 1)
    return (
        when(link.startswith("//"), regexp_extract(base, f"^{_SCHEME_PATTERN}", 0))
        .when(link.startswith("/"), origin)
        .when(link.rlike(f"^{_SCHEME_PATTERN}"), "")
        .when(link.startswith("?"), regexp_extract(base, "^[^?#]*", 0))
        .when(link.rlike(r"^(#|\z)"), substring_index(base, "#", 1))
        .otherwise(concat(origin, lit("/"), directory))
    )


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    terminated_path = regexp_replace(path, r"/\.\.?\z", "$0/")
    resolved_path = aggregate(
        regexp_extract_all(terminated_path, lit("/[^/]*"), 0),
        lit(""),
        lambda acc, segment: when(
            segment == "/..", regexp_replace(acc, r"/[^/]*+\z", "")
        )
        .when(segment == "/.", acc)
        .otherwise(concat(acc, segment)),
    )
    return when(
        url.contains("/.") & path.startswith("/"), concat(origin, resolved_path, suffix)
    ).otherwise(url)
