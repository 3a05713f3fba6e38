"""Resolve, encode and decode URLs and form bodies."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    try_url_decode,
    url_encode,
    when,
)

from docketflow.functions.columns import (
    ColumnOrName,
    case_when,
    array_find_first,
    is_non_empty,
    or_empty,
)

# RFC 3986 appendix B. Each group includes its delimiter, so an empty group means it is absent.
_URL_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"


def origin(url: ColumnOrName) -> Column:
    """Extract the scheme, host and port of an absolute URL, excluding any user info."""
    return regexp_replace(url, r"(?s)\A([^:/?#]+://)(?:[^/?#]*@)?([^/?#]*).*", "$1$2")


def resolve_url(base: ColumnOrName, relative: ColumnOrName) -> Column:
    """Resolve ``relative`` against ``base`` per RFC 3986 section 5.2.

    Case, ports and percent-encoding are preserved. A null or empty ``relative`` returns ``base``.
    """
    base_scheme, base_host, base_path, base_query, _ = _split_url(base)
    scheme, host, path, query, fragment = _split_url(relative)

    is_bare_host = (base_host != "") & (base_path == "")
    directory = when(is_bare_host, "/").otherwise(
        regexp_extract(base_path, r"(?s)\A.*/", 0)
    )
    has_root = (scheme != "") | (host != "")
    root = case_when(
        [(scheme != "", concat(scheme, host)), (host != "", concat(base_scheme, host))],
        concat(base_scheme, base_host),
    )
    merged_path = when(has_root | path.startswith("/"), path).otherwise(
        concat(directory, path)
    )
    base_location = concat(base_path, when(query != "", query).otherwise(base_query))
    location = when(~has_root & (path == ""), base_location).otherwise(
        concat(_remove_dot_segments(merged_path), query)
    )
    return coalesce(
        when(is_non_empty(relative), concat(root, location, fragment)), base
    )


def form_escape(text: ColumnOrName) -> Column:
    """URL-encode a form key or value, keeping letters, digits and ``_.-~``; null becomes empty."""
    # The JVM's encoder leaves `*` unescaped and escapes `~`, so reverse both.
    escaped = replace(url_encode(or_empty(text)), lit("*"), lit("%2A"))
    return replace(escaped, lit("%7E"), lit("~"))


def form_unescape(text: Column) -> Column:
    """Decode ``+`` as a space and ``%XX`` as UTF-8; null if any escape is malformed."""
    return when(~text.rlike(_INVALID_ESCAPE_PATTERN), try_url_decode(text))


def encode_form_pair(key: Column, value: Column) -> Column:
    """Build a ``key=value`` pair with both parts URL-encoded."""
    return concat(form_escape(key), lit("="), form_escape(value))


def form_body(pairs: ColumnOrName) -> Column:
    """Build a URL-encoded body from an array of ``(key, value)`` structs, preserving order."""
    return array_join(
        transform(pairs, lambda pair: encode_form_pair(pair["key"], pair["value"])), "&"
    )


def strip_query(url: ColumnOrName) -> Column:
    """Remove the first ``?`` and everything after it from the URL."""
    return substring_index(url, "?", 1)


def get_query_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the decoded value of the first query parameter called ``name``; null if missing."""
    parameters = split(regexp_extract(url, r"\?([^#]*)", 1), "&")
    first_match = array_find_first(
        parameters, lambda parameter: parameter.startswith(f"{name}=")
    )
    return form_unescape(substr(first_match, lit(len(name) + 2)))


def _split_url(url: ColumnOrName) -> list[Column]:
    return [regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)]


def _remove_dot_segments(path: Column) -> Column:
    """Remove dot segments per RFC 3986 section 5.2.4 by folding over slash-prefixed segments."""
    stripped_path = regexp_replace(path, r"\A(?:\.\.?(?:/|\z))++", "")
    terminated_path = regexp_replace(stripped_path, r"(/\.\.?)\z", "$1/")

    def merge_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_extract(acc, r"(?s)\A(.*)/", 1)
        return case_when(
            [(segment == "/.", acc), (segment == "/..", parent)], concat(acc, segment)
        )

    return aggregate(split(terminated_path, "(?=/)"), lit(""), merge_segment)
