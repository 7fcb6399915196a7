"""URL resolution according to RFC 3986."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    when,
)

_URL_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


class _UrlParts(NamedTuple):
    """The five URL components, including their delimiters. Missing components are empty strings."""

    scheme: Column
    authority: Column
    path: Column
    query: Column
    fragment: Column


def _split_url(url: Column | str) -> _UrlParts:
    return _UrlParts(
        *(regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/?[^/]*\z", "")
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    padded_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(
        regexp_extract_all(padded_path, lit("/?[^/]*"), 0), lit(""), apply_segment
    )


def resolve_url(base_url: Column | str, href: Column | str) -> Column:
    """Resolve ``href`` against ``base_url`` to an absolute URL. Percent-encoding is left unchanged."""
    base = _split_url(base_url)
    link = _split_url(href)
    has_scheme_or_authority = concat(link.scheme, link.authority) != ""
    inherits_path = ~has_scheme_or_authority & (link.path == "")
    base_dir = when((base.authority != "") & (base.path == ""), "/").otherwise(
        regexp_extract(base.path, r"(?s)\A.*/", 0)
    )
    path = (
        when(inherits_path, base.path)
        .when(has_scheme_or_authority | link.path.startswith("/"), link.path)
        .otherwise(concat(base_dir, link.path))
    )
    return concat(
        when(link.scheme != "", link.scheme).otherwise(base.scheme),
        when(has_scheme_or_authority, link.authority).otherwise(base.authority),
        _remove_dot_segments(path),
        when(inherits_path & (link.query == ""), base.query).otherwise(link.query),
        link.fragment,
    )


def file_name(url: Column | str) -> Column:
    """Return the part of the URL after the last slash."""
    return substring_index(url, "/", -1)
