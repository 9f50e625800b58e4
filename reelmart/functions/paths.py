"""Reversible encoding of arbitrary strings as file or folder names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    try_url_decode,
    url_encode,
    when,
)

# Characters left by URL encoding that file sources can interpret as a glob, a hidden file or a codec suffix.
_EXTRA_ESCAPES = (("+", "%20"), ("*", "%2A"), (".", "%2E"), ("_", "%5F"))
_EMPTY_NAME = "%"
_MAX_NAME_LENGTH = 200
_CONTINUATION_MARKER = "~/"


def escape_name(text: Column | str) -> Column:
    """Percent-encode the text, splitting names that are too long for the file system across subfolders."""
    name = url_encode(text)
    for character, escape in _EXTRA_ESCAPES:
        name = replace(name, lit(character), lit(escape))
    name = regexp_replace(
        name, rf"\G(.{{{_MAX_NAME_LENGTH}}})(?=.)", "$1" + _CONTINUATION_MARKER
    )
    return regexp_replace(name, r"\A\z", _EMPTY_NAME)


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text. Invalid input, such as ``100% Drama``, is returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def unescape_name(name: Column) -> Column:
    """Decode one path segment returned by ``split_path``."""
    return when(name == _EMPTY_NAME, "").otherwise(percent_decode(name))


def split_path(path: Column) -> Column:
    """Split a path into still-escaped segments, rejoining long names that span subfolders."""
    return split(replace(path, lit(_CONTINUATION_MARKER), lit("")), "/")


def decode_path(segments: Column | str) -> Column:
    """Unescape the segments returned by ``split_path`` and join them into a path."""
    return array_join(transform(segments, unescape_name), "/")
