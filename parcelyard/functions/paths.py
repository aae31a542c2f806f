"""Encode and decode values as path segments. SKUs and merchant names may contain any character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    split,
    substring,
    substring_index,
    transform,
    try_url_decode,
    when,
)

# Characters that Spark escapes as %XX in partition paths, and its placeholder for null or empty values.
_ESCAPED_BY_SPARK = r"""\x01-\x1F"#%'*/:=?\[\\\]^{\x7F"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ESCAPED_IN_NAMES = _ESCAPED_BY_SPARK + r"\x00<>|}"
_MAX_NAME_BYTES = 220
_PLAIN_NAME = r"\A\p{Alnum}[\w .-]{0,199}\z"

# Separates the stem from the part number in multi-part file names. Never occurs in an escaped name.
PART_MARKER = ".part="


def _percent_escape(character: Column) -> Column:
    return concat(lit("%"), F.hex(character))


def _escape_chars(text: Column, characters: str) -> Column:
    unsafe_pattern = f"[{characters}]"
    escaped_chars = transform(
        split(text, ""),
        lambda char: when(char.rlike(unsafe_pattern), _percent_escape(char)).otherwise(
            char
        ),
    )
    return when(text.rlike(unsafe_pattern), array_join(escaped_chars, "")).otherwise(
        text
    )


def safe_name(text: Column) -> Column:
    """Encode text as a portable, collision-free file name that Spark does not treat as hidden.

    :func:`unescape_name` reverses the encoding, unless the name exceeded the length limit and was
    truncated with a hash suffix.
    """
    name = _escape_chars(text, _ESCAPED_IN_NAMES)
    name = regexp_replace(regexp_replace(name, r"\A\.", "%2E"), r"\A_", "%5F")
    shortened = concat(substring(name, 1, 36), lit("="), sha2(text, 256))
    return (
        when(text.rlike(_PLAIN_NAME), text)
        .when(octet_length(name).between(1, _MAX_NAME_BYTES), name)
        .otherwise(shortened)
    )


def may_be_shortened(text: Column) -> Column:
    """Return whether :func:`safe_name` might truncate the text. Escaping expands one byte to three."""
    return 3 * octet_length(text) > _MAX_NAME_BYTES


def unescape_name(name: Column) -> Column:
    """Decode %XX escapes, preserving plus signs. Names with malformed escapes are returned unchanged."""
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def partition_folder(name: str) -> Column:
    """Return the row's partition directory name in a table partitioned by the given column."""
    value = col(name).cast("string")
    escaped_value = when(
        value != "", _escape_chars(value, _ESCAPED_BY_SPARK)
    ).otherwise(_HIVE_DEFAULT_PARTITION)
    return concat(lit(f"{name}="), escaped_value)


def partition_value(dir_name: Column) -> Column:
    """Extract the decoded value from a partition directory name."""
    value = substring_index(dir_name, "=", -1)
    return when(value == _HIVE_DEFAULT_PARTITION, "").otherwise(unescape_name(value))


def path_segment(uri: Column, from_end: int) -> Column:
    """Return a decoded URI segment, counting from the end: 1 is the file, 2 its parent, and so on."""
    return unescape_name(substring_index(substring_index(uri, "/", -from_end), "/", 1))


def file_stem(uri: Column) -> Column:
    """Return the on-disk file name without its extension or part number."""
    return regexp_replace(path_segment(uri, 1), rf"(\Q{PART_MARKER}\E\d+)?\.\w+\z", "")
