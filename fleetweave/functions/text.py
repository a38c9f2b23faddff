"""String normalization and escaping helpers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    regexp_replace,
    replace,
    translate,
    when,
)

_INVALID_XML_CHAR_PATTERN = (
    r"[^\t\n\r\x20-\x{d7ff}\x{e000}-\x{fffd}\x{10000}-\x{10ffff}]"
)

# Escape the ampersand first to avoid double-escaping the other entities. Tabs and line breaks
# are escaped because XML parsers normalize them to spaces in attribute values.
_XML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove ``suffix`` once, if the text ends with it."""
    return when(
        text.endswith(suffix), left(text, length(text) - len(suffix))
    ).otherwise(text)


def normalize_process_name(process: Column) -> Column:
    """Lowercase a process name and strip ``.exe`` so it matches across operating systems."""
    return remove_suffix(ascii_lower(process), ".exe")


def escape_xml_attribute(text: Column) -> Column:
    """Escape text for a double-quoted attribute. Characters that XML 1.0 forbids become U+FFFD."""
    escaped = regexp_replace(
        text, _INVALID_XML_CHAR_PATTERN, "\N{REPLACEMENT CHARACTER}"
    )
    for char, entity in _XML_ESCAPES.items():
        escaped = replace(escaped, lit(char), lit(entity))
    return escaped
