"""Column expressions for parsing socket log lines.

A line's record is the first greedy match of six comma-separated fields of non-whitespace
characters. Fields may contain commas, so extra fields are merged into the first. A naive regex takes
quadratic time on long malformed lines; these expressions give the same result without backtracking.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_size,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substring_index,
)

FIELDS = ("hostname", "ip_1", "port_1", "ip_2", "port_2", "process")

# Matches the first token that can be split into six non-empty fields.
_RECORD_PATTERN = r"(?<!\S)(?:\S[^,\s]*+,){5}\S++"
_FIRST_FIVE_FIELDS_PATTERN = "^" + r"(\S[^,]*+)," * 5
_RARE_WHITESPACE = "\t\n\v\f"


def contains_record(line: Column) -> Column:
    """Return whether the line contains a record."""
    return line.rlike(_RECORD_PATTERN)


def parse_record_fields(line: Column) -> Column:
    """Parse the line's record into an array of six fields.

    Returns null or an array of another size if there is no record. The first field is greedy, so
    the other five are as short as possible and are parsed from the right.
    """
    reversed_record = reverse(regexp_extract(line, _RECORD_PATTERN, 0))
    space_delimited = regexp_replace(
        reversed_record, _FIRST_FIVE_FIELDS_PATTERN, "$1 $2 $3 $4 $5 "
    )
    return split(reverse(space_delimited), " ")


def first_token(line: Column) -> Column:
    """Return the line up to its first space or carriage return."""
    return substring_index(substring_index(line, " ", 1), "\r", 1)


def is_plain_record(token: Column, fields: Column) -> Column:
    """Return whether ``fields``, the :func:`first_token` split on commas, already form the record.

    This fast path covers nearly every line and needs no regular expression.
    """
    has_whitespace = reduce(or_, [token.contains(char) for char in _RARE_WHITESPACE])
    return (
        (array_size(fields) == len(FIELDS))
        & ~array_contains(fields, "")
        & ~has_whitespace
    )
