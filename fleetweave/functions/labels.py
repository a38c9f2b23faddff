"""Edge labels such as ``a(1521,443),b(22)-3``: processes, their ports and a count of both."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    zip_with,
)

_COUNT_SUFFIX_PATTERN = r"(?s)^(.*)-[0-9]+\z"

# Anchor each entry to the end of the previous match so a failure is not retried at later offsets.
_ENTRY_PATTERN = r"(?s)\G(.+?)\(([^()]*+)\)(?:,|\z)"


def format_label(processes: Column, count: Column) -> Column:
    """Format a sorted array of ``(process, ports)`` structs as a label."""
    entries = transform(
        processes,
        lambda entry: concat(
            entry["process"], lit("("), array_join(entry["ports"], ","), lit(")")
        ),
    )
    return concat(array_join(entries, ","), lit("-"), count.cast("string"))


def format_services(services: Column) -> Column:
    """Format a sorted, non-empty array of distinct ``(process, port)`` structs as a label."""

    def format_service(service: Column, index: Column) -> Column:
        entry_start = concat(service["process"], lit("("))
        prefix = (
            when(index == 0, entry_start)
            .when(get(services, index - 1)["process"] == service["process"], ",")
            .otherwise(concat(lit("),"), entry_start))
        )
        return concat(prefix, service["port"])

    entries = array_join(transform(services, format_service), "")
    return concat(entries, lit(")-"), size(services).cast("string"))


def parse_label_entries(label: Column) -> Column:
    """Parse a label into ``(process, ports)`` structs, with ports as a comma-separated string.

    Process names may contain parentheses or commas. A label without a count yields no entries.
    """
    entries = regexp_extract(label, _COUNT_SUFFIX_PATTERN, 1)
    return zip_with(
        regexp_extract_all(entries, lit(_ENTRY_PATTERN), 1),
        regexp_extract_all(entries, lit(_ENTRY_PATTERN), 2),
        lambda process, ports: struct(process.alias("process"), ports.alias("ports")),
    )
