"""Vertex naming helpers. Each address has separate vertices for its client and server roles."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, substring_index, when

# Name suffix and category for each role, as they appear in exports and the stored graph.
CLIENT_SUFFIX = "_s"
SERVER_SUFFIX = "_d"
CLIENT_CATEGORY = "SOURCE"
SERVER_CATEGORY = "TARGET"


def client_name(address: Column | str) -> Column:
    """Return the client vertex name for ``address``."""
    return concat(address, lit(CLIENT_SUFFIX))


def server_name(address: Column | str) -> Column:
    """Return the server vertex name for ``address``."""
    return concat(address, lit(SERVER_SUFFIX))


def address_from_name(name: Column) -> Column:
    """Strip the role suffix at the last underscore, since addresses may contain underscores."""
    suffix_length = length(substring_index(name, "_", -1)) + 1
    return when(name.contains("_"), left(name, length(name) - suffix_length)).otherwise(
        name
    )


def category_from_name(name: Column) -> Column:
    """Return the category of a vertex name. Names without the server suffix are clients."""
    return when(name.endswith(SERVER_SUFFIX), SERVER_CATEGORY).otherwise(
        CLIENT_CATEGORY
    )
