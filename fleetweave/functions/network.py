"""Parse and validate ports and IP addresses, which arrive as unvalidated strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    lit,
    split,
    substring_index,
    when,
)

HIGHEST_PORT = 65535
IPV4_BITS = 32

_PORT_NUMBER_PATTERN = r"^[0-9]{1,5}\z"
_DOTTED_QUAD_PATTERN = r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}\z"
_IPV4_PATTERN = (
    "^" + r"\.".join([r"(?:[01]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])"] * 4) + r"\z"
)
_IPV6_PATTERN = r"^(?:[0-9A-Fa-f.]*+:){2}[0-9A-Fa-f:.]*+\z"


def is_port_number(port: Column) -> Column:
    """Return whether the port is one to five digits rather than, for example, a service name."""
    return port.rlike(_PORT_NUMBER_PATTERN)


def parse_port(port: Column) -> Column:
    """Parse the port as an integer, or return null if it is not numeric."""
    return when(is_port_number(port), port.try_cast("int"))


def is_valid_port(port: Column) -> Column:
    """Return whether the port is a number between 1 and 65535."""
    return coalesce(parse_port(port).between(1, HIGHEST_PORT), lit(False))


def ipv4_to_long(address: Column) -> Column:
    """Convert an IPv4 address to a long, or return null for any other string."""
    octets = when(
        address.rlike(_IPV4_PATTERN), split(address, r"\.").try_cast("array<bigint>")
    )
    return aggregate(
        octets, lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )


def is_valid_address(address: Column) -> Column:
    """Return whether the string is a valid IPv4 address or loosely matches the IPv6 format."""
    return address.rlike(_IPV4_PATTERN) | address.rlike(_IPV6_PATTERN)


def network_prefix(ip_long: Column, prefix_length: Column) -> Column:
    """Return the leading ``prefix_length`` bits of a numeric IPv4 address."""
    return call_function("shiftright", ip_long, IPV4_BITS - prefix_length)


def local_network(address: Column) -> Column:
    """Return the /24 subnet of a dotted-quad address, without normalizing its octets.

    Other addresses are returned unchanged.
    """
    subnet = concat(substring_index(address, ".", 3), lit(".0/24"))
    return when(address.rlike(_DOTTED_QUAD_PATTERN), subnet).otherwise(address)
