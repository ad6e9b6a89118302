"""Column expressions for IPv4 addresses and ``ip:port`` endpoints."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"


def address_number(address: Column) -> Column:
    """Convert an IPv4 address to an integer, or null if it is malformed.

    Octets with leading zeros are parsed as decimal.
    """
    number = F.lit(0)
    for position in range(1, 5):
        octet = F.substring_index(F.substring_index(address, ".", position), ".", -1)
        number = number * 256 + octet.try_cast("long")
    return F.when(address.rlike(_IPV4_PATTERN), number)


def endpoint_address(endpoint: Column) -> Column:
    """Extract the address from ``ip:port``."""
    return F.substring_index(endpoint, ":", 1)


def endpoint_port(endpoint: Column) -> Column:
    """Extract the port from ``ip:port``, or null if it is missing."""
    return F.when(
        endpoint.contains(":"), F.substring_index(endpoint, ":", -1).try_cast("int")
    )


def format_endpoint(address: Column, port: Column) -> Column:
    """Format an address and a port as ``ip:port``."""
    return F.concat(address, F.lit(":"), port.cast("string"))
