"""Column expressions for IPv4 addresses and CIDR blocks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    split_part,
    substring_index,
    when,
)

ADDRESS_BITS = 32

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_PREFIX_LENGTH = r"(?:3[0-2]|[0-2]?\d)"


def ipv4_number(text: Column) -> Column:
    """Convert a dotted IPv4 address to an integer; null for hostnames, IPv6 and other input."""
    ip_number = lit(0)
    for position in range(1, 5):
        ip_number = ip_number * 256 + split_part(
            text, lit("."), lit(position)
        ).try_cast("bigint")
    return when(text.rlike(rf"\A{_ADDRESS}\z"), ip_number)


def mask_ip(text: Column) -> Column:
    """Zero the last octet of an IPv4 address; return 0.0.0.0 for any other input."""
    masked_ip = concat(substring_index(text, ".", 3), lit(".0"))
    return when(text.rlike(rf"\A{_ADDRESS}\z"), masked_ip).otherwise("0.0.0.0")


def is_ipv4_block(cidr: Column) -> Column:
    """Check whether the value is an IPv4 CIDR block with a prefix length of at most 32."""
    return cidr.rlike(rf"\A{_ADDRESS}/{_PREFIX_LENGTH}\z")


def network_prefix(address: Column, prefix_length: Column) -> Column:
    """Return the leading ``prefix_length`` bits of an address, which identify its CIDR block."""
    return call_function("shiftright", address, ADDRESS_BITS - prefix_length)
