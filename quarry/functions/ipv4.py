"""IPv4 conversions between 32-bit unsigned integers and dotted-quad text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_IPV4 = 4294967295  # 2^32 - 1, the address 255.255.255.255
# Exactly four dot-separated groups of one to three ASCII digits.
DOTTED_QUAD_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_from_long(c: Column) -> Column:
    """Dotted form of an integer address; NULL outside 0 .. 2^32 - 1."""
    n = c.cast("long")
    octets = [F.shiftright(n, shift).bitwiseAND(F.lit(255)) for shift in (24, 16, 8, 0)]
    return F.when(n.between(0, MAX_IPV4), F.concat_ws(".", *[o.cast("string") for o in octets]))


def ipv4_to_long(c: Column) -> Column:
    """64-bit integer value of dotted-quad text; NULL unless every part is 0-255.

    Leading zeros are allowed ('010' is 10); white space or any other
    character makes the text invalid.
    """
    parts = [F.regexp_extract(c, DOTTED_QUAD_PATTERN, i).cast("long") for i in (1, 2, 3, 4)]
    value = parts[0] * F.lit(16777216) + parts[1] * F.lit(65536) + parts[2] * F.lit(256) + parts[3]
    in_range = parts[0] <= 255
    for p in parts[1:]:
        in_range = in_range & (p <= 255)
    return F.when(c.rlike(DOTTED_QUAD_PATTERN) & in_range, value)
