"""Framed binary payloads: magic byte 0x00, a 4-byte big-endian schema id, then the body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_MAGIC = 0
FRAME_HEADER_BYTES = 5


def frame_schema_id(value: Column) -> Column:
    """The signed 32-bit schema id in bytes 1 to 4, or null when the value is shorter than 5 bytes."""
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(value) >= FRAME_HEADER_BYTES, signed.cast("int"))


def frame_magic_ok(value: Column) -> Column:
    """True when the value has a whole frame header and starts with the magic byte."""
    return F.coalesce(
        (F.octet_length(value) >= FRAME_HEADER_BYTES)
        & (F.hex(F.substring(value, 1, 1)) == F.lit("00")),
        F.lit(False),
    )
