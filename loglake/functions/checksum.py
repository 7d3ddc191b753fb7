"""Message integrity checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _or_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(b"").cast("binary"))


def checksum_ok(key: Column, value: Column, checksum: Column) -> Column:
    """True when the stored CRC-32 matches the key bytes followed by the value bytes,
    or the value bytes alone (producers differ on whether the key is covered).

    A null key or value counts as empty.
    """
    v = _or_empty(value)
    with_key = F.crc32(F.concat(_or_empty(key), v))
    return F.coalesce((checksum == with_key) | (checksum == F.crc32(v)), F.lit(False))
