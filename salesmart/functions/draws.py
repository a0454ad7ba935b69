"""Seeded, partition-independent random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 1


def draw_key(seed: int, row_id: Column) -> Column:
    """A pseudo-random sort key for a row, fixed by the seed and the row's id, as a bigint.

    The first 15 hex digits (60 bits) of md5("seed:row_id") depend on nothing but those two
    values, so a draw ordered by the key, then by row id, is the same on any partitioning and can
    be reproduced by any engine with md5. As a bigint it aggregates in hash aggregates.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
