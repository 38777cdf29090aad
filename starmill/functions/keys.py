"""Hash-based surrogate keys that executors can compute per row, without a shared sequence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unknown member represents missing and unmatched values in every dimension.
UNKNOWN_NAME = "Unknown"
UNKNOWN_CODE = -1
UNKNOWN_KEY = "-1"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hash of the column values joined by ``-``, replacing nulls with ``Unknown``.

    A single-column key with an unknown value maps to the Unknown member's key. The separator is
    not escaped, so ``('a-b', 'c')`` and ``('a', 'b-c')`` collide.
    """
    key_parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(UNKNOWN_NAME)) for name in columns
    ]
    natural_key = F.concat_ws("-", *key_parts)
    return F.when(natural_key == UNKNOWN_NAME, UNKNOWN_KEY).otherwise(
        F.md5(natural_key)
    )
