"""Join helpers for keys that are often NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, keys: Sequence[str],
                              salts: int = 1024) -> DataFrame:
    """Left equi-join on ``keys`` in which left rows with a NULL key are spread, not piled up.

    A NULL key never matches, yet hashing it sends every such row to one partition. An extra
    join column carries a row-hash salt (0 and up) for those rows and -1 for all others; right
    rows carry -1 (or -2 for their own NULL keys), so NULL-key rows scatter over the shuffle and
    still find no partner.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    # Map columns cannot be hashed; the other columns spread the rows well enough.
    hashable = [c for c, kind in left.dtypes if not kind.startswith("map")]
    salt = F.when(any_null, F.pmod(F.xxhash64(*hashable), F.lit(salts))).otherwise(F.lit(-1))
    # The right side's value must depend on a column: a constant would be folded into a join
    # filter and drop out of the shuffle's hash key.
    right_any_null = F.lit(False)
    for k in keys:
        right_any_null = right_any_null | F.col(k).isNull()
    right_salt = F.when(right_any_null, F.lit(-2)).otherwise(F.lit(-1)).cast("long")
    joined = left.withColumn("_null_salt", salt).join(
        right.withColumn("_null_salt", right_salt), [*keys, "_null_salt"], "left")
    return joined.drop("_null_salt")
