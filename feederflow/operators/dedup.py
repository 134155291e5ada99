"""Keep the latest delivered row per natural key.

The choice is a total order, so it is the same on every run: latest ``_ingested_at``, then
the greatest ``_source_file``, then the greatest source cells compared in table order as text
(NULL lowest). It is an aggregation, not a window: every map task first reduces its rows to one
per key, so a hot key (one feeder, or all NULL keys) ships one row per task into the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "_row"


def order_struct(df: DataFrame, source_columns: Sequence[str]) -> F.Column:
    """Struct whose ordering is the row preference; rest of the row rides along behind it."""
    head = [c for c in ("_ingested_at", "_source_file", *source_columns) if c in df.columns]
    rest = [c for c in df.columns if c not in head]
    return F.struct(*[F.col(c) for c in head + rest])


def latest_per_key(df: DataFrame, keys: Sequence[str], source_columns: Sequence[str],
                   extra_group: Sequence[str] = ()) -> DataFrame:
    """One row per key (NULL keys form one group), chosen by the preference order.

    ``extra_group`` adds grouping columns, such as a load month, to pick a winner per key and
    group. Output keeps the input's columns, then the extra grouping columns.
    """
    cols = [c for c in df.columns if c not in extra_group]
    # All rows of a group have the same key, so it is no part of the order and is kept only once.
    compared = df.select(*[c for c in cols if c not in keys])
    picked = df.groupBy(*keys, *extra_group).agg(F.max(order_struct(compared, source_columns)).alias(_ROW))
    return picked.select(*[F.col(c if c in keys else f"{_ROW}.{c}").alias(c) for c in cols], *extra_group)
