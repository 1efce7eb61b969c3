"""Generic relational operators written so that a hot key never lands in one task.

Per-key "latest row" and "group total" steps use partial aggregation (groupBy)
followed by a join back, rather than a window over the key: the aggregate is
combined map-side, and the join is broadcast by adaptive execution only when its
measured size is under the broadcast threshold, or split by the skew-join rule
otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   carry: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest `order` tuple (NULLs lowest).

    Done as one aggregate with `max_by`, so it is combined map-side and safe under skew.
    Rows tied on the whole order tuple must be equal in `carry` for a stable result.
    """
    carry = [c for c in (carry if carry is not None else df.columns) if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in carry])
    agg = (df.groupBy(*keys)
           .agg(F.max_by(payload, ordering).alias("_latest")))
    return agg.select(*keys, *[F.col("_latest")[c].alias(c) for c in carry])


def rows_at_max(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """All rows whose `order_col` equals the per-key maximum; ties kept, NULL never kept.

    One pass with a window over the key, so the input is computed once. Meant for keys
    whose groups are small by nature (one game of one account); for keys that may hold
    a large share of all rows use an aggregate joined back instead.
    """
    w = Window.partitionBy(*keys)
    return (df.withColumn("_max", F.max(order_col).over(w))
            .filter(F.col(order_col) == F.col("_max")).drop("_max"))


def rows_at_greatest(df: DataFrame, keys: Sequence[str], time: str, name: str) -> DataFrame:
    """Distinct rows of each key's greatest (`time`, `name`); a key without a time has none.

    The greatest time takes one small hash entry per key, however many names a key has had. Names
    are compared only among the rows of that time, which should be few per key (one account's library).
    """
    newest = df.groupBy(*keys).agg(F.max(time).alias(time))
    rows = df.join(newest.hint("shuffle_hash"), [*keys, time], "left_semi").distinct()
    return rows_at_max(rows, keys, name)


def new_rows(incoming: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is absent from `existing`; a NULL key part matches nothing."""
    cond = [incoming[k] == existing[k] for k in keys]
    return incoming.join(existing.select(*keys), cond, "left_anti")


def with_group_total(df: DataFrame, keys: Sequence[str], value: str | Column,
                     name: str) -> DataFrame:
    """Attach the per-group sum of `value` as column `name` (aggregate, then join back)."""
    v = F.col(value) if isinstance(value, str) else value
    totals = df.groupBy(*keys).agg(F.sum(v).alias(name))
    return df.join(totals, list(keys), "left")


def rank_desc(df: DataFrame, col: str, *tie_break: str) -> DataFrame:
    """Full sort by `col` descending with NULLs last, then by the tie-break columns."""
    return df.orderBy(F.col(col).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_break])
