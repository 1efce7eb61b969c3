"""Approximate distinct counts and frequent-item reports with bounded memory per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, value: str, rsd: float = 0.01,
                    name: str = "estimate") -> DataFrame:
    """HyperLogLog estimate of distinct `value` per `group` (relative std. error `rsd`).

    Each group's sketch is merged map-side. It begins as a short list and grows to at most
    2^registers entries, so many small groups take little memory and a hot one no more than its cap.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    sketch = F.hll_sketch_agg(F.col(value), registers)
    return df.groupBy(group).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def top_k_counts(pairs: DataFrame, item: str, holder: str, k: int, name: str) -> DataFrame:
    """The `k` items held by most distinct holders, with the counts, ties by smaller item.

    The per-item count is an exact, map-side combined aggregate over distinct pairs; the
    final ordering keeps only the top `k` of each partition before merging (no global sort).
    """
    counts = (pairs.select(item, holder).distinct().groupBy(item)
              .agg(F.count("*").alias(name)))
    return counts.orderBy(F.col(name).desc(), F.col(item).asc()).limit(k)
