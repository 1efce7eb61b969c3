"""Summaries of spans found in texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def span_digest(found: DataFrame, kinds: Sequence[str], base: int, id_col: str = "doc_id") -> DataFrame:
    """Counts per kind of the first `base` kinds, a hash over their spans, and all spans as text.

    `found` holds (id_col, found: array of structs with start, order, end), sorted by start, then order,
    where `order` is the place of a span's kind in `kinds`. A span reads kind:start:end; spans are
    joined by commas. No spans give the hash of an empty text.
    """
    names = F.array(*map(F.lit, kinds))

    def count(order: int) -> Column:
        return F.size(F.filter("found", lambda x: x["order"] == order)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", F.get(names, x["order"]), x["start"].cast("string"), x["end"].cast("string"))), ",")

    counts = [count(order).alias(f"n_{kind}") for order, kind in enumerate(kinds[:base])]
    return found.select(id_col, *counts, F.sha2(listed(F.filter("found", lambda x: x["order"] < base)), 256)
                        .alias("base_sha256"), listed(F.col("found")).alias("spans"))
