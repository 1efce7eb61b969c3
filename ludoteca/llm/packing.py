"""Batches of documents of similar length, with as little padding as a number of buckets allows.

The histogram of lengths over all documents is small whatever the corpus; dynamic programming
over it finds the bucket boundaries with the least padding. Documents are then numbered inside
their bucket, and every run of as many as fit the token budget is one batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludoteca.llm.skew import free_name

#: Lengths up to this have a histogram bin each; longer ones share bins of up to 1/64 of their length.
EXACT_LENGTHS = 128
#: Tokens (and documents) numbered in one group, on average.
SHARD_TOKENS = 1_000_000


def word_count(text: Column | str) -> Column:
    """Words between white space, 0 for NULL: a stand-in for tokens where none were counted."""
    marks = F.regexp_replace(F.regexp_replace(text, r"\S+", "x"), r"\s+", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def _bin(length: Column) -> Column:
    """The longest length of the histogram bin that holds `length`."""
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - 6).cast("long")
    return F.when(length <= EXACT_LENGTHS, length).otherwise(F.ceil(length / step).cast("long") * step)


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most `buckets` buckets that minimise padding.

    `lengths` are the sorted upper ends of the histogram's bins, `counts` and `totals` the
    number of documents in each and the sum of their lengths.
    """
    n = len(lengths)
    if not n:
        return []
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    used = float(np.sum(totals))
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        step, choice = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            slots = cost[:j] + lengths[j - 1] * (before[j] - before[:j])
            choice[j] = np.argmin(slots)
            step[j] = slots[choice[j]]
        cost = step
        choices.append((step[n] - used, choice))
    best = min(range(len(choices)), key=lambda k: choices[k][0])
    bounds, j = [], n
    for _, choice in reversed(choices[: best + 1]):
        bounds.append(int(lengths[j - 1]))
        j = choice[j]
    return bounds[::-1]


def pack_batches(docs: DataFrame, length: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                 budget: int = 16_384, buckets: int = 16, copy: Column | None = None) -> DataFrame:
    """`docs` with n_tokens, padded_length, batch and slot, one row for each row given.

    Rows of one (padded_length, batch) form a batch: at most budget / padded_length documents, each
    padded to that length. A document longer than the budget is a batch of its own; nothing is cut
    or left out. `length` is a column expression for a document's tokens, its words unless given;
    NULL counts as 0. `copy` tells rows of equal id and text apart, which else stand side by side. Only the last batch of a bucket may have free slots. Repeated rows take a
    slot each. Names taken by columns of `docs` get an underscore added.
    """
    size, padded, batch, slot = (free_name(docs, x) for x in ("n_tokens", "padded_length", "batch", "slot"))
    order, shard, before = (free_name(docs, x) for x in ("_order", "_shard", "_before"))
    length = word_count(text_col) if length is None else F.coalesce(length, F.lit(0)).cast("long")
    histogram = (docs.select(length.alias("n")).groupBy(_bin(F.col("n")).alias("length"))
                 .agg(F.count("*").alias("rows"), F.sum("n").alias("total")).orderBy("length").toPandas())
    bounds = best_boundaries(*(histogram[c].to_numpy() for c in ("length", "rows", "total")), buckets)
    load = histogram["rows"] + histogram["total"]
    bucket_of = np.searchsorted(bounds, histogram["length"])
    parts = [int(load[bucket_of == k].sum() // SHARD_TOKENS + 1) for k in range(len(bounds))]

    # Bounds and shards are never NULL to the optimiser, which else counts words again in a filter for the join.
    upper, shards = F.lit(bounds[-1] if bounds else 0).cast("long"), F.lit(parts[-1] if parts else 1)
    for bound, count in reversed(list(zip(bounds, parts))[:-1]):
        upper = F.when(F.col(size) <= bound, F.lit(bound).cast("long")).otherwise(upper)
        shards = F.when(F.col(padded) == bound, F.lit(count)).otherwise(shards)
    rows = (docs.withColumn(size, length).withColumn(padded, upper)
            .withColumn(order, F.xxhash64(id_col, text_col, *([] if copy is None else [copy]))).withColumn(shard, F.coalesce(F.pmod(order, shards), F.lit(0))))
    earlier = Window.partitionBy(padded).orderBy(shard).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(padded, shard).agg(F.count("*").alias(before))
              .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0))))
    number = F.col(before) + F.row_number().over(Window.partitionBy(padded, shard).orderBy(order)) - 1
    capacity = F.greatest(F.floor(F.lit(budget) / F.greatest(padded, F.lit(1))), F.lit(1))
    return (rows.join(starts, [padded, shard]).withColumn(before, number)
            .withColumn(batch, F.floor(F.col(before) / capacity)).withColumn(slot, (F.col(before) % capacity).cast("int"))
            .select(*docs.columns, size, padded, batch, slot))
