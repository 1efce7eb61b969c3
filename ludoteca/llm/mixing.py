"""Mixing document sources to target weights by Poisson replication.

Each source gets a repetition rate: the mean number of times its documents should appear so
that the source fills its share of the mix. A document's own count is drawn from the Poisson
distribution with that mean by inverting it at a number hashed from the document, so a rerun
draws the same counts, and no step has to see a source as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludoteca.llm.skew import free_name, lookup_join
from ludoteca.session import checkpointed


def poisson_thresholds(mean: float) -> np.ndarray:
    """Distribution function of Poisson(mean) at 0, 1, 2, ... until it reaches 1.

    The count for a number u in [0, 1) is how many thresholds are at most u.
    """
    if not mean > 0:
        return np.ones(1)
    top = int(mean + 12 * np.sqrt(mean) + 40)
    logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, top + 1)))])
    below = np.cumsum(np.exp(np.arange(top + 1) * np.log(mean) - mean - logs))
    return np.append(below[below < 1 - 1e-15], 1.0)


def source_rates(docs: DataFrame, source: Column, size: Column, weights: Mapping[str, float] | None = None,
                 flatten: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """(source, size, weight, rate) per source; `rate` is the mean repetition of its documents.

    With `weights`, a source's share of the mix is its weight over the sum of all; a source without
    one gets none. Otherwise shares follow the sources' sizes to the power `flatten`: 1 keeps
    the natural mix, 0 makes all sources equal. The mix is `epochs` times as large as `docs`.
    """
    totals = docs.groupBy(source.alias("source")).agg(F.sum(size).alias("size"))
    if weights is None:
        weight = F.pow(F.col("size"), F.lit(flatten))
    else:
        pairs = [x for k, w in weights.items() for x in (F.lit(k), F.lit(float(w)))]
        weight = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(0.0)) if pairs else F.lit(0.0)
    weighted = checkpointed(totals.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0)))
    mass, whole = weighted.agg(F.sum("weight"), F.sum("size")).first()
    share = F.col("weight") / F.lit(mass or 1.0)
    rate = F.when(F.col("size") > 0, share * F.lit(epochs * float(whole or 0)) / F.col("size"))
    # Without text a source takes nothing of the others' shares, so it keeps its rows unless it is unwanted.
    return weighted.withColumn("rate", F.coalesce(rate, F.when(weight > 0, F.lit(epochs)) if weights is not None else F.lit(epochs), F.lit(0.0)))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Mapping[str, float] | None = None, flatten: float = 0.7, epochs: float = 1.0,
                seed: int = 0) -> DataFrame:
    """`docs` with each row repeated by its Poisson count, in random order over all partitions.

    Shares are measured in characters of text; see `source_rates` for the parameters. All columns
    are kept, and `copy_no` (with underscores added if taken) numbers a row's repetitions from 0.
    A NULL source is a source of its own. A source without any text has no share to fill; its
    rows appear `epochs` times on average, or not at all if `weights` leave it out. Rows repeated in `docs` are drawn alike. Empty `docs` give no rows.
    """
    source = F.when(F.col(source_col).isNotNull(), F.concat(F.lit("="), F.col(source_col))).otherwise("")
    named = None if weights is None else {f"={k}": w for k, w in weights.items()}
    rates = source_rates(docs, source, F.coalesce(F.length(text_col), F.lit(0)), named, flatten, epochs)

    def invert(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part["thresholds"] = [poisson_thresholds(rate) for rate in part["rate"]]
            yield part[["source", "thresholds"]]

    key, draw, copy, order, below = (free_name(docs, x) for x in ("_source", "_draw", "copy_no", "_order", "_below"))
    thresholds = checkpointed(rates.select("source", "rate").mapInPandas(invert, "source string, thresholds array<double>"))
    thresholds = thresholds.toDF(key, below)
    # 53 hashed bits make a double in [0, 1).
    number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 11) / F.lit(2.0**53)
    drawn = lookup_join(docs.withColumn(key, source).withColumn(draw, number), thresholds, key, draw, "inner")
    count = F.size(F.filter(F.col(f"`{below}`"), lambda threshold: threshold <= F.col(f"`{draw}`")))
    copies = drawn.select(*docs.columns, draw, F.posexplode(F.array_repeat(F.lit(True), count)).alias(copy, key))
    return (copies.withColumn(order, F.xxhash64(F.lit(seed + 1), draw, copy)).select(*docs.columns, copy, order)
            .repartition(order).sortWithinPartitions(order).drop(order))
