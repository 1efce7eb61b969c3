"""Counting how many holders share each pair of items, without listing pairs per holder.

The pair count matrix is C = X^T X, X being the holder x item incidence matrix. It
is computed as a blocked product: holders are hashed into blocks and items into
tiles; each (block, tile i, tile j) group multiplies two dense 0/1 matrices with
numpy inside `applyInPandas` and emits only the non-zero partial counts, which a
map-side combined aggregate then sums over blocks. Items held by fewer than
`min_count` holders cannot be in a qualifying pair and are dropped first, which is
exact. Group memory is bounded by block_size x tile_size whatever the data size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludoteca.session import checkpointed

_PARTIAL = T.StructType([T.StructField("item_a", T.LongType()),
                         T.StructField("item_b", T.LongType()),
                         T.StructField("n", T.LongType())])


def _tile_product(pdf: pd.DataFrame) -> pd.DataFrame:
    ti, tj = int(pdf["_ti"].iat[0]), int(pdf["_tj"].iat[0])
    holders, h_idx = np.unique(pdf["_holder"].to_numpy(), return_inverse=True)
    side_i = pdf["_tile"].to_numpy() == ti
    side_j = pdf["_tile"].to_numpy() == tj
    items_i, i_idx = np.unique(pdf["_item"].to_numpy()[side_i], return_inverse=True)
    items_j, j_idx = np.unique(pdf["_item"].to_numpy()[side_j], return_inverse=True)
    xi = np.zeros((len(holders), len(items_i)), dtype=np.float32)
    xj = np.zeros((len(holders), len(items_j)), dtype=np.float32)
    xi[h_idx[side_i], i_idx] = 1.0
    xj[h_idx[side_j], j_idx] = 1.0
    counts = xi.T @ xj
    if ti == tj:
        counts = np.triu(counts, k=1)
    a, b = np.nonzero(counts)
    va, vb = items_i[a], items_j[b]
    return pd.DataFrame({"item_a": np.minimum(va, vb).astype("int64"),
                         "item_b": np.maximum(va, vb).astype("int64"),
                         "n": counts[a, b].round().astype("int64")})


def pair_counts(memberships: DataFrame, holder: str, item: str, min_count: int,
                block_size: int = 2048, tile_size: int = 1024) -> DataFrame:
    """(item_a, item_b, n) for item pairs (item_a < item_b) held together by >= min_count holders.

    `item` must be a long (or int) id. All qualifying pairs are returned.
    """
    m = memberships.select(F.col(holder).alias("_holder"),
                           F.col(item).cast("long").alias("_item")) \
        .filter(F.col("_item").isNotNull()).distinct()
    frequent = (m.groupBy("_item").agg(F.count("*").alias("_n"))
                .filter(F.col("_n") >= min_count).select("_item"))
    m = checkpointed(m.join(frequent, "_item", "left_semi"))
    sizes = m.agg(F.countDistinct("_item").alias("items"),
                  F.countDistinct("_holder").alias("holders")).first()
    n_items, n_holders = sizes["items"], sizes["holders"]
    if n_items < 2:
        return memberships.sparkSession.createDataFrame([], _PARTIAL)
    n_tiles = max(1, math.ceil(n_items / tile_size))
    n_blocks = max(1, math.ceil(n_holders / block_size))
    tiled = m.select("_holder", "_item",
                     F.pmod(F.xxhash64("_holder"), F.lit(n_blocks)).alias("_block"),
                     F.pmod(F.xxhash64("_item"), F.lit(n_tiles)).alias("_tile"))
    others = F.sequence(F.lit(0).cast("long"), F.lit(n_tiles - 1).cast("long"))
    spread = tiled.select("*", F.explode(others).alias("_other"))
    spread = spread.select("_holder", "_item", "_block", "_tile",
                           F.least("_tile", "_other").alias("_ti"),
                           F.greatest("_tile", "_other").alias("_tj"))
    partial = spread.groupBy("_block", "_ti", "_tj").applyInPandas(_tile_product, _PARTIAL)
    return (partial.groupBy("item_a", "item_b").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= min_count))
