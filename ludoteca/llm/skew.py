"""Joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of each key are dealt into.
SALTS = 8
#: Most rows of a table that is sent whole to every executor.
BROADCAST_ROWS = 10_000
#: Bits of the map that `likely_in` sends to every executor, 8 MB at most.
MAP_BITS = 1 << 26


def spread_join(rows: DataFrame, groups: DataFrame, key: str, by: str, how: str = "left") -> DataFrame:
    """`rows` joined to `groups` (at most one row per `key`), each key's rows dealt into SALTS parts.

    `by` is a column of `rows` that tells rows of one key apart; it picks the part, so a retried
    task deals the same rows alike. Each row of `groups` is copied once per part.
    """
    salt = "_salt"
    while salt != free_name(rows, salt) or salt != free_name(groups, salt):
        salt += "_"
    salted = groups.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn(salt, F.pmod(F.xxhash64(by), F.lit(SALTS)).cast("int"))
    return dealt.join(salted, [key, salt], how).drop(salt)


def lookup_join(rows: DataFrame, groups: DataFrame, key: str, by: str, how: str = "left") -> DataFrame:
    """`spread_join` for a stored `groups` table of narrow rows that is usually small.

    The table is counted first: up to BROADCAST_ROWS rows it is broadcast, so `rows` stay in place.
    """
    if groups.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(groups), key, how)
    return spread_join(rows, groups, key, by, how)


def likely_in(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """`rows` without most of those whose `key` isn't in `ids`; none that is in it gets lost.

    For a join of wide rows to a share of their keys: the others needn't be shuffled. Hashes of the
    keys are marked in a map of bounded size, so the more keys there are, the more other rows stay.
    """
    part, bits = free_name(rows, "_part"), free_name(rows, "_bits")
    place = F.pmod(F.xxhash64(key), F.lit(MAP_BITS)) + 1
    # Marks are brought together first: each task would else send a map of its own.
    marked = (ids.select(place.alias("place")).withColumn(part, F.bitmap_bucket_number("place")).repartition(part)
              .groupBy(part).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias(bits)))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn(part, F.bitmap_bucket_number(place)).join(F.broadcast(marked), part)
            .filter(F.getbit(byte, (position % 8).cast("int")) == 1).select(*rows.columns))


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or the first of `name_`, `name__`, ... that no column of `df` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
