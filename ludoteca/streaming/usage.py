"""Streaming jobs over landed usage rows (the columns of `library_snapshots`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ludoteca.functions.time import capture_time
from ludoteca.plans.usage import COUNTERS
from ludoteca.sources.upserts import read_upserted
from ludoteca.streaming.batches import read_batch, read_batches, write_batch
from ludoteca.streaming.latest import AVAILABLE_NOW, run_latest_stream

LATEST_USAGE_KEYS = ("account_id", "appid")
# Newest capture wins; within one capture (a file repeating a game) larger known values win.
LATEST_USAGE_ORDER = ("captured_at", "playtime_forever", "rtime_last_played", "playtime_2weeks")
LATEST_USAGE_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("appid", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("playtime_forever", T.LongType()),
    T.StructField("rtime_last_played", T.LongType()),
    T.StructField("playtime_2weeks", T.LongType())])


def latest_usage_rows(stream: DataFrame) -> DataFrame:
    """Usage rows projected to the latest-counters table, with their capture time."""
    return (stream.filter(F.col("appid").isNotNull())
            .select("account_id", "appid", capture_time("snapshot_file").alias("captured_at"),
                    "playtime_forever", "rtime_last_played", "playtime_2weeks"))


def start_latest_usage(stream: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the counters of the newest capture per (account, game); late files never win."""
    return run_latest_stream(latest_usage_rows(stream), table, checkpoint,
                             LATEST_USAGE_KEYS, LATEST_USAGE_ORDER, trigger=trigger)


def read_latest_usage(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, table, LATEST_USAGE_SCHEMA)


DEDUP_COLUMNS = ("snapshot_file", "first_landed_at", "account_id", "appid", *COUNTERS)
_SEEN_SCHEMA = T.StructType([T.StructField("snapshot_file", T.StringType()),
                             T.StructField("first_landed_at", T.TimestampType())])


def pass_first_deliveries(batch: DataFrame, batch_id: int, sink: str, seen: str) -> None:
    """Pass the rows of each file's first delivery once; later deliveries pass nothing.

    A delivery may be split over several batches: the time of each file's first one is kept, and
    its later rows are passed unless an equal row was. What decides is found from file names and
    times alone; earlier output is read only for deliveries that go on in this batch.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    deliveries = batch.select("snapshot_file", F.col("landed_at").alias("first_landed_at")).distinct()
    arrived = deliveries.groupBy("snapshot_file").agg(F.min("first_landed_at").alias("first_landed_at"))
    known = read_batches(spark, seen, _SEEN_SCHEMA, before=batch_id) \
        .join(arrived.select("snapshot_file"), "snapshot_file", "left_semi")
    write_batch(arrived.join(known, "snapshot_file", "left_anti"), seen, batch_id)
    firsts = read_batch(spark, seen, _SEEN_SCHEMA, batch_id)
    continued = known.join(deliveries, ["snapshot_file", "first_landed_at"], "left_semi")
    passing = firsts.unionByName(continued).hint("shuffle_hash")
    rows = (batch.withColumn("first_landed_at", F.col("landed_at"))
            .join(passing, ["snapshot_file", "first_landed_at"], "left_semi")
            .select(*DEDUP_COLUMNS).distinct())
    if not continued.isEmpty():
        rows = rows.subtract(read_batches(spark, sink, rows.schema, before=batch_id)
                             .join(continued.select("snapshot_file"), "snapshot_file", "left_semi"))
    write_batch(rows, sink, batch_id)
    batch.unpersist()


def start_snapshot_dedup(stream: DataFrame, sink: str, seen: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream usage rows onward exactly once per snapshot file."""
    return (stream.writeStream
            .foreachBatch(lambda df, bid: pass_first_deliveries(df, bid, sink, seen))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW))
            .start())


def read_deduplicated(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    return read_batches(spark, sink, schema)
